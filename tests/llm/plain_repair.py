"""Reference conversation repair in plain Python, using shortest-path search instead of parsing."""

import hashlib
import heapq
from itertools import pairwise

WHITE_SPACE = " \t\n\v\f\r"

# Maps a role's initial to the initials that may follow it; "" is the start state.
ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def find_faults(turns):
    def classify_turn(index, role, text):
        if not text.strip(WHITE_SPACE):
            return "blank"
        if (role, text) in turns[:index]:
            return "duplicate"
        return None if text.rstrip(WHITE_SPACE)[-1] in ".!?" else "truncated"

    return [classify_turn(i, *turn) for i, turn in enumerate(turns)]


def find_min_cost_repair(turns, faults):
    """Return the minimum (cost, audit) and the repaired turns; the heap pops in that order."""
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, index, last_role, repaired = heapq.heappop(queue)
        if index == len(turns) and last_role in ("", "a"):
            return cost, audit, repaired
        if (index, last_role) in visited:
            continue
        visited.add((index, last_role))
        next_roles = [
            ROLES[initial]
            for initial in ALLOWED_NEXT_ROLES[last_role]
            if initial in ROLES
        ]
        transitions = [(3, "I", 0, (role, "")) for role in next_roles]
        if index < len(turns):
            heapq.heappush(
                queue, (cost + 4, audit + "D", index + 1, last_role, repaired)
            )
            if faults[index] not in ("blank", "duplicate"):
                penalty, (role, text) = 3 * (faults[index] == "truncated"), turns[index]
                transitions += [
                    (3 + penalty, "R", 1, (new_role, text)) for new_role in next_roles
                ]
                transitions += [(penalty, "K", 1, turns[index])] * (
                    role[:1] in list(ALLOWED_NEXT_ROLES[last_role])
                )
        for edit_cost, edit, step, turn in transitions:
            state = index + step, turn[0][0], (*repaired, turn)
            heapq.heappush(queue, (cost + edit_cost, audit + edit, *state))


def build_reference_report(rows):
    """Return the metrics, audit string and digest for one conversation's (turn, role, text) rows."""
    rows = [
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    ]
    turn_numbers = {turn for has_turn_number, turn, *_ in rows if has_turn_number}
    turns = [row[2:] for row in sorted(rows)]
    faults = find_faults(turns)
    cost, audit, repaired = find_min_cost_repair(turns, faults)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(turns)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
