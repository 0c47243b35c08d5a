"""Find the minimum-cost edits that make a role sequence valid, using weighted CYK parsing.

A valid conversation is either empty, or an optional system turn followed by one or more
user/assistant exchanges. The repair grammar is in Chomsky normal form. Each nonterminal is a valid
span of turns, named by the initials of its first and last role; the nonterminal ``""`` is a span
whose turns are all deleted. Terminals are the input rows, and each edit is a weighted rule that
derives one (Aho and Peterson 1972).

A cell maps each nonterminal to the minimum ``(cost, audit)`` that derives the cell's span, where
the audit string lists the first letter of each edit in order. Audits with the same span and cost
are never prefixes of each other, so a span's lexicographically smallest audit is the concatenation
of the smallest audits of its subspans.
"""

from collections.abc import Sequence
from typing import NamedTuple

Cell = dict[str, tuple[int, str]]

# Allowed pairs of adjacent roles, and the roles that edits can assign, by initial.
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
SPEAKER_ROLES = "ua"

# Terminals for a row that must be deleted and for a row with an unrecognized role.
DOOMED, FOREIGN = "-", "?"

SPAN_SYMBOLS = ("ss", "su", "sa", "uu", "ua", "au", "aa")
NONTERMINALS = ("", *SPAN_SYMBOLS)
START_SYMBOLS = ("", "sa", "ua")

# Each binary rule is (head, left, right).
GRAMMAR_RULES = (
    ("", "", ""),
    *((symbol, "", symbol) for symbol in SPAN_SYMBOLS),
    *((symbol, symbol, "") for symbol in SPAN_SYMBOLS),
    *(
        (a[0] + b[1], a, b)
        for a in SPAN_SYMBOLS
        for b in SPAN_SYMBOLS
        if a[1] + b[0] in VALID_ROLE_TRANSITIONS
    ),
)


class EditCosts(NamedTuple):
    """Cost of each edit. Keep is free; ``truncated`` is a penalty for retaining a truncated row."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class RepairParser:
    """A CYK parser that limits charts to ``width`` leaves, so it runs in linear time.

    A valid span can be split anywhere into two valid spans. The root cells of adjacent charts can
    therefore be used as the leaves of the next chart, giving the same result as one full chart.
    """

    def __init__(self, costs: EditCosts = EditCosts(), width: int = 8):
        if min(costs) < 0 or costs.insert == 0 or width < 2:
            raise ValueError(
                "costs must not be negative, insertions not free, and width above 1"
            )
        self.costs, self.width = costs, width
        self._inserted = {2 * role: (costs.insert, "I") for role in SPEAKER_ROLES}

    def leaf(self, terminal: str, is_truncated: bool) -> Cell:
        """Build the cell for one row. ``terminal`` is its role initial, ``FOREIGN`` or ``DOOMED``."""
        cell = {"": (self.costs.delete, "D")}
        truncation_cost = self.costs.truncated * is_truncated
        if terminal != DOOMED:
            cell |= {
                2 * role: (truncation_cost + self.costs.rerole, "R")
                for role in SPEAKER_ROLES
            }
        if 2 * terminal in SPAN_SYMBOLS:
            cell[2 * terminal] = (truncation_cost, "K")
        return self._closed(cell)

    def parse(self, leaves: Sequence[Cell]) -> Cell:
        """Return the root cell spanning one or more adjacent cells."""
        while len(leaves) > 1:
            starts = range(0, len(leaves), self.width)
            leaves = [
                self._chart(leaves[start : start + self.width]) for start in starts
            ]
        return leaves[0]

    def _chart(self, leaves: Sequence[Cell]) -> Cell:
        chart = {(start, start + 1): leaf for start, leaf in enumerate(leaves)}
        for length in range(2, len(leaves) + 1):
            for start in range(len(leaves) - length + 1):
                cell, end = {}, start + length
                for split in range(start + 1, end):
                    _combine_cells(chart[start, split], chart[split, end], cell)
                chart[start, end] = self._closed(cell)
        return chart[0, len(leaves)]

    def _closed(self, cell: Cell) -> Cell:
        """Apply insertions on both sides of the cell, in place, until no entry improves."""
        previous = None
        while cell != previous:
            previous = dict(cell)
            _combine_cells(self._inserted, previous, cell)
            _combine_cells(previous, self._inserted, cell)
        return cell


def _combine_cells(left: Cell, right: Cell, target: Cell) -> None:
    for head, left_symbol, right_symbol in GRAMMAR_RULES:
        if left_symbol in left and right_symbol in right:
            (left_cost, left_audit), (right_cost, right_audit) = (
                left[left_symbol],
                right[right_symbol],
            )
            entry = left_cost + right_cost, left_audit + right_audit
            if head not in target or entry < target[head]:
                target[head] = entry
