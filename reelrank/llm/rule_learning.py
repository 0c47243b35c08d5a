"""Learns an ordered list of threshold rules by sequential covering (after Cohen 1995).

Each rule is grown one condition at a time on two thirds of the examples not covered by earlier
rules (the growing set), then pruned on the remaining third (the pruning set).
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np

MAX_CONDITIONS = 4


@dataclass(frozen=True)
class Condition:
    """A predicate of the form ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    is_above: bool
    threshold: float

    def holds(self, values):
        """Evaluate the condition on a NumPy array or Spark column of feature values."""
        return values > self.threshold if self.is_above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with counts of the bad and good examples it newly covers."""

    conditions: tuple[Condition, ...]
    n_bad: int
    n_good: int

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def learn_rules(
    features: dict[str, np.ndarray],
    is_bad: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> list[Rule]:
    """Learn rules that match bad examples until the next rule has too little support or precision.

    The examples must be shuffled. Ties are broken in favour of the earlier feature and shorter rule.
    """
    rules, uncovered = [], np.ones(len(is_bad), bool)
    while np.count_nonzero(uncovered & is_bad) >= min_support:
        rank_in_class = np.where(
            is_bad, (uncovered & is_bad).cumsum(), (uncovered & ~is_bad).cumsum()
        )
        prune_mask = uncovered & (rank_in_class % 3 == 0)
        unpruned = _grow_rule(features, is_bad, uncovered & ~prune_mask)
        conditions = _prune_rule(unpruned, features, is_bad, prune_mask)
        covered = _coverage_mask(conditions, features, uncovered)
        n_bad, n_good = _count_covered(covered, is_bad)
        n_prune_bad, n_prune_good = _count_covered(covered & prune_mask, is_bad)
        passes_validation = conditions and n_prune_bad > n_prune_good
        if not passes_validation or n_bad < max(
            min_support, min_precision * (n_bad + n_good)
        ):
            break
        rules.append(Rule(conditions, n_bad, n_good))
        uncovered &= ~covered
    return rules


def _grow_rule(
    features: dict[str, np.ndarray], is_bad: np.ndarray, covered: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add the condition with the highest information gain until no good example is covered."""
    conditions = ()
    while len(conditions) < MAX_CONDITIONS and all(_count_covered(covered, is_bad)):
        candidates = (
            _find_best_split(name, values[covered], is_bad[covered], is_above)
            for name, values in features.items()
            for is_above in (True, False)
        )
        gain, condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        conditions += (condition,)
        covered = _coverage_mask([condition], features, covered)
    return conditions


def _find_best_split(
    feature_name: str, values: np.ndarray, is_bad: np.ndarray, is_above: bool
) -> tuple[float, Condition | None]:
    """Find the split with the best FOIL gain: bad examples covered times the gain in log precision."""
    order = np.argsort(-values if is_above else values, kind="stable")
    values = values[order]
    n_bad = is_bad[order].cumsum()
    splits = np.flatnonzero((values[:-1] != values[1:]) & (n_bad[:-1] > 0))
    if not len(splits):
        return 0.0, None
    gains = n_bad[splits] * np.log2(n_bad[splits] / (splits + 1) / is_bad.mean())
    best_split = splits[gains.argmax()]
    return gains.max(), Condition(
        feature_name,
        is_above,
        _round_midpoint(*sorted(values[best_split : best_split + 2])),
    )


def _round_midpoint(low: float, high: float) -> float:
    """Round the midpoint of two values to a few significant digits to keep rules readable."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(2, 18))
    return next(
        value for value in candidates if abs(value - midpoint) <= (high - low) / 4
    )


def _prune_rule(
    conditions: tuple[Condition, ...],
    features: dict[str, np.ndarray],
    is_bad: np.ndarray,
    prune_mask: np.ndarray,
) -> tuple[Condition, ...]:
    """Return the shortest prefix of the conditions with the best score on the pruning set."""

    def score_prefix(prefix: tuple[Condition, ...]) -> int:
        n_bad, n_good = _count_covered(
            _coverage_mask(prefix, features, prune_mask), is_bad
        )
        return n_bad - n_good

    prefixes = (conditions[: i + 1] for i in range(len(conditions)))
    return max(prefixes, key=score_prefix, default=())


def _coverage_mask(
    conditions, features: dict[str, np.ndarray], base_mask: np.ndarray
) -> np.ndarray:
    masks = (condition.holds(features[condition.feature]) for condition in conditions)
    return reduce(np.logical_and, masks, base_mask)


def _count_covered(covered: np.ndarray, is_bad: np.ndarray) -> tuple[int, int]:
    return int(np.count_nonzero(covered & is_bad)), int(
        np.count_nonzero(covered & ~is_bad)
    )
