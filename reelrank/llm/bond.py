"""Branch and bound on vertically decomposed vectors (de Vries, Mamoulis, Nes and Kersten 2002).

A block stores its vectors in columnar layout. A scan reads the columns in descending order of the
anchor's component magnitudes, and only for rows that have not been pruned. The contribution of the
unread columns is bounded by their minimum and maximum contributions, and by the product of the
residual norms of the anchor and the row (Cauchy-Schwarz). This gives each row a score interval. A
row is pruned once its interval overlaps no score window, or falls below ``k`` rows guaranteed to be
in the window. To find such rows early, the top candidates after the first columns are scored in
full right away. Scores are integers, so the rows left after the last column are ranked exactly.
"""

import numpy as np

COLUMNS_PER_STEP = 8

# Pruning starts once the columns read account for this fraction of the anchor's squared norm.
PRUNING_MASS_FRACTION = 0.75

# Number of top candidates scored in full when pruning starts, per requested result in each window.
CANDIDATES_PER_RESULT = 8

# Scores and their bounds stay below this in magnitude, so it also marks an unbounded window end.
MAX_SCORE = 2**62


class ColumnBlock:
    """Integer vectors (the rows of ``columns.T``) with per-column min/max and squared row norms."""

    def __init__(self, columns: np.ndarray):
        self.columns = columns
        self._extremes = np.stack([columns.min(axis=1), columns.max(axis=1)]).astype(
            np.int64
        )
        self._squares = np.einsum("ij,ij->j", columns, columns, dtype=np.int64)
        self.cells_read = 0

    def scan(
        self, anchor: np.ndarray, is_candidate: np.ndarray, windows: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the top ``k`` candidates and their scores for each inclusive ``(low, high)`` window.

        Results are ordered by descending score, then row index. Components missing from either
        vector are treated as 0.
        """
        anchor = anchor[: len(self.columns)]
        order = np.argsort(-np.abs(anchor), kind="stable")[: np.count_nonzero(anchor)]
        weights = anchor[order]
        contributions = np.sort(self._extremes[:, order] * weights, axis=0)
        rows = np.flatnonzero(is_candidate)
        scores, sq_norms, tightened = (
            np.zeros(len(rows), np.int64),
            self._squares[rows],
            None,
        )
        for start in range(0, len(order), COLUMNS_PER_STEP):
            step = slice(start, start + COLUMNS_PER_STEP)
            unread = slice(step.stop, None)
            cells = self._read(order[step], rows)
            scores += _weighted_sums(weights[step], cells)
            sq_norms -= np.einsum("ij,ij->j", cells, cells)
            unread_sq_norm = weights[unread] @ weights[unread]
            if unread_sq_norm > (1 - PRUNING_MASS_FRACTION) * (weights @ weights):
                continue
            if tightened is None:
                top_idx = _top_n_indices(
                    scores, CANDIDATES_PER_RESULT * k * len(windows)
                )
                residual = _weighted_sums(
                    weights[unread], self._read(order[unread], rows[top_idx])
                )
                exact_scores = scores[top_idx] + residual
                tightened = _tighten_lower_bounds(
                    windows, exact_scores, exact_scores, k
                )
            min_residual, max_residual = contributions[:, unread].sum(axis=1)
            norm_bound = _norm_product_upper_bound(sq_norms, unread_sq_norm)
            lower = scores + np.maximum(min_residual, -norm_bound)
            upper = scores + np.minimum(max_residual, norm_bound)
            tightened = _tighten_lower_bounds(tightened, lower, upper, k)
            keep_idx = np.flatnonzero(_overlaps_any_window(lower, upper, tightened))
            rows, scores, sq_norms = (
                rows[keep_idx],
                scores[keep_idx],
                sq_norms[keep_idx],
            )
        score_order = np.argsort(-scores, kind="stable")
        rows, scores = rows[score_order], scores[score_order]
        top_k = (
            np.flatnonzero((low <= scores) & (scores <= high))[:k]
            for low, high in windows
        )
        return [(rows[indices], scores[indices]) for indices in top_k]

    def _read(self, columns: np.ndarray, rows: np.ndarray) -> np.ndarray:
        cells = np.empty((len(columns), len(rows)), np.int64)
        for i, column in enumerate(columns):
            cells[i] = self.columns[column].take(rows)
        self.cells_read += cells.size
        return cells


def _weighted_sums(weights: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return np.einsum("i,ij->j", weights, cells)


def _top_n_indices(values: np.ndarray, n: int) -> np.ndarray:
    """Return the unordered indices of the ``n`` largest values, or of all if there are fewer."""
    return (
        np.argpartition(-values, n)[:n] if n < len(values) else np.arange(len(values))
    )


def _norm_product_upper_bound(
    row_sq_norms: np.ndarray, anchor_sq_norm: int
) -> np.ndarray:
    """Compute norm products from squared norms, rounding up to cover floating-point error."""
    return (np.sqrt(row_sq_norms * (float(anchor_sq_norm) * (1 + 1e-12))) + 1).astype(
        np.int64
    )


def _tighten_lower_bounds(
    windows: np.ndarray, lower: np.ndarray, upper: np.ndarray, k: int
) -> np.ndarray:
    """Raise each window's lower bound to a score that ``k`` rows in it must reach, if possible."""
    tightened = windows.copy()
    eligible_idx = np.flatnonzero(lower >= windows[:, 0].min(initial=MAX_SCORE))
    lower = lower[eligible_idx]
    upper = upper[eligible_idx]
    for window in tightened:
        contained_lower = lower[(lower >= window[0]) & (upper <= window[1])]
        if len(contained_lower) >= k:
            window[0] = np.partition(contained_lower, -k)[-k]
    return tightened


def _overlaps_any_window(
    lower: np.ndarray, upper: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the score intervals that overlap at least one window."""
    mask = np.zeros(len(lower), bool)
    for low, high in windows:
        mask |= (upper >= low) & (lower <= high)
    return mask
