"""Solvers for batches of equally sized ridge regressions within one task.

``designs`` has shape ``(ids, rows, features)``; ``targets`` and solutions are batches of column
vectors.
"""

import numpy as np

FACTORS_PER_BLOCK = 25
PASSES = 2


def solve_directly(
    designs: np.ndarray, targets: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """Solve exactly, using the dual form if the penalty is diagonal and its Gram matrix is smaller."""
    _, n_rows, width = designs.shape
    is_diagonal = np.count_nonzero(penalty) == width
    if n_rows < width and is_diagonal:
        scaled = (designs / penalty.diagonal()).mT
        gram = designs @ scaled + np.eye(n_rows, dtype=designs.dtype)
        return scaled @ np.linalg.solve(gram, targets)
    return np.linalg.solve(designs.mT @ designs + penalty, designs.mT @ targets)


def is_descent_cheaper(n_rows: np.ndarray, width: int) -> np.ndarray:
    """Return whether ``block_coordinate_descent`` costs less than a direct solve."""
    return np.minimum(n_rows, width) > FACTORS_PER_BLOCK


def block_coordinate_descent(
    designs: np.ndarray, targets: np.ndarray, penalties: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Refine the solutions in ``start`` by block coordinate descent (Beck and Tetruashvili 2013).

    Each step updates one block of factors by exact line search along its negative gradient. Residuals
    are updated incrementally, so a step reads only its own columns and builds no Gram matrix. The cost
    is linear in the number of factors, and the loss never increases. ``penalties`` has the same shape
    as ``start``.
    """
    solutions = start.copy()
    residuals = targets - designs @ start
    for offset in [*range(0, designs.shape[2], FACTORS_PER_BLOCK)] * PASSES:
        block = slice(offset, offset + FACTORS_PER_BLOCK)
        direction = (
            designs[..., block].mT @ residuals
            - penalties[:, block] * solutions[:, block]
        )
        fitted_delta = designs[..., block] @ direction
        curvature = fitted_delta.mT @ fitted_delta + direction.mT @ (
            penalties[:, block] * direction
        )
        step_size = direction.mT @ direction / np.where(curvature > 0, curvature, 1)
        solutions[:, block] += step_size * direction
        residuals -= step_size * fitted_delta
    return solutions
