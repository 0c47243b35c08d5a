"""A change of basis that preserves dot products while tightening their upper bounds.

Items are multiplied by a matrix and queries by its inverse. Bounds based on norms and angles are
tightest when both sides then have a similar spread (Li, Chan, Yiu and Mamoulis 2017).
"""

from typing import NamedTuple

import numpy as np

# Tolerance (absolute for angles, relative for norms) so that rounding cannot make a bound too low.
BOUND_SLACK = 1e-6

# Keeps both matrices well conditioned when the queries or items are rank-deficient.
_RIDGE = 1e-8


class BalancingTransform(NamedTuple):
    """The transformation matrices to apply to queries and items."""

    for_queries: np.ndarray
    for_items: np.ndarray


def fit_balancing_transform(
    query_gram: np.ndarray, item_gram: np.ndarray
) -> BalancingTransform:
    """Fit the transform from the Gram matrices of the normalized queries and of the items."""
    query_sqrt = _matrix_power(query_gram, 0.5)
    scaling = (
        query_sqrt
        @ _matrix_power(query_sqrt @ item_gram @ query_sqrt, -0.5)
        @ query_sqrt
    )
    return BalancingTransform(_matrix_power(scaling, -0.5), _matrix_power(scaling, 0.5))


def _matrix_power(matrix: np.ndarray, exponent: float) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eigh(matrix / (matrix.diagonal().mean() or 1))
    return eigenvectors * (eigenvalues + _RIDGE) ** exponent @ eigenvectors.T
