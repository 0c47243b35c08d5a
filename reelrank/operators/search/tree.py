"""Cone tree over the cells of a vector index (Ram and Gray 2012).

The first level partitions the cells by length class, and lower levels by direction. A cone bounds
all items in its subtree, so a query can prune all cells of a cone that cannot improve its result.
Traversal is batched: each node scores all queries that reach it in one matrix product.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from reelrank.operators.search.balance import BOUND_SLACK
from reelrank.operators.tiles import normalize_rows, slice_rows

FAN_OUT = 16
CELLS_PER_LEAF = 32
K_MEANS_STEPS = 8


class Cones(NamedTuple):
    """Per-cone bounds, with the maximum angles to cell axes (``spread``) and items (``max_angle``)."""

    spread: np.ndarray
    max_angle: np.ndarray
    max_length: np.ndarray
    first_item: np.ndarray
    first_cell: np.ndarray


class Node(NamedTuple):
    """Tree node with one cone per child. A leaf has one per cell and stores its axes as indices."""

    axes: np.ndarray
    cones: Cones
    children: tuple = ()

    def axes_among(self, cell_axes: np.ndarray) -> np.ndarray:
        """Return the unit axes of the cones, looking them up in ``cell_axes`` for a leaf."""
        return self.axes if self.children else cell_axes[self.axes]


def build_tree(
    axes: np.ndarray,
    axis_ids: np.ndarray,
    length_classes: np.ndarray,
    *bounds: np.ndarray
) -> Node:
    """Build the tree from each cell's axis index and length class.

    ``bounds`` holds the per-cell ``max_angle``, ``max_length`` and ``first_item``, as in ``Cones``.
    """
    cells = Cones(np.zeros(len(axis_ids)), *bounds, np.arange(len(axis_ids)))

    def compute_bounding_cone(members: np.ndarray) -> tuple:
        member_axes = axes[axis_ids[members]]
        (axis,), _ = normalize_rows(member_axes.sum(axis=0, keepdims=True))
        axis_angles = np.arccos((member_axes @ axis).clip(-1, 1)) + BOUND_SLACK
        _, angles, lengths, items, _ = (values[members] for values in cells)
        return (
            axis,
            axis_angles.max(),
            (axis_angles + angles).max(),
            lengths.max(),
            items.min(),
            members.min(),
        )

    def build_node(members: np.ndarray) -> Node:
        if len(members) <= CELLS_PER_LEAF:
            return Node(
                axis_ids[members], Cones(*(values[members] for values in cells))
            )
        member_axes, labels = axes[axis_ids[members]], length_classes[members]
        n_clusters = min(FAN_OUT, math.ceil(2 * len(members) / CELLS_PER_LEAF))
        if not np.ptp(labels):
            labels = nearest_axis(member_axes, fit_axes(member_axes, n_clusters))
        if not np.ptp(labels):
            labels = np.arange(len(members)) % n_clusters
        groups = [members[labels == label] for label in np.unique(labels)]
        centroids, *cones = map(np.array, zip(*map(compute_bounding_cone, groups)))
        return Node(centroids, Cones(*cones), tuple(map(build_node, groups)))

    return build_node(cells.first_cell)


def traverse_tree(
    node: Node, rows: np.ndarray, should_visit: Callable[[np.ndarray, Node], np.ndarray]
) -> Iterator[tuple[np.ndarray, Node]]:
    """Yield ``(rows, leaf)`` for each leaf reached; ``should_visit`` returns a row-by-child mask."""
    if not node.children:
        yield rows, node
        return
    for child, mask in zip(node.children, should_visit(rows, node).T):
        if mask.any():
            yield from traverse_tree(child, rows[mask], should_visit)


def find_best_cells(
    root: Node, cell_axes: np.ndarray, unit_vectors: np.ndarray, by_length: bool
) -> np.ndarray:
    """Return each unit vector's best cell by cosine, or by cosine times length if ``by_length``.

    A greedy pass sets a lower bound, then a branch-and-bound pass visits only cones that may beat it.
    """
    best_scores = np.full(len(unit_vectors), -np.inf)
    best_cells = np.zeros(len(unit_vectors), np.int64)

    def score_cones(
        rows: np.ndarray, node: Node, upper_bound: bool = False
    ) -> np.ndarray:
        cosines = unit_vectors[rows] @ node.axes_among(cell_axes).T
        if upper_bound:
            min_angles = np.arccos(cosines.clip(-1, 1)) - node.cones.spread
            cosines = np.cos(min_angles.clip(0, np.pi / 2))
        return cosines * node.cones.max_length if by_length else cosines

    def is_best_child(rows: np.ndarray, node: Node) -> np.ndarray:
        return (
            np.arange(len(node.children))
            == score_cones(rows, node).argmax(axis=1)[:, None]
        )

    def can_improve(rows: np.ndarray, node: Node) -> np.ndarray:
        return score_cones(rows, node, upper_bound=True) > best_scores[rows, None]

    for should_visit in (is_best_child, can_improve):
        for rows, leaf in traverse_tree(
            root, np.arange(len(unit_vectors)), should_visit
        ):
            scores = score_cones(rows, leaf)
            is_better = scores.max(axis=1) > best_scores[rows]
            scores, rows = scores[is_better], rows[is_better]
            best_scores[rows] = scores.max(axis=1)
            best_cells[rows] = leaf.cones.first_cell[scores.argmax(axis=1)]
    return best_cells


def fit_axes(sample: np.ndarray, n_directions: int) -> np.ndarray:
    """Fit unit centroids by spherical k-means, initialized from a shuffled sample's first rows."""
    axes, _ = normalize_rows(sample[:n_directions])
    for _ in range(K_MEANS_STEPS):
        sums = np.zeros_like(axes)
        np.add.at(sums, nearest_axis(sample, axes), sample)
        new_axes, norms = normalize_rows(sums)
        axes = np.where(norms[:, None] > 0, new_axes, axes)
    return axes


def nearest_axis(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Return the index of the nearest axis for each vector."""
    return np.concatenate(
        [(batch @ axes.T).argmax(axis=1) for batch in slice_rows(vectors, len(axes))]
    )
