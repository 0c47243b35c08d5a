"""A dense vector index that groups items into cells by norm and direction, packed into blocks.

An item's score is bounded by that of its cell's longest vector at the smallest angle the cell
allows (Ram and Gray 2012; Teflioudi, Gemulla and Mykytiuk 2015). That angle is bounded by the
cell's cone and by its boundary with the query's own cell. Queries use this bound to traverse a
``tree`` over the cells, which prunes most of the cells that cannot improve their results.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    log2,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from reelrank.operators.search.balance import BOUND_SLACK, fit_balancing_transform
from reelrank.operators.search.scan import SCORE_SLACK, with_offset
from reelrank.operators.search.tree import (
    Node,
    find_best_cells,
    traverse_tree,
    fit_axes,
    build_tree,
    nearest_axis,
)
from reelrank.operators.tiles import (
    normalize_rows,
    expand_ranges,
    gram_matrix,
    to_matrix,
)
from reelrank.runtime import checkpoint, spread, run_concurrently

# These limits cap the size of the cell index, the only data that is collected and broadcast.
MAX_DIRECTIONS = 16_384
MAX_LENGTH_CLASS = 16

# Directions are fitted by k-means on this many sampled items each, with a cap on total sample size.
SAMPLE_PER_DIRECTION = 64
MAX_SAMPLE_NUMBERS = 2**23

# Queries are routed in chunks that yield about this many (query, cell) pairs if nothing is pruned.
_ROUTED_PAIRS = 2**23
_MIN_ROUTED_QUERIES = 128

# Items with the lowest ids get a length class above all others, which puts them in block 0.
_LOWEST_IDS_CLASS = MAX_LENGTH_CLASS + 1
_EXTENT_COLUMNS = ("angle", "length", "first_item")


class CellIndex(NamedTuple):
    """Cell metadata, with one array entry per cell; ``direction`` is a row index into ``axes``.

    Norms and angles are measured in the balanced basis; ``for_queries`` maps a query into it.
    """

    for_queries: np.ndarray
    axes: np.ndarray
    direction: np.ndarray
    first_block: np.ndarray
    n_blocks: np.ndarray
    root: Node


# Parallel arrays of query row indices and the cell to probe for each.
CellProbes = tuple[np.ndarray, np.ndarray]


def build(
    queries: DataFrame,
    items: DataFrame,
    shape: tuple[int, int],
    block_size: int,
    capacity: int,
    ceiling: float,
) -> tuple[DataFrame, CellIndex]:
    """Build the index and assign each item a ``block``.

    Small cells share a block, and large cells are hash-partitioned across several. ``shape`` is the
    item count and vector dimension. Ties at a finite ``ceiling`` are broken by lowest id, so in
    that case the lowest ids get a dedicated block. Blocks average about ``block_size`` items, and
    none greatly exceeds ``capacity``.
    """
    n_items, width = shape
    n_directions = min(MAX_DIRECTIONS, math.ceil(2 * n_items / block_size))
    n_sampled = min(SAMPLE_PER_DIRECTION * n_directions, MAX_SAMPLE_NUMBERS // width)
    uniform_hash = xxhash64("item_id") / 2.0**64 + 0.5
    oversampled = items.filter(uniform_hash < (2 * n_sampled + 100) / n_items)
    query_gram, item_gram, sample = run_concurrently(
        items.sparkSession,
        lambda: gram_matrix(queries, "vector", width, of_directions=True),
        lambda: gram_matrix(items, "vector", width),
        oversampled.orderBy(uniform_hash, "item_id").limit(n_sampled).toArrow,
    )
    query_transform, item_transform = fit_balancing_transform(query_gram, item_gram)
    axes = fit_axes(to_matrix(sample["vector"]) @ item_transform, n_directions)

    cell_keys = ["_length_class", "_direction"]
    items_with_cell = _assign_to_cells(items, item_transform, axes)
    if ceiling < math.inf:
        lowest_ids = items.select("item_id").orderBy("item_id").limit(block_size)
        is_low_id = col("item_id") <= lowest_ids.agg(F.max("item_id")).first()[0]
        length_class = when(is_low_id, _LOWEST_IDS_CLASS).otherwise(
            col("_length_class")
        )
        items_with_cell = items_with_cell.withColumn("_length_class", length_class)
    cell_stats = items_with_cell.groupBy(cell_keys).agg(
        count("*").alias("size"),
        F.max("_length").alias("length"),
        F.max("_angle").alias("angle"),
        F.min("item_id").alias("first_item"),
    )
    cell_stats = cell_stats.toArrow().sort_by(
        [(name, "descending") for name in cell_keys]
    )
    sizes = cell_stats["size"].to_numpy()
    direction, *extent = (
        cell_stats[name].to_numpy() for name in (cell_keys[1], *_EXTENT_COLUMNS)
    )
    first_block, n_blocks = _cell_block_ranges(sizes, block_size, capacity)
    cells = CellIndex(
        for_queries=query_transform,
        axes=axes,
        direction=direction,
        root=build_tree(axes, direction, cell_stats[cell_keys[0]].to_numpy(), *extent),
        first_block=first_block,
        n_blocks=n_blocks,
    )

    block_ranges = cell_stats.select(cell_keys).append_column(
        "_first", [cells.first_block]
    )
    block_ranges = items.sparkSession.createDataFrame(
        block_ranges.append_column("_n", [cells.n_blocks])
    )
    block = col("_first") + pmod(xxhash64("item_id"), "_n")
    items_with_block = items_with_cell.join(broadcast(block_ranges), cell_keys).select(
        *items.columns, block.alias("block")
    )
    return items_with_block, cells


def route_queries(
    queries: DataFrame,
    cells: CellIndex,
    select_cells: Callable[[pa.RecordBatch, CellIndex], Iterator[CellProbes]],
) -> DataFrame:
    """Add to each query the distinct ``blocks`` of the cells that ``select_cells`` picks for it."""
    # A plain broadcast would pickle the classes by name, and executors may not be able to import them.
    broadcast_index = queries.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(cells)
    )
    block_count = int((cells.first_block + cells.n_blocks).max())
    chunk_size = max(_MIN_ROUTED_QUERIES, _ROUTED_PAIRS // len(cells.direction))

    def add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pickle.loads(broadcast_index.value)
        for chunk in (
            rows[start : start + chunk_size]
            for rows in batches
            for start in range(0, len(rows), chunk_size)
        ):
            rows, cell_ids = np.hstack(
                [np.empty((2, 0), np.int64), *select_cells(chunk, index)]
            )
            counts = index.n_blocks[cell_ids]
            blocks = expand_ranges(index.first_block[cell_ids], counts)
            probe_keys = np.unique(np.repeat(rows, counts) * block_count + blocks)
            offsets = (probe_keys // block_count).searchsorted(
                np.arange(len(chunk) + 1)
            )
            block_lists = pa.ListArray.from_arrays(
                offsets.astype(np.int32), probe_keys % block_count
            )
            yield chunk.append_column("blocks", block_lists)

    queries_with_offset = with_offset(queries)
    schema = StructType(
        [*queries_with_offset.schema, *StructType.fromDDL("blocks array<bigint>")]
    )
    return queries_with_offset.mapInArrow(add_blocks, schema)


def most_promising(
    queries: pa.RecordBatch, cells: CellIndex, ceiling: float
) -> Iterator[CellProbes]:
    """Yield the cell extending furthest in each query's direction.

    Also yield the cells of block 0 in which a query could tie at ``ceiling``.
    """
    score_bounds = _ScoreBounds(queries, cells, stretch=1.0)
    yield score_bounds.rows, find_best_cells(
        cells.root, cells.axes, score_bounds.units, by_length=True
    )

    def can_tie(rows: np.ndarray, node: Node) -> np.ndarray:
        in_first_block = cells.first_block[node.cones.first_cell] == 0
        return in_first_block & (score_bounds.best_scores(rows, node) >= ceiling)

    if ceiling < math.inf:
        yield from score_bounds.cells_where(can_tie)


def within_reach(
    queries: pa.RecordBatch,
    cells: CellIndex,
    bounds: tuple[float, float],
    stretch: float,
) -> Iterator[CellProbes]:
    """Yield the cells that may contain a match outranking a query's ``(floor, floor_item)``."""
    floors, floor_items = (
        queries[name].to_numpy()[:, None] for name in ("floor", "floor_item")
    )
    score_bounds = _ScoreBounds(queries, cells, stretch)

    def can_outrank(rows: np.ndarray, node: Node) -> np.ndarray:
        can_reach_floor = (
            score_bounds.best_scores(rows, node).clip(*bounds)
            > floors[rows] - SCORE_SLACK
        )
        has_lower_id = node.cones.first_item < floor_items[rows]
        return can_reach_floor & ((floors[rows] < bounds[1]) | has_lower_id)

    return score_bounds.cells_where(can_outrank)


class _ScoreBounds:
    """Score upper bounds for a query batch, with the angle to each cone scaled by ``stretch``."""

    def __init__(self, queries: pa.RecordBatch, cells: CellIndex, stretch: float):
        balanced = to_matrix(queries["vector"]) @ cells.for_queries
        self.units, self._lengths = normalize_rows(balanced)
        self.rows = np.arange(len(queries))
        self._offsets = queries["offset"].to_numpy()
        self._cells, self._stretch = cells, stretch
        own_cells = find_best_cells(cells.root, cells.axes, self.units, by_length=False)
        self._own_axes = cells.axes[cells.direction[own_cells]]

    def best_scores(self, rows: np.ndarray, node: Node) -> np.ndarray:
        """Return the score upper bound of each query in ``rows`` for each of the node's cones."""
        unit_vectors = self.units[rows]
        axes = node.axes_among(self._cells.axes)
        cosines = (unit_vectors @ axes.T).clip(-1, 1)
        angles = np.arccos(cosines) - node.cones.max_angle
        if not node.children:
            own_axes = self._own_axes[rows]
            axis_distances = np.sqrt(np.maximum(2 - 2 * own_axes @ axes.T, BOUND_SLACK))
            cosine_margins = (unit_vectors * own_axes).sum(
                axis=1, keepdims=True
            ) - cosines
            angles = np.maximum(
                angles, np.arcsin((cosine_margins / axis_distances).clip(0, 1))
            )
        min_angles = (self._stretch * angles - BOUND_SLACK).clip(0, np.pi / 2)
        norm_products = np.outer(
            self._lengths[rows] * (1 + BOUND_SLACK), node.cones.max_length
        )
        return self._offsets[rows, None] + norm_products * np.cos(min_angles)

    def cells_where(
        self, predicate: Callable[[np.ndarray, Node], np.ndarray]
    ) -> Iterator[CellProbes]:
        """Yield the cells for which ``predicate`` holds on the cell and on every enclosing cone."""
        for rows, leaf in traverse_tree(self._cells.root, self.rows, predicate):
            row_idx, cone_idx = np.nonzero(predicate(rows, leaf))
            yield rows[row_idx], leaf.cones.first_cell[cone_idx]


def _cell_block_ranges(
    sizes: np.ndarray, block_size: int, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first block and the block count of each cell."""
    n_blocks = np.maximum(
        sizes // block_size, np.ceil(sizes / capacity).astype(np.int64)
    )
    slots = (sizes.cumsum() - sizes) // block_size
    first_block = np.zeros_like(sizes)
    current_size = sizes[0]
    for i in range(1, len(sizes)):
        fits = slots[i] == slots[i - 1] and current_size + sizes[i] <= capacity
        first_block[i] = first_block[i - 1] + (0 if fits else n_blocks[i - 1])
        current_size = sizes[i] + (current_size if fits else 0)
    return first_block, n_blocks


def _assign_to_cells(
    items: DataFrame, item_transform: np.ndarray, axes: np.ndarray
) -> DataFrame:
    """Add each item's nearest axis, its angle to that axis, its norm and its length class."""
    broadcast_axes = items.sparkSession.sparkContext.broadcast(axes)
    added_fields = StructType.fromDDL(
        "_direction bigint, _angle double, _length double"
    )

    def add_cell_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors, norms = normalize_rows(
                to_matrix(batch["vector"]) @ item_transform
            )
            direction = nearest_axis(unit_vectors, broadcast_axes.value)
            angles = np.arccos(
                (unit_vectors * broadcast_axes.value[direction]).sum(axis=1).clip(-1, 1)
            )
            columns = [*batch.columns, direction, angles, norms]
            yield pa.record_batch(
                columns, names=batch.column_names + added_fields.names
            )

    assigned = spread(items, "item_id").mapInArrow(
        add_cell_columns, StructType([*items.schema, *added_fields])
    )
    log_norm_bin = greatest(F.round(2 * log2("_length")), lit(-MAX_LENGTH_CLASS))
    length_class = least(log_norm_bin, lit(MAX_LENGTH_CLASS)).cast("int")
    return checkpoint(assigned).withColumn("_length_class", length_class)
