"""Helpers for running NumPy functions on tiles: bounded-size cogroups of two DataFrames."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

MAX_TASKS = 100_000

# Matrices are processed in slices of about this many elements so that they fit in the CPU cache.
SLICE_CELLS = 2**17

TileStep = Callable[[pa.Table, pa.Table], pa.Table]


def group_by_tile(df: DataFrame, n_tasks: int) -> GroupedData:
    """Group rows by ``tile``, assigning tiles to tasks round-robin for less skew than hashing."""
    n_tasks = max(1, min(n_tasks, MAX_TASKS))
    assigned = df.withColumn("task", pmod("tile", lit(n_tasks)).cast("int"))
    # Re-alias the columns: cogroup cannot disambiguate two sides that share lineage.
    return (
        assigned.toDF(*assigned.columns)
        .repartitionById(n_tasks, "task")
        .groupBy("task", "tile")
    )


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    step: TileStep,
    schema: StructType | str,
    n_tasks: int,
) -> DataFrame:
    """Cogroup both DataFrames by ``tile`` and apply ``step`` to each pair of groups."""

    # Wrap the callable: Spark checks the parameter count, which a partial does not expose.
    def apply_step(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return step(left_rows, right_rows)

    return (
        group_by_tile(left, n_tasks)
        .cogroup(group_by_tile(right, n_tasks))
        .applyInArrow(apply_step, schema)
    )


def flat(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def to_matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length lists or packed vectors to a matrix, one row each."""
    if pa.types.is_list(vectors.type):
        return flat(vectors).reshape(len(vectors), -1)
    row_bytes = len(vectors[0].as_buffer())
    packed = pa.chunked_array([vectors] if isinstance(vectors, pa.Array) else vectors)
    matrix = np.empty((len(packed), row_bytes // 4), np.float32)
    start = 0
    for chunk in filter(len, packed.chunks):
        rows = chunk.cast(pa.binary(row_bytes))
        view = matrix[start : start + len(rows)]
        view[:] = np.ndarray(
            view.shape, np.float32, rows.buffers()[1], rows.offset * row_bytes
        )
        start += len(rows)
    return matrix


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to a column of double arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, matrix.astype(np.float64, copy=False).ravel()
    )


def to_packed(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize matrix rows as float32 bytes, which Spark transfers much faster than arrays."""
    data = np.ascontiguousarray(matrix, np.float32).ravel()
    offsets = pa.array(np.arange(len(matrix) + 1) * 4 * matrix.shape[1], pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def normalize_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their original norms; zero rows are left unchanged."""
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms


def slice_rows(rows: np.ndarray, cells_per_row: int) -> list[np.ndarray]:
    """Split rows into batches of about ``SLICE_CELLS`` cells."""
    batch_size = max(4, SLICE_CELLS // max(1, cells_per_row))
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def slice_by_runs(
    run_ids: np.ndarray, costs: np.ndarray, target_cost: int = SLICE_CELLS
) -> list[slice]:
    """Split rows sorted by ``run_ids`` into slices of about ``target_cost``, keeping runs intact."""
    split_points = costs.cumsum().searchsorted(
        np.arange(target_cost, costs.sum(), target_cost)
    )
    bounds = np.unique(
        np.r_[0, run_ids.searchsorted(run_ids[split_points], "right"), len(run_ids)]
    )
    return [slice(*endpoints) for endpoints in pairwise(bounds)]


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.repeat(starts - (lengths.cumsum() - lengths), lengths) + np.arange(
        lengths.sum()
    )


def gram_matrix(
    df: DataFrame, vector_col: str, width: int, of_directions: bool = False
) -> np.ndarray:
    """Compute the ``width`` by ``width`` Gram matrix (sum of outer products) of a vector column."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            vectors = to_matrix(batch[0])
            if of_directions:
                vectors, _ = normalize_rows(vectors)
            total += vectors.T @ vectors
        yield pa.record_batch({"cell": np.arange(width * width), "part": total.ravel()})

    partial_sums = df.select(vector_col).mapInArrow(
        compute_partial_sums, "cell bigint, part double"
    )
    gram = np.zeros(width * width)
    for cell, total in partial_sums.groupBy("cell").sum("part").collect():
        gram[cell] = total
    return gram.reshape(width, width)
