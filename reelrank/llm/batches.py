"""Helpers for vectorized text processing on bounded Arrow slices and for summing across tasks.

A task processes one slice at a time, so its memory scales with the slice size or the longest text.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

SLICE_SIZE = 2**18

# Maximum number of tasks that emit a partial sum, regardless of the number of input files.
MAX_PARTIAL_SUMS = 32_768


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield consecutive row slices of about ``size`` bytes or list elements, never splitting a row."""
    is_list = pa.types.is_nested(values.type)
    lengths = (pc.list_value_length if is_list else pc.binary_length)(values).fill_null(
        0
    )
    slice_ids = lengths_to_offsets(lengths.to_numpy() + 1)[:-1] // size
    return (
        slice(start, end)
        for start, end in pairwise(get_group_offsets(slice_ids).tolist())
    )


def make_batch_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, size: int = SLICE_SIZE
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to each slice of its input column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield from (func(values[rows]) for rows in iter_slices(values, size))
            # Workers are reused across tasks and would otherwise retain the peak memory of each UDF.
            pa.default_memory_pool().release_unused()

    return arrow_udf(apply, return_type)


def sum_over_partitions(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum all batches into a narrow, fixed-shape matrix; ``accumulate`` adds a batch in place."""

    def partial_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            accumulate(sums, batch)
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *sums[nonzero_rows].T], ["row", *value_cols]
        )

    value_cols = [f"column_{i}" for i in range(shape[1])]
    schema = ", ".join(["row bigint", *(f"{name} double" for name in value_cols)])
    partial_sums = df.coalesce(MAX_PARTIAL_SUMS).mapInArrow(partial_sum, schema)
    rows, *columns = partial_sums.groupBy("row").sum(*value_cols).toArrow().columns
    matrix = np.zeros(shape)
    matrix[rows.to_numpy()] = np.column_stack([column.to_numpy() for column in columns])
    return matrix


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Group by an integer key and call ``func`` with batches of complete groups and their offsets.

    Unlike a grouped map, each call handles many small groups. Groups must be of bounded size.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = get_group_offsets(batch[key].to_numpy())[:-1]
            pending = [batch[offsets[-1] :]]
            if len(offsets) > 1:
                yield from func(batch[: offsets[-1]], offsets)
        for batch in pending:
            yield from func(batch, np.array([0, len(batch)]))

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(apply, schema)


def get_group_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by ``len(keys)``."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive ranges to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the range that contains it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def range_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each of the consecutive ranges that partition ``values``. Empty ranges sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the offsets of each string."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def compress(data: bytes) -> bytes:
    """Compress bytes with Zstandard, which shrinks text far more than Spark's shuffle codec."""
    return len(data).to_bytes(4) + pa.compress(data, "zstd", asbytes=True)


def decompressed(packed: bytes) -> bytes:
    """Decompress the output of ``compress``."""
    return pa.decompress(packed[4:], int.from_bytes(packed[:4]), "zstd", asbytes=True)
