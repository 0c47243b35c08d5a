"""Serialize the arrays of a bounded-size tile into a single binary value, called a pack.

Cross joining two tiled tables through a shuffle would write a copy of each tile for every tile
pair. Packs are written once, and each task reads only the two it needs.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reelrank.operators.tiles import group_by_tile
from reelrank.runtime import materialize

Arrays = Mapping[str, np.ndarray | pa.Array]


def serialize_pack(arrays: Arrays) -> bytes:
    """Serialize named arrays, which may differ in length, to the Arrow IPC stream format."""
    columns = {
        name: pa.ListArray.from_arrays([0, len(x)], x) for name, x in arrays.items()
    }
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack_to_arrow(pack: pa.BinaryScalar) -> dict[str, pa.Array]:
    """Deserialize a pack into named Arrow arrays."""
    batch = pa.ipc.open_stream(pack.as_buffer()).read_next_batch()
    return {name: batch[name].values for name in batch.column_names}


def unpack_to_numpy(pack: pa.BinaryScalar) -> dict[str, np.ndarray]:
    """Deserialize a pack into named NumPy arrays."""
    return {
        name: x.to_numpy(zero_copy_only=False)
        for name, x in unpack_to_arrow(pack).items()
    }


def pack_tiles(
    rows: DataFrame, n_tiles: int, arrange: Callable[[pa.Table], Arrays]
) -> DataFrame:
    """Apply ``arrange`` to each tile's rows and materialize the results as ``(tile, pack)``."""

    def pack_tile(tile: pa.Table) -> pa.Table:
        return pa.table(
            {"tile": tile["tile"][:1], "pack": [serialize_pack(arrange(tile))]}
        )

    return materialize(
        group_by_tile(rows, n_tiles).applyInArrow(
            pack_tile, "tile bigint, pack binary"
        ),
        "zstd",
    )


def map_pack_pairs(
    left: DataFrame,
    right: DataFrame,
    step: Callable[[pa.BinaryScalar, pa.BinaryScalar], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``step`` to every pair of left and right packs, without a shuffle or broadcast."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left_pack, right_pack in zip(*batch.columns):
                yield from step(left_pack, right_pack)

    right_packs = right.selectExpr("pack AS theirs").hint("shuffle_replicate_nl")
    return (
        left.selectExpr("pack AS ours")
        .crossJoin(right_packs)
        .mapInArrow(process_batches, schema)
    )
