"""Assign sequential row IDs to text files read in parallel splits, without copying or sorting rows.

A first scan counts the rows in each split, and a cumulative sum gives each split's starting offset.
Later scans add a row's index within its split to that offset.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
    xxhash64,
)

from reelrank.runtime import parallelism, store_with_count

# Offsets take 32 bytes per split. At the default split size, this limit covers 256 TB of input.
MAX_BROADCAST_SPLITS = 2**21

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_SPLITS_CHANGED_MESSAGE = (
    "the files or the settings for splitting them changed after their rows were counted"
)


def add_file_order_row_id(scan_df: DataFrame) -> DataFrame:
    """Prepend a zero-based ``row_id`` to a file scan, ordered by file path and position in the file.

    The counting scan reads every column, so a fail-fast reader raises on malformed rows here.
    """
    _pin_split_size(scan_df.sparkSession)
    position_cols = ["_metadata.file_path", "_metadata.file_block_start"]
    tagged_df = scan_df.select(
        "*",
        struct(*position_cols).alias("_place"),
        xxhash64(*position_cols, "_metadata.file_block_length").alias("_split"),
        monotonically_increasing_id().alias("_serial"),
    )
    splits = tagged_df.groupBy("_place", "_split").agg(
        count("*").alias("_size"),
        F.min("_serial").alias("_first"),
        bit_xor(xxhash64(*scan_df.columns)).alias("_checksum"),
    )
    offset = expr("sum(_size) OVER (ORDER BY _place) - _size")
    splits, n_splits = store_with_count(splits.withColumn("_offset", offset))
    offsets = splits["_split", "_size", "_first", "_offset"]
    offsets = broadcast(offsets) if n_splits <= MAX_BROADCAST_SPLITS else offsets
    index_in_split = col("_serial") - col("_first")
    row_id = when(
        index_in_split.between(0, col("_size") - 1), col("_offset") + index_in_split
    )
    row_id = row_id.otherwise(raise_error(_SPLITS_CHANGED_MESSAGE)).alias("row_id")
    return tagged_df.join(offsets, "_split", "left").select(row_id, *scan_df.columns)


def _pin_split_size(spark: SparkSession) -> None:
    """Keep splits stable across scans; by default Spark sizes them by the currently live executors."""
    if not spark.conf.get(_MIN_PARTITIONS_KEY, None):
        spark.conf.set(_MIN_PARTITIONS_KEY, parallelism(spark))
