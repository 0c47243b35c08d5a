"""Parquet tables that are hash-partitioned by key to support lookups and upserts.

Lookups use partition pruning. An upsert reads the affected buckets, merges in the changes with a
Spark join or aggregation, and rewrites those buckets. Writes are copy-on-write, so an interrupted
upsert leaves the table unchanged.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod

from reelrank.operators.joins import lookup
from reelrank.operators.merging import Merge
from reelrank.runtime import parallelism
from reelrank.sources import filesystem
from reelrank.sources.outputs import Table


class KeyedTable:
    """A table hashed by ``key`` into ``n_buckets`` partitions (default: one per core at creation)."""

    def __init__(self, table: Table, key: str, n_buckets: int | None = None):
        self._table, self._key = table, key
        self._wanted_buckets = n_buckets or parallelism(table.spark)
        self._layout = Table(table.spark, f"{table.path}/layout")

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._table.exists()

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``, raising if it already exists."""
        if self.exists():
            raise FileExistsError(f"{self._table.path} already holds a table")
        annotated_df = df.withMetadata(self._key, {"buckets": self._wanted_buckets})
        self._empty = self._layout.replace(annotated_df.limit(0))
        self._write(df)

    def upsert(self, changes: DataFrame, merge: Merge) -> None:
        """Upsert ``changes``, which is evaluated twice. ``merge`` must not drop any key."""
        if self.exists():
            affected_buckets = changes.agg(collect_set(self._bucket())).first()[0]
            self._write(merge(self._read_buckets(affected_buckets), changes))
        else:
            self.create(merge(changes.limit(0), changes))

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those whose key appears in ``keys``."""
        if keys is None:
            return self._read_buckets(None)
        key_stats = collect_set(self._bucket()), F.min(self._key), F.max(self._key)
        buckets, min_key, max_key = keys.agg(*key_stats).first()
        df = self._read_buckets(buckets).filter(
            col(self._key).between(min_key, max_key)
        )
        return lookup(df, keys.select(self._key).distinct(), self._key, "left_semi")

    @cached_property
    def _empty(self) -> DataFrame:
        """An empty DataFrame with the table's schema; the key's metadata stores the bucket count."""
        return self._layout.read()

    @property
    def _n_buckets(self) -> int:
        return self._empty.schema[self._key].metadata["buckets"]

    def _bucket(self) -> Column:
        key = col(self._key).cast(self._empty.schema[self._key].dataType)
        return pmod(F.hash(key), lit(self._n_buckets))

    def _write(self, df: DataFrame) -> None:
        bucketed_df = (
            self._empty.limit(0).unionByName(df).withColumn("bucket", self._bucket())
        )
        sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", self._key
        )
        self._table.write(sorted_df.write.partitionBy("bucket"))

    def _read_buckets(self, buckets: list[int] | None) -> DataFrame:
        spark, bucket_paths = self._table.spark, {}
        for edition in self._table.editions():
            for bucket in filesystem.list_numeric_suffixes(spark, edition, "bucket="):
                bucket_paths.setdefault(bucket, f"{edition}/bucket={bucket}")
            if len(bucket_paths) == self._n_buckets:
                break
        if not bucket_paths:
            return self._empty
        reader = spark.read.schema(self._empty.schema).option(
            "basePath", self._table.path
        )
        df = reader.parquet(*bucket_paths.values())
        df = df if buckets is None else df.filter(col("bucket").isin(buckets))
        return df.select(self._empty.columns)
