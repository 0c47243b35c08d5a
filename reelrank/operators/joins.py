"""Joins that keep partitions balanced when join keys are skewed."""

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from reelrank.runtime import (
    is_broadcastable,
    materialize,
    number_of_pieces,
    store_with_count,
)

SAMPLE_FRACTION = 0.01
MAX_HOT_KEYS = 1_000
PIECES_PER_PARTITION = 2
ROWS_PER_TASK = 500_000
MIN_ROWS_PER_TASK = 10_000


class SkewedFacts:
    """Wraps the fact (large) side of one or more skewed joins on ``key``.

    When neither side is within the broadcast threshold, hot keys are salted: their rows are spread
    over several tasks and the matching dimension rows are replicated to each. Hot keys are
    detected once by sampling, which affects only partition balance, never the result. ``keys_like``
    is an optional cheaper DataFrame with the same keys to sample instead. Duplicate rows get the
    same salt, so facts should keep their row id until after the join.
    """

    def __init__(
        self, facts: DataFrame, key: str | list[str], keys_like: DataFrame | None = None
    ):
        self._facts = facts
        self._keys_like = facts if keys_like is None else keys_like
        self._key = [key] if isinstance(key, str) else key

    def join(self, dimension: DataFrame, how: str = "inner") -> DataFrame:
        """Join the facts (left side) to ``dimension``: inner, left, left semi or left anti."""
        if is_broadcastable(dimension):
            return self._facts.join(broadcast(dimension), self._key, how)
        if is_broadcastable(self._keys_like) or not self._salts_by_key_hash:
            return self._facts.join(dimension, self._key, how)
        # Derive the salt from the row's content so a retried task sends it to the same partition.
        hashable_cols = [
            name for name, dtype in self._facts.dtypes if "map<" not in dtype
        ]
        salted = self._facts.withColumn(
            "_salt", pmod(F.hash(*hashable_cols), self._salts())
        )
        replicated = dimension.withColumn(
            "_salt", explode(sequence(lit(0), self._salts() - 1))
        )
        return salted.join(replicated, [*self._key, "_salt"], how).drop("_salt")

    @cached_property
    def _salts_by_key_hash(self) -> dict[int, int]:
        key_hashes = self._keys_like.select(self._key_hash().alias("key"))
        sample = key_hashes.sample(SAMPLE_FRACTION, seed=0)
        counts = sample.rollup("key").count().orderBy(desc("count"), "key")
        rows = counts.limit(MAX_HOT_KEYS + 1).collect()
        n_partitions = int(
            self._facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_splits = PIECES_PER_PARTITION * n_partitions
        salt_counts = {
            key: math.ceil(n_splits * count / rows[0]["count"])
            for key, count in rows[1:]
        }
        return {key: count for key, count in salt_counts.items() if count > 1}

    def _key_hash(self) -> Column:
        schema = self._facts.schema
        return xxhash64(
            *(col(name).try_cast(schema[name].dataType) for name in self._key)
        )

    def _salts(self) -> Column:
        hot_keys = self._salts_by_key_hash
        salt_counts = create_map(
            *(lit(value) for entry in hot_keys.items() for value in entry)
        )
        return when(
            self._key_hash().isin(list(hot_keys)), salt_counts[self._key_hash()]
        ).otherwise(1)


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str | list[str],
    how: str = "inner",
    *,
    costly: bool = False,
) -> DataFrame:
    """Join facts whose keys may be skewed to a dimension of any size.

    Hot key detection scans the facts an extra time. Set ``costly`` to materialize them first when
    they are expensive to recompute.
    """
    if costly and not is_broadcastable(dimension):
        facts = materialize(facts)
    return SkewedFacts(facts, key).join(dimension, how)


def bounded_lookup(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Inner join expensive, unskewed facts to a dimension, limiting the rows sorted per task.

    Spark sizes tasks by compressed bytes and never exceeds the shuffle partition count, which can
    put millions of narrow rows in a single task.
    """
    if is_broadcastable(dimension):
        return facts.join(broadcast(dimension), key)
    facts, n_facts = store_with_count(facts)
    if is_broadcastable(facts):
        return broadcast(facts).join(dimension, key)
    n_rows = n_facts + dimension.count()
    n_tasks = number_of_pieces(
        facts.sparkSession, n_rows, MIN_ROWS_PER_TASK, ROWS_PER_TASK
    )
    return facts.repartition(n_tasks, key).join(
        dimension.repartition(n_tasks, key).hint("merge"), key
    )
