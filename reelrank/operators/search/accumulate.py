"""Scores pairs involving a long sparse vector by summing the products of their postings.

Sending a long vector to one block per term would be quadratic in its length. Instead, each item is
assigned to a single block, and a query sends each block only the postings for terms in that block.
No other postings contribute to its scores there, so the sums are complete.

Shuffle volume grows with queries times blocks, so blocks are processed in waves, down to one block
at a time. Disk usage then grows only with the input size.
"""

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    expr,
    map_from_entries,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from reelrank.operators.joins import lookup
from reelrank.operators.search.scan import SCORE_SLACK, Scan
from reelrank.runtime import (
    in_waves,
    materialize,
    estimate_wave_count,
    store_with_metrics,
)

MAX_SHORT_TERMS = 128
ENTRIES_PER_BLOCK = 2**20

# Approximate shuffle size of one term and its weight.
ENTRY_BYTES = 24

# Number of postings that put the same load on a tile as one regular query.
_POSTINGS_PER_LOAD = 32

# Pairs within the same family are scored by their factored vectors instead.
DIFFERENT_FAMILY_CONDITION = "(family = item_family) IS NOT TRUE"


def is_long() -> Column:
    """Return whether ``vector`` has too many terms to be replicated once per term."""
    return size("vector") > MAX_SHORT_TERMS


def accumulated_matches(
    scan: Scan,
    queries: DataFrame,
    items: DataFrame,
    query_postings: DataFrame,
    item_postings: DataFrame,
) -> DataFrame:
    """Return the top matches per block for pairs in which the query or the item is long.

    A block is pruned unless two upper bounds can both reach the query's ``floor``: the tail bound
    of at least one term, and the sum of products with the block's maximum weight per term.
    """
    n_entries = dict(item_postings.groupBy("is_long").count().collect())
    n_short, n_long = (
        math.ceil(n_entries.get(long_flag, 1) / ENTRIES_PER_BLOCK)
        for long_flag in (0, 1)
    )

    def assign_block(is_long_item: Column) -> Column:
        bucket = pmod(
            xxhash64("item_id"), when(is_long_item, n_long).otherwise(n_short)
        )
        return (bucket + is_long_item.cast("int") * n_short).alias("block")

    family = col("family").alias("item_family")
    term_index = item_postings.groupBy(
        "term", "is_long", family, assign_block(col("is_long"))
    ).agg(F.max("tail").alias("max_tail"), F.max(F.abs("weight")).alias("max_weight"))
    term_index = materialize(term_index)
    items_with_block = items.filter(size("vector") > 0).select(
        "*", assign_block(is_long())
    )
    postings_scan = replace(scan, vector_bytes=_POSTINGS_PER_LOAD * ENTRY_BYTES)

    def search_wave(wave_filter: Column) -> DataFrame:
        probes, load = _build_probes(query_postings, term_index.filter(wave_filter))
        matches = postings_scan.blocks(
            probes, load, queries.drop("vector"), items_with_block.filter(wave_filter)
        )
        return matches if n_waves == 1 else scan.merge(matches)

    spark = queries.sparkSession
    n_blocks = n_short + n_long
    n_waves = estimate_wave_count(
        spark, query_postings.count() * n_blocks * ENTRY_BYTES, most=n_blocks
    )
    return in_waves(
        spark, [col("block") % n_waves == wave for wave in range(n_waves)], search_wave
    )


def _build_probes(
    query_postings: DataFrame, term_index: DataFrame
) -> tuple[DataFrame, int]:
    """Return the materialized (query, block) probes with their postings, and their total load."""
    item_is_long = expr("explode(if(is_long, array(true, false), array(true)))")
    joined = lookup(
        query_postings.withColumn("is_long", item_is_long),
        term_index,
        ["term", "is_long"],
    )
    candidates = (
        joined.filter(DIFFERENT_FAMILY_CONDITION)
        .groupBy("query_id", "floor", "block")
        .agg(
            map_from_entries(collect_set(struct("term", "weight"))).alias("vector"),
            expr("bool_or(max_tail >= min_tail) AS has_long_tails"),
            expr("sum(abs(weight) * max_weight) AS reach"),
        )
    )
    load = ceil(size("vector") / _POSTINGS_PER_LOAD).alias("load")
    probes = candidates.filter(
        col("has_long_tails") & (col("reach") > col("floor") - SCORE_SLACK)
    )
    probes, metrics = store_with_metrics(
        probes.select("query_id", "block", "floor", "vector", load), load=F.sum("load")
    )
    return probes, metrics["load"] or 0
