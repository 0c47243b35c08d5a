"""Approximate aggregations using fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_BITS = 14
QUANTILE_ACCURACY = 10_000


def heavy_hitters(df: DataFrame, key: str, inverse_support: int = 1_000) -> DataFrame:
    """Return ``(key, approx_count, total)`` for keys in at least ``1 / inverse_support`` of the rows.

    Runs in a single pass. Keys below half that share are never reported, and counts are off by at
    most a quarter of it: the frequent-items sketch's error is at most ``3.5 * total / items tracked``.
    """
    top_items = expr(
        f"approx_top_k({key}, {2 * inverse_support}, {14 * inverse_support})"
    )
    counts = df.agg(top_items.alias("top"), count("*").alias("total")).select(
        "total", inline("top")
    )
    return counts.filter(
        col("count") >= 0.75 * col("total") / inverse_support
    ).selectExpr(f"item AS {key}", "count AS approx_count", "total")


def count_quantiles(df: DataFrame, key: str, per_mille: Sequence[int]) -> DataFrame:
    """Return approximate quantiles of the row count per key as ``(per_mille, n_ids, approx_count)``."""
    quantiles = percentile_approx(
        "count", [p / 1000 for p in per_mille], QUANTILE_ACCURACY
    )
    summary = (
        df.groupBy(key)
        .count()
        .agg(
            count("*").alias("n_ids"),
            lit(list(per_mille)).alias("per_mille"),
            quantiles.alias("approx_count"),
        )
    )
    exploded = summary.select("n_ids", inline(arrays_zip("per_mille", "approx_count")))
    return exploded["per_mille", "n_ids", "approx_count"]


def audience_sketches(ratings: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``n_ratings`` and ``users``, a HyperLogLog sketch of the user ids, for each group."""
    user_sketch = hll_sketch_agg("user_id", HLL_BITS).alias("users")
    return ratings.groupBy(*group_cols).agg(count("*").alias("n_ratings"), user_sketch)


def combine_audiences(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Roll up sketches into ``n_ratings`` and ``approx_users`` without rescanning the ratings."""
    approx_users = hll_sketch_estimate(hll_union_agg("users")).alias("approx_users")
    return sketches.groupBy(*group_cols).agg(
        F.sum("n_ratings").alias("n_ratings"), approx_users
    )
