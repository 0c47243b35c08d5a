"""Exact order statistics of a column without sorting or collecting it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

N_BINS = 8_192


def kth_largest(df: DataFrame, column: Column | str, k: int) -> float | None:
    """Return the ``k``-th largest finite value (1-based, counting duplicates), or None if too few.

    Each pass builds a histogram with a fixed number of bins and narrows the search to the bin that
    contains the target rank.
    """
    values = df.select(column).toDF("value").dropna()
    agg_exprs = [count("*"), F.min("value"), F.max("value")]
    n_values, low, high = values.agg(*agg_exprs).first()
    if not 0 < k <= n_values:
        return None
    while low < high:
        bin_index = floor((col("value") - low) / (high - low) * N_BINS)
        bins = (
            values.filter(col("value").between(low, high))
            .groupBy(bin_index)
            .agg(*agg_exprs)
        )
        for _, n_values, low, high in sorted(bins.collect(), reverse=True):
            if k <= n_values:
                break
            k -= n_values
    return low


def limit_by_value(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the largest values; ties are kept or dropped together."""
    cutoff = kth_largest(df, column, limit + 1)
    return df if cutoff is None else df.filter(col(column) > cutoff)
