"""Exact token statistics from a histogram of encoded lengths.

The corpus is encoded once and aggregated to one row per length. Suffix sums over those rows give
totals, quantiles and the tokens retained under any context limit, without rescanning the texts.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
)

from reelrank.llm.bpe import Vocabulary, token_count
from reelrank.runtime import materialize

# Suffix sums are computed within bands of this many lengths, then across bands. A text has fewer
# than 2**31 tokens, so no window partition exceeds 65,536 rows.
LENGTHS_PER_BAND = 2**16


def length_histogram(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Return one row per distinct encoded length ``n_tokens``, with these columns:

    - ``n_docs``: documents of exactly that length;
    - ``docs_at_least``, ``tokens_at_least``: documents of that length or more, and their tokens;
    - ``total_docs``, ``total_tokens``: corpus totals;
    - ``share_at_most``: the fraction of documents that fit in a context of that length;
    - ``truncated_tokens``: the tokens remaining when every document is truncated to that length.

    Null and empty texts have length 0, duplicate rows each count, other columns are ignored, and
    empty input returns no rows. A very long text is counted in full by a single task.
    """
    lengths = docs.select(
        token_count(docs.sparkSession, vocabulary, text).alias("n_tokens")
    )
    counts = materialize(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")))
    counts = counts.withColumn("band", expr(f"n_tokens div {LENGTHS_PER_BAND}"))
    docs_sum = F.sum("n_docs")
    tokens_sum = F.sum(col("n_docs") * col("n_tokens"))

    band_window = Window.orderBy(desc("band"))
    higher_bands = band_window.rowsBetween(Window.unboundedPreceding, -1)
    all_bands = band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bands = counts.groupBy("band").agg(
        docs_sum.alias("docs"), tokens_sum.alias("tokens")
    )
    bands = bands.select(
        "band",
        coalesce(F.sum("docs").over(higher_bands), lit(0)).alias("later_docs"),
        coalesce(F.sum("tokens").over(higher_bands), lit(0)).alias("later_tokens"),
        F.sum("docs").over(all_bands).alias("total_docs"),
        F.sum("tokens").over(all_bands).alias("total_tokens"),
    )
    length_window = Window.partitionBy("band").orderBy(desc("n_tokens"))
    suffix_sums = counts.join(bands, "band").select(
        "n_tokens",
        "n_docs",
        (docs_sum.over(length_window) + col("later_docs")).alias("docs_at_least"),
        (tokens_sum.over(length_window) + col("later_tokens")).alias("tokens_at_least"),
        "total_docs",
        "total_tokens",
    )
    return suffix_sums.withColumns(
        {
            "share_at_most": _cumulative_doc_count() / col("total_docs"),
            "truncated_tokens": expr(
                "total_tokens - tokens_at_least + n_tokens * docs_at_least"
            ),
        }
    )


def compute_totals(histogram: DataFrame) -> DataFrame:
    """Return one row of ``total_docs``, ``total_tokens`` and ``longest``; all 0 for empty input."""
    source_columns = {
        "total_docs": "total_docs",
        "total_tokens": "total_tokens",
        "longest": "n_tokens",
    }
    return histogram.agg(
        *(
            _max_or_zero(col(source)).alias(name)
            for name, source in source_columns.items()
        )
    )


def length_quantiles(histogram: DataFrame, shares: Sequence[float]) -> DataFrame:
    """Return ``(share, n_tokens)``: the smallest length that covers each fraction of documents.

    ``n_tokens`` is null if there are no documents.
    """

    def compute_quantile(share: float) -> Column:
        fraction = Fraction(share).limit_denominator(10**6)
        meets_share = (
            _cumulative_doc_count() * fraction.denominator
            >= col("total_docs") * fraction.numerator
        )
        length = F.min(when(meets_share, col("n_tokens")))
        return struct(lit(float(share)).alias("share"), length.alias("n_tokens"))

    return histogram.select(inline(array(*map(compute_quantile, shares))))


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``(context_limit, docs_cut, tokens_kept, tokens_lost)`` for each context limit."""

    def compute_truncation_stats(limit: int) -> Column:
        is_truncated = col("n_tokens") > limit
        truncated_docs = _max_or_zero(when(is_truncated, col("docs_at_least")))
        dropped_tokens = (
            _max_or_zero(when(is_truncated, col("tokens_at_least")))
            - truncated_docs * limit
        )
        return struct(
            lit(limit).cast("long").alias("context_limit"),
            truncated_docs.alias("docs_cut"),
            (_max_or_zero(col("total_tokens")) - dropped_tokens).alias("tokens_kept"),
            dropped_tokens.alias("tokens_lost"),
        )

    return histogram.select(inline(array(*map(compute_truncation_stats, limits))))


def _cumulative_doc_count() -> Column:
    return expr("total_docs - docs_at_least + n_docs")


def _max_or_zero(count: Column) -> Column:
    return coalesce(F.max(count), lit(0))
