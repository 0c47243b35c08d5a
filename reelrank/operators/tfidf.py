"""TF-IDF weights in long format: one row per document and term."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, expr, sqrt

from reelrank.functions.text import tokens
from reelrank.operators.joins import lookup
from reelrank.runtime import is_broadcastable, materialize, spread

# Number of most frequent terms to broadcast when the full vocabulary is too large.
COMMON_TERMS = 200_000


def term_counts(
    documents: DataFrame, key: str, text: str, stop_words: Sequence[str]
) -> DataFrame:
    """Return term frequencies over each full text as ``(key, term, tf)``, excluding stop words."""
    texts = spread(documents.select(key, text), key)
    terms = texts.select(key, explode(tokens(col(text))).alias("term"))
    filtered = terms.filter(~col("term").isin(list(stop_words)))
    return filtered.groupBy(key, "term").agg(count("*").alias("tf"))


def fit_idf(
    counts: DataFrame, n_documents: int, holders: Column | None = None
) -> DataFrame:
    """Return ``(term, df, idf)`` with ``idf = ln((1 + N) / (1 + df)) + 1``.

    Unlike MLlib's IDF, the added 1 keeps a nonzero weight for terms that occur in every document.
    ``n_documents`` includes documents without terms. If a row of ``counts`` represents several
    documents, pass the aggregate expression for the document frequency as ``holders``.
    """
    holders = count("*") if holders is None else holders
    vocabulary = counts.groupBy("term").agg(holders.alias("df"))
    return vocabulary.withColumn("idf", expr(f"ln({1 + n_documents} / (1 + df)) + 1"))


def apply_idf(counts: DataFrame, idf: DataFrame) -> DataFrame:
    """Add the unnormalized TF-IDF ``weight`` to term counts, dropping out-of-vocabulary terms.

    With a large vocabulary, the common terms that make up most rows use a broadcast join, and only
    the remaining rows are shuffled.
    """
    idf = idf["term", "idf"]
    if is_broadcastable(idf):
        weighted = lookup(counts, idf, "term")
    else:
        common_idf = broadcast(
            materialize(idf.orderBy("idf", "term").limit(COMMON_TERMS))
        )
        rare_counts = lookup(counts.join(common_idf, "term", "left_anti"), idf, "term")
        weighted = counts.join(common_idf, "term").unionByName(rare_counts)
    return weighted.selectExpr(*counts.columns, "tf * idf AS weight")


def tfidf(counts: DataFrame, idf: DataFrame, key: str) -> DataFrame:
    """Add a TF-IDF ``weight`` to term counts, L2-normalized per key."""
    norm = sqrt(F.sum(expr("weight * weight")).over(Window.partitionBy(key)))
    return apply_idf(counts, idf).withColumn("weight", col("weight") / norm)


def unit_vectors(weights: DataFrame, *key: str) -> DataFrame:
    """Build one L2-normalized ``vector`` per key as a term-to-weight map, skipping null weights."""
    grouped = weights.groupBy(*key).agg(
        expr("collect_list(if(weight IS NULL, NULL, struct(term, weight))) AS entries"),
        expr("sqrt(sum(weight * weight)) AS length"),
    )
    normalized = "transform_values(map_from_entries(sort_array(entries)), (term, x) -> x / length)"
    return grouped.selectExpr(*key, f"{normalized} AS vector")
