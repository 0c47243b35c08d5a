"""Bounded label sampling for supervised operators."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, broadcast, col, lit, xxhash64

from reelrank.llm.expressions import text_or_empty
from reelrank.runtime import materialize, store_with_count


def with_sampled_labels(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Return ``(text, is_good, is_toxic)`` per document, with null labels outside the sample.

    ``labels`` has ``doc_id``, ``quality`` and optionally ``toxic``; label values are 0 or 1. The
    sample is deterministic and small enough to broadcast: the ``max_labels`` labelled ids in
    ``docs`` with the lowest hashes. Null labels are ignored, and conflicting labels for an id
    resolve to low quality or toxic.
    """
    toxic_col = col("toxic") if "toxic" in labels.columns else lit(None)
    doc_labels_df = labels.groupBy("doc_id").agg(
        bool_and(col("quality").cast("boolean")).alias("is_good"),
        bool_or(toxic_col.cast("boolean")).alias("is_toxic"),
    )
    doc_labels_df = doc_labels_df.dropna(how="all", subset=["is_good", "is_toxic"])
    matched_df = doc_labels_df.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample_df, n_labels = store_with_count(matched_df)
    if n_labels > max_labels:
        sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
        # Prefilter so that only about twice the sample size reaches the final sort.
        candidates_df = sample_df.filter(sample_key < (2 * max_labels + 100) / n_labels)
        sample_df = materialize(
            candidates_df.orderBy(sample_key, "doc_id").limit(max_labels)
        )
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    return texts_df.join(broadcast(sample_df), "doc_id", "left").drop("doc_id")
