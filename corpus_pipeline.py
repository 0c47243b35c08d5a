"""Turns raw documents into clean, deduplicated, decontaminated and tokenized training data.

Each stage takes the session, the output of the previous stage, and the input table directory.
Filter stages do not modify rows. The first stage drops null and blank texts, the third drops
duplicate rows, and all stages accept an empty table. Every stage processes a very long text in
full, in a single task. Extra columns never affect filtering, regardless of their names: the filter
stages pass them through and the last stage drops them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from reelrank.llm import bpe, decontamination, importance, jaccard_join, quality_rules
from reelrank.llm.queries import read_table
from reelrank.runtime import apply_stages, spread


def resample_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the non-toxic documents selected by importance resampling."""
    docs = spread(docs)
    model = importance.fit_importance_model(docs, read_table(spark, sf_dir, "labels"))
    return importance.resample(docs, model).keep(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass both the fixed rules and the rules learned from the labels.

    Rules are fitted on the unfiltered corpus, as earlier stages leave too few low-quality examples.
    """
    corpus = spread(read_table(spark, sf_dir, "documents"))
    rules = quality_rules.fit_decision_list(corpus, read_table(spark, sf_dir, "labels"))
    return quality_rules.filter_by_rules(docs, rules)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``(doc_id, ids, n_tokens, round_trips)``, checking that the ids decode to the text."""
    round_trips = col("decoded_bytes").cast("string") == coalesce("text", lit(""))
    return bpe.encode_and_decode(docs, bpe.load_vocabulary()).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        round_trips.alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", resample_by_quality),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, retaining each result until the next is materialized."""
    stages = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return apply_stages(read_table(spark, sf_dir, "documents"), stages)
