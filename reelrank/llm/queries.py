"""Jobs that run the text operators over full tables in a data directory.

The tables are Parquet files or directories: ``documents (doc_id, text, lang)``, ``labels (doc_id,
quality, toxic)``, ``benchmark (item_id, text)``, ``pages (page_id, url, html)``,
``conversations (conv_id, turn, role, text)`` and ``embeddings (vec_id, embedding, label)``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, length, lit, sha2, size

from reelrank.llm import (
    bpe,
    chat,
    conversation_repair,
    decontamination,
    hard_negatives,
    html_extraction,
    importance,
    jaccard_join,
    language_id,
    lm_scoring,
    quality_rules,
    token_counts,
    toxicity,
)
from reelrank.llm.expressions import assign_fold
from reelrank.runtime import spread

TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_length_histogram(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Count documents by token length, with quantiles and totals for each length limit."""
    vocabulary = bpe.load_vocabulary(ranks_path)
    return token_counts.length_histogram(_read_documents(spark, data_dir), vocabulary)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a hidden Markov model trained on six of seven folds."""
    docs = _read_documents(spark, data_dir)
    held_out = assign_fold(7) == 2
    model = lm_scoring.fit_language_model(docs.filter(~held_out))
    return lm_scoring.score_documents(model, docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of every web page."""
    texts = html_extraction.extract_main_text(
        spread(read_table(spark, data_dir, "pages"))
    )
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded bytes."""
    vocabulary = bpe.load_vocabulary(ranks_path)
    return bpe.encode_and_decode(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation for fine-tuning, with the spans that the loss applies to."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard_join.cluster_near_duplicates(_read_documents(spark, data_dir))


def importance_sample(
    spark: SparkSession, data_dir: str, k: int | None = None
) -> DataFrame:
    """Compute importance weights relative to documents labelled good, and flag the sampled rows."""
    docs = _read_documents(spark, data_dir)
    model = importance.fit_importance_model(docs, read_table(spark, data_dir, "labels"))
    return importance.resample(docs, model, k).decisions()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or with changed values."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.build_contamination_report(
        _read_documents(spark, data_dir), benchmark
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels and evaluate them on every document."""
    docs = _read_documents(spark, data_dir)
    rules = quality_rules.fit_decision_list(docs, read_table(spark, data_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_rules.evaluate_rules(docs, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents with models trained on four of five folds."""
    docs = _read_documents(spark, data_dir)
    held_out = assign_fold(5) == 0
    identifier = language_id.fit_language_identifier(docs.filter(~held_out))
    predictions = language_id.identify_languages(identifier, docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, with offending spans, training on two thirds of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = assign_fold(3) == 1
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = toxicity.fit_toxicity_model(toxicity.label_tokens(docs, labels))
    scores = toxicity.score_toxicity(model, docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    detail_cols = scores.columns[2:]
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *detail_cols
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair every conversation with the minimum-cost edits that produce a valid role order."""
    turns = read_table(spark, data_dir, "conversations")
    return conversation_repair.repair_conversations(turns).segments


def hard_negative_triples(
    spark: SparkSession, data_dir: str, anchor_step: int = 100
) -> DataFrame:
    """Mine positives and hard negatives for vectors whose id is a multiple of ``anchor_step``."""
    vectors = read_table(spark, data_dir, "embeddings")
    anchors = vectors.filter(col("vec_id") % anchor_step == 0)
    return hard_negatives.mine_hard_negatives(anchors, vectors)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))
