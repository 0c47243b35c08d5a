"""Language identification by lowest cross-entropy under per-language character n-gram models.

Confidence scores and rejection thresholds are calibrated on a held-out fold of the training texts,
scored by models trained without that fold. The final models are trained on all training texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    percentile_approx,
    pmod,
    posexplode,
    sqrt,
    stddev,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from reelrank.llm.batches import (
    make_batch_udf,
    to_list_array,
    iter_slices,
    to_struct_array,
)
from reelrank.llm.expressions import let, text_or_empty
from reelrank.llm.kneser_ney import (
    CharacterModel,
    extend_model,
    count_ngrams,
    compute_cross_entropies,
    get_required_entries,
    estimate_models,
    extract_ngrams,
)
from reelrank.operators.joins import lookup
from reelrank.runtime import materialize, store_with_metrics

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
CALIBRATION_FOLDS = 8
SLICE_BYTES = 2 * 2**20

# Approximate size of the text chunk a task holds in memory along with the rare n-grams it needs.
PIECE_BYTES = 2**18

# Candidate scale factors for converting cross-entropy differences to log odds during calibration.
INVERSE_TEMPERATURES = [2 ** (step / 2) for step in range(-8, 7)]

# Rejection is disabled for languages with fewer calibration texts than this.
MIN_CALIBRATION_TEXTS = 8


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and rejection thresholds (bits per character), in alphabetical order.

    ``sharpness`` is the inverse temperature of the softmax over languages. ``rare`` holds the
    n-grams that the models do not keep in memory, if there are any.
    """

    languages: list[str]
    models: list[CharacterModel]
    order: int
    sharpness: float
    limits: list[float]
    rare: DataFrame | None = None


def fit_language_identifier(
    docs: DataFrame,
    order: int = 4,
    max_ngrams: int = 1_000_000,
    false_rejection_rate: float = 0.005,
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang``, using rows that have a language and at least one letter.

    ``max_ngrams`` caps the total number of n-grams held in memory across models; the rest are
    joined from a table, with identical results. Each language's threshold is set to reject at most
    about ``false_rejection_rate`` of its own texts. Duplicate rows are counted every time and are
    assigned to the same fold.
    """
    in_fold = pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) == 0
    labelled = docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    labelled = labelled.withColumn("in_fold", in_fold)
    partial_counts = labelled.mapInArrow(
        lambda batches: _count_language_ngrams(batches, order),
        "lang string, in_fold boolean, gram string, count bigint",
    )
    train_count = F.sum(when(~col("in_fold"), col("count")))
    counts = partial_counts.groupBy("lang", "gram").agg(
        array(F.sum("count"), train_count).alias("both")
    )
    counts = materialize(counts)
    lang_rows = counts.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang may take at most {MAX_LANGUAGES} values")
    languages = sorted(row.lang for row in lang_rows)

    # Models with even ids are trained on all texts; those with odd ids exclude the calibration fold.
    counts = counts.select(
        "lang", "gram", posexplode("both").alias("variant", "count")
    ).dropna()
    model_id = (2 * _place(languages) + col("variant")).alias("model")
    models, rare_ngrams = estimate_models(
        counts.select(model_id, "gram", "count"), order, max_ngrams
    )
    final_ids = [2 * lang_idx for lang_idx in range(len(languages))]
    calibration_ids = [i + 1 if i + 1 in models else i for i in final_ids]

    fold = labelled.filter("in_fold").select(_place(languages).alias("truth"), "text")
    fold = _with_cross_entropies(
        fold,
        [models[i] for i in calibration_ids],
        _select_rare_entries(rare_ngrams, calibration_ids),
        order,
    )
    fold = materialize(fold).filter("length > 0")
    thresholds = _fit_rejection_thresholds(fold, len(languages), false_rejection_rate)
    final_models = [models[i] for i in final_ids]
    rare_ngrams = _select_rare_entries(rare_ngrams, final_ids)
    return LanguageIdentifier(
        languages,
        final_models,
        order,
        _fit_inverse_temperature(fold),
        thresholds,
        rare_ngrams,
    )


def identify_languages(identifier: LanguageIdentifier, docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, cross_entropy, rejected)`` per row, based only on its text.

    ``lang_pred`` is the language with the fewest bits per character, with ties broken
    alphabetically, and ``score`` is its calibrated probability among the trained languages.
    ``rejected`` means the text exceeds that language's threshold and is probably in none of them.

    Null texts, texts without letters, and all texts when no language was trained are labelled
    ``und`` with score 0 and rejected. Long texts are not truncated. Duplicate rows get the same
    prediction regardless of their ids. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    scored = _with_cross_entropies(
        texts, identifier.models, identifier.rare, identifier.order
    )
    min_bits = when(col("length") > 0, array_min("bits"))
    best_idx = (array_position("bits", min_bits) - 1).cast("int")
    language = lit(identifier.languages).cast("array<string>")[best_idx]
    threshold = lit(identifier.limits).cast("array<double>")[best_idx]
    score = exp(_log_probability(min_bits, identifier.sharpness))
    return scored.select(
        "doc_id",
        coalesce(language, lit(UNDETERMINED)).alias("lang_pred"),
        coalesce(score, lit(0.0)).alias("score"),
        min_bits.alias("cross_entropy"),
        coalesce(min_bits > threshold, lit(True)).alias("rejected"),
    )


def _count_language_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = (
            pa.table(batch)
            .group_by(["lang", "in_fold"], use_threads=False)
            .aggregate([])
        )
        for lang, in_fold in zip(groups["lang"], groups["in_fold"]):
            in_group = pc.and_(
                pc.equal(batch["lang"], lang), pc.equal(batch["in_fold"], in_fold)
            )
            texts = batch["text"].filter(in_group)
            for row_slice in iter_slices(texts, SLICE_BYTES):
                ngrams, counts = count_ngrams(texts[row_slice], order)
                keys = [pa.repeat(key, len(ngrams)) for key in (lang, in_fold)]
                yield pa.record_batch(
                    [*keys, ngrams, counts], ["lang", "in_fold", "gram", "count"]
                )


def _place(languages: list[str]) -> Column:
    return (array_position(lit(languages).cast("array<string>"), col("lang")) - 1).cast(
        "int"
    )


def _select_rare_entries(
    rare_ngrams: DataFrame | None, model_ids: list[int]
) -> DataFrame | None:
    """Select the given models' rare n-grams, renumbering each model by its index in ``model_ids``."""
    if rare_ngrams is None:
        return None
    model_idx = array_position(lit(model_ids), col("model")) - 1
    return rare_ngrams.withColumn("model", model_idx).filter("model >= 0")


def _with_cross_entropies(
    df: DataFrame,
    models: list[CharacterModel],
    rare_ngrams: DataFrame | None,
    order: int,
) -> DataFrame:
    """Replace ``text`` with ``length`` (characters scored) and ``bits`` (cross-entropy per model).

    With ``rare_ngrams``, texts are hashed into chunks, each joined to the entries it needs.
    """
    broadcast_models = df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(models))
    passthrough_schema = df.drop("text").schema
    score_schema = "length bigint, bits array<double>"

    def score_texts(texts: pa.Array, entries: pa.Table | None = None) -> pa.StructArray:
        ngrams, local_models = extract_ngrams(texts, order), cloudpickle.loads(
            broadcast_models.value
        )
        if entries is not None and len(entries):
            entries_by_model = (
                entries.filter(pc.field("model") == i) for i in range(len(local_models))
            )
            local_models = [
                extend_model(*pair, order)
                for pair in zip(local_models, entries_by_model)
            ]
        bits = compute_cross_entropies(ngrams, local_models)
        offsets = np.arange(len(texts) + 1) * bits.shape[1]
        return to_struct_array(
            length=np.diff(ngrams.offsets), bits=to_list_array(bits.ravel(), offsets)
        )

    if rare_ngrams is None:
        scored = make_batch_udf(score_texts, score_schema, SLICE_BYTES)("text")
        return df.withColumn("scored", scored).select(
            *passthrough_schema.names, "scored.*"
        )

    def get_lookup_keys(chunk: pa.Table) -> pa.Table:
        lookup_keys = get_required_entries(chunk["text"].combine_chunks(), order)
        return lookup_keys.append_column(
            "piece", pa.repeat(chunk["piece"][0], len(lookup_keys))
        )

    def score_chunk(chunk: pa.Table, entries: pa.Table) -> pa.Table:
        scored = score_texts(chunk["text"].combine_chunks(), entries)
        return chunk.select(passthrough_schema.names).append_column("scored", scored)

    df = df.withColumn("piece", xxhash64(monotonically_increasing_id()))
    df, metrics = store_with_metrics(df, size=F.sum(octet_length("text") + order))
    n_chunks = 1 + (metrics["size"] or 0) // PIECE_BYTES
    chunks = df.withColumn("piece", pmod("piece", lit(n_chunks))).groupBy("piece")
    lookup_keys = chunks.applyInArrow(
        get_lookup_keys, "gram string, is_context boolean, piece bigint"
    )
    entries = lookup(
        lookup_keys, rare_ngrams, ["gram", "is_context"], costly=True
    ).groupBy("piece")
    schema = StructType(list(passthrough_schema)).add(
        "scored", StructType.fromDDL(score_schema)
    )
    scored = chunks.cogroup(entries).applyInArrow(score_chunk, schema)
    return scored.select(*passthrough_schema.names, "scored.*")


def _log_probability(target_bits: Column, inverse_temperature: float) -> Column:
    """Compute the log-softmax over languages, assuming evidence grows with sqrt(text length)."""
    scale = inverse_temperature * sqrt("length")

    def log_softmax(min_bits: Column) -> Column:
        sum_exp = aggregate(
            "bits", lit(0.0), lambda acc, bits: acc + exp(scale * (min_bits - bits))
        )
        return scale * (min_bits - target_bits) - log(sum_exp)

    return let(array_min("bits"), log_softmax)


def _fit_inverse_temperature(fold: DataFrame) -> float:
    """Return the inverse temperature that best fits the fold's labels, regularized towards 1."""
    true_bits = col("bits")[col("truth")]
    log_likelihoods = fold.agg(
        *(F.sum(_log_probability(true_bits, beta)) for beta in INVERSE_TEMPERATURES)
    ).first()
    log_posterior = (
        np.array([value or 0.0 for value in log_likelihoods])
        - np.log(INVERSE_TEMPERATURES) ** 2
    )
    return INVERSE_TEMPERATURES[log_posterior.argmax()]


def _fit_rejection_thresholds(
    fold: DataFrame, n_languages: int, false_rejection_rate: float
) -> list[float]:
    """Set each language's threshold to a high quantile of the cross-entropy of its own texts.

    The threshold is at least the mean plus three standard deviations, to allow for small samples.
    """
    bits = col("bits")[col("truth")]
    quantile = percentile_approx(bits, 1 - false_rejection_rate)
    threshold = greatest(quantile, avg(bits) + 3 * stddev(bits))
    thresholds_df = fold.groupBy("truth").agg(
        when(count("*") >= MIN_CALIBRATION_TEXTS, threshold)
    )
    thresholds = dict(thresholds_df.collect())
    return [thresholds.get(lang_idx) or float("inf") for lang_idx in range(n_languages)]
