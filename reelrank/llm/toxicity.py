"""Scores documents for toxicity and locates the toxic spans.

A conditional random field (CRF) tags the tokens. Its marginals give the spans, and a logistic
regression on three aggregates of the marginals gives the document score.

The CRF is trained on token labels. When only document labels are available, token labels come from
weak supervision: a cue is a word or stem that is significantly more frequent in toxic documents
than in non-toxic ones, and its occurrences in toxic documents are labelled toxic. The CRF then
weights each cue by how often, and in which contexts, it also appears in non-toxic text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    explode,
    expm1,
    expr,
    lit,
    log,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from reelrank.llm.batches import (
    make_batch_udf,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    range_sums,
    iter_slices,
    to_struct_array,
)
from reelrank.llm.descent import minimize
from reelrank.llm.expressions import text_or_empty
from reelrank.llm.labels import with_sampled_labels
from reelrank.llm.shingles import compute_shingle_sets
from reelrank.llm.span_tagging import (
    N_OWN_FEATURES,
    SPANS_SCHEMA,
    SpanTagger,
    Tokens,
    fit_span_tagger,
)
from reelrank.operators.ranking import dedupe_first
from reelrank.operators.tiles import expand_ranges
from reelrank.runtime import materialize, parallelism, store_with_metrics

# A cue needs a minimum toxic document frequency and a minimum toxic to non-toxic frequency ratio.
MIN_CUE_DOCUMENTS = 3
MIN_LIFT = 8.0
MAX_CUES = 2**16

# Cap on term frequency per document, so that a single repetitive document cannot create a cue.
MAX_USES = 3

# Labelled texts that share any of their smallest shingle hashes are treated as near-duplicates.
N_MIN_HASHES = 4
SHINGLE_WORDS = 5

# Smooths the toxic token fraction by adding this many non-toxic tokens to every text.
_PADDING_TOKENS = 20
_CALIBRATION_PENALTY = 0.01
_AGGREGATES = ("peak", "log_expected", "root_share")


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger, plus the calibration intercept and slopes that map marginals to a score."""

    tagger: SpanTagger
    curve: np.ndarray


def label_tokens(
    docs: DataFrame, labels: DataFrame, max_labels: int = 10_000
) -> DataFrame:
    """Return ``(text, spans, is_toxic)`` for a deterministic sample of ``max_labels`` documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); only labelled documents are sampled. Null ids
    and labels are ignored, and conflicting labels resolve to toxic. Exact and near-duplicates with
    the same label count once.
    """
    doc_labels = labels.select("doc_id", lit(None).alias("quality"), "toxic")
    sample = with_sampled_labels(docs, doc_labels, max_labels).dropna(subset="is_toxic")
    sample = _drop_near_duplicates(sample["text", "is_toxic"])
    cues = _select_toxic_cues(sample)

    def find_cue_spans(texts: pa.Array) -> pa.Array:
        tokens = Tokens(texts)
        return tokens.spans(
            (tokens.numbered(cues) < len(cues)).any(axis=1).astype(float)
        )

    toxic_text = when(col("is_toxic"), col("text")).otherwise("")
    return sample.withColumn(
        "spans", make_batch_udf(find_cue_spans, SPANS_SCHEMA)(toxic_text)
    )


def fit_toxicity_model(labelled: DataFrame, max_labels: int = 10_000) -> ToxicityModel:
    """Train on ``(text, spans)`` rows, annotated manually or by ``label_tokens``.

    The document label is ``is_toxic`` if that column exists, otherwise whether the row has a span.
    The tagger is trained on all rows and the calibration on up to ``max_labels`` of them. With no
    training spans, every score is roughly the fraction of toxic rows, or 0.5 for empty input.
    """
    tagger = fit_span_tagger(labelled)
    is_toxic = col("is_toxic") if "is_toxic" in labelled.columns else size("spans") > 0
    examples = labelled.select(
        xxhash64("text").alias("draw"),
        is_toxic.eqNullSafe(True).cast("double").alias("target"),
        _tag_spans(tagger).alias("tagged"),
    )
    examples = examples.select(
        "draw", "target", *(f"tagged.{name}" for name in _AGGREGATES)
    )
    _, targets, *features = (
        examples.orderBy("draw", "target").limit(max_labels).toArrow().columns
    )
    design_matrix = np.column_stack([np.ones(len(targets)), *features])
    return ToxicityModel(tagger, _fit_calibration(design_matrix, targets.to_numpy()))


def score_toxicity(model: ToxicityModel, docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, score, n_tokens, expected_toxic_tokens, spans)`` for each row of ``docs``.

    ``score`` is the probability that the document is toxic. ``spans`` lists the runs of tokens with
    a marginal above 0.5: ``start`` and ``end`` in code points, and their mean ``probability``.

    Null and blank texts get no spans and the baseline (intercept-only) score. Long texts are tagged
    in full, in linear time and memory. Identical texts get identical results regardless of id,
    other columns are ignored, and empty input returns no rows.
    """
    intercept, *slopes = model.curve.tolist()
    log_odds = sum(
        (slope * col(name) for slope, name in zip(slopes, _AGGREGATES)), intercept
    )
    tagged = docs.select("doc_id", _tag_spans(model.tagger).alias("tagged")).select(
        "doc_id", "tagged.*"
    )
    return tagged.select(
        "doc_id",
        F.round(1 / (1 + exp(-log_odds)), 9).alias("score"),
        "n_tokens",
        F.round(expm1("log_expected"), 6).alias("expected_toxic_tokens"),
        "spans",
    )


def _tag_spans(tagger: SpanTagger) -> Column:
    """Tag ``text`` and return its spans, token count and the ``_AGGREGATES`` of its marginals."""

    def tag_batch(texts: pa.Array) -> pa.StructArray:
        tokens = Tokens(texts)
        marginals = tagger.marginals(tokens)
        n_tokens = np.diff(tokens.offsets)
        expected_counts = range_sums(marginals, tokens.offsets)
        max_marginals = np.maximum.reduceat(
            np.append(marginals, 0), tokens.offsets[:-1]
        )
        return to_struct_array(
            spans=tokens.spans(marginals),
            n_tokens=n_tokens,
            peak=max_marginals * (n_tokens > 0),
            log_expected=np.log1p(expected_counts),
            root_share=np.sqrt(expected_counts / (n_tokens + _PADDING_TOKENS)),
        )

    fields = [
        f"spans {SPANS_SCHEMA}",
        "n_tokens bigint",
        *(f"{name} double" for name in _AGGREGATES),
    ]
    return make_batch_udf(tag_batch, ", ".join(fields))(text_or_empty())


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Materialize the texts that rank first, within their label, for each of their min-hashes."""

    def compute_min_hashes(texts: pa.Array) -> pa.Array:
        shingles, offsets = compute_shingle_sets(texts, SHINGLE_WORDS)
        counts = np.minimum(np.diff(offsets), N_MIN_HASHES)
        min_hashes = shingles[expand_ranges(offsets[:-1], counts)]
        return to_list_array(min_hashes.view(np.int64), lengths_to_offsets(counts))

    min_hashes = make_batch_udf(compute_min_hashes, "array<bigint>")("text").alias(
        "lowest"
    )
    texts = materialize(
        sample.select("*", xxhash64("text", "is_toxic").alias("id"), min_hashes)
    )
    postings = texts.select(
        "id", "is_toxic", explode("lowest").alias("shingle")
    ).distinct()
    duplicates = postings.subtract(
        dedupe_first(postings, ["is_toxic", "shingle"], ["id"])
    )
    deduplicated = dedupe_first(texts, "id", ["is_toxic"]).join(
        duplicates, "id", "left_anti"
    )
    return materialize(
        deduplicated.repartition(parallelism(texts.sparkSession))["text", "is_toxic"]
    )


def _select_toxic_cues(sample: DataFrame) -> pa.Array:
    """Select words and stems overrepresented in toxic documents, corrected for multiple testing."""
    term_counts = sample.mapInArrow(
        _count_term_occurrences, "feature long, toxic long, harmless long, holders long"
    )
    term_counts, totals = store_with_metrics(
        term_counts.groupBy("feature")
        .sum("toxic", "harmless", "holders")
        .toDF(*term_counts.columns),
        toxic=F.sum("toxic"),
        harmless=F.sum("harmless"),
        n_tried=count("*"),
    )
    if not (totals["toxic"] and totals["harmless"]):
        return pa.array([], pa.int64())

    def term_rate(label: str) -> Column:
        return col(label) / totals[label]

    pooled_rate = expr("toxic + harmless") / (totals["toxic"] + totals["harmless"])
    log_likelihood_ratio = sum(
        zeroifnull(col(c) * log(term_rate(c) / pooled_rate))
        for c in ("toxic", "harmless")
    )
    cues = term_counts.filter(
        (col("holders") >= MIN_CUE_DOCUMENTS)
        & (term_rate("toxic") >= MIN_LIFT * term_rate("harmless"))
        & (log_likelihood_ratio > math.log(totals["n_tried"]))
    )
    top_cues = cues.orderBy(log_likelihood_ratio.desc(), "feature").limit(MAX_CUES)
    return top_cues.toArrow()["feature"].combine_chunks()


def _count_term_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], 2**21):
            tokens = Tokens(batch["text"][row_slice])
            encoded = pa.array(
                tokens.features[:, :N_OWN_FEATURES].ravel()
            ).dictionary_encode()
            text_idx = np.repeat(
                offsets_to_parent_indices(tokens.offsets), N_OWN_FEATURES
            )
            pairs, counts = np.unique(
                text_idx << 32 | encoded.indices.to_numpy(), return_counts=True
            )
            is_toxic = batch["is_toxic"][row_slice].to_numpy(zero_copy_only=False)[
                pairs >> 32
            ]
            counts = np.minimum(counts, MAX_USES)
            weights = {
                "toxic": counts * is_toxic,
                "harmless": counts * ~is_toxic,
                "holders": is_toxic,
            }
            sums = {
                name: np.bincount(pairs % 2**32, w).astype(int)
                for name, w in weights.items()
            }
            yield pa.record_batch({"feature": encoded.dictionary, **sums})


def _fit_calibration(design_matrix: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with smoothed targets, as in Platt (1999)."""
    n_toxic = targets.sum()
    n_non_toxic = (1 - targets).sum()
    targets = np.where(targets, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2))

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = design_matrix @ weights
        log_normalizers = np.logaddexp(0, log_odds)
        loss = (
            log_normalizers - targets * log_odds
        ).sum() + _CALIBRATION_PENALTY / 2 * (weights @ weights)
        return (
            loss,
            (np.exp(log_odds - log_normalizers) - targets) @ design_matrix
            + _CALIBRATION_PENALTY * weights,
        )

    hessian_diag = (design_matrix**2).sum(axis=0) / 4 + _CALIBRATION_PENALTY
    return minimize(
        loss_and_gradient,
        0 * hessian_diag,
        hessian_diag,
        max_evaluations=500,
        tolerance=1e-10,
    )
