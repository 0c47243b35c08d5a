"""Selects documents similar to a high-quality target by importance resampling (Xie et al. 2023).

Two hashed bag-of-n-grams models are fitted, one on the target documents and one on the whole raw
corpus. The log ratio of their probabilities is a document's log importance weight. Adding Gumbel
noise and taking the top k gives a weighted sample of k documents without replacement.

The features are unigrams, bigrams and token prefixes. Both models count a cluster of exact or near
duplicates as about one document, so that no text is penalized for being duplicated. The target is a
small sample, so its model is smoothed towards the raw model and its deviations are shrunk
(Eisenstein, Ahmed and Xing 2011); otherwise a language underrepresented by chance would be dropped.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    log,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from reelrank.llm.batches import (
    make_batch_udf,
    to_byte_buffer,
    get_group_offsets,
    lengths_to_offsets,
    offsets_to_parent_indices,
    range_sums,
    iter_slices,
    to_struct_array,
    sum_over_partitions,
)
from reelrank.llm.expressions import row_key, text_or_empty
from reelrank.llm.hashing import (
    GOLDEN_RATIO_64,
    WORD_PUNCTUATION_BYTE_CLASSES,
    find_tokens,
    hash_spans,
)
from reelrank.llm.labels import with_sampled_labels
from reelrank.llm.selection import kth_largest
from reelrank.llm.shingles import compute_shingle_sets
from reelrank.runtime import store_with_metrics

STEM_BYTES = 5

# Unigrams, stems and bigrams use separate buckets, so bigram collisions cannot mask rare words.
BUCKET_BITS = np.array([16, 17, 16], np.uint64)
_BUCKET_OFFSETS = lengths_to_offsets(2 ** BUCKET_BITS.astype(int))

# All bigrams of two identical tokens share one bucket, placed after the hashed buckets.
_ECHO_BUCKET = int(_BUCKET_OFFSETS[-1])
_N_BUCKETS = _ECHO_BUCKET + 1

# Pseudo-count added to each bucket's observed target count and its expected count under raw text.
PRIOR_OCCURRENCES = 4.0

# Texts are treated as near duplicates if their minimum shingle hashes fall into the same bin.
_N_DUPLICATE_BINS = 2**18
_SHINGLE_WORDS = 5

# A bucket is overrepresented in a sample if its lift over the other sample exceeds MIN_LIFT and the
# G-test on document counts is significant. Smaller differences reflect language, topic or length.
MIN_LIFT = 5.0
SIGNIFICANCE_THRESHOLD = 12.0
PSEUDO_COUNT = 0.5

# Log ratios are rounded to multiples of this, so sums do not depend on batching or order.
_PRECISION = 2.0**-20

_SAMPLE_FILTERS = {"target": "is_good", "toxic": "is_toxic", "harmless": "NOT is_toxic"}


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log probability ratios of target to raw text and of toxic to non-toxic text."""

    quality: np.ndarray
    toxicity: np.ndarray
    toxic_log_odds: float


@dataclass(frozen=True)
class ResampleResult:
    """The result of ``resample``: per-row weights and the smallest sampled key."""

    model: ImportanceModel
    seed: int
    weights: DataFrame
    least_key: float

    def decisions(self) -> DataFrame:
        """Return ``(doc_id, kept, log_weight, key, drawn, toxicity)`` for each scored row.

        A row is ``kept`` if it was sampled (``drawn``) and its ``toxicity`` log odds are at most 0.
        """
        row = struct("*")
        flag_cols = {"kept": self._is_kept(row), "drawn": self._is_drawn(row)}
        output_cols = ["doc_id", "kept", "log_weight", "key", "drawn", "toxicity"]
        return self.weights.withColumns(flag_cols).select(output_cols)

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the kept rows unchanged. Weights are recomputed to avoid shuffling the text."""
        return docs.filter(self._is_kept(_compute_weights(self.model, self.seed)))

    def _is_drawn(self, row: Column) -> Column:
        return coalesce(row["key"] >= self.least_key, lit(False))

    def _is_kept(self, row: Column) -> Column:
        return self._is_drawn(row) & (row["toxicity"] <= 0)


def fit_importance_model(
    docs: DataFrame, labels: DataFrame, max_labels: int = 50_000, shrinkage: float = 2.0
) -> ImportanceModel:
    """Fit n-gram models on all documents and on a sample of up to ``max_labels`` labelled ones.

    The target is the documents with ``quality`` 1; if there are none, every text has weight 1. Each
    bucket's ratio is shrunk towards 1 by the factor ``shrinkage``. Toxic words are too sparse to
    outweigh the rest of a text, so a separate ratio is fitted on documents with ``toxic`` 1 and 0
    when both classes are present.
    """
    flag_cols = [
        expr(f"coalesce({condition}, false)").alias(name)
        for name, condition in _SAMPLE_FILTERS.items()
    ]
    flagged_df = with_sampled_labels(docs, labels, max_labels).select(
        "text", *flag_cols
    )
    bin_counts = sum_over_partitions(
        docs.select(text_or_empty()), _count_duplicates, (_N_DUPLICATE_BINS, 1)
    )[:, 0]
    collision_baseline = max(1.0, 2 * bin_counts.mean())
    shares = (collision_baseline / np.maximum(bin_counts, collision_baseline)).astype(
        np.float32
    )
    counts = sum_over_partitions(
        flagged_df, partial(_add_feature_counts, shares=shares), (_N_BUCKETS + 1, 6)
    )
    (raw, target), toxic, non_toxic = counts[:-1, :2].T, counts[:, 2:4], counts[:, 4:]
    # Repeated tokens are not a toxicity signal, even if a few toxic texts contain many of them.
    is_toxic = _is_overrepresented(toxic, non_toxic) & (
        np.arange(_N_BUCKETS) != _ECHO_BUCKET
    )
    return ImportanceModel(
        _target_log_ratios(target, raw, shrinkage),
        _log_ratios(toxic[:-1, 0], non_toxic[:-1, 0], is_toxic),
        min(0.0, float(np.log((toxic[-1, 1] + 1) / (non_toxic[-1, 1] + 1)))),
    )


def resample(
    docs: DataFrame, model: ImportanceModel, k: int | float | None = None, seed: int = 0
) -> ResampleResult:
    """Sample ``k`` rows by importance weight, or that fraction of rows if ``k`` is a float.

    ``k`` defaults to the number of rows with a weight of at least 0.5. The noise is derived from
    each row's id and text, so sampling is deterministic and duplicate rows are kept or dropped
    together, even if that exceeds ``k``. Null and blank texts have no weight and are never sampled.
    Long texts are scored in full, other columns are ignored, and empty input returns no rows.
    """
    weights_df = docs.select(
        "doc_id", _compute_weights(model, seed).alias("row")
    ).select("doc_id", "row.*")
    weights_df, metrics = store_with_metrics(
        weights_df.hint("rebalance"),
        weighed=count("key"),
        like_target=count_if(col("log_weight") >= np.log(0.5)),
    )
    k = round(k * metrics["weighed"]) if isinstance(k, float) else k
    k = min(metrics["like_target"] if k is None else k, metrics["weighed"])
    min_key = kth_largest(weights_df, "key", k)
    return ResampleResult(
        model, seed, weights_df, float("inf") if min_key is None else min_key
    )


def _compute_weights(model: ImportanceModel, seed: int) -> Column:
    def sum_log_ratios(texts: pa.Array) -> pa.StructArray:
        buckets, offsets = _extract_features(texts)
        log_weights = pa.array(
            range_sums(model.quality[buckets], offsets), mask=np.diff(offsets) == 0
        )
        toxicity = range_sums(model.toxicity[buckets], offsets) + model.toxic_log_odds
        return to_struct_array(log_weight=log_weights, toxicity=toxicity)

    scores = make_batch_udf(sum_log_ratios, "log_weight double, toxicity double")(
        text_or_empty()
    )
    uniform = (shiftrightunsigned(xxhash64(row_key(), lit(seed)), 12) + 0.5) / 2.0**52
    return scores.withField("key", scores["log_weight"] - log(-log(uniform)))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the unigram, stem and bigram buckets of each token, and per-text offsets into them."""
    data, text_offsets = to_byte_buffer(texts)
    starts, ends, offsets = find_tokens(
        data, text_offsets, WORD_PUNCTUATION_BYTE_CLASSES
    )
    tokens = hash_spans(data, starts, ends)
    lowercased, _ = to_byte_buffer(pc.ascii_lower(texts))
    stems = hash_spans(lowercased, starts, np.minimum(ends, starts + STEM_BYTES))
    prev_tokens = np.append(np.uint64(0), tokens)
    prev_tokens[offsets] = 0
    hashes = np.column_stack(
        [
            tokens,
            stems * GOLDEN_RATIO_64,
            (prev_tokens[:-1] * GOLDEN_RATIO_64 + ~tokens) * GOLDEN_RATIO_64,
        ]
    )
    buckets = (hashes >> (64 - BUCKET_BITS)).view(np.int64) + _BUCKET_OFFSETS[:-1]
    buckets[prev_tokens[:-1] == tokens, 2] = _ECHO_BUCKET
    return buckets.ravel(), 3 * offsets


def _assign_duplicate_bins(texts: pa.Array) -> np.ndarray:
    shingles, offsets = compute_shingle_sets(texts, _SHINGLE_WORDS)
    return (
        np.append(shingles.view(np.int64), 0)[offsets[:-1]]
        % _N_DUPLICATE_BINS
        * (np.diff(offsets) > 0)
    )


def _count_duplicates(counts: np.ndarray, batch: pa.RecordBatch) -> None:
    for row_slice in iter_slices(batch[0]):
        np.add.at(counts[:, 0], _assign_duplicate_bins(batch[0][row_slice]), 1.0)


def _add_feature_counts(
    counts: np.ndarray, batch: pa.RecordBatch, shares: np.ndarray
) -> None:
    """Add a batch's feature counts to ``counts`` in place.

    The first two columns hold raw and target occurrences, with duplicates down-weighted by their
    bin's entry in ``shares``. The rest hold occurrence and document counts for the toxic and
    non-toxic samples. The last row holds those samples' document totals.
    """
    for row_slice in iter_slices(batch["text"]):
        buckets, offsets = _extract_features(batch["text"][row_slice])
        doc_indices = offsets_to_parent_indices(offsets)
        weights = shares[_assign_duplicate_bins(batch["text"][row_slice])].astype(
            float
        )[doc_indices]
        target_indices = np.flatnonzero(
            batch["target"][row_slice].to_numpy(zero_copy_only=False)[doc_indices]
        )
        np.add.at(counts[:, 0], buckets, weights)
        np.add.at(counts[:, 1], buckets[target_indices], weights[target_indices])
        for name, sample_counts in zip(
            ("toxic", "harmless"), np.hsplit(counts[:, 2:], 2)
        ):
            in_sample = batch[name][row_slice].to_numpy(zero_copy_only=False)
            if in_sample.any():
                sample_indices = np.flatnonzero(np.repeat(in_sample, np.diff(offsets)))
                doc_bucket_pairs = np.sort(
                    (doc_indices[sample_indices] << 32) + buckets[sample_indices]
                )
                distinct_doc_buckets = (
                    doc_bucket_pairs[get_group_offsets(doc_bucket_pairs)[:-1]]
                    & 0xFFFFFFFF
                )
                np.add.at(sample_counts[:, 0], buckets[sample_indices], 1.0)
                np.add.at(sample_counts[:, 1], distinct_doc_buckets, 1.0)
                sample_counts[-1, 1] += in_sample.sum()


def _target_log_ratios(
    target: np.ndarray, raw: np.ndarray, shrinkage: float
) -> np.ndarray:
    """Return the per-bucket log ratio of the smoothed target distribution to the raw one."""
    if not target.any():
        return np.zeros(len(raw))
    expected = raw * target.sum() / raw.sum()
    ratios = (target + PRIOR_OCCURRENCES) / (expected + PRIOR_OCCURRENCES)
    ratios /= ratios.clip(1 / shrinkage, shrinkage)
    return (
        np.round(np.log(ratios / np.average(ratios, weights=raw)) / _PRECISION)
        * _PRECISION
    )


def _is_overrepresented(
    sample_counts: np.ndarray, baseline_counts: np.ndarray
) -> np.ndarray:
    """Flag buckets overrepresented against the baseline, given ``_add_feature_counts`` counts."""
    stacked = np.stack([sample_counts, baseline_counts])
    occurrences = stacked[:, :-1, 0]
    doc_counts = stacked[:, :-1, 1]
    sample_sizes = stacked[:, -1:, 1]
    observed = np.stack([doc_counts, sample_sizes - doc_counts])
    expected = (
        observed.sum(axis=1, keepdims=True) * sample_sizes / max(sample_sizes.sum(), 1)
    )
    ratio = np.divide(
        observed, expected, out=np.ones_like(observed), where=observed > 0
    )
    g_statistic = 2 * (observed * np.log(ratio)).sum(axis=(0, 1))
    rates = occurrences / np.maximum(occurrences.sum(axis=1, keepdims=True), 1)
    has_doc_lift = (
        doc_counts[0] * sample_sizes[1] > MIN_LIFT * doc_counts[1] * sample_sizes[0]
    )
    has_doc_lift &= g_statistic > SIGNIFICANCE_THRESHOLD
    # Most texts repeat a token somewhere, so only the occurrence rate is informative here.
    has_doc_lift[_ECHO_BUCKET] = sample_sizes.all()
    return has_doc_lift & (rates[0] > MIN_LIFT * rates[1])


def _log_ratios(
    numerator: np.ndarray, denominator: np.ndarray, is_selected: np.ndarray
) -> np.ndarray:
    """Return the log ratio of two smoothed bucket distributions, pooling unselected buckets."""
    bin_indices = np.where(is_selected, is_selected.cumsum(), 0)
    numer_counts, denom_counts = (
        np.bincount(bin_indices, counts) + PSEUDO_COUNT
        for counts in (numerator, denominator)
    )
    log_ratios = np.log(numer_counts / numer_counts.sum()) - np.log(
        denom_counts / denom_counts.sum()
    )
    return (np.round(log_ratios / _PRECISION) * _PRECISION)[bin_indices]
