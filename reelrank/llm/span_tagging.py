"""Trains a conditional random field (CRF) on labelled tokens to tag spans of text.

A token is a lowercased run of word characters or of ASCII punctuation. Its features are the token
itself, its stem, and the previous and next tokens. Spans are zero-based ``start`` and ``end``
offsets in code points, with ``end`` exclusive.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from reelrank.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    range_sums,
    iter_slices,
    to_struct_array,
)
from reelrank.llm.crf import FEATURE_DTYPE, LinearChainCRF, train_crf
from reelrank.llm.expressions import text_or_empty
from reelrank.llm.hashing import WORD_PUNCTUATION_BYTE_CLASSES, find_tokens, hash_spans
from reelrank.runtime import materialize

SPANS_SCHEMA = "array<struct<start: int, end: int, probability: double>>"
STEM_BYTES = 5

# Number of leading features that describe the token itself; the rest describe its neighbours.
N_OWN_FEATURES = 2


class Tokens:
    """A tokenized batch of texts: one ``features`` row per token, with per-text ``offsets``."""

    def __init__(self, texts: pa.Array):
        # Arrow lowercases each code point individually, so code point offsets are preserved.
        self._data, self._text_offsets = to_byte_buffer(pc.utf8_lower(texts))
        token_bounds = find_tokens(
            self._data, self._text_offsets, WORD_PUNCTUATION_BYTE_CLASSES
        )
        self._starts, self._ends, self.offsets = token_bounds
        ends = np.stack([self._ends, np.minimum(self._ends, self._starts + STEM_BYTES)])
        words, stems = hash_spans(self._data, self._starts, ends)
        prev_words = np.append(np.uint64(0), words)
        next_words = np.append(words, np.uint64(0))
        prev_words[self.offsets] = next_words[self.offsets] = 0
        feature_columns = [words, stems + 1, prev_words[:-1] + 2, next_words[1:] + 3]
        self.features = np.column_stack(feature_columns).view(np.int64)

    def numbered(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each feature's index in ``vocabulary``, or ``len(vocabulary)`` if unknown."""
        indices = pc.index_in(self.features.ravel(), vocabulary).fill_null(
            len(vocabulary)
        )
        return indices.to_numpy().reshape(self.features.shape)

    def within(self, spans: pa.Array) -> np.ndarray:
        """Return a mask of tokens that overlap a span, ignoring null, empty and reversed spans."""
        starts, ends, text_offsets = self._in_code_points(slice(None), slice(None))
        text_idx = offsets_to_parent_indices(
            lengths_to_offsets(pc.list_value_length(spans).fill_null(0).to_numpy())
        )
        bounds = [pc.struct_field(spans.flatten(), name) for name in ("start", "end")]
        is_valid = pc.less(*bounds).fill_null(False).to_numpy(zero_copy_only=False)
        lengths = np.diff(text_offsets)[text_idx]
        span_starts, span_ends = (
            (text_offsets[text_idx] + bound.fill_null(0).to_numpy().clip(0, lengths))[
                is_valid
            ]
            for bound in bounds
        )
        coverage_deltas = np.bincount(
            ends.searchsorted(span_starts, "right"), minlength=len(starts) + 1
        )
        coverage_deltas -= np.bincount(
            starts.searchsorted(span_ends), minlength=len(starts) + 1
        )
        return coverage_deltas.cumsum()[:-1] > 0

    def spans(self, probabilities: np.ndarray) -> pa.Array:
        """Return each text's runs of tokens with probability above 0.5, as ``SPANS_SCHEMA``."""
        positive_idx = np.flatnonzero(probabilities > 0.5)
        text_idx = self.offsets.searchsorted(positive_idx, "right") - 1
        run_offsets = np.append(
            np.flatnonzero(np.diff(positive_idx + text_idx, prepend=-2) > 1),
            len(positive_idx),
        )
        starts, ends, text_offsets = self._in_code_points(
            positive_idx[run_offsets[:-1]], positive_idx[run_offsets[1:] - 1]
        )
        text_idx = text_idx[run_offsets[:-1]]
        span_structs = to_struct_array(
            start=(starts - text_offsets[text_idx]).astype(np.int32),
            end=(ends - text_offsets[text_idx]).astype(np.int32),
            probability=(
                range_sums(probabilities[positive_idx], run_offsets)
                / np.diff(run_offsets)
            ).round(6),
        )
        return to_list_array(
            span_structs, text_idx.searchsorted(np.arange(len(self.offsets)))
        )

    def _in_code_points(
        self, start_tokens: np.ndarray | slice, end_tokens: np.ndarray | slice
    ) -> list[np.ndarray]:
        """Convert the selected token starts and ends, and the text offsets, to code points."""
        continuation_bytes = np.flatnonzero(self._data >> 6 == 0b10)
        byte_offsets = (
            self._starts[start_tokens],
            self._ends[end_tokens],
            self._text_offsets,
        )
        return [
            offsets - continuation_bytes.searchsorted(offsets)
            for offsets in byte_offsets
        ]


@dataclass(frozen=True)
class SpanTagger:
    """A trained tagger: the vocabulary of feature hashes and the CRF that holds their weights."""

    known: pa.Array
    chain: LinearChainCRF

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return the probability that each token is inside a span, given its whole text."""
        return self.chain.posterior(tokens.numbered(self.known), tokens.offsets).marked


def fit_span_tagger(
    labelled: DataFrame,
    max_features: int = 2**16,
    penalty: float = 0.5,
    max_passes: int = 60,
    tolerance: float = 0.003,
) -> SpanTagger:
    """Train a tagger on all ``(text, spans)`` rows; tokens that overlap a span are positive.

    The vocabulary is the ``max_features`` most frequent features of positive tokens. Null texts are
    treated as empty, null spans label nothing, duplicate rows each count, and other columns are
    ignored. With no positive tokens, as with empty input, the tagger predicts no spans.
    """
    labelled = labelled.select(text_or_empty().alias("text"), "spans")

    def iter_tagged_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[Tokens, np.ndarray]]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                tokens = Tokens(batch["text"][row_slice])
                yield tokens, tokens.within(batch["spans"][row_slice])

    def extract_positive_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tokens, tags in iter_tagged_tokens(batches):
            yield pa.record_batch({"feature": tokens.features[tags].ravel()})

    counts = (
        labelled.mapInArrow(extract_positive_features, "feature bigint")
        .groupBy("feature")
        .count()
    )
    top_features = counts.orderBy(desc("count"), "feature").limit(max_features)
    vocabulary = top_features.toArrow()["feature"].combine_chunks()

    def encode_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, tags in iter_tagged_tokens(batches):
            feature_ids = tokens.numbered(vocabulary).astype(FEATURE_DTYPE)
            features = to_binary_array(
                feature_ids.ravel(), tokens.offsets * feature_ids[:1].nbytes
            )
            yield pa.record_batch(
                {"features": features, "tags": to_binary_array(tags, tokens.offsets)}
            )

    sequences = materialize(
        labelled.mapInArrow(encode_sequences, "features binary, tags binary")
    )
    return SpanTagger(
        vocabulary,
        train_crf(sequences, len(vocabulary), penalty, max_passes, tolerance),
    )
