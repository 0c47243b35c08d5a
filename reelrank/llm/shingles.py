"""Hashed word shingle sets, with fingerprints, MinHash sketches and exact intersection sizes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.batches import (
    to_byte_buffer,
    get_group_offsets,
    lengths_to_offsets,
    range_sums,
    iter_slices,
)
from reelrank.llm.hashing import (
    GOLDEN_RATIO_64,
    find_tokens,
    hash_spans,
    hash_windows,
    mix64,
)
from reelrank.operators.tiles import expand_ranges

SKETCH_SIZE = 128
SKETCH_DTYPE = np.dtype("<u2")

# Shingles shared by more than this fraction of pairs are cheaper to count with a dense matrix.
_DENSE_THRESHOLD = 0.002
_MAX_CELLS_PER_BATCH = 2**21


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as one flat array with per-text offsets.

    A shingle is ``width`` consecutive lower-cased words. A shorter text produces one shingle, and a
    text without words produces none.
    """
    shingles, sizes = zip(
        *(_shingle_slice(texts[row_slice], width) for row_slice in iter_slices(texts))
    )
    return np.concatenate(shingles), lengths_to_offsets(np.concatenate(sizes))


def compute_fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return two 64-bit checksums per set; identical sets have identical fingerprints."""
    return np.column_stack(
        [range_sums(shingles, offsets), range_sums(mix64(shingles), offsets)]
    )


def compute_sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a MinHash sketch per set.

    The probability that two sketches match at a given position is the sets' Jaccard similarity.
    """
    is_nonempty = np.diff(offsets) > 0
    starts = offsets[:-1][is_nonempty]
    values = shingles.astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
            np.uint32
        )
        | 1
    )
    min_hashes = np.zeros((len(is_nonempty), SKETCH_SIZE), np.uint64)
    min_hashes[is_nonempty] = np.column_stack(
        [np.minimum.reduceat(values * multiplier, starts) for multiplier in multipliers]
    )
    return mix64(min_hashes).astype(SKETCH_DTYPE)


def compute_intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the matrix of intersection sizes between the sets indexed by ``left`` and ``right``.

    Shingles shared by many pairs are counted by matrix multiplication, and the rest pair by pair.
    """

    def build_postings(set_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = offsets[set_ids + 1] - offsets[set_ids]
        values = shingles[expand_ranges(offsets[set_ids], sizes)]
        order = values.argsort()
        return values[order], np.repeat(np.arange(len(set_ids)), sizes)[order]

    (left_shingles, rows), (right_shingles, columns) = build_postings(
        left
    ), build_postings(right)
    starts = right_shingles.searchsorted(left_shingles)
    n_matches = right_shingles.searchsorted(left_shingles, "right") - starts
    left_freqs = np.diff(get_group_offsets(left_shingles))
    is_dense = n_matches * np.repeat(left_freqs, left_freqs) > _DENSE_THRESHOLD * len(
        left
    ) * len(right)

    counts = np.zeros((len(left), len(right)), np.int64)
    dense_shingles = np.unique(left_shingles[is_dense])
    for batch in np.array_split(
        dense_shingles,
        len(dense_shingles) * max(counts.shape) // _MAX_CELLS_PER_BATCH + 1,
    ):
        left_incidence = _holders(batch, left_shingles, rows, len(left))
        counts += (
            left_incidence.T @ _holders(batch, right_shingles, columns, len(right))
        ).astype(np.int64)
    sparse_idx = np.flatnonzero(~is_dense & (n_matches > 0))
    for batch in np.array_split(
        sparse_idx, n_matches[sparse_idx].sum() // _MAX_CELLS_PER_BATCH + 1
    ):
        matched_columns = columns[expand_ranges(starts[batch], n_matches[batch])]
        np.add.at(
            counts.ravel(),
            np.repeat(rows[batch] * len(right), n_matches[batch]) + matched_columns,
            1,
        )
    return counts


def _holders(
    query_shingles: np.ndarray,
    sorted_shingles: np.ndarray,
    set_ids: np.ndarray,
    n_sets: int,
) -> np.ndarray:
    """Build a binary shingle-by-set incidence matrix for ``query_shingles`` from sorted postings."""
    starts = sorted_shingles.searchsorted(query_shingles)
    counts = sorted_shingles.searchsorted(query_shingles, "right") - starts
    incidence = np.zeros((len(query_shingles), n_sets), np.float32)
    incidence[
        np.repeat(np.arange(len(query_shingles)), counts),
        set_ids[expand_ranges(starts, counts)],
    ] = 1
    return incidence


def _shingle_slice(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    data, text_offsets = to_byte_buffer(pc.utf8_lower(texts))
    starts, ends, word_offsets = find_tokens(data, text_offsets)
    n_words = np.diff(word_offsets)
    # Zero-pad each text so windows never cross into the next text and short texts fill a window.
    padded_offsets = lengths_to_offsets(n_words + width - 1)
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    word_hashes[expand_ranges(padded_offsets[:-1], n_words)] = hash_spans(
        data, starts, ends
    )
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    shingles = mix64(
        hash_windows(word_hashes, width)[expand_ranges(padded_offsets[:-1], n_shingles)]
    )

    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], range_sums(is_first[:-1], offsets)
