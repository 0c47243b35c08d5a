"""Finds long substrings shared by multiple token streams, using a suffix array over all of them."""

import numpy as np

from reelrank.llm.batches import (
    get_group_offsets,
    offsets_to_parent_indices,
    range_sums,
)


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix start positions sorted by their first ``depth`` tokens, using prefix doubling.

    Also returns the offsets of the groups that share those tokens; positions ascend within a group.
    A full sort is not needed to find repeats of at least ``depth`` tokens.
    """
    n_tokens, sorted_depth = len(tokens), 1
    _, rank = np.unique(tokens, return_inverse=True)
    while sorted_depth < depth:
        shift = min(sorted_depth, depth - sorted_depth)
        rank_pairs = rank * (n_tokens + 1)
        rank_pairs[:-shift] += rank[shift:] + 1
        _, rank = np.unique(rank_pairs, return_inverse=True)
        sorted_depth += shift
    rank, suffixes = np.divmod(np.sort(rank * n_tokens + np.arange(n_tokens)), n_tokens)
    return suffixes, get_group_offsets(rank)


def count_streams_sharing_ngrams(
    tokens: np.ndarray,
    stream_offsets: np.ndarray,
    min_length: int,
    external_counts: np.ndarray | int = 0,
) -> np.ndarray:
    """For each token, return the maximum number of streams that share an n-gram covering it.

    N-grams have ``min_length`` tokens, and repeats within a stream count once. ``tokens`` holds the
    concatenated streams. ``external_counts`` gives, for each token, the number of additional
    streams that contain the n-gram starting there.
    """
    suffixes, group_offsets = build_suffix_array(tokens, min_length)
    stream_idx = offsets_to_parent_indices(stream_offsets)[suffixes]
    is_new_stream = np.diff(stream_idx, prepend=-1) != 0
    is_new_stream[group_offsets[:-1]] = True
    in_bounds = suffixes + min_length <= stream_offsets[stream_idx + 1]
    ngram_counts = np.empty(len(tokens), np.int32)
    ngram_counts[suffixes] = (
        np.repeat(
            range_sums(is_new_stream & in_bounds, group_offsets), np.diff(group_offsets)
        )
        * in_bounds
    )
    ngram_counts = ngram_counts + external_counts
    max_counts = np.maximum(ngram_counts, 1)
    for shift in range(1, min_length):
        np.maximum(max_counts[shift:], ngram_counts[:-shift], out=max_counts[shift:])
    return max_counts
