"""Counts how many token streams contain each n-gram, for streams partitioned into groups.

Each group partitions its counts into buckets by n-gram hash. Each bucket sums the counts and gives
every group the total from the other groups. With as many buckets as groups, a bucket is about the
size of a group.

Nearly every word starts a unique n-gram, so the shuffled data is kept compact: hashes are truncated
to the bits needed for the amount of text, then sorted, delta-encoded and compressed.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from reelrank.llm.batches import (
    compress,
    decompressed,
    get_group_offsets,
    map_groups,
    lengths_to_offsets,
)
from reelrank.llm.hashing import hash_windows

BUCKETED_COUNTS_SCHEMA = "scope bigint, bucket bigint, group bigint, counts binary"

# Fewer than one in 2 ** EXTRA_HASH_BITS n-grams collides with another n-gram in the same scope.
EXTRA_HASH_BITS = 24


def hash_ngrams(tokens: np.ndarray, ngram_size: int, max_ngrams: int) -> np.ndarray:
    """Hash the n-gram starting at each token, for a scope of at most ``max_ngrams`` n-grams."""
    return (hash_windows(tokens, ngram_size) >> (64 - _hash_bits(max_ngrams))).view(
        np.int64
    )


def bucket_ngram_counts(
    streams: list[np.ndarray], max_ngrams: int, scope: int, group: int, n_buckets: int
) -> pa.RecordBatch:
    """Count and bucket the n-gram hashes of a group's streams as ``BUCKETED_COUNTS_SCHEMA`` rows.

    Groups with the same ``scope`` are counted together.
    """
    distinct_hashes = [
        hashes[get_group_offsets(hashes)[:-1]] for hashes in map(np.sort, streams)
    ]
    hashes, counts = np.unique(np.concatenate(distinct_hashes), return_counts=True)
    buckets = hashes // (2 ** _hash_bits(max_ngrams) // n_buckets + 1)
    offsets = get_group_offsets(buckets)
    columns = {
        "scope": np.full(len(offsets) - 1, scope),
        "bucket": buckets[offsets[:-1]],
        "group": np.full(len(offsets) - 1, group),
        "counts": [
            _pack(hashes[start:end], counts[start:end])
            for start, end in pairwise(offsets)
        ],
    }
    return pa.record_batch(columns)


def count_in_other_groups(bucketed_counts: DataFrame) -> DataFrame:
    """Return ``(group, counts)``: each group's shared n-grams and their stream counts in other groups."""

    def aggregate_buckets(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        return (_sum_bucket(batch[start:end]) for start, end in pairwise(offsets))

    buckets = bucketed_counts.withColumn("bucket", xxhash64("scope", "bucket")).drop(
        "scope"
    )
    return map_groups(
        buckets, "bucket", aggregate_buckets, "group bigint, counts binary"
    ).dropna()


def lookup_ngram_counts(group_counts: pa.Table, query_hashes: np.ndarray) -> np.ndarray:
    """Look up each hash's count in one group's ``count_in_other_groups`` rows, defaulting to 0."""
    unpacked = map(_unpack_counts, group_counts["counts"].to_pylist())
    hashes, counts = np.hstack([np.empty((2, 0), np.int64), *unpacked])
    indices = (
        pc.index_in(query_hashes, pa.array(hashes)).fill_null(len(hashes)).to_numpy()
    )
    return np.append(counts, 0)[indices]


def _hash_bits(max_ngrams: int) -> int:
    return min(63, max_ngrams.bit_length() + EXTRA_HASH_BITS)


def _pack(hashes: np.ndarray, counts: np.ndarray) -> bytes:
    """Compress delta-encoded sorted hashes and their counts, byte-shuffled as most bytes are zero."""
    values = np.column_stack([np.diff(hashes, prepend=0), counts]).astype("<i8")
    return compress(values.view(np.uint8).T.tobytes())


def _unpack_counts(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(decompressed(packed), np.uint8).reshape(16, -1)
    deltas, counts = byte_planes.T.copy().view("<i8").T
    return np.stack([deltas.cumsum(), counts])


def _sum_bucket(batch: pa.RecordBatch) -> pa.RecordBatch:
    unpacked = [*map(_unpack_counts, batch["counts"].to_pylist())]
    hashes, counts = np.hstack(unpacked)
    _, inverse = np.unique(hashes, return_inverse=True)
    other_counts = np.bincount(inverse, counts).astype(np.int64)[inverse] - counts
    shared_idx = np.flatnonzero(other_counts)
    split_points = shared_idx.searchsorted(
        lengths_to_offsets([part.shape[1] for part in unpacked])[1:-1]
    )
    packed = [
        _pack(hashes[idx], other_counts[idx]) if len(idx) else None
        for idx in np.split(shared_idx, split_points)
    ]
    return pa.record_batch(
        {"group": batch["group"], "counts": pa.array(packed, pa.binary())}
    )
