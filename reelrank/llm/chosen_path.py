"""Chosen Path set similarity search (Christiani, Pagh and Sivertsen 2018).

Each run starts with all sets in one bucket. A bucket samples 1 / threshold MinHash sketch positions
on average and partitions its sets by the shingle at each position, so a similar pair shares at
least one child bucket in expectation. Small buckets are compared by brute force and large buckets
are split recursively. Runs are repeated until, given the depth they reached, a pair at the
threshold is found with the target recall. Deep runs need many repetitions, so they only process the
few sets that shallow runs leave in large buckets, such as texts that share a long passage.

Pairs are never materialized: each task emits only enough edges to connect its candidates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from reelrank.llm.batches import (
    to_byte_buffer,
    map_groups,
    lengths_to_offsets,
    offsets_to_parent_indices,
    range_sums,
)
from reelrank.llm.hashing import GOLDEN_RATIO_64, mix64
from reelrank.llm.shingles import SKETCH_SIZE, SKETCH_DTYPE
from reelrank.operators.graph import local_connected_components
from reelrank.operators.joins import lookup
from reelrank.operators.tiles import expand_ranges
from reelrank.runtime import materialize, store_with_metrics

# A set's path is independent of other sets, so several splits can share one shuffle.
SPLITS_PER_SHUFFLE = 3
SHALLOW_LEVELS = 3

# Fraction of the false negative budget allotted to comparing sketches instead of full sets.
SKETCH_FALSE_NEGATIVE_RATE = 0.001


@dataclass(frozen=True)
class SearchConfig:
    """Search settings: pairs at the Jaccard ``threshold`` are found with probability >= ``recall``."""

    threshold: float = 0.8
    recall: float = 0.999
    small_bucket: int = 256
    seed: int = 0

    def __post_init__(self):
        if not (0.2 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must be from 0.2 to 1, and recall between 0 and 1"
            )

    def agreement_odds(self) -> np.ndarray:
        """Return the distribution of matching sketch positions for a pair at the threshold."""
        n_matches = np.arange(SKETCH_SIZE + 1)
        coefficients = np.array([math.comb(SKETCH_SIZE, n) for n in n_matches], float)
        return (
            coefficients
            * self.threshold**n_matches
            * (1 - self.threshold) ** (SKETCH_SIZE - n_matches)
        )

    def min_agreement(self) -> int:
        """Return the minimum number of matching sketch positions for a candidate pair."""
        miss_budget = SKETCH_FALSE_NEGATIVE_RATE * (1 - self.recall)
        return int(np.searchsorted(self.agreement_odds().cumsum(), miss_budget))

    def miss_odds(self, n_levels: int) -> np.ndarray:
        """Return the miss probability of one ``n_levels`` run, indexed by sketch match count."""
        base_samples, extra_prob = divmod(1 / self.threshold, 1)
        similarity = np.linspace(0, 1, SKETCH_SIZE + 1)
        miss_prob = np.zeros(SKETCH_SIZE + 1)
        for _ in range(n_levels * SPLITS_PER_SHUFFLE):
            branch_miss_prob = 1 - similarity + similarity * miss_prob
            miss_prob = branch_miss_prob**base_samples * (
                1 - extra_prob + extra_prob * branch_miss_prob
            )
        miss_prob[: self.min_agreement()] = 1
        return miss_prob

    def runs_needed(self, n_levels: int, miss_prob: np.ndarray | float = 1.0) -> int:
        """Return the number of additional runs needed to stay within half the false negative budget.

        The budget is split evenly between shallow and deep runs.
        """
        weights = self.agreement_odds() * miss_prob
        run_miss_prob = self.miss_odds(n_levels)
        return next(
            n for n in count() if weights @ run_miss_prob**n <= (1 - self.recall) / 2
        )


def find_candidate_edges(sets: DataFrame, search: SearchConfig) -> DataFrame:
    """Return ``(source, target)`` edges that connect similar rows of ``sets (node, sketch)``."""
    sets = sets.select("node", "sketch")
    n_runs = search.runs_needed(SHALLOW_LEVELS)
    results = list(islice(_descend(sets, range(n_runs), search), SHALLOW_LEVELS))
    pending = results[-1].dropna(subset="path")
    if not pending.isEmpty():
        unresolved_sets = materialize(sets.join(pending, "node", "left_semi"))
        n_levels, miss_prob = 2 * SHALLOW_LEVELS, 1.0
        while extra_runs := search.runs_needed(n_levels, miss_prob):
            levels = list(
                _descend(unresolved_sets, range(n_runs, n_runs + extra_runs), search)
            )
            miss_prob *= search.miss_odds(len(levels)) ** extra_runs
            n_levels = len(levels) + 1
            n_runs = n_runs + extra_runs
            results = results + levels
    edges = reduce(DataFrame.union, results).dropna(subset="partner")
    return edges.selectExpr("node AS source", "partner AS target").distinct()


def _descend(sets: DataFrame, runs: range, search: SearchConfig) -> Iterator[DataFrame]:
    """Execute several runs together, yielding each level's candidate edges and pending paths."""

    def assign_initial_paths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        roots = mix64(
            np.array([search.seed * 2**32 + run + 1 for run in runs], np.uint64)
            * GOLDEN_RATIO_64
        )
        for batch in batches:
            rows = np.repeat(np.arange(len(batch)), len(roots))
            rows, paths = _split(
                rows, np.tile(roots, len(batch)), _unpack_sketches(batch), search
            )
            yield pa.record_batch({"node": batch["node"].take(rows), "path": paths})

    members = sets.mapInArrow(assign_initial_paths, "node bigint, path bigint")
    while True:
        result = map_groups(
            _tiles(members, search.small_bucket).join(sets, "node"),
            "tile",
            lambda batch, bounds: _process_buckets(batch, bounds, search),
            "node bigint, path bigint, partner bigint",
        )
        result, metrics = store_with_metrics(result, going_on=F.count("path"))
        yield result
        if not metrics["going_on"]:
            return
        members = result.dropna(subset="path").select("node", "path")


def _tiles(members: DataFrame, small_bucket: int) -> DataFrame:
    """Partition buckets with at least two sets into tiles of bounded size.

    A small bucket is a single tile. For a large bucket, up to four random members (the probes) are
    replicated to every tile, so all tiles make the same decision about the bucket.
    """
    hashes = [F.hash("path", "node", lit(seed)) for seed in range(2)]
    probe_hashes = [
        agg_fn(hash_col) for hash_col in hashes for agg_fn in (F.min, F.max)
    ]
    size = F.count("*")
    buckets = members.groupBy("path").agg(
        size.alias("size"),
        when(size > small_bucket, array(*probe_hashes)).alias("probes"),
    )
    shared_buckets = materialize(buckets.filter("size > 1"))
    is_probe = arrays_overlap("probes", array(*hashes))
    n_tiles = ceil(col("size") / small_bucket)
    tiles = when(is_probe, sequence(lit(0), n_tiles - 1))
    tiles = tiles.otherwise(array(pmod(xxhash64("node"), n_tiles)))
    return (
        lookup(members, shared_buckets, "path")
        .select(
            "node", "path", is_probe.alias("is_probe"), explode(tiles).alias("tile")
        )
        .withColumn("tile", xxhash64("path", "tile"))
    )


def _process_buckets(
    batch: pa.RecordBatch, bounds: np.ndarray, search: SearchConfig
) -> Iterator[pa.RecordBatch]:
    """Connect candidates in small buckets; split each large bucket or connect all of its members.

    Splitting cannot separate near-duplicates, so a large bucket with two similar probes goes to the
    exact comparison unsplit. The chance of this is roughly its fraction of similar pairs.
    """
    nodes = batch["node"].to_numpy()
    sketches = _unpack_sketches(batch)
    tile_ids = offsets_to_parent_indices(bounds)
    is_large = batch["is_probe"].is_valid().to_numpy(zero_copy_only=False)
    is_compared = batch["is_probe"].fill_null(True).to_numpy(zero_copy_only=False)
    compared_rows = np.flatnonzero(is_compared)
    min_agreement = search.min_agreement()
    pairs = [np.empty((2, 0), np.intp)]
    for pair_indices in _iter_pairs_within_ranges(
        lengths_to_offsets(range_sums(is_compared, bounds))
    ):
        rows = compared_rows[np.stack(pair_indices)]
        agreement = (sketches[rows[0]] == sketches[rows[1]]).sum(axis=1, dtype=np.uint8)
        pairs.append(rows[:, agreement >= min_agreement])
    sources, targets = np.hstack(pairs)

    similar_probe = np.full(len(bounds) - 1, -1)
    similar_probe[tile_ids[sources]] = sources
    hub = similar_probe[tile_ids]
    dense_rows = np.flatnonzero(is_large & (hub >= 0))
    ids, component_ids = local_connected_components(
        nodes[np.r_[sources, dense_rows]], nodes[np.r_[targets, hub[dense_rows]]]
    )
    yield _build_result_batch(
        ids[ids != component_ids], partner=component_ids[ids != component_ids]
    )

    sparse_rows = np.flatnonzero(is_large & (hub < 0))
    rows, paths = _split(
        sparse_rows,
        batch["path"].to_numpy().view(np.uint64)[sparse_rows],
        sketches,
        search,
    )
    yield _build_result_batch(nodes[rows], path=paths)


def _iter_pairs_within_ranges(
    offsets: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs within each range, in order of increasing distance."""
    indices = np.arange(offsets[-1])
    ends = np.repeat(offsets[1:], np.diff(offsets))
    for distance in range(1, np.diff(offsets).max(initial=0)):
        in_range = indices + distance < ends
        indices, ends = indices[in_range], ends[in_range]
        yield indices, indices + distance


def _split(
    rows: np.ndarray, paths: np.ndarray, sketches: np.ndarray, search: SearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each row into all the buckets it reaches after ``SPLITS_PER_SHUFFLE`` splits."""
    base_samples, extra_prob = divmod(1 / search.threshold, 1)
    for _ in range(SPLITS_PER_SHUFFLE):
        n_samples = int(base_samples) + (paths / 2.0**64 < extra_prob)
        sample_ids = expand_ranges(np.ones_like(n_samples), n_samples).astype(np.uint64)
        rows = np.repeat(rows, n_samples)
        hashes = mix64(np.repeat(paths, n_samples) + sample_ids * GOLDEN_RATIO_64)
        paths = mix64(hashes ^ sketches[rows, hashes % SKETCH_SIZE])
    return rows, paths.view(np.int64)


def _unpack_sketches(batch: pa.RecordBatch) -> np.ndarray:
    return (
        to_byte_buffer(batch["sketch"])[0].view(SKETCH_DTYPE).reshape(-1, SKETCH_SIZE)
    )


def _build_result_batch(nodes: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    nulls = pa.nulls(len(nodes), pa.int64())
    return pa.record_batch({"node": nodes, "path": nulls, "partner": nulls} | columns)
