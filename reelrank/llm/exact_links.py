"""Counts exact similarity links within components of similar sets, without materializing pairs.

Each set is delta-encoded as its symmetric difference from the consensus of its component. The delta
is small for a near-duplicate and preserves the difference between any two sets. Core sets are so
close to the consensus that any two of them must be linked, so they are only counted and a tight
cluster of near-duplicates takes linear work regardless of its size. Distant sets have so many unique
differences that no two of them can be linked, such as texts that only share a passage, so they are
not compared with each other either. All other pairs are compared in tiles of bounded size. Each tile
emits link counts and enough edges to preserve the connectivity of its links.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    count,
    expr,
    pmod,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from reelrank.llm.batches import to_byte_buffer, map_groups
from reelrank.llm.shingles import compute_intersection_sizes, compute_shingle_sets
from reelrank.operators.graph import local_connected_components
from reelrank.operators.joins import lookup
from reelrank.runtime import materialize, store_with_count

# Approximate size limits per block. A task holds one or two blocks of a component.
SETS_PER_BLOCK = 1_024
SHINGLES_PER_BLOCK = 2**20

# The consensus contains the shingles found in a majority of about this many sampled sets.
CONSENSUS_SAMPLE_SIZE = 16

_OUTER, _CORE, _DISTANT = _KINDS = range(3)
_N_DIFFERENCES_SQL = "length(difference) / 8"


def assign_blocks(sets: DataFrame) -> DataFrame:
    """Add the ``blocks`` that need the text of each ``(node, component, size)``, primary first."""
    counts = sets.groupBy("component").agg(
        _n_blocks("size"), count("*").alias("n_sets")
    )
    primary = array(pmod(xxhash64("node"), "n_blocks"))
    is_sampled = pmod(F.hash("node"), ceil(col("n_sets") / CONSENSUS_SAMPLE_SIZE)) == 0
    blocks = when(
        is_sampled, array_union(primary, expr("sequence(0, n_blocks - 1)"))
    ).otherwise(primary)
    with_counts = lookup(sets, counts, "component")
    return with_counts.select(
        *sets.columns, is_sampled.alias("votes"), blocks.alias("blocks")
    )


def count_links(assigned_sets: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return partial counts ``(node, n_links, partner)`` from each set's ``text`` and ``copies``.

    A link counts once per copy of the other set, and ``partner`` is a set in the same cluster.
    """
    exploded = assigned_sets.select(
        "*", posexplode("blocks").alias("visit", "block")
    ).drop("blocks")
    differences = map_groups(
        exploded.withColumn("block", xxhash64("component", "block")),
        "block",
        lambda batch, bounds: _delta_encode_sets(batch, bounds, width, threshold),
        "node long, component long, copies long, size long, is_core boolean, difference binary",
    )
    differences = materialize(differences)
    return _count_core_links(differences).union(
        _pair_non_core_blocks(differences, threshold)
    )


def _n_blocks(n_shingles: str, condition: str = "true") -> Column:
    set_count = f"count_if({condition})"
    shingle_count = f"sum(if({condition}, {n_shingles}, 0))"
    required_blocks = f"greatest({set_count} / {SETS_PER_BLOCK}, {shingle_count} / {SHINGLES_PER_BLOCK})"
    return expr(f"ceil({required_blocks})").alias("n_blocks")


def _count_core_links(differences: DataFrame) -> DataFrame:
    core_sets = differences.filter("is_core")["node", "component", "copies"]
    totals = core_sets.groupBy("component").agg(F.sum("copies"), F.min("node"))
    linked = lookup(
        core_sets, totals.toDF("component", "all_copies", "partner"), "component"
    )
    return linked.selectExpr("node", "all_copies - copies n_links", "partner").filter(
        "n_links > 0"
    )


def _with_kinds(differences: DataFrame, threshold: float) -> DataFrame:
    """Add a ``kind`` to each set that can have a link. Only large components have distant sets.

    Two linked sets differ in at most a fixed fraction of their combined size, and a difference
    unique to one set counts against all of its pairs. A set's ``slack`` is its share of that budget
    minus its unique differences, so two sets can be linked only if their slacks sum to 0 or more.
    """
    default_kind = f"if(is_core, {_CORE}, {_OUTER})"
    counts = differences.groupBy("component").agg(
        _n_blocks(_N_DIFFERENCES_SQL, "NOT is_core")
    )
    large_components, n_large = store_with_count(
        counts.filter("n_blocks > 1").select("component")
    )
    if not n_large:
        return differences.withColumn("kind", expr(default_kind))
    members = lookup(differences, large_components, "component")
    positions = members.filter("length(difference) > 0").selectExpr(
        "*", "explode(sequence(1, length(difference), 8)) AS at"
    )
    by_shingle = positions.groupBy(
        "component", expr("xxhash64(substr(difference, at, 8))")
    )
    singletons = by_shingle.agg(
        F.min("node").alias("node"), count("*").alias("n")
    ).filter("n = 1")
    budget = col("size") * ((1 - threshold) / (1 + threshold)) + 1e-6
    slacks = members["node", "component", "size"].join(
        singletons.groupBy("node").count(), "node", "left"
    )
    slacks = materialize(slacks.withColumn("slack", budget - zeroifnull("count")))
    max_slacks = materialize(
        slacks.groupBy("component").agg(F.max("slack").alias("most"))
    )
    return (
        differences.join(
            lookup(slacks, max_slacks, "component")["node", "slack", "most"],
            "node",
            "left",
        )
        .filter("slack IS NULL OR slack + most >= 0")
        .withColumn(
            "kind", expr(f"if(slack < 0 AND NOT is_core, {_DISTANT}, {default_kind})")
        )
    )


def _pair_non_core_blocks(differences: DataFrame, threshold: float) -> DataFrame:
    """Compare block pairs within each component, skipping core-core and distant-distant pairs."""
    sets = _with_kinds(differences, threshold)
    blocks_per_kind = (
        _n_blocks(_N_DIFFERENCES_SQL, f"kind = {kind}") for kind in _KINDS
    )
    counts = materialize(
        sets.groupBy("component").agg(array(*blocks_per_kind).alias("n_blocks"))
    )
    other_kinds = posexplode("n_blocks").alias("met", "n_met")
    paired = lookup(sets, counts, "component").select("*", other_kinds)
    paired = paired.filter(f"n_met > 0 AND (met != kind OR kind = {_OUTER})")
    block = f"kind + {len(_KINDS)} * pmod(xxhash64(node), n_blocks[kind]) AS block"
    other_blocks = (
        f"explode(sequence(met, {len(_KINDS)} * n_met - 1, {len(_KINDS)})) AS other"
    )
    tiles = paired.selectExpr("*", block, other_blocks).selectExpr(
        "xxhash64(component, least(block, other), greatest(block, other)) AS tile",
        "int(sign(block - other)) AS side",
        *("node", "copies", "size", "difference"),
    )
    return map_groups(
        tiles,
        "tile",
        lambda batch, bounds: _compare(batch, bounds, threshold),
        "node bigint, n_links bigint, partner bigint",
    )


def _delta_encode_sets(
    batch: pa.RecordBatch, bounds: np.ndarray, width: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Encode each set as its symmetric difference from the consensus, and flag the core sets.

    Two sets that each lack m of the C consensus shingles and add e others have a Jaccard index of
    at least (C - 2m) / (C + 2e).
    """
    is_sampled = batch["votes"].to_numpy(zero_copy_only=False)
    is_core = []
    differences = []
    for start, end in pairwise(bounds.tolist()):
        shingles, offsets = compute_shingle_sets(batch["text"][start:end], width)
        sampled_shingles = shingles[np.repeat(is_sampled[start:end], np.diff(offsets))]
        candidates, counts = np.unique(sampled_shingles, return_counts=True)
        consensus = candidates[2 * counts > is_sampled[start:end].sum()]
        for shingle_set in np.split(shingles, offsets[1:-1]):
            difference = np.setxor1d(shingle_set, consensus, assume_unique=True)
            n_added = (len(difference) + len(shingle_set) - len(consensus)) // 2
            min_intersection = len(consensus) - 2 * (len(difference) - n_added)
            is_core.append(
                min_intersection / (len(consensus) + 2 * n_added) >= threshold
            )
            differences.append(difference.tobytes())
    columns = {name: batch[name] for name in ("node", "component", "copies", "size")}
    encoded = pa.record_batch(columns | {"is_core": is_core, "difference": differences})
    yield encoded.filter(batch["visit"].to_numpy() == 0)


def _compare(
    batch: pa.RecordBatch, bounds: np.ndarray, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within single-block tiles, and cross-block pairs in two-block tiles."""
    nodes, copies, sizes, sides = (
        batch[n].to_numpy() for n in ("node", "copies", "size", "side")
    )
    data, offsets = to_byte_buffer(batch["difference"])
    shingles, offsets = data.view(np.uint64), offsets // 8
    n_links = np.zeros_like(copies)
    partners = nodes.copy()
    for start, end in pairwise(bounds.tolist()):
        left, right = (
            start + np.flatnonzero(sign * sides[start:end] >= 0) for sign in (-1, 1)
        )
        lengths = [offsets[rows + 1] - offsets[rows] for rows in (left, right)]
        distances = np.add.outer(*lengths) - 2 * compute_intersection_sizes(
            shingles, offsets, left, right
        )
        size_sums = np.add.outer(sizes[left], sizes[right])
        rows, columns = np.nonzero(
            (size_sums - distances) / (size_sums + distances) >= threshold
        )
        edges = np.stack([left[rows], right[columns]])[
            :, (rows < columns) | (sides[start] != 0)
        ]
        np.add.at(n_links, edges.ravel(), copies[edges[::-1].ravel()])
        linked, roots = local_connected_components(*edges)
        partners[linked] = nodes[roots]
    link_counts = pa.record_batch(
        {"node": nodes, "n_links": n_links, "partner": partners}
    )
    yield link_counts.filter(n_links > 0)
