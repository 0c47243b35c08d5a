"""Top-k maximum inner product search over dense vectors.

Items that do not fit in one block are indexed by ``cells``. Each query first probes its most
promising block to get a score threshold, then probes only the blocks that can reach that threshold.

When norms vary, the largest-norm items resolve most queries. They are searched first as a single
block, and only queries whose results a smaller-norm item could still improve use the index.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    broadcast,
    col,
    count,
    explode,
    lit,
    size,
    struct,
    xxhash64,
)

from reelrank.functions.scores import UNBOUNDED, ranking_order, clip
from reelrank.operators.joins import lookup
from reelrank.operators.ranking import dedupe_first, top_k
from reelrank.operators.search import cells
from reelrank.operators.search.balance import BOUND_SLACK, fit_balancing_transform
from reelrank.operators.search.scan import SCORE_SLACK, Matches, Scan, Tile, with_offset
from reelrank.operators.tiles import normalize_rows, gram_matrix, slice_rows, to_matrix
from reelrank.runtime import (
    checkpoint,
    materialize,
    store_with_count,
    store_with_metrics,
    run_concurrently,
)

# Approximate number of vector elements per block.
BLOCK_NUMBERS = 2**22

# For exact search, an index with fewer small cells than this costs more than it saves.
MIN_CELLS = 64

# Among items with identical vectors, only the first k + SPARE_COPIES are indexed. The rest are
# searched only for queries that exclude more than SPARE_COPIES of them. Small inputs skip this step.
SPARE_COPIES = 128
MAX_UNCHECKED_DUPLICATES = 32_768

# Relative error of the norm cutoff; the largest-norm block may be underfilled by twice this fraction.
_CUT_ERROR = 0.01

_QUERIES_PER_PASS = 2_048
_INITIAL_STRIPE_SIZE = 512
_MAX_STRIPE_SIZE = 8_192


def root_sized(n_items: int) -> int:
    """Return a ``cell_size`` at which cell count and size both grow as ``sqrt(n_items)``."""
    return max(64, 8 * math.isqrt(n_items))


def dense_top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    excluded: DataFrame | None = None,
    bounds: tuple[float, float] = UNBOUNDED,
    stretch: float = 1.0,
    cell_size: Callable[[int], int] | None = None,
) -> DataFrame:
    """Return the top ``k`` items per query by ``offset + dot product``, clipped to ``bounds``.

    ``offset`` is an optional column of ``queries``. ``cell_size`` maps the item count to a smaller
    block size, which helps when norms are equal and nothing can be pruned within a block.

    The result is exact unless ``stretch`` is greater than 1. In that case the index is used at any
    input size, and query-to-cell distances are multiplied by ``stretch``. In high dimensions few
    items lie right on a cell boundary, so this prunes most cells with little loss of recall.
    """
    (queries, n_queries), (items, item_stats) = run_concurrently(
        queries.sparkSession,
        lambda: store_with_count(queries, checkpoint),
        lambda: store_with_metrics(
            items, checkpoint, n=count("*"), width=F.max(size("vector"))
        ),
    )
    n_items = item_stats["n"]
    dim = item_stats["width"] or 1
    max_block_size = BLOCK_NUMBERS // dim
    scan = Scan(_score_tile, k, excluded, bounds, vector_bytes=8 * dim)

    def search(
        query_df: DataFrame, query_count: int, item_df: DataFrame, item_count: int
    ) -> DataFrame:
        block_size = (
            min(max_block_size, cell_size(item_count)) if cell_size else max_block_size
        )
        if item_count <= (
            min(max_block_size, MIN_CELLS * block_size) if stretch == 1 else 0
        ):
            return scan.one_block(query_df, query_count, item_df)

        def search_index(
            scan: Scan, query_df: DataFrame, item_df: DataFrame, item_count: int
        ) -> DataFrame:
            index = cells.build(
                query_df,
                item_df,
                (item_count, dim),
                block_size,
                max_block_size,
                bounds[1],
            )
            return _search_cells(scan, query_df, *index, stretch)

        if cell_size or stretch != 1:
            return search_index(scan, query_df, item_df, item_count)
        return _search_largest_norms_first(
            scan, query_df, query_count, item_df, (item_count, dim), search_index
        )

    if n_items <= min(max_block_size, MAX_UNCHECKED_DUPLICATES):
        return search(queries, n_queries, items, n_items)

    hashed_items = items.withColumn(
        "_copy_key", struct(xxhash64("vector"), F.hash("vector"))
    )
    retained_items = top_k(hashed_items, "_copy_key", ["item_id"], k + SPARE_COPIES)
    retained_items, n_retained = store_with_count(retained_items, checkpoint)
    matches = search(queries, n_queries, retained_items[items.columns], n_retained)
    if n_retained == n_items or excluded is None:
        return matches
    fallback_queries, n_fallback = store_with_count(
        _queries_needing_duplicates(queries, retained_items, excluded, k)
    )
    if not n_fallback:
        return matches
    dropped_duplicates = items.join(
        retained_items.select("item_id"), "item_id", "left_anti"
    )
    fallback_matches = search(
        fallback_queries, n_fallback, dropped_duplicates, n_items - n_retained
    )
    return scan.merge(matches.unionByName(fallback_matches))


def _search_largest_norms_first(
    scan: Scan,
    queries: DataFrame,
    n_queries: int,
    items: DataFrame,
    shape: tuple[int, int],
    search_remaining: Callable[[Scan, DataFrame, DataFrame, int], DataFrame],
) -> DataFrame:
    """Search one block of the largest-norm items, then the remaining items for unresolved queries."""
    n_items, dim = shape
    gram_matrices = run_concurrently(
        items.sparkSession,
        lambda: gram_matrix(queries, "vector", dim, of_directions=True),
        lambda: gram_matrix(items, "vector", dim),
    )
    query_norm, item_norm = map(_norm_in_basis, fit_balancing_transform(*gram_matrices))
    block_fraction = BLOCK_NUMBERS / (n_items * dim)
    items_with_norm = items.withColumn("_length", item_norm)
    quantile_error = block_fraction * _CUT_ERROR
    (norm_cutoff,) = items_with_norm.approxQuantile(
        "_length", [1 - block_fraction + quantile_error], quantile_error
    )
    top_norm_items = items_with_norm.filter(col("_length") > norm_cutoff).drop(
        "_length"
    )
    top_norm_items, n_top_norm = store_with_count(top_norm_items, checkpoint)

    upper_bound = clip(
        col("offset") + query_norm * norm_cutoff * (1 + BOUND_SLACK), scan.bounds
    )
    query_df = with_offset(queries).withColumn("elsewhere", upper_bound)
    first_pass = materialize(scan.one_block(query_df, n_queries, top_norm_items))
    final_matches = first_pass.filter("is_final").drop("is_final")
    unresolved_ids = queries.select("query_id").join(
        final_matches.filter("rank = 1"), "query_id", "left_anti"
    )
    unresolved_ids, n_unresolved = store_with_count(unresolved_ids)
    if not n_unresolved:
        return final_matches
    if scan.excluded is not None:
        unresolved_exclusions = lookup(
            scan.excluded, unresolved_ids, "query_id", "left_semi"
        )
        scan = replace(
            scan, excluded=materialize(unresolved_exclusions["query_id", "item_id"])
        )
    query_df = checkpoint(queries.join(unresolved_ids, "query_id", "left_semi"))
    remaining_items = items.join(
        broadcast(top_norm_items.select("item_id")), "item_id", "left_anti"
    )
    second_pass = search_remaining(
        scan, query_df, remaining_items, n_items - n_top_norm
    )
    merged = scan.merge(
        first_pass.filter("NOT is_final").drop("is_final").unionByName(second_pass)
    )
    return final_matches.unionByName(merged)


def _norm_in_basis(basis: np.ndarray) -> Column:
    @arrow_udf("double")
    def compute_norm(vectors: pa.Array) -> pa.Array:
        return pa.array(np.linalg.norm(to_matrix(vectors) @ basis, axis=1))

    return compute_norm("vector")


def _queries_needing_duplicates(
    queries: DataFrame, retained_items: DataFrame, excluded: DataFrame, k: int
) -> DataFrame:
    """Return queries that exclude so many retained duplicates that a dropped one could rank."""
    capped_keys = retained_items.filter(col("rank") == k + SPARE_COPIES).select(
        "_copy_key"
    )
    duplicates = materialize(
        retained_items["item_id", "_copy_key"].join(capped_keys, "_copy_key")
    )
    excluded_duplicates = (
        lookup(excluded, duplicates, "item_id")
        .select("query_id", *duplicates.columns)
        .distinct()
    )
    over_limit = (
        excluded_duplicates.groupBy("query_id", "_copy_key")
        .count()
        .filter(col("count") > SPARE_COPIES)
    )
    return queries.join(over_limit, "query_id", "left_semi")


def _search_cells(
    scan: Scan,
    queries: DataFrame,
    indexed_items: DataFrame,
    cell_index: cells.CellIndex,
    stretch: float,
) -> DataFrame:
    """Search the index in two passes, routing queries with their vectors and merging only at the end."""

    def checkpoint_routes(routed: DataFrame) -> tuple[DataFrame, int]:
        routed, metrics = store_with_metrics(
            routed, checkpoint, n=F.sum(size("blocks"))
        )
        return routed.drop("floor_item"), metrics["n"] or 0

    def probe_blocks(routed: DataFrame, n_probes: int) -> DataFrame:
        probes = routed.withColumn("block", explode("blocks")).drop("blocks")
        return scan.blocks(probes, n_probes, queries, indexed_items)

    floor_defaults = {"floor": -math.inf, "floor_item": 0}
    initial_queries = queries.withColumns(
        {name: lit(value) for name, value in floor_defaults.items()}
    )
    select_blocks = partial(cells.most_promising, ceiling=scan.bounds[1])
    routed, n_first_probes = checkpoint_routes(
        cells.route_queries(initial_queries, cell_index, select_blocks)
    )
    first_pass = materialize(probe_blocks(routed, n_first_probes))

    kth_matches = first_pass.filter(col("rank") == scan.k)[
        "query_id", "score", "item_id"
    ]
    thresholds = dedupe_first(
        kth_matches, "query_id", ranking_order("score", "item_id")
    )
    probed = routed.drop("floor").withColumnRenamed("blocks", "visited")
    probed = probed.join(
        thresholds.toDF("query_id", *floor_defaults), "query_id", "left"
    ).fillna(floor_defaults)
    select_blocks = partial(cells.within_reach, bounds=scan.bounds, stretch=stretch)
    pending = cells.route_queries(probed, cell_index, select_blocks)
    pending = pending.withColumn("blocks", array_except("blocks", "visited")).drop(
        "visited"
    )
    rerouted, n_second_probes = checkpoint_routes(pending.filter(size("blocks") > 0))
    return scan.merge(
        first_pass.unionByName(probe_blocks(rerouted, n_second_probes))
        if n_second_probes
        else first_pass
    )


def _score_tile(tile: Tile) -> Iterator[Matches]:
    """Scan items by descending norm, stopping early for a query once the remaining norms are too small.

    A query whose k-th score is at the upper bound can only improve through ties with lower ids. If
    there are fewer of those than remaining large-norm items, it restarts in id order and stops
    after k ties.
    """
    queries = to_matrix(tile.queries["vector"])
    items = to_matrix(tile.items["vector"])
    query_norms, item_norms = _balanced_norms(queries, items)
    norm_order = np.argsort(-item_norms, kind="stable")
    norm_for_max_score = (tile.bounds[1] - tile.offsets) / np.maximum(
        query_norms, BOUND_SLACK
    )
    n_large_norm_items = np.searchsorted(-item_norms[norm_order], -norm_for_max_score)
    use_id_order = np.zeros(len(queries), bool)

    def can_improve_by_norm(start: int) -> np.ndarray:
        is_at_max_score = tile.floors >= tile.bounds[1]
        use_id_order[
            is_at_max_score & (tile.kth_items < n_large_norm_items - start)
        ] = True
        upper_bounds = tile.offsets + query_norms * item_norms[norm_order[start]]
        return (
            upper_bounds.clip(*tile.bounds) > tile.floors - SCORE_SLACK
        ) & ~use_id_order

    def search(wanted: np.ndarray, order: np.ndarray, can_improve: Callable) -> Matches:
        return Matches.of(
            _scan_in_order(tile, queries, items, wanted, order, can_improve)
        )

    matches = search(np.arange(len(queries)), norm_order, can_improve_by_norm)
    yield matches.pick(~use_id_order[matches.queries])
    tile.kth_items += 1
    id_order = np.arange(len(items))
    yield search(
        np.flatnonzero(use_id_order), id_order, lambda start: start < tile.kth_items
    )


def _scan_in_order(
    tile: Tile,
    queries: np.ndarray,
    items: np.ndarray,
    wanted: np.ndarray,
    order: np.ndarray,
    can_improve: Callable[[int], np.ndarray],
) -> Iterator[Matches]:
    """Score the ``wanted`` query rows against progressively larger stripes of items in ``order``.

    ``can_improve(start)`` returns a mask of the queries that items from ``start`` on could improve.
    """
    item_positions = np.argsort(order)

    def score_stripe(pending: np.ndarray, start: int, end: int) -> Iterator[Matches]:
        stripe = np.ascontiguousarray(items[order[start:end]].T)
        for rows in slice_rows(pending, end - start):
            dots = queries[rows] @ stripe
            row_indices, excluded = tile.exclusions(rows)
            in_stripe = (start <= item_positions[excluded]) & (
                item_positions[excluded] < end
            )
            dots[
                row_indices[in_stripe], item_positions[excluded[in_stripe]] - start
            ] = -np.inf
            yield tile.contenders(rows, order[start:end], dots)

    for pending in np.array_split(wanted, len(wanted) // _QUERIES_PER_PASS + 1):
        best, start = Matches(), 0
        while len(pending) and start < len(items):
            is_active = can_improve(start)
            yield best.pick(~is_active[best.queries])
            pending, best = pending[is_active[pending]], best.pick(
                is_active[best.queries]
            )
            end = start + min(max(_INITIAL_STRIPE_SIZE, 2 * start), _MAX_STRIPE_SIZE)
            best = tile.keep_best(
                Matches.of([best, *score_stripe(pending, start, end)])
            )
            start = end
        yield best


def _balanced_norms(
    queries: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and item norms whose products bound the dot products more tightly than L2 norms."""
    unit_queries, _ = normalize_rows(queries)
    query_basis, item_basis = fit_balancing_transform(
        unit_queries.T @ unit_queries, items.T @ items
    )

    def compute_norms(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
        batches = slice_rows(vectors, len(basis))
        return np.concatenate(
            [np.linalg.norm(batch @ basis, axis=1) for batch in batches]
        )

    return compute_norms(queries, query_basis) * (1 + BOUND_SLACK), compute_norms(
        items, item_basis
    )
