"""Top-k dot product search over sparse vectors, stored as maps from term to positive weight.

Items that do not fit in one block go into an inverted index. With terms ordered from rare to
common, the score of two vectors whose rarest shared term is ``t`` is bounded by the product of their
suffix norms (``tail``): the L2 norms of their entries from ``t`` on (Anastasiu and Karypis 2014).
Common terms have small suffix norms, so a query scans their long posting lists only as far as its
score threshold (``floor``) requires.

Only short vectors are replicated in full to the blocks of their terms. Long vectors are scored from
their postings (``accumulate``), and near-duplicates are compared with their shared component
factored out (``families``).

If that would still replicate too much data, both sides are stored once in packs. Every query pack
then scans every item pack, with suffix-norm pruning inside the task (``pruning``).
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    map_keys,
    size,
    sqrt,
    struct,
    try_divide,
)

from reelrank.functions.scores import ranking_order, round_score
from reelrank.operators.joins import lookup
from reelrank.operators.ranking import first_free_positions, top_k, with_position
from reelrank.operators.search.accumulate import (
    DIFFERENT_FAMILY_CONDITION,
    ENTRY_BYTES,
    MAX_SHORT_TERMS,
    accumulated_matches,
    is_long,
)
from reelrank.operators.search.families import factor_families, find_candidate_members
from reelrank.operators.search.products import (
    iter_dot_product_slices,
    rowwise_dot_product,
)
from reelrank.operators.search.pruning import score_by_tails
from reelrank.operators.search.scan import (
    SCORE_SLACK,
    Matches,
    Packed,
    Scan,
    Tile,
    with_offset,
)
from reelrank.runtime import (
    checkpoint,
    in_waves,
    materialize,
    number_of_pieces,
    parallelism,
    store_with_count,
    store_with_metrics,
    run_concurrently,
    hash_wave_filters,
)

# Items are indexed once they no longer fit in one task, or brute force costs more than an index.
ONE_BLOCK_ENTRIES = 4_000_000
MAX_SINGLE_BLOCK_PAIRS = 2**32
POSTINGS_PER_BLOCK = 4_096

# The index replicates a vector once per term. Above this many replicated entries, use packs.
MAX_COPIED_ENTRIES = 2**25
ENTRIES_PER_PACK = 1_500_000

# Number of top-weighted entries used to compute a packed query's score threshold.
_TOP_WEIGHT_ENTRIES = 16

# Number of top-weighted entries whose candidate items set a factored query's score threshold.
_DISCRIMINATIVE_ENTRIES = 8

# Approximate maximum number of pairs whose partial scores are aggregated in one task.
_PAIRS_PER_TASK = 2_000_000


def sparse_top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    excluded: DataFrame | None = None,
    keep_zeros: bool = False,
    min_score: float = 0.0,
) -> DataFrame:
    """Return the exact top ``k`` items per query that score at least ``min_score``.

    Items that share no term with the query are eligible only if ``keep_zeros`` is set.
    """
    metrics = {"n": count("*"), "entries": F.sum(size("vector") + 1)}
    metrics["copied"] = F.sum(
        size("vector") * F.least(size("vector"), lit(MAX_SHORT_TERMS))
    )
    (queries, query_stats), (items, item_stats) = run_concurrently(
        queries.sparkSession,
        lambda: store_with_metrics(queries, checkpoint, **metrics),
        lambda: store_with_metrics(items, checkpoint, **metrics),
    )
    cutoff = min_score or (-np.inf if keep_zeros else SCORE_SLACK)
    n_queries = query_stats["n"]
    n_terms = min((query_stats["entries"] or 0) / max(n_queries, 1), MAX_SHORT_TERMS)
    scan = Scan(
        partial(_score_tile, least=cutoff),
        k,
        excluded,
        vector_bytes=n_terms * ENTRY_BYTES,
    )
    if (item_stats["entries"] or 0) <= ONE_BLOCK_ENTRIES and n_queries * item_stats[
        "n"
    ] <= MAX_SINGLE_BLOCK_PAIRS:
        return scan.one_block(queries, n_queries, items)

    padding = [_zero_score_padding(queries, items, k, excluded)] if cutoff < 0 else []
    use_packs = excluded is None and (item_stats["copied"] or 0) > MAX_COPIED_ENTRIES
    find_matches = _packed_matches if use_packs else _indexed_matches
    return _rank_matches(
        scan, [*find_matches(scan, queries, items, min_score), *padding]
    )


def _packed_matches(
    scan: Scan, queries: DataFrame, items: DataFrame, min_score: float
) -> Iterator[DataFrame]:
    """Like ``_indexed_matches``, but scan packs and use the index only among near-duplicates."""
    # Split both sides into enough packs to give every core a pair of them.
    min_packs = math.ceil(math.sqrt(parallelism(queries.sparkSession)))

    def pack(df: DataFrame, key: str, sizing_df: DataFrame) -> Packed:
        n_entries = sizing_df.agg(F.sum(size("vector") + 1)).first()[0] or 0
        return Packed.of(
            df, key, max(min_packs, math.ceil(n_entries / ENTRIES_PER_PACK))
        )

    def search_packs(
        query_df: DataFrame, floors: DataFrame, *item_packs: Packed
    ) -> Iterator[DataFrame]:
        extra_columns = {
            "floor": greatest("floor", lit(min_score or SCORE_SLACK)),
            "excluded": array().cast("array<bigint>"),
        }
        joined = with_offset(query_df).join(
            floors["query_id", "floor"], "query_id", "left"
        )
        query_packs = pack(joined.withColumns(extra_columns), "query_id", query_df)
        return (
            Scan(score_by_tails, scan.k, None).packs(query_packs, part)
            for part in item_packs
        )

    sorted_entries = (
        "sort_array(arrays_zip(map_values(vector), map_keys(vector)), false)"
    )
    top_entries = (
        f"inline(slice({sorted_entries}, 1, {_TOP_WEIGHT_ENTRIES})) AS (weight, term)"
    )
    postings = items.select("item_id", explode("vector").alias("term", "weight"))
    member_ids = find_candidate_members(queries, items, POSTINGS_PER_BLOCK // 4)
    if member_ids:
        (family_queries, queries), (family_items, items) = (
            [
                materialize(side.join(ids, ids.columns, how))
                for how in ("left_semi", "left_anti")
            ]
            for side, ids in zip((queries, items), member_ids)
        )
    item_packs = [pack(items, "item_id", items)]
    if member_ids:
        family_matches = _indexed_matches(scan, family_queries, family_items, min_score)
        family_matches = materialize(_rank_matches(scan, family_matches))
        yield family_matches
        kth_best = family_matches.filter(col("rank") == scan.k).withColumnRenamed(
            "score", "floor"
        )
        yield from search_packs(family_queries, kth_best, *item_packs)
        item_packs.append(pack(family_items, "item_id", family_items))
    floors = _partial_score_thresholds(
        scan, queries.selectExpr("query_id", top_entries), postings
    )
    yield from search_packs(queries, floors, *item_packs)


def _indexed_matches(
    scan: Scan, queries: DataFrame, items: DataFrame, min_score: float
) -> Iterator[DataFrame]:
    """Yield DataFrames of inverted-index matches whose union contains every query's top k."""
    query_postings, item_postings = _build_postings(queries, items)
    members = factor_families(
        queries, items, query_postings, item_postings, POSTINGS_PER_BLOCK // 4
    )
    if members:
        factored = [side.drop("family") for side in members]
        postings = _build_postings(*factored)
        floors = _kth_best_threshold(
            scan, _sample_exact_scores(*factored, *postings, scan.k)
        )
        family_matches = materialize(
            _rank_matches(scan, _search(scan, *factored, *postings, floors, min_score))
        )
        yield family_matches
        query_postings, item_postings = (
            side.drop("family").join(member_df[key, "family"], key, "left")
            for side, member_df, key in zip(
                (query_postings, item_postings), members, ("query_id", "item_id")
            )
        )
        item_postings = materialize(item_postings)
    floors = _partial_score_thresholds(
        scan, query_postings.filter("family IS NULL"), item_postings
    )
    if members:
        floors = floors.union(
            family_matches.filter(col("rank") == scan.k)["query_id", "score", "item_id"]
        )
    yield from _search(
        scan, queries, items, query_postings, item_postings, floors, min_score
    )


def _search(
    scan: Scan,
    queries: DataFrame,
    items: DataFrame,
    query_postings: DataFrame,
    item_postings: DataFrame,
    floors: DataFrame,
    min_score: float,
) -> Iterator[DataFrame]:
    """Yield the matches between short vectors, then those involving long vectors, if any exist."""
    query_postings = query_postings.join(
        floors.filter(col("floor") >= min_score), "query_id", "left"
    )
    min_tail = try_divide(col("floor") - SCORE_SLACK, "tail")
    query_postings = materialize(
        query_postings.fillna(min_score, ["floor"]).withColumn("min_tail", min_tail)
    )
    probes, placements = _route_by_term(
        query_postings.filter("NOT is_long"), item_postings.filter("NOT is_long")
    )
    block_items = placements.join(items.hint("merge"), "item_id")
    yield scan.blocks(*store_with_count(probes), queries, block_items)
    if (
        not query_postings.select("is_long")
        .union(item_postings.select("is_long"))
        .filter("is_long")
        .isEmpty()
    ):
        yield accumulated_matches(scan, queries, items, query_postings, item_postings)


def _rank_matches(scan: Scan, match_dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the matches, deduplicate query-item pairs and compute the final ranks."""
    return scan.merge_repeated(
        reduce(DataFrame.unionByName, (df.drop("rank") for df in match_dfs))
    )


def _route_by_term(
    query_postings: DataFrame, item_postings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return probes ``(query_id, block, floor)`` and placements ``(item_id, block)``.

    Blocks are contiguous ranges of the postings sorted by term and descending suffix norm, so a hot
    term spans many blocks and rare terms share one. A block that can at best tie with a query's k-th
    match is skipped if its ids are higher, which avoids comparing all pairs of equally similar texts.
    """
    term_bounds = query_postings.groupBy("term").agg(
        F.min("min_tail").alias("min_tail")
    )
    candidates = lookup(item_postings, term_bounds, "term").filter("tail >= min_tail")
    candidates = candidates.selectExpr(
        "term", "family AS item_family", "tail", "item_id"
    )
    index, _ = with_position(
        candidates, ["term", "item_family", desc("tail"), "item_id"]
    )
    index = index.withColumn("block", expr(f"position div {POSTINGS_PER_BLOCK}"))
    block_stats = index.groupBy("term", "item_family", "block").agg(
        F.max("tail").alias("max_tail"), F.min("item_id").alias("first_item")
    )
    can_improve = round_score(col("tail") * col("max_tail")) > round_score("floor")
    can_improve |= coalesce(col("first_item") <= col("floor_item"), lit(True))
    probes = lookup(query_postings, block_stats, "term").filter(
        f"max_tail >= min_tail AND {DIFFERENT_FAMILY_CONDITION}"
    )
    probes = probes.filter(can_improve)["query_id", "block", "floor"]
    return probes.distinct(), index["item_id", "block"].distinct()


def _build_postings(queries: DataFrame, items: DataFrame) -> list[DataFrame]:
    """Materialize query and item postings for terms found in any item, with a null ``family``."""
    terms = items.select(explode(map_keys("vector")).alias("term"))
    doc_freqs = materialize(terms.groupBy("term").agg(count("*").alias("holders")))

    def to_postings(vectors: DataFrame, key: str) -> DataFrame:
        entry = explode("vector").alias("term", "weight")
        entries = lookup(
            vectors.select(key, is_long().alias("is_long"), entry), doc_freqs, "term"
        )
        common_first = Window.partitionBy(key).orderBy(desc("holders"), "term")
        suffix_norm = sqrt(F.sum(col("weight") ** 2).over(common_first))
        return materialize(entries.withColumn("tail", suffix_norm)).selectExpr(
            "*", "bigint(NULL) family"
        )

    return run_concurrently(
        queries.sparkSession,
        lambda: to_postings(queries, "query_id"),
        lambda: to_postings(items, "item_id"),
    )


def _top_weight_postings(item_postings: DataFrame, k: int) -> DataFrame:
    top_postings = top_k(
        item_postings, "term", [F.abs("weight").desc(), "item_id"], 2 * k
    )
    return top_postings.selectExpr("term", "item_id", "weight AS item_weight")


def _partial_score_thresholds(
    scan: Scan, query_postings: DataFrame, item_postings: DataFrame
) -> DataFrame:
    """Apply ``_kth_best_threshold`` to partial scores from each query term's top-weighted postings.

    A term's postings are joined to the query as one array. The query-item pairs, which far outnumber
    the entries, are generated and ranked within a task and never shuffled.
    """
    postings = collect_list(struct("item_id", "item_weight")).alias("postings")
    posting_lists = materialize(
        _top_weight_postings(item_postings, scan.k).groupBy("term").agg(postings)
    )
    spark = query_postings.sparkSession
    n_pairs = 2 * scan.k * query_postings.count()
    waves = hash_wave_filters(spark, "query_id", n_pairs * ENTRY_BYTES / 2)
    n_tasks = number_of_pieces(
        spark, n_pairs // len(waves), POSTINGS_PER_BLOCK, _PAIRS_PER_TASK
    )

    def compute_thresholds(wave_filter: Column) -> DataFrame:
        joined = lookup(
            query_postings.filter(wave_filter)["query_id", "term", "weight"],
            posting_lists,
            "term",
        )
        partitioned = joined.drop("term").repartition(n_tasks, "query_id")
        pairs = partitioned.select("query_id", "weight", inline("postings"))
        partial_score = expr("sum(weight * item_weight) AS floor")
        return _kth_best_threshold(
            scan, pairs.groupBy("query_id", "item_id").agg(partial_score)
        )

    return in_waves(spark, waves, compute_thresholds)


def _sample_exact_scores(
    queries: DataFrame,
    items: DataFrame,
    query_postings: DataFrame,
    item_postings: DataFrame,
    k: int,
) -> DataFrame:
    """Score a few items per query exactly: with signed weights, partial sums are not lower bounds."""
    top_entries = top_k(
        query_postings,
        "query_id",
        [F.abs("weight").desc(), "term"],
        _DISCRIMINATIVE_ENTRIES,
    )
    candidates = lookup(
        top_entries["query_id", "term"], _top_weight_postings(item_postings, k), "term"
    )
    pairs = candidates["query_id", "item_id"]
    item_vectors = items.selectExpr("item_id", "vector AS partner")
    joined = lookup(pairs.distinct(), item_vectors, "item_id", costly=True).join(
        queries, "query_id"
    )
    return joined.select(
        "query_id", "item_id", rowwise_dot_product("vector", "partner").alias("floor")
    )


def _kth_best_threshold(scan: Scan, scores: DataFrame) -> DataFrame:
    """Return ``(query_id, floor, floor_item)``: the k-th best lower bound, which matches must beat."""
    if scan.excluded is not None:
        join_keys = ["query_id", "item_id"]
        scores = scores.join(
            scan.excluded.select(join_keys).distinct(), join_keys, "left_anti"
        )
    ranked = top_k(scores, "query_id", ranking_order("floor", "item_id"), scan.k)
    kth_best = ranked.filter(col("rank") == scan.k)
    return kth_best.selectExpr("query_id", "floor", "item_id AS floor_item")


def _zero_score_padding(
    queries: DataFrame, items: DataFrame, k: int, excluded: DataFrame | None
) -> DataFrame:
    """Return each query's first ``k`` non-excluded items with score 0, to pad short result lists."""
    ordered_items, n_items = with_position(items.drop("vector"), ["item_id"])
    query_rows = queries.drop("vector")
    if excluded is None:
        slots = query_rows.withColumn(
            "position", explode(expr(f"sequence(0L, {k - 1})"))
        )
    else:
        excluded_positions = lookup(
            excluded, ordered_items["item_id", "position"], "item_id"
        )
        query_rows = query_rows.withColumn("length", lit(n_items))
        slots = first_free_positions(query_rows, excluded_positions, ["query_id"], k)
    padding = lookup(slots, ordered_items, "position", costly=True)
    return padding.drop("position").withColumn("score", lit(0.0))


def _score_tile(tile: Tile, least: float) -> Iterator[Matches]:
    columns = np.arange(len(tile.items))
    tile.floors = np.maximum(tile.floors, least)
    for rows, scores in iter_dot_product_slices(
        tile.queries["vector"], tile.items["vector"]
    ):
        scores[tile.exclusions(rows)] = -np.inf
        yield tile.keep_best(tile.contenders(rows, columns, scores))
