"""Item-item collaborative filtering, scored by cosine similarity of the users who like each movie.

Movie pairs within a user's likes (their basket) are never materialized. Each movie is stored once,
with the users who like it, in packs of bounded size. A task reads two packs, counts co-occurrences
in memory and returns only candidates that can reach the top k. Skewed keys are handled separately,
without approximation:

* The users of a very popular movie are split across packs, and Spark sums the partial counts.
* The most active (heavy) users get no basket. Each movie stores a list of its heavy users instead.
  Movies linked only by heavy users are found by a pruned search that deduplicates identical lists.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, expr, md5, nth_value, when

from reelrank.functions.scores import SCORE_DECIMALS, ranking_order
from reelrank.operators.joins import lookup
from reelrank.operators.packs import Arrays, map_pack_pairs, unpack_to_numpy, pack_tiles
from reelrank.operators.ranking import top_k
from reelrank.operators.ratings import liked_items
from reelrank.operators.search.scan import SCORE_SLACK, row_number_in_runs
from reelrank.operators.search.sparse import sparse_top_k
from reelrank.operators.tiles import expand_ranges, flat, slice_by_runs
from reelrank.runtime import (
    checkpoint,
    in_waves,
    materialize,
    number_of_pieces,
    store_with_count,
    store_with_metrics,
    tile_wave_filters,
)

# Users with more likes than this are heavy. Given N likes in total, the top sqrt(N) users suffice:
# that bounds the length of each heavy-user list, and no other user can exceed sqrt(N) likes.
HEAVY_USER_LIKES = 2_000

# A tile is a pair of packs. It processes at least as many co-occurrences as one large basket has.
BASKET_SIZE = 4_096
PARTNERS_PER_TILE = 16_000_000
LIKES_PER_PACK = 2_000_000

# Minimum number of tiles per core in a wave. Each wave's output is limited to ``k`` rows per seed.
TILES_PER_CORE = 4

# A movie's users are split into parts of at most about 1 / _PARTS_PER_PACK of a full pack.
_PARTS_PER_PACK = 2
_PARTNERS_PER_SLICE = 2**19

_PAIR = ["seed_id", "seed_fans", "movie_id", "n_fans"]
_COUNTS = [*_PAIR, "in_baskets", "in_lists"]
_SCORE = "n_common / sqrt(double(seed_fans) * n_fans)"


def top_co_liked_movies(likes: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` co-liked movies as ``(seed_id, rank, movie_id, n_common, score)``.

    ``likes`` must contain distinct user and movie pairs.
    """
    likes, n_likes = store_with_count(likes["user_id", "movie_id"])
    users = likes.groupBy("user_id").agg(count("*").alias("n_likes"))
    heavy_users = users.filter(col("n_likes") > HEAVY_USER_LIKES).orderBy(
        desc("n_likes"), "user_id"
    )
    heavy_users = heavy_users.limit(math.isqrt(n_likes)).selectExpr(
        "user_id", "true AS is_heavy"
    )
    users = materialize(users.join(heavy_users, "user_id", "left").fillna(False))
    likes = lookup(likes, users, "user_id")
    movies, metrics = store_with_metrics(
        likes.groupBy("movie_id").agg(
            count("*").alias("n_fans"),
            expr("sort_array(collect_list(if(is_heavy, user_id, NULL))) AS heavy_fans"),
            expr("sum(if(is_heavy, 0, n_likes)) AS n_partners"),
            bool_or("is_heavy").alias("has_list"),
        ),
        n_partners=F.sum("n_partners"),
        has_lists=bool_or("has_list"),
    )
    heavy_user_movies = movies.filter("has_list")
    regular_likes = materialize(
        lookup(likes.filter("NOT is_heavy"), movies.drop("heavy_fans"), "movie_id")
    )
    pairs = _through_baskets(
        regular_likes, heavy_user_movies, metrics["n_partners"] or 0, k
    )
    if metrics["has_lists"]:
        candidates = pairs.unionByName(_heavy_user_candidates(heavy_user_movies, k))
        pairs = candidates.groupBy(_PAIR).agg(F.max("n_common").alias("n_common"))
    scored = pairs.selectExpr("seed_id", "movie_id", "n_common", f"{_SCORE} AS score")
    ranked = top_k(scored, "seed_id", ranking_order("score", "movie_id"), k)
    return ranked["seed_id", "rank", "movie_id", "n_common", "score"]


def recommend_by_neighbours(
    neighbours: DataFrame, ratings: DataFrame, k: int = 10
) -> DataFrame:
    """Recommend the top ``k`` unseen neighbours of each user's liked movies, by summed score.

    ``n_likes`` is the number of the user's liked movies that have the recommendation as a neighbour.
    """
    key_cols = ["user_id", "movie_id"]
    seeds = liked_items(ratings).selectExpr("user_id", "movie_id AS seed_id")
    grouped = lookup(
        seeds, neighbours["seed_id", "movie_id", "score"], "seed_id"
    ).groupBy(key_cols)
    summed = grouped.agg(count("*").alias("n_likes"), F.sum("score").alias("score"))
    unseen = summed.join(ratings[key_cols].distinct(), key_cols, "left_anti")
    ranked = top_k(unseen, "user_id", ranking_order("score", "movie_id"), k)
    return ranked["user_id", "rank", "movie_id", "n_likes", "score"]


def _through_baskets(
    likes: DataFrame, listed: DataFrame, n_partners: int, k: int
) -> DataFrame:
    """Return the top candidate pairs that share a non-heavy user, with full co-occurrence counts."""
    spark = likes.sparkSession
    n_tiles = number_of_pieces(spark, n_partners, BASKET_SIZE, PARTNERS_PER_TILE)
    n_packs = math.ceil(max(math.sqrt(n_tiles), likes.count() / LIKES_PER_PACK))
    tile_expr = f"(pmod(xxhash64(movie_id), {n_packs}) + part) % {n_packs} AS tile"
    n_parts_expr, n_seed_parts_expr = (
        f"least(ceil({_PARTS_PER_PACK} * {count_col} / {LIKES_PER_PACK}), {n_packs})"
        for count_col in ("n_fans", "seed_fans")
    )

    # Each movie in a basket co-occurs with k others that have at most ``rival_fans`` likes, which
    # gives a lower bound on its k-th best score.
    user_window = Window.partitionBy("user_id").orderBy("n_fans")
    user_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    like_rows = likes.withColumn(
        "rival_fans", nth_value("n_fans", k + 1).over(user_window).cast("double")
    )
    like_rows = like_rows.withColumn(
        "part", expr(f"pmod(xxhash64(user_id), {n_parts_expr})")
    ).selectExpr(
        tile_expr,
        "movie_id",
        "user_id",
        "n_fans",
        "rival_fans",
        f"{n_parts_expr} > 1 AS is_split",
    )
    heavy_lists = listed.withColumn(
        "part", expr(f"explode(sequence(0, {n_parts_expr} - 1))")
    )
    heavy_lists = heavy_lists.selectExpr(tile_expr, "movie_id", "heavy_fans")
    packs = pack_tiles(
        like_rows.unionByName(heavy_lists, allowMissingColumns=True),
        n_packs,
        _pack_likes,
    )

    n_waves = min(n_packs, len(tile_wave_filters(spark, n_packs**2, TILES_PER_CORE)))
    schema = ", ".join(f"{name} bigint" for name in _COUNTS)
    n_partitions = math.ceil(n_tiles / n_waves)
    count_aggs = F.sum("in_baskets").alias("in_baskets"), F.max("in_lists").alias(
        "in_lists"
    )
    n_common = col("in_baskets") + col("in_lists")

    def count_wave(wave_filter: Column) -> DataFrame:
        counts = map_pack_pairs(
            packs.filter(wave_filter), packs, partial(_count_cooccurrences, k=k), schema
        )
        # Other waves may add to the counts of a split seed, so none of its pairs can be pruned yet.
        split_key = when(expr(f"{n_seed_parts_expr} > 1"), col("movie_id"))
        partitioned = counts.withColumn("apart", split_key).repartition(
            n_partitions, "seed_id", "apart"
        )
        summed = partitioned.groupBy(*_PAIR, "apart").agg(*count_aggs)
        scored = summed.withColumn("n_common", n_common).withColumn(
            "score", expr(_SCORE)
        )
        return top_k(
            scored, ["seed_id", "apart"], ranking_order("score", "movie_id"), k
        )[_COUNTS]

    candidates = in_waves(
        spark, [col("tile") % n_waves == wave for wave in range(n_waves)], count_wave
    )
    return (
        candidates.groupBy(_PAIR)
        .agg(*count_aggs)
        .select(*_PAIR, n_common.alias("n_common"))
    )


def _heavy_user_candidates(movies: DataFrame, k: int) -> DataFrame:
    """Return the top candidate pairs, counting heavy users only.

    Among movies with identical heavy-user lists, those with the fewest likes rank highest.
    """

    def vector_expr(weight: str) -> str:
        return f"map_from_arrays(heavy_fans, array_repeat({weight}, size(heavy_fans))) AS vector"

    movies = movies.withColumn("query_id", md5(col("heavy_fans").cast("string")))
    top_per_list = checkpoint(top_k(movies, "query_id", ["n_fans", "movie_id"], k + 1))
    items = top_per_list.selectExpr(
        "movie_id AS item_id", "n_fans", vector_expr("1 / sqrt(n_fans)")
    )
    queries = top_per_list.filter("rank = 1").selectExpr("query_id", vector_expr("1D"))
    seeds = movies.selectExpr("movie_id AS seed_id", "n_fans AS seed_fans", "query_id")
    matches = lookup(seeds, sparse_top_k(queries, items, k + 1), "query_id")
    matches = matches.withColumnRenamed("item_id", "movie_id").filter(
        "seed_id != movie_id"
    )
    return matches.selectExpr(*_PAIR, "bigint(round(score * sqrt(n_fans))) AS n_common")


def _pack_likes(rows: pa.Table) -> Arrays:
    """Build the arrays for one pack.

    They hold its likes sorted by movie (``liked``, ``fans``) and by user (``baskets``), and its
    heavy-user lists (``listed``, ``heavy_fans``).
    """
    likes = rows.filter(pc.field("user_id").is_valid())
    movie_ids, movie_idx = np.unique(
        likes["movie_id"].to_numpy().astype(np.int64), return_inverse=True
    )
    user_ids, user_idx = np.unique(likes["user_id"].to_numpy(), return_inverse=True)
    n_fans = np.empty_like(movie_ids)
    is_split = np.empty(len(movie_ids), bool)
    n_fans[movie_idx], is_split[movie_idx] = (
        likes["n_fans"].to_numpy(),
        likes["is_split"].to_numpy(),
    )
    rival_fans = np.full(len(movie_ids), np.inf)
    np.minimum.at(
        rival_fans, movie_idx, likes["rival_fans"].fill_null(np.inf).to_numpy()
    )
    like_movies, like_users = np.divmod(
        np.sort(movie_idx * len(user_ids) + user_idx), max(1, len(user_ids))
    )

    heavy_lists = rows.filter(
        pc.field("user_id").is_null() & pc.field("movie_id").isin(movie_ids)
    )
    lengths = pc.list_value_length(heavy_lists["heavy_fans"]).to_numpy()
    return {
        "ids": movie_ids,
        "n_fans": n_fans,
        "is_split": is_split,
        "floors": 1 / np.sqrt(n_fans * rival_fans) - SCORE_SLACK,
        "liked": like_movies.astype(np.int32),
        "fans": like_users.astype(np.int32),
        "users": user_ids,
        "basket_sizes": np.bincount(user_idx).astype(np.int32),
        "baskets": like_movies[np.argsort(like_users, stable=True)].astype(np.int32),
        "listed": np.repeat(
            movie_ids.searchsorted(heavy_lists["movie_id"].to_numpy()), lengths
        ),
        "heavy_fans": flat(heavy_lists["heavy_fans"]),
    }


def _count_cooccurrences(
    of_seeds: pa.BinaryScalar, of_partners: pa.BinaryScalar, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield co-occurrence counts for the pairs that can reach the seed's score lower bound.

    Keeps the top ``k`` fully counted pairs per seed, plus every pair with only a partial count.
    """
    seeds = unpack_to_numpy(of_seeds)
    partners = unpack_to_numpy(of_partners)
    offsets = np.r_[0, partners["basket_sizes"].cumsum()]
    starts = offsets[partners["users"].searchsorted(seeds["users"])]
    sizes = offsets[partners["users"].searchsorted(seeds["users"], "right")] - starts
    is_shared = sizes[seeds["fans"]] > 0
    like_movies = seeds["liked"][is_shared].astype(np.int64)
    like_users = seeds["fans"][is_shared]
    n_heavy = [
        np.bincount(x["listed"], minlength=len(x["ids"])) for x in (seeds, partners)
    ]
    heavy_users = np.intersect1d(seeds["heavy_fans"], partners["heavy_fans"])
    n_ids = len(partners["ids"])

    for chunk in slice_by_runs(like_movies, sizes[like_users], _PARTNERS_PER_SLICE):
        chunk_starts = starts[like_users[chunk]]
        lengths = sizes[like_users[chunk]]
        pair_keys = np.repeat(like_movies[chunk] * n_ids, lengths)
        pair_keys += partners["baskets"][expand_ranges(chunk_starts, lengths)]
        pairs, in_baskets = np.unique(pair_keys, return_counts=True)
        seed_idx, partner_idx = np.divmod(pairs, n_ids)
        seed_id = seeds["ids"][seed_idx]
        seed_fans = seeds["n_fans"][seed_idx]
        movie_id = partners["ids"][partner_idx]
        n_fans = partners["n_fans"][partner_idx]
        norms = np.sqrt(seed_fans * n_fans.astype(float))
        min_common = seeds["floors"][seed_idx] * norms
        is_partial = seeds["is_split"][seed_idx] | partners["is_split"][partner_idx]
        in_lists = np.minimum(n_heavy[0][seed_idx], n_heavy[1][partner_idx])
        max_common = np.where(
            is_partial, np.minimum(seed_fans, n_fans), in_baskets + in_lists
        )
        is_candidate = (max_common >= min_common) & (seed_id != movie_id)
        heavy_pairs = np.flatnonzero(is_candidate & (in_lists > 0))
        in_lists[heavy_pairs] = _count_common_heavy_users(
            heavy_users,
            seeds,
            seed_idx[heavy_pairs],
            partners,
            partner_idx[heavy_pairs],
        )

        # Pairs are already ordered by id, so a stable sort breaks score ties by id.
        complete = np.flatnonzero(
            is_candidate & ~is_partial & (in_baskets + in_lists >= min_common)
        )
        scores = (in_baskets[complete] + in_lists[complete]) / norms[complete]
        sort_keys = (seed_idx[complete] << 32) - np.rint(
            scores * 10**SCORE_DECIMALS
        ).astype(int)
        order = complete[np.argsort(sort_keys, stable=True)]
        selected = np.r_[
            order[row_number_in_runs(seed_idx[order]) <= k],
            np.flatnonzero(is_candidate & is_partial),
        ]
        columns = seed_id, seed_fans, movie_id, n_fans, in_baskets, in_lists
        yield pa.record_batch([column[selected] for column in columns], names=_COUNTS)


def _count_common_heavy_users(
    heavy_users: np.ndarray,
    seeds: Arrays,
    own: np.ndarray,
    partners: Arrays,
    partner_idx: np.ndarray,
) -> np.ndarray:
    """Count the heavy users shared by each movie pair, using bitmasks of 64 users at a time.

    ``heavy_users`` are those present in both packs. ``own`` and ``partner_idx`` index each pair's
    movies in ``seeds`` and ``partners`` respectively.
    """

    def iter_bitmasks(pack: Arrays) -> Iterator[np.ndarray]:
        is_shared = np.isin(pack["heavy_fans"], heavy_users)
        movie_idx = pack["listed"][is_shared]
        words, bits = np.divmod(
            heavy_users.searchsorted(pack["heavy_fans"][is_shared]), 64
        )
        for word in range(math.ceil(len(heavy_users) / 64)):
            mask = np.zeros(len(pack["ids"]), np.uint64)
            in_word = words == word
            np.bitwise_or.at(
                mask, movie_idx[in_word], 1 << bits[in_word].astype(np.uint64)
            )
            yield mask

    n_common = np.zeros_like(own)
    for seed_mask, partner_mask in zip(iter_bitmasks(seeds), iter_bitmasks(partners)):
        n_common += np.bitwise_count(seed_mask[own] & partner_mask[partner_idx])
    return n_common
