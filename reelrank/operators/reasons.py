"""Recommends unseen neighbours of each user's liked movies, with the seed movie that explains each.

Candidates far outnumber ratings, so they are generated, scored and cut to the top k within a tile
of users. Each tile receives a single copy of every neighbour list and factor vector it needs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelrank.functions.scores import SCORE_DECIMALS, ranking_order
from reelrank.functions.values import is_liked
from reelrank.operators.factors import FactorModel, predict_ratings, top_k_per_user
from reelrank.operators.joins import lookup
from reelrank.operators.ranking import dedupe_first
from reelrank.operators.ratings import liked_items
from reelrank.operators.search.scan import row_number_in_runs
from reelrank.operators.tiled_scoring import (
    predict_pairs,
    gather_factors,
    vectors_by_tile,
)
from reelrank.operators.tiles import expand_ranges, flat, map_tiles, slice_by_runs
from reelrank.operators.user_tiles import UserTiles
from reelrank.runtime import checkpoint, materialize, materialize_all

ROWS_PER_TILE = 1_000_000

_OUTPUT_SCHEMA = "user_id bigint, rank int, movie_id bigint, est double, because_of bigint, score double"
_OUTPUT_COLUMNS = [field.split()[0] for field in _OUTPUT_SCHEMA.split(", ")]


def explain_neighbours(
    neighbours: DataFrame, model: FactorModel, ratings: DataFrame, k: int
) -> DataFrame:
    """Return each user's top ``k`` by ``est`` from ``(seed_id, movie_id, score)`` neighbours."""
    tiles = UserTiles(ratings, ROWS_PER_TILE)
    unsplit = tiles.rows.filter("NOT is_split")
    unsplit = unsplit.select(
        "tile", "user_id", "movie_id", is_liked().alias("is_liked")
    )
    neighbour_lists = neighbours.groupBy("seed_id").agg(
        expr("collect_list(struct(movie_id, score)) found")
    )
    neighbour_lists, seeds = materialize_all(
        neighbour_lists.selectExpr(
            "seed_id", "found.movie_id AS listed", "found.score AS scores"
        ),
        unsplit.filter("is_liked").selectExpr("tile", "movie_id AS seed_id").distinct(),
    )
    tile_neighbours = seeds.join(neighbour_lists.hint("merge"), "seed_id")
    vectors = vectors_by_tile(
        model,
        unsplit,
        tile_neighbours.selectExpr("tile", "explode(listed) AS movie_id"),
    )
    side_inputs = vectors.unionByName(tile_neighbours, allowMissingColumns=True)
    model_params = {
        "mean": model.global_mean,
        "width": model.n_factors,
        "scale": model.scale,
    }
    explained = map_tiles(
        unsplit,
        side_inputs,
        partial(_explain_tile, k=k, **model_params),
        _OUTPUT_SCHEMA,
        tiles.n_tiles,
    )
    if not tiles.has_split_users:
        return explained
    neighbour_pairs = neighbour_lists.selectExpr(
        "seed_id", "inline(arrays_zip(listed, scores)) AS (movie_id, score)"
    )
    return explained.union(
        _explain_by_joins(neighbour_pairs, model, tiles.rows.filter("is_split"), k)
    )


def _explain_by_joins(
    neighbours: DataFrame, model: FactorModel, ratings: DataFrame, k: int
) -> DataFrame:
    """Compute the recommendations with joins, for users whose ratings span multiple tiles."""
    liked = liked_items(ratings).selectExpr("user_id", "movie_id AS seed_id")
    liked_neighbours = lookup(liked, neighbours, "seed_id")
    pair_keys = ["user_id", "movie_id"]
    candidates = dedupe_first(
        liked_neighbours, pair_keys, ranking_order("score", "seed_id")
    )
    unseen = checkpoint(
        candidates.join(
            ratings[pair_keys].distinct().hint("merge"), pair_keys, "left_anti"
        )
    )
    ranked = top_k_per_user(predict_ratings(model, unseen), k, tiebreak="movie_id")
    return ranked.withColumnRenamed("seed_id", "because_of")[_OUTPUT_COLUMNS]


def _explain_tile(
    rows: pa.Table,
    given: pa.Table,
    k: int,
    mean: float,
    width: int,
    scale: tuple[float, float],
) -> pa.Table:
    neighbour_lists = given.filter(pc.field("seed_id").is_valid())
    sizes = pc.list_value_length(neighbour_lists["listed"]).to_numpy().astype(np.int64)
    starts = sizes.cumsum() - sizes
    seed_ids = np.repeat(neighbour_lists["seed_id"].to_numpy(), sizes)
    scores = flat(neighbour_lists["scores"])
    movie_ids, movie_idx = np.unique(
        flat(neighbour_lists["listed"]), return_inverse=True
    )
    user_ids, user_idx = np.unique(
        rows["user_id"].to_numpy().astype(np.int64), return_inverse=True
    )
    user_factors, user_column = gather_factors(pa.array(user_ids), given, "user", width)
    movie_factors, movie_column = gather_factors(
        pa.array(movie_ids), given, "movie", width
    )

    def encode_rated_pairs(
        ids: np.ndarray, mask: np.ndarray | bool = True
    ) -> np.ndarray:
        """Encode rated (user index, position in ``ids``) pairs as sorted, distinct integers."""
        positions = (
            pc.index_in(rows["movie_id"], pa.array(ids)).fill_null(-1).to_numpy()
        )
        return np.unique((user_idx * len(ids) + positions)[mask & (positions >= 0)])

    seen = np.r_[encode_rated_pairs(movie_ids), len(user_ids) * len(movie_ids)]
    likes = encode_rated_pairs(
        neighbour_lists["seed_id"].to_numpy(),
        rows["is_liked"].fill_null(False).to_numpy(),
    )
    like_users, like_seeds = np.divmod(likes, max(1, len(neighbour_lists)))
    # Sort neighbour entries by movie, then by descending score, breaking ties by seed id.
    entry_order = np.lexsort([seed_ids, -scores.round(SCORE_DECIMALS), movie_idx])
    entry_ranks = np.argsort(entry_order)

    def explain_batch(batch: slice) -> pa.Table:
        candidate_ranks = entry_ranks[
            expand_ranges(starts[like_seeds[batch]], sizes[like_seeds[batch]])
        ]
        keys = np.sort(
            np.repeat(like_users[batch], sizes[like_seeds[batch]]) * len(entry_ranks)
            + candidate_ranks
        )
        users, sorted_ranks = np.divmod(keys, max(1, len(entry_ranks)))
        pairs = users * len(movie_ids) + movie_idx[entry_order[sorted_ranks]]
        is_first_unseen = (np.diff(pairs, prepend=-1) > 0) & (
            seen[seen.searchsorted(pairs)] != pairs
        )
        users = users[is_first_unseen]
        entries = entry_order[sorted_ranks[is_first_unseen]]
        est = predict_pairs(
            mean,
            user_factors,
            user_column[users],
            movie_factors,
            movie_column[movie_idx[entries]],
        )
        est = est.clip(*scale)
        order = np.lexsort([-est.round(SCORE_DECIMALS), users])
        ranks = row_number_in_runs(users)
        top_k = order[ranks <= k]
        entries = entries[top_k]
        columns = [
            user_ids[users[top_k]],
            ranks[ranks <= k],
            movie_ids[movie_idx[entries]],
            est[top_k],
        ]
        return pa.table(
            [*columns, seed_ids[entries], scores[entries]], names=_OUTPUT_COLUMNS
        )

    return pa.concat_tables(
        map(explain_batch, slice_by_runs(like_users, sizes[like_seeds]) or [slice(0)])
    )
