"""Rating prediction for factor tables too large to broadcast, without reshuffling the ratings.

Joining users and then movies would shuffle a user's vector with every rating. Instead, the ratings
stay in tiles of bounded size, and each tile receives one copy of every vector it needs. A popular
movie then costs one row per tile, and a user one row in total, unless that user's ratings alone fill
much of a tile.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelrank.functions.scores import clip
from reelrank.operators.factors import FactorModel, predict_ratings, union_factor_tables
from reelrank.operators.joins import bounded_lookup
from reelrank.operators.tiles import flat, map_tiles
from reelrank.operators.user_tiles import UserTiles
from reelrank.runtime import find_bucket_keys, is_broadcastable, spread

ROWS_PER_TILE = 200_000

# A tile that runs in its own task can be larger, so it needs fewer vectors per rating.
ROWS_PER_TASK = 1_000_000

_PREDICTION_SCHEMA = "est double, known_user boolean, known_movie boolean"


def deal_by_user(ratings: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """Assign each rating a ``tile`` by user; only the most active users span multiple tiles.

    Tile ids are chosen to hash evenly into ``n_buckets`` buckets. Consecutive ids would cause skew,
    overloading some buckets and leaving others empty.
    """
    tiles = UserTiles(ratings, ROWS_PER_TILE, n_buckets)
    bucket_keys = lit(find_bucket_keys(ratings.sparkSession, tiles.n_tiles)).cast(
        "array<bigint>"
    )
    return tiles.rows.withColumn("tile", bucket_keys[col("tile").cast("int")]).drop(
        "is_split"
    )


def vectors_by_tile(
    model: FactorModel, tiled: DataFrame, movies: DataFrame | None = None
) -> DataFrame:
    """Return ``(side, tile, id, bias, features)`` for the users and movies that each tile needs.

    Pass ``movies`` as ``(tile, movie_id)`` to use those movies instead of the rated ones.
    """

    def lookup_factors(df: DataFrame, factors: DataFrame, key: str) -> DataFrame:
        joined = bounded_lookup(df["tile", key].distinct(), factors, key)
        return joined["tile", key, "bias", "features"]

    user_factors = lookup_factors(tiled, model.users, "user_id")
    return union_factor_tables(
        user_factors, lookup_factors(movies or tiled, model.movies, "movie_id")
    )


def predict_in_tiles(
    model: FactorModel, tiled: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Like ``predict_ratings``, but per tile; tables bucketed on ``tile`` are not shuffled."""
    predict_fn = partial(_predict_tile, mean=model.global_mean, width=model.n_factors)

    def predict(pairs: pa.Table, given: pa.Table) -> pa.Table:
        return predict_fn(pairs, given)

    # Re-alias the columns: cogroup cannot disambiguate two sides that share lineage.
    left, right = (
        side.toDF(*side.columns).groupBy("tile") for side in (tiled, vectors)
    )
    predictions = left.cogroup(right).applyInArrow(
        predict, f"{tiled.schema.toDDL()}, {_PREDICTION_SCHEMA}"
    )
    return predictions.withColumn("est", clip(col("est"), model.scale)).drop("tile")


def predict_log(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Like ``predict_ratings`` for a full ratings log, shuffling it at most once and without vectors."""
    if is_broadcastable(model.movies):
        return predict_ratings(model, spread(ratings, "row_id"))
    tiles = UserTiles(ratings, ROWS_PER_TASK)
    tiled = tiles.rows.drop("is_split")
    schema = f"{ratings.schema.toDDL()}, {_PREDICTION_SCHEMA}"
    predict_fn = partial(_predict_tile, mean=model.global_mean, width=model.n_factors)

    def predict(pairs: pa.Table, given: pa.Table) -> pa.Table:
        return predict_fn(pairs.drop_columns(["tile", "task"]), given)

    predictions = map_tiles(
        tiled, vectors_by_tile(model, tiled), predict, schema, tiles.n_tiles
    )
    return predictions.withColumn("est", clip(col("est"), model.scale))


def gather_factors(
    ids: pa.ChunkedArray | pa.Array, given: pa.Table, side: str, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bias and feature matrix for ``side`` and the column index of each of ``ids``.

    The matrix has one column per ``side`` row in ``given``. Unknown ids map to -1, an extra all-zero
    column.
    """
    side_ids = given["id"].filter(pc.equal(given["side"], side))
    factors = np.zeros((1 + width, len(side_ids) + 1))
    start = 0
    for batch in given.select(["side", "bias", "features"]).to_batches():
        side_rows = batch.filter(pc.equal(batch["side"], side))
        factors[0, start : start + len(side_rows)] = side_rows["bias"].to_numpy(
            zero_copy_only=False
        )
        factors[1:, start : start + len(side_rows)] = (
            flat(side_rows["features"]).reshape(len(side_rows), width).T
        )
        start += len(side_rows)
    indices = pc.index_in(ids, side_ids.combine_chunks())
    return factors, indices.fill_null(-1).to_numpy()


def predict_pairs(
    mean: float,
    users: np.ndarray,
    user: np.ndarray,
    movies: np.ndarray,
    movie: np.ndarray,
) -> np.ndarray:
    """Return unclipped predictions from the user and movie matrices and indices of ``gather_factors``."""
    # Sum one factor at a time so that the result does not depend on the row's position in the tile.
    dot_product = sum(
        user_factor[user] * movie_factor[movie]
        for user_factor, movie_factor in zip(users[1:], movies[1:])
    )
    return mean + users[0, user] + movies[0, movie] + dot_product


def _predict_tile(
    pairs: pa.Table, given: pa.Table, mean: float, width: int
) -> pa.Table:
    user_factors, user_idx = gather_factors(pairs["user_id"], given, "user", width)
    movie_factors, movie_idx = gather_factors(pairs["movie_id"], given, "movie", width)
    prediction_columns = {
        "est": predict_pairs(mean, user_factors, user_idx, movie_factors, movie_idx),
        "known_user": user_idx >= 0,
        "known_movie": movie_idx >= 0,
    }
    return pa.table(dict(zip(pairs.column_names, pairs.columns)) | prediction_columns)
