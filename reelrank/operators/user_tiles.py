"""Hash-partition ratings by user into tiles of bounded size, salting only the hot users."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, expr, lit, pmod, xxhash64

from reelrank.operators.joins import lookup
from reelrank.operators.ratings import rating_counts
from reelrank.runtime import materialize, number_of_pieces

MIN_ROWS_PER_TILE = 10_000

# Hot users are salted into shards of at most about rows_per_tile / _SHARDS_PER_TILE rows.
_SHARDS_PER_TILE = 8


class UserTiles:
    """Assignment of ratings to tiles by user.

    ``rows`` holds the ratings plus a ``tile`` index in ``[0, n_tiles)`` and an ``is_split`` flag,
    which is set for salted users and for rows with a null ``user_id``. With ``n_buckets``, the tile
    count is a multiple of the bucket count instead of the core count.
    """

    def __init__(
        self, ratings: DataFrame, rows_per_tile: int, n_buckets: int | None = None
    ):
        spark = ratings.sparkSession
        n_ratings = ratings.count()
        if n_buckets:
            self.n_tiles = n_buckets * max(
                1, math.ceil(n_ratings / (n_buckets * rows_per_tile))
            )
        else:
            self.n_tiles = number_of_pieces(
                spark, n_ratings, MIN_ROWS_PER_TILE, rows_per_tile
            )
        n_shards = ceil(col("n_ratings") * _SHARDS_PER_TILE / rows_per_tile).alias(
            "n_shards"
        )
        shard_counts = rating_counts(ratings, "user_id").select("user_id", n_shards)
        hot_users = materialize(shard_counts.filter("n_shards > 1 OR user_id IS NULL"))
        self.has_split_users = not hot_users.isEmpty()
        with_n_shards = ratings.withColumn("n_shards", lit(1))
        if self.has_split_users:
            with_n_shards = lookup(ratings, hot_users, "user_id", "left").fillna(
                1, ["n_shards"]
            )
        salt = expr("pmod(xxhash64(row_id), n_shards)")
        tile = (pmod(xxhash64("user_id"), lit(self.n_tiles)) + salt) % self.n_tiles
        is_split = expr("n_shards > 1 OR user_id IS NULL AS is_split")
        self.rows = with_n_shards.select(*ratings.columns, tile.alias("tile"), is_split)
