"""Per-user storage layouts of the rating log that let later jobs avoid shuffles and full scans.

For joins, the log and any table with one row per user are bucketed on the same key. To avoid skew,
users with too many ratings for one bucket are salted into shards, and the other tables replicate
their rows once per shard. When the movie factors are too large to broadcast, the log and the user
and movie vectors are bucketed by tile instead. For lookups, tables are partitioned by user.

Layout names include the version of their source files, so a layout is never stale. A new model
only needs its own vectors written and reuses the existing layout of the log.
"""

import hashlib
import math
from collections.abc import Callable
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, expr

from reelrank.operators import factors, tiled_scoring
from reelrank.operators.ratings import distinct_items, latest_per_pair, rating_counts
from reelrank.runtime import (
    is_broadcastable,
    materialize,
    parallelism,
    run_concurrently,
)
from reelrank.sources.inputs import Inputs
from reelrank.sources.keyed import KeyedTable
from reelrank.sources.models import load_stored_model
from reelrank.sources.outputs import Outputs

ALIGNED_KEY = ["user_id", "shard"]

# Target number of ratings per bucket, since a single task sorts a whole bucket.
ROWS_PER_BUCKET = 400_000

# Limits a shard to roughly the average bucket size divided by this value.
_SHARDS_PER_BUCKET = 4

# Spark rejects tables with more buckets than this.
_MAX_BUCKETS = 100_000


class UserLogLayouts:
    """Storage layouts of one rating log in an output directory, each written on first use.

    For bucketed tables, ``n_buckets`` only takes effect when the first one is written. The default
    is one bucket per core, scaled up with the size of the log for bucketed tables.
    """

    def __init__(
        self, outputs: Outputs, ratings: DataFrame, n_buckets: int | None = None
    ):
        self._outputs, self._ratings = outputs, ratings
        self._n_buckets = n_buckets or parallelism(outputs.spark)
        self._can_grow = not n_buckets

    def ratings_of(self, users: DataFrame) -> DataFrame:
        """Return the ratings of the given users, reading only their partitions."""
        return self.partitioned("ratings", self._ratings).read(users)

    def rated_movies(self) -> DataFrame:
        """Return the log's distinct ``movie_id`` values, stored once to avoid rescanning it."""
        return self._outputs.publish_once(
            "rated_movies", lambda: distinct_items(self._ratings)
        )

    def partitioned(self, name: str, df: DataFrame) -> KeyedTable:
        """Return ``df`` partitioned by ``user_id`` for lookups and stored as ``name``."""
        table = KeyedTable(
            self._outputs.table(f"partitioned_{name}"), "user_id", self._n_buckets
        )
        if not table.exists():
            table.create(df)
        return table

    def bucketed_ratings(self) -> DataFrame:
        """Return the log with a ``shard`` salt column, bucketed on ``ALIGNED_KEY``."""
        return self._sharded(
            "ratings", self._ratings, "pmod(xxhash64(row_id), n_shards)"
        )

    def bucketed_beside(self, name: str, users: DataFrame) -> DataFrame:
        """Return ``users`` replicated per shard, bucketed like the log and stored as ``name``."""
        return self._sharded(name, users, "explode(sequence(0, n_shards - 1))")

    def tiles(
        self, name: str, model: factors.FactorModel
    ) -> tuple[DataFrame, DataFrame]:
        """Return the log and its factor vectors (stored as ``name``), both bucketed by tile."""
        assign_tiles = partial(
            tiled_scoring.deal_by_user, self._ratings, self._stored_buckets
        )
        tiled_ratings = self._bucketed("tiles", assign_tiles, ["tile"])
        vectors = self._bucketed(
            name, lambda: tiled_scoring.vectors_by_tile(model, tiled_ratings), ["tile"]
        )
        return tiled_ratings, vectors

    def _sharded(self, name: str, df: DataFrame, shard_expr: str) -> DataFrame:
        with_shard_counts = df.join(broadcast(self._hot), "user_id", "left").fillna(
            1, ["n_shards"]
        )
        sharded = with_shard_counts.select(*df.columns, expr(shard_expr).alias("shard"))
        return self._bucketed(name, lambda: sharded, ALIGNED_KEY)

    def _bucketed(
        self, name: str, build: Callable[[], DataFrame], bucket_cols: list[str]
    ) -> DataFrame:
        spark = self._outputs.spark
        table = self._outputs.table(f"bucketed_{name}")
        n_buckets = self._stored_buckets
        if not table.exists():
            writer = (
                build().repartition(n_buckets, *bucket_cols).write.format("parquet")
            )
            table.write(
                writer.bucketBy(n_buckets, bucket_cols).sortBy(bucket_cols),
                lambda bucketed_writer, folder: bucketed_writer.saveAsTable(
                    _catalog_name_for_folder(folder), path=folder
                ),
            )
        # Bucketing metadata is stored only in the Spark catalog, which may not outlive a session.
        folder = table.folder()
        bucket_cols_sql = ", ".join(bucket_cols)
        if not spark.catalog.tableExists(_catalog_name_for_folder(folder)):
            spark.sql(
                f"CREATE TABLE {_catalog_name_for_folder(folder)} ({table.read().schema.toDDL()}) "
                f"USING parquet CLUSTERED BY ({bucket_cols_sql}) SORTED BY ({bucket_cols_sql}) INTO {n_buckets} BUCKETS "
                f"LOCATION {folder!r}"
            )
        return spark.table(_catalog_name_for_folder(folder))

    @property
    def _stored_buckets(self) -> int:
        return self._hot.schema["n_shards"].metadata["buckets"]

    @cached_property
    def _hot(self) -> DataFrame:
        """The stored hot users, with the bucket count in the ``n_shards`` column metadata."""
        return self._outputs.publish_once("hot_users", self._hot_users)

    def _hot_users(self) -> DataFrame:
        """Find users needing multiple shards: fewer than ``_SHARDS_PER_BUCKET * n_buckets``."""
        n_ratings = self._ratings.count()
        n_buckets = self._n_buckets
        if self._can_grow:
            n_buckets = max(
                n_buckets, min(math.ceil(n_ratings / ROWS_PER_BUCKET), _MAX_BUCKETS)
            )
        rows_per_shard = max(1.0, n_ratings / (_SHARDS_PER_BUCKET * n_buckets))
        hot_users = rating_counts(self._ratings, "user_id").filter(
            col("n_ratings") > rows_per_shard
        )
        n_shards = ceil(col("n_ratings") / rows_per_shard)
        metadata = {"buckets": n_buckets}
        return hot_users.select(
            "user_id", n_shards.alias("n_shards", metadata=metadata)
        )


class UserStore:
    """Serves predictions, histories and recommendations from the layouts stored in ``folder``."""

    def __init__(
        self, inputs: Inputs, folder: str | None, n_buckets: int | None = None
    ):
        layouts_dir = Outputs(inputs.spark, folder).path(
            f"log_{inputs.version('ratings')}"
        )
        self._log = UserLogLayouts(
            Outputs(inputs.spark, layouts_dir), inputs.table("ratings"), n_buckets
        )
        self._inputs = inputs

    def predictions(self) -> DataFrame:
        """Return every rating with its prediction, without a shuffle regardless of model size."""
        model, layout_name = self._model()
        if not is_broadcastable(model.movies):
            return self.tiled_predictions()
        model = replace(
            model, users=self._log.bucketed_beside(layout_name, model.users)
        )
        predictions = factors.predict_bucketed(
            model, self._log.bucketed_ratings(), ALIGNED_KEY
        )
        return predictions.drop("shard", "rated_epoch")

    def tiled_predictions(self) -> DataFrame:
        """Return predictions without a shuffle or broadcast, using each tile's stored vectors."""
        versions = (
            self._inputs.version(name) for name in ("user_factors", "movie_factors")
        )
        model = load_stored_model(self._inputs)
        tiled_ratings, vectors = self._log.tiles(
            "_".join(["vectors", *versions]), model
        )
        return tiled_scoring.predict_in_tiles(
            model, tiled_ratings.drop("rated_epoch"), vectors
        )

    def history(self, users: DataFrame) -> DataFrame:
        """Return the given users' latest rating per movie, reading only their partitions."""
        return latest_per_pair(self._log.ratings_of(users))

    def best_unseen(self, users: DataFrame, k: int = 10) -> DataFrame:
        """Return the top ``k`` unseen movies for distinct users, reading only their partitions."""
        (model, layout_name), users = self._model(), materialize(users)
        user_factors, seen, candidates = run_concurrently(
            self._inputs.spark,
            lambda: self._log.partitioned(layout_name, model.users).read(users),
            lambda: self._log.ratings_of(users),
            self._log.rated_movies,
        )
        return factors.best_unseen(
            replace(model, users=user_factors), users, candidates, seen, k
        )

    def _model(self) -> tuple[factors.FactorModel, str]:
        """Return the stored model and the versioned layout name of its user factors."""
        return (
            load_stored_model(self._inputs),
            f"user_factors_{self._inputs.version('user_factors')}",
        )


def _catalog_name_for_folder(folder: str) -> str:
    return f"reelrank_{hashlib.sha256(folder.encode()).hexdigest()[:24]}"
