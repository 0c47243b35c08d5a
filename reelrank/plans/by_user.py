"""Jobs that persist the ratings by user in ``store_dir`` to make repeated runs cheap.

The required layouts are written on the first run and rebuilt after the ratings or the model change.
Scoring and history jobs that use the same ``store_dir`` share them.
"""

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import catalog
from reelrank.sources.by_user import UserStore
from reelrank.sources.inputs import Inputs


def predict_from_buckets(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Predict every logged rating from bucketed tables, avoiding a shuffle for the user join."""
    return UserStore(Inputs(spark, data_dir), store_dir, buckets).predictions()


def predict_from_tiles(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Predict every logged rating from stored tiles, with no shuffle and no broadcast.

    ``predict_from_buckets`` falls back to this when the movie factors are too large to broadcast.
    """
    return UserStore(Inputs(spark, data_dir), store_dir, buckets).tiled_predictions()


def history_from_partitions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    buckets: int | None = None,
    user_id: int | None = None,
) -> DataFrame:
    """Return the rating history of the requesting users, or ``user_id``, with partition pruning."""
    inputs = Inputs(spark, data_dir)
    return UserStore(inputs, store_dir, buckets).history(
        inputs.requesting_users(user_id)
    )


def recommend_from_partitions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    buckets: int | None = None,
    user_id: int | None = None,
    k: int = 10,
) -> DataFrame:
    """Recommend the top ``k`` movies to the requesting users, or ``user_id``, without a full scan.

    The results match ``recommend_for_users``. Only those users' partitions of the ratings and the
    user factors are read, and the candidates come from a stored list of rated movies.
    """
    inputs = Inputs(spark, data_dir)
    top_k = UserStore(inputs, store_dir, buckets).best_unseen(
        inputs.requesting_users(user_id), k
    )
    recommendations = catalog.attach_metadata(
        top_k, catalog.clean_catalog(inputs.table("movies")), ["title"]
    )
    return recommendations["user_id", "rank", "movie_id", "est", "title"]
