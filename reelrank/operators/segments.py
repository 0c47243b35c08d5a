"""User segmentation by k-means clustering of latent features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, count, expr, lit, sqrt, zip_with

from reelrank.functions.scores import dot
from reelrank.operators.factors import FactorModel
from reelrank.operators.sampling import SEED
from reelrank.runtime import checkpoint, spread, store_with_count

# K-means stops early once no centroid moves by more than the tolerance.
MAX_ITERATIONS = 100
TOLERANCE = 1e-3


def segment_users(model: FactorModel, n_segments: int) -> tuple[DataFrame, DataFrame]:
    """Cluster users and return ``(user_id, segment, distance)`` and ``(segment, centre, n_users)``."""
    users = spread(model.users["user_id", "features"], "user_id")
    users, n_users = store_with_count(users, checkpoint)
    if n_users:
        points = users.withColumn("point", array_to_vector("features"))
        k_means = KMeans(
            featuresCol="point", predictionCol="segment", k=n_segments, seed=SEED
        )
        # The default block solver fails when there are fewer distinct points than segments.
        k_means.setParams(solver="row", maxIter=MAX_ITERATIONS, tol=TOLERANCE)
        assignments = k_means.fit(points).transform(points)
    else:
        assignments = users.limit(0).withColumn("segment", lit(0))

    # Recompute the centroids: the final assignment moves some users, so the fitted ones are stale.
    means = array(*(expr(f"avg(features[{i}])") for i in range(model.n_factors)))
    centroids = checkpoint(
        assignments.groupBy("segment").agg(
            means.alias("centre"), count("*").alias("n_users")
        )
    )
    offsets = assignments.join(broadcast(centroids), "segment").withColumn(
        "gap", zip_with("features", "centre", lambda a, b: a - b)
    )
    distance = sqrt(dot("gap", "gap")).alias("distance")
    return offsets.select("user_id", "segment", distance), centroids
