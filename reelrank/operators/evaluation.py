"""Precision, recall and error metrics for the content-based and factorization recommenders."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from reelrank.functions.scores import round_score
from reelrank.functions.values import (
    LIKE_THRESHOLD,
    is_liked,
    power_of_ten_bucket,
    title_key,
)
from reelrank.operators.content import ContentModel, recommend_by_title
from reelrank.operators.factors import FactorModel, predict_in_batches, top_k_per_user
from reelrank.operators.joins import lookup
from reelrank.operators.ranking import top_k
from reelrank.operators.ratings import (
    ACTIVE_USERS,
    active_users,
    liked_items,
    ratings_of,
    relevant_items,
    seed_items,
)
from reelrank.operators.tiled_scoring import predict_log
from reelrank.runtime import materialize


def rmse() -> Column:
    """Return an aggregate expression for the RMSE between ``est`` and ``rating``."""
    return expr("sqrt(avg((est - rating) * (est - rating)))")


def holdout_predictions(model: FactorModel, test: DataFrame) -> DataFrame:
    """Predict ratings for the test set, rounded to the precision used for ranking."""
    predictions = predict_in_batches(
        model, test["row_id", "user_id", "movie_id", "rating"]
    )
    return predictions.withColumn("est", round_score("est")).drop(
        "known_user", "known_movie"
    )


def user_precision_at_k(
    predictions: DataFrame, k: int = 10, threshold: float = LIKE_THRESHOLD
) -> DataFrame:
    """Compute each user's precision@k, with the recommended and true positive counts.

    A top-k row counts as recommended when its estimate is at or above the threshold. A user with
    no recommendations has no false positives and gets ``precision`` 1.
    """
    is_recommended = round_score("est") >= threshold
    counts = (
        top_k_per_user(predictions["user_id", "row_id", "rating", "est"], k)
        .groupBy("user_id")
        .agg(
            count_if(is_recommended).alias("n_rec_k"),
            count_if(is_recommended & is_liked(threshold)).alias("n_rel_and_rec_k"),
        )
    )
    return counts.withColumn(
        "precision", _precision(col("n_rel_and_rec_k"), col("n_rec_k"))
    )


def precision_at_k(
    predictions: DataFrame, k: int = 10, threshold: float = LIKE_THRESHOLD
) -> DataFrame:
    """Return one row with ``precision`` macro-averaged over users, or null if there are none."""
    return user_precision_at_k(predictions, k, threshold).agg(
        count("*").alias("n_users"),
        count_if(col("n_rec_k") == 0).alias("n_users_without_recs"),
        avg("precision").alias("precision"),
    )


def holdout_metrics(
    predictions: DataFrame, k: int = 10, threshold: float = LIKE_THRESHOLD
) -> DataFrame:
    """Return the ``precision_at_k`` row plus the prediction count ``n_test`` and ``rmse``."""
    errors = predictions.select(
        struct(count("*").alias("n_test"), rmse().alias("rmse"))
    )
    metrics = precision_at_k(predictions, k, threshold)
    return metrics.withColumn("errors", errors.scalar()).select(
        "errors.*", *metrics.columns
    )


def ranking_metric_grid(
    model: FactorModel,
    ratings: DataFrame,
    ks: Sequence[int],
    thresholds: Sequence[float],
) -> DataFrame:
    """Compute mean precision, divide-by-k precision and recall for each ``(k, threshold)``.

    Predictions are ranked once and reused for every combination.
    """
    param_grid = list(product(ks, thresholds))

    def count_top_k(k: int, threshold: float) -> Column:
        in_top_k = col("rank") <= k
        is_recommended = in_top_k & (col("est") >= threshold)
        return struct(
            count_if(is_recommended).alias("recommended"),
            count_if(is_recommended & is_liked(threshold)).alias("right"),
            count_if(in_top_k & is_liked(threshold)).alias("liked"),
        )

    def average_metrics(index: int, k: int, threshold: float) -> Column:
        counts = col("listed")[index]
        n_relevant = col("relevant")[index]
        return struct(
            lit(k).alias("k"),
            lit(float(threshold)).alias("threshold"),
            count("*").alias("n_users"),
            avg(_precision(counts["right"], counts["recommended"])).alias(
                "mean_precision"
            ),
            avg(counts["liked"] / k).alias("mean_precision_over_k"),
            avg(try_divide(counts["right"], n_relevant)).alias("mean_recall"),
        )

    top_k_counts = array(*(count_top_k(*params) for params in param_grid)).alias(
        "listed"
    )
    relevant_counts = array(*(count_if(is_liked(t)) for _, t in param_grid)).alias(
        "relevant"
    )
    grid = array(
        *(average_metrics(index, *params) for index, params in enumerate(param_grid))
    )
    predictions = predict_log(model, ratings["row_id", "user_id", "movie_id", "rating"])
    ranked = top_k_per_user(predictions, max(ks)).withColumn("est", round_score("est"))
    per_user = ranked.groupBy("user_id").agg(top_k_counts)
    per_user = per_user.join(ratings.groupBy("user_id").agg(relevant_counts), "user_id")
    return per_user.agg(grid.alias("grid")).select(inline("grid"))


def error_by_segment(predictions: DataFrame) -> DataFrame:
    """Compute RMSE, MAE and means by ``known_user``, ``known_movie`` and ``popularity_band``."""
    flag_cols = ["known_user", "known_movie"]
    per_movie = predictions.groupBy("movie_id", *flag_cols).agg(
        count("*").alias("n"),
        expr("sum((est - rating) * (est - rating)) AS squared"),
        expr("sum(abs(est - rating)) AS absolute"),
        F.sum("est").alias("est"),
        F.sum("rating").alias("rating"),
    )
    # Each window partition has at most two rows: one for known users and one for unknown users.
    band = power_of_ten_bucket(F.sum("n").over(Window.partitionBy("movie_id")))
    with_band = per_movie.withColumn("popularity_band", band)
    return with_band.groupBy(*flag_cols, "popularity_band").agg(
        F.sum("n").alias("n_ratings"),
        expr("sqrt(sum(squared) / sum(n)) AS rmse"),
        expr("sum(absolute) / sum(n) AS mae"),
        expr("sum(est) / sum(n) AS mean_est"),
        expr("sum(rating) / sum(n) AS mean_rating"),
    )


def recommendation_hits(recommendations: DataFrame, relevant: DataFrame) -> DataFrame:
    """Match relevant ``(user_id, movie_id, title)`` rows to the user's recommendations by title.

    ``matched_by`` is ``id`` if the movie itself was recommended, in which case ``rank`` is its own.
    Otherwise it is ``title``, with the best rank for that title. Recommendations are never expanded
    to all movies that share a title.
    """
    recs = recommendations.select(
        "user_id", title_key(), "rank", col("movie_id").alias("listed_id")
    )
    matches = lookup(
        relevant["user_id", "movie_id", title_key()], recs, ["user_id", "title_key"]
    )
    id_match_rank = F.min(when(col("listed_id") == col("movie_id"), col("rank")))
    return matches.groupBy("user_id", "movie_id").agg(
        when(id_match_rank.isNull(), "title").otherwise("id").alias("matched_by"),
        coalesce(id_match_rank, F.min("rank")).alias("rank"),
    )


class ContentEvaluator:
    """Evaluates the genre recommender by using each user's first liked movie as the seed.

    The user's other liked movies are the relevant items. ``likes`` is the materialized output of
    ``liked_items``. ``lists`` holds the recommendations for the seed's title, so ``resolved_id``
    may be a different movie with the same title as ``seed_id``.
    """

    def __init__(self, model: ContentModel, likes: DataFrame, k: int = 10):
        liked = lookup(likes, model.movies["movie_id", "title"], "movie_id")
        seeds = seed_items(liked, carry=["title"]).withColumnRenamed(
            "seed_id", "own_id"
        )
        recs = recommend_by_title(model, seeds, k).filter("rank > 0")
        seed_cols = [
            "user_id",
            "own_id AS seed_id",
            "seed_id AS resolved_id",
            "n_liked",
        ]
        self.lists = materialize(
            recs.selectExpr(*seed_cols, "rank", "movie_id", "title")
        )
        self._relevant = relevant_items(liked, self.lists.filter("rank = 1"))

    def hits(self) -> DataFrame:
        """Return the relevant movies that match a recommendation by id or title."""
        return recommendation_hits(self.lists, self._relevant)

    def user_precision(self) -> DataFrame:
        """Compute hits divided by list length, by id and by title, for each user with a list."""
        list_sizes = self.lists.groupBy("user_id", "seed_id", "resolved_id").agg(
            count("*").alias("n_listed"), (F.max("n_liked") - 1).alias("n_relevant")
        )
        n_id_hits = count_if(col("matched_by") == "id").alias("n_hits")
        hits = (
            self.hits()
            .groupBy("user_id")
            .agg(n_id_hits, count("*").alias("n_title_hits"))
        )
        return (
            list_sizes.join(hits, "user_id", "left")
            .fillna(0)
            .selectExpr(
                "*",
                "n_hits / n_listed AS precision_by_id",
                "n_title_hits / n_listed AS precision_by_title",
            )
        )

    def mean_precision(self) -> DataFrame:
        """Return one row of precisions averaged over users, or 0 if no user can be evaluated."""
        means = self.user_precision().agg(
            count("*").alias("n_users"),
            avg("precision_by_id").alias("precision_by_id"),
            avg("precision_by_title").alias("precision_by_title"),
        )
        return means.fillna(0.0)


def likes_of_active_users(
    ratings: DataFrame, n_users: int = ACTIVE_USERS, threshold: float = LIKE_THRESHOLD
) -> DataFrame:
    """Materialize ``liked_items`` for the users with the most ratings."""
    return materialize(
        liked_items(ratings_of(ratings, active_users(ratings, n_users)), threshold)
    )


def content_precision(
    model: ContentModel,
    ratings: DataFrame,
    n_users: int = ACTIVE_USERS,
    k: int = 10,
    threshold: float = LIKE_THRESHOLD,
) -> DataFrame:
    """Compute the content model's ``mean_precision`` on the most active users."""
    likes = likes_of_active_users(ratings, n_users, threshold)
    return ContentEvaluator(model, likes, k).mean_precision()


def last_two_likes(ratings: DataFrame) -> DataFrame:
    """Return each user's latest liked movie as ``target_id`` and the previous one as ``seed_id``.

    Users with fewer than two liked movies are dropped.
    """
    likes = ratings.filter(is_liked()).groupBy("user_id", "movie_id")
    likes = likes.agg(F.max(struct("rated_epoch", "row_id")).alias("latest"))
    last_two = top_k(likes, "user_id", [desc("latest")], 2).groupBy("user_id")
    return last_two.agg(
        expr("max(if(rank = 1, movie_id, NULL)) AS target_id"),
        expr("max(if(rank = 2, movie_id, NULL)) AS seed_id"),
    ).dropna()


def hit_rate(recommendations: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one row with the hit rate and mean reciprocal rank of users' target ``movie_id``."""
    return targets.join(recommendations, ["user_id", "movie_id"], "left").agg(
        count("*").alias("n_users"),
        count("rank").alias("n_hits"),
        expr("try_divide(count(rank), count(*)) AS hit_rate"),
        expr("avg(coalesce(1D / rank, 0D)) AS mrr"),
    )


def exposure_by_popularity(recommendations: DataFrame, bands: DataFrame) -> DataFrame:
    """Compute catalog coverage and share of recommendation slots per ``popularity_band``."""
    exposure = bands.join(
        recommendations.groupBy("movie_id").count(), "movie_id", "left"
    )
    totals = exposure.groupBy("popularity_band").agg(
        count("*").alias("n_movies"),
        coalesce(F.sum("count"), lit(0)).alias("n_slots"),
        count("count").alias("n_recommended"),
    )
    return totals.selectExpr(
        "*",
        "n_recommended / n_movies AS coverage",
        "try_divide(n_slots, sum(n_slots) OVER ()) AS slot_share",
    )


def _precision(n_hits: Column, n_recommended: Column) -> Column:
    return coalesce(try_divide(n_hits, n_recommended), lit(1.0))
