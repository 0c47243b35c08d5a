"""Offline evaluation jobs for the recommenders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from reelrank.functions.values import LIKE_THRESHOLD, is_liked, power_of_ten_bucket
from reelrank.operators import (
    catalog,
    content,
    evaluation,
    factors,
    ratings,
    sampling,
    training,
)
from reelrank.operators.joins import lookup
from reelrank.plans.content import fit_genre_model
from reelrank.plans.scoring import stored_predictions
from reelrank.runtime import (
    checkpoint,
    materialize,
    scratch_scope,
    spread,
    run_concurrently,
)
from reelrank.sources.inputs import Inputs
from reelrank.sources.models import load_stored_model
from reelrank.sources.outputs import Outputs

LIST_LENGTHS = (5, 10, 20)
THRESHOLDS = (3.5, 4.0, 4.5)


def holdout_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    threshold: float = LIKE_THRESHOLD,
    test_size: float = 0.2,
    max_sweeps: int = training.MAX_SWEEPS,
    tolerance: float = training.TOLERANCE,
) -> DataFrame:
    """Train on a random split of the ratings and publish the holdout predictions and metrics.

    The output column is named ``precision_at_10`` regardless of ``k``.
    """
    ratings_df = Inputs(spark, data_dir).table("ratings")
    outputs = Outputs(spark, output_dir)
    n_ratings = ratings_df.count()
    train, test = sampling.train_test_split(ratings_df, test_size, n_rows=n_ratings)
    with scratch_scope(spark):
        model = training.fit_factor_model(
            train, stopping=training.StoppingCriteria(max_sweeps, tolerance)
        )
        predictions = evaluation.holdout_predictions(model, test)
        predictions = outputs.publish("holdout_predictions", predictions)
    metrics = evaluation.holdout_metrics(predictions, k, threshold)
    metrics = metrics.withColumn("n_train", n_ratings - col("n_test"))
    metrics = outputs.publish("holdout_metrics", metrics)
    return predictions.withColumn(
        "precision_at_10", metrics.select("precision").scalar()
    )


def future_holdout_evaluation(
    spark: SparkSession,
    data_dir: str,
    test_days: int = 365,
    max_sweeps: int = training.MAX_SWEEPS,
    tolerance: float = training.TOLERANCE,
) -> DataFrame:
    """Evaluate the bias baseline and the factor model on a holdout of the last ``test_days`` days.

    A random split leaks a user's later ratings into training. A temporal split shows what to expect
    in production, where new users and movies keep arriving.
    """
    train, test = sampling.split_by_time(
        Inputs(spark, data_dir).table("ratings"), test_days
    )
    trainer = training.Trainer(train)

    def evaluate(model: factors.FactorModel) -> DataFrame:
        predictions = materialize(evaluation.holdout_predictions(model, test))
        return evaluation.holdout_metrics(predictions)

    factor_model = trainer.fit(
        stopping=training.StoppingCriteria(max_sweeps, tolerance)
    )
    comparison = _compare(
        biases=evaluate(trainer.baseline), factors=evaluate(factor_model)
    )
    return comparison.withColumnRenamed("precision", "precision_at_10")


def precision_at_k(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    threshold: float = LIKE_THRESHOLD,
    test_size: float = 0.2,
) -> DataFrame:
    """Compute the stored model's mean per-user Precision@k on the holdout set.

    The output column is named ``precision_at_10`` regardless of ``k``.
    """
    inputs = Inputs(spark, data_dir)
    ratings_df = inputs.table("ratings")
    n_ratings = ratings_df.count()
    _, test = sampling.train_test_split(ratings_df, test_size, n_rows=n_ratings)
    n_test = sampling.holdout_size(n_ratings, test_size)
    predictions = evaluation.holdout_predictions(load_stored_model(inputs), test)
    return evaluation.precision_at_k(predictions, k, threshold).selectExpr(
        f"{n_test}L AS n_test",
        "n_users",
        "n_users_without_recs",
        "precision AS precision_at_10",
    )


def user_precision_at_k(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each user's Precision@10 and Recall@10 under the stored model.

    With ``store_dir``, predictions are computed from the bucketed tables stored there.
    """
    inputs = Inputs(spark, data_dir)
    ratings_df = inputs.table("ratings")
    relevant_counts = ratings.rating_counts(
        ratings_df, "user_id", n_rel=count_if(is_liked())
    )
    user_metrics = evaluation.user_precision_at_k(stored_predictions(inputs, store_dir))
    return user_metrics.join(relevant_counts, "user_id").selectExpr(
        "user_id",
        "n_rel",
        "n_rec_k",
        "n_rel_and_rec_k",
        "precision AS precision_at_10",
        "try_divide(n_rel_and_rec_k, n_rel) AS recall_at_10",
    )


def ranking_metric_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored model's precision and recall across list lengths and thresholds."""
    inputs = Inputs(spark, data_dir)
    ratings_df = inputs.table("ratings")
    return evaluation.ranking_metric_grid(
        load_stored_model(inputs), ratings_df, LIST_LENGTHS, THRESHOLDS
    )


def prediction_error_by_segment(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Break down the stored model's error by known or unknown ids and by movie popularity.

    With ``store_dir``, predictions are computed from the bucketed tables stored there.
    """
    return evaluation.error_by_segment(
        stored_predictions(Inputs(spark, data_dir), store_dir)
    )


def content_precision(
    spark: SparkSession, data_dir: str, k: int = 10, threshold: float = LIKE_THRESHOLD
) -> DataFrame:
    """Compute the genre recommender's mean Precision@k over the 500 most active users."""
    inputs = Inputs(spark, data_dir)
    model, likes = run_concurrently(
        spark,
        lambda: fit_genre_model(inputs),
        lambda: evaluation.likes_of_active_users(
            inputs.table("ratings"), threshold=threshold
        ),
    )
    return evaluation.ContentEvaluator(model, likes, k).mean_precision()


def popular_content_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``content_precision`` for a genre model fitted on the 15,000 most-rated movies."""
    inputs = Inputs(spark, data_dir)
    ratings_df = inputs.table("ratings")
    popular_movies = ratings.popular_catalog(ratings_df, inputs.table("movies"))
    model = content.fit_content_model(popular_movies, inputs.stop_words())
    return evaluation.content_precision(model, ratings_df)


def user_content_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the genre recommender's Precision@10 for every user who likes a catalog movie."""
    evaluator = _build_all_users_trial(Inputs(spark, data_dir))
    columns = ["user_id", "seed_id", "resolved_id", "n_listed", "n_relevant", "n_hits"]
    return evaluator.user_precision().selectExpr(
        *columns, "precision_by_id AS precision_at_10"
    )


def recommendation_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the liked movies that the genre recommender retrieves, matched by id or by title."""
    return _build_all_users_trial(Inputs(spark, data_dir)).hits()


def leave_last_out_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the leave-last-out HitRate@10 of the genre and popularity recommenders.

    The target is each user's latest liked movie. The user's ratings of it are held out, and the
    previous like is the seed for the genre recommender.
    """
    inputs = Inputs(spark, data_dir)
    ratings_df = inputs.table("ratings")
    model = fit_genre_model(inputs)
    users = materialize(
        evaluation.last_two_likes(catalog.restrict_to_catalog(ratings_df, model.movies))
    )
    targets = users.selectExpr("user_id", "target_id AS movie_id")
    interactions = spread(ratings_df["row_id", "user_id", "movie_id"], "row_id")
    train = checkpoint(lookup(interactions, targets, targets.columns, "left_anti"))
    movies = model.movies["movie_id", "row_id"]
    counts = movies.join(ratings.rating_counts(train), "movie_id", "left").fillna(0)
    seeds = model.with_vector(users.selectExpr("user_id", "seed_id AS movie_id"))
    content_recs, popular_recs = run_concurrently(
        spark,
        lambda: content.recommend_unseen(model, seeds, train),
        lambda: ratings.popular_unseen(counts, users, train, tiebreak="row_id"),
    )
    return _compare(
        content=evaluation.hit_rate(content_recs, targets),
        popular=evaluation.hit_rate(popular_recs, targets),
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit both recommenders for popularity bias and catalog coverage."""
    inputs = Inputs(spark, data_dir)
    ratings_df = inputs.table("ratings")
    model = fit_genre_model(inputs)
    popularity = ratings.rating_counts(
        ratings_df, popularity_band=power_of_ten_bucket(count("*"))
    )
    movies = model.movies.select("movie_id")
    users = inputs.requesting_users()
    popularity_bands, content_recs, collaborative_recs = run_concurrently(
        spark,
        lambda: materialize(movies.join(popularity, "movie_id", "left").fillna(0)),
        lambda: content.recommend_by_title(
            model, inputs.table("title_requests")
        ).filter("rank > 0"),
        lambda: factors.top_unseen_from_log(
            load_stored_model(inputs), ratings_df, users
        ),
    )
    return _compare(
        content=evaluation.exposure_by_popularity(content_recs, popularity_bands),
        collaborative=evaluation.exposure_by_popularity(
            collaborative_recs, popularity_bands
        ),
    )


def _build_all_users_trial(inputs: Inputs) -> evaluation.ContentEvaluator:
    model, likes = run_concurrently(
        inputs.spark,
        lambda: fit_genre_model(inputs),
        lambda: materialize(ratings.liked_items(inputs.table("ratings"))),
    )
    return evaluation.ContentEvaluator(model, likes)


def _compare(**results: DataFrame) -> DataFrame:
    first, second = (
        result.select(lit(name).alias("recommender"), "*")
        for name, result in results.items()
    )
    return first.union(second)
