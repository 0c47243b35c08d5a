"""End-to-end recommendation job that needs only catalog and ratings CSV files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from reelrank.functions.scores import round_score
from reelrank.functions.text import STOP_WORDS
from reelrank.functions.values import LIKE_THRESHOLD
from reelrank.operators import content, evaluation, factors, sampling, training
from reelrank.operators.joins import lookup
from reelrank.operators.ranking import dedupe_first, with_position
from reelrank.operators.ratings import rating_counts
from reelrank.plans.ingestion import catalog_records, validate_deliveries
from reelrank.runtime import materialize, create_small_df, run_concurrently
from reelrank.sources.csv import rating_deliveries
from reelrank.sources.inputs import Inputs
from reelrank.sources.outputs import Outputs

log = logging.getLogger(__name__)


def recommend_from_csv_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    catalog_csv: str | None = None,
    ratings_csv: str | None = None,
    title: str | None = None,
    user_id: int = 1,
    k: int = 10,
    threshold: float = LIKE_THRESHOLD,
    test_size: float = 0.2,
) -> DataFrame:
    """Recommend movies for one title and one user from CSV inputs, and evaluate both recommenders.

    If no CSV paths are given, the deliveries in ``data_dir`` are read. ``title`` defaults to the
    most rated movie; a title that is not found is logged and published to ``unknown_titles``. The
    result has one row per rank up to ``k``, with both recommendation lists (padded with nulls) and
    both precision scores.
    """
    if k < 1:
        raise ValueError("k must be positive")
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    valid_records, valid_lines = validate_deliveries(
        outputs,
        catalog_records(inputs, catalog_csv),
        (
            rating_deliveries(spark, ratings_csv)
            if ratings_csv
            else inputs.table("rating_lines")
        ),
    )
    order_cols = ["catalog_file", "record_no"]
    movies, _ = with_position(
        dedupe_first(valid_records, "movie_id", order_cols), order_cols
    )
    movies = movies.selectExpr("movie_id", "position AS row_id", "title", "genres")
    ratings = valid_lines.withColumnRenamed("line_id", "row_id")

    def run_content_based() -> tuple[DataFrame, float]:
        model = content.fit_content_model(movies, STOP_WORDS)
        request = (
            _get_most_rated_movie(movies, ratings)
            if title is None
            else inputs.title_requests(title)
        )
        seeds = content.resolve_seeds(model, request.select("title"))
        unknown_titles = outputs.publish(
            "unknown_titles", seeds.filter("seed_id IS NULL").select("title")
        )
        if not unknown_titles.isEmpty():
            log.warning("the title %r is not in the catalog", title)
        title_recs = content.recommend_by_seed(model, seeds, k).filter("rank > 0")
        precision_df = evaluation.content_precision(
            model, ratings, k=k, threshold=threshold
        )
        return (
            outputs.publish("title_recommendations", title_recs),
            precision_df.first().precision_by_id,
        )

    def run_collaborative() -> tuple[DataFrame, int, float | None]:
        train, test = sampling.train_test_split(ratings, test_size)
        model = training.fit_factor_model(train)
        top_unseen = materialize(
            factors.top_unseen_from_log(
                model, ratings, inputs.requesting_users(user_id), k
            )
        )
        user_recs = lookup(
            top_unseen.withColumn("est", round_score("est")), movies, "movie_id", "left"
        )
        outputs.publish(
            "user_recommendations", user_recs.dropna(subset="row_id").drop("row_id")
        )
        predictions = outputs.publish(
            "holdout_predictions", evaluation.holdout_predictions(model, test)
        )
        metrics = evaluation.holdout_metrics(predictions, k, threshold).first()
        return user_recs, metrics.n_test, metrics.precision

    (title_recs, content_precision), (user_recs, n_test, collaborative_precision) = (
        run_concurrently(spark, run_content_based, run_collaborative)
    )
    scores = {
        "n_test": n_test,
        "collaborative_precision": collaborative_precision,
        "content_precision": content_precision,
    }
    row = {"k": k, "threshold": threshold, "test_size": test_size, **scores}
    schema = (
        "k int, threshold double, test_size double, "
        "n_test bigint, collaborative_precision double, content_precision double"
    )
    scores_df = outputs.publish("scores", create_small_df(spark, [row], schema))
    title_recs = title_recs.selectExpr(
        "rank", "movie_id similar_id", "title similar_title", "score"
    )
    user_recs = user_recs.selectExpr(
        "rank", "movie_id unseen_id", "title unseen_title", "est"
    )
    return (
        scores_df.withColumn("rank", expr("explode(sequence(1, k))"))
        .join(title_recs, "rank", "left")
        .join(user_recs, "rank", "left")
        .select(*title_recs.columns, *user_recs.columns[1:], *scores)
    )


def _get_most_rated_movie(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the most rated movie that has a non-null title."""
    movie_counts = movies.dropna(subset="title").join(
        rating_counts(ratings), "movie_id", "left"
    )
    return materialize(movie_counts.orderBy(desc("n_ratings"), "movie_id").limit(1))
