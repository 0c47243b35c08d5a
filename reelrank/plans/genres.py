"""Jobs that parse genre lists and aggregate ratings by genre."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode_outer,
    expr,
)

from reelrank.functions.scores import ranking_order
from reelrank.functions.times import utc_year
from reelrank.functions.values import is_liked
from reelrank.operators import catalog, sketches
from reelrank.operators.biases import MOVIE_DAMPING
from reelrank.operators.joins import lookup
from reelrank.operators.ranking import top_k
from reelrank.operators.ratings import rating_counts
from reelrank.runtime import materialize, number_of_pieces, spread
from reelrank.sources.inputs import Inputs
from reelrank.sources.outputs import Outputs

NO_GENRE = -1

# Target number of ratings per task when counting distinct users.
RATINGS_PER_TASK = 400_000
MIN_RATINGS_PER_TASK = 10_000


def movie_genres(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse genre lists into one row per movie and genre, and report lists that fail to parse."""
    movies = _load_clean_catalog(Inputs(spark, data_dir))
    genres, _ = Outputs(spark, output_dir).publish_all(
        movie_genres=catalog.movie_genres(movies),
        unparsed_genres=catalog.find_unparsed_genres(movies),
    )
    return genres


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating counts and averages per genre and year; ``genre_id`` -1 means no genre."""
    inputs = Inputs(spark, data_dir)
    genres_by_movie = catalog.movie_genres(_load_clean_catalog(inputs)).groupBy(
        "movie_id"
    )
    genres = materialize(
        genres_by_movie.agg(collect_list("genre_id").alias("genre_ids"))
    )
    ratings = inputs.table("ratings").withColumn(
        "rated_year", utc_year(col("rated_epoch"))
    )
    n_partitions = number_of_pieces(
        spark, ratings.count(), MIN_RATINGS_PER_TASK, RATINGS_PER_TASK
    )
    group_keys = ["genre_id", "rated_year"]

    def group_by_genre_year(df: DataFrame) -> GroupedData:
        exploded = df.withColumn("genre_id", explode_outer("genre_ids"))
        return exploded.fillna(NO_GENRE, ["genre_id"]).groupBy(group_keys)

    movie_stats = ratings.groupBy("movie_id", "rated_year").agg(
        count("*").alias("n"),
        F.sum("rating").alias("stars"),
        count_if(is_liked()).alias("likes"),
    )
    genre_stats = group_by_genre_year(
        lookup(movie_stats, genres, "movie_id", "left")
    ).agg(
        F.sum("n").alias("n_ratings"),
        count("*").alias("n_movies"),
        (F.sum("stars") / F.sum("n")).alias("mean_rating"),
        (F.sum("likes") / F.sum("n")).alias("liked_share"),
    )
    by_user = lookup(ratings, genres, "movie_id", "left").repartition(
        n_partitions, "user_id", "rated_year"
    )
    user_counts = group_by_genre_year(by_user).agg(
        count_distinct("user_id").alias("n_users")
    )
    return genre_stats.join(user_counts, group_keys).select(
        *group_keys, "n_ratings", "n_users", "n_movies", "mean_rating", "liked_share"
    )


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten movies per genre by mean rating, damped towards the global mean."""
    inputs = Inputs(spark, data_dir)
    movies = _load_clean_catalog(inputs)
    ratings = inputs.table("ratings")
    prior = MOVIE_DAMPING * ratings.select(avg("rating")).scalar()
    scored = rating_counts(ratings, stars=F.sum("rating")).withColumn(
        "score", (col("stars") + prior) / (col("n_ratings") + MOVIE_DAMPING)
    )
    candidates = catalog.movie_genres(movies, carry=["title"]).join(scored, "movie_id")
    ranked = top_k(candidates, "genre_id", ranking_order("score", "movie_id"), 10)
    return ranked["genre_id", "rank", "movie_id", "title", "n_ratings", "score"]


def approx_genre_audience(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct raters per genre, by year and overall, from published yearly sketches."""
    inputs = Inputs(spark, data_dir)
    genres = materialize(
        catalog.movie_genres(_load_clean_catalog(inputs))["movie_id", "genre_id"]
    )
    ratings = inputs.table("ratings").withColumn(
        "rated_year", utc_year(col("rated_epoch"))
    )
    genre_ratings = lookup(spread(ratings, "user_id", "movie_id"), genres, "movie_id")
    yearly_sketches = Outputs(spark, output_dir).publish(
        "genre_audience_sketches",
        sketches.audience_sketches(genre_ratings, "genre_id", "rated_year"),
    )
    period_sketches = yearly_sketches.withColumn(
        "period", expr("explode(array(string(rated_year), 'all'))")
    )
    return sketches.combine_audiences(period_sketches, "genre_id", "period")


def _load_clean_catalog(inputs: Inputs) -> DataFrame:
    return materialize(catalog.clean_catalog(inputs.table("movies")))
