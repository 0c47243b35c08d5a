"""Jobs that profile the catalog and the rating log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    isnull,
    when,
)

from reelrank.operators import catalog, profile, ratings, sketches
from reelrank.operators.factors import union_factor_tables
from reelrank.runtime import materialize
from reelrank.sources.inputs import Inputs
from reelrank.sources.outputs import Outputs
from reelrank.sources.schemas import CATALOG_COLUMNS, RATING_COLUMNS

QUANTILES_PER_MILLE = (250, 500, 750, 900, 990, 999)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each preparation stage to show where rows are dropped or duplicated."""
    inputs = Inputs(spark, data_dir)
    movies = inputs.table("movies")
    ratings_df = inputs.table("ratings")
    catalog_counts = (
        catalog.item_features(movies, ())
        .groupBy("movie_id")
        .agg(count("*").alias("copies"))
    )
    movie_counts = catalog_counts.join(
        ratings.rating_counts(ratings_df), "movie_id", "full"
    )
    totals = movie_counts.selectExpr(
        "sum(copies) AS valid_movies",
        "count(copies) AS catalog",
        "sum(n_ratings * coalesce(copies, 1)) AS enriched",
        "sum(if(copies IS NULL, n_ratings, 0)) AS unmatched_ratings",
        "count(copies + n_ratings) AS rated_catalog",
    )
    downstream_counts = totals.fillna(0).unpivot([], None, "stage", "n_rows")
    return profile.row_counts({"raw_movies": movies, "ratings": ratings_df}).union(
        downstream_counts
    )


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, cardinality and length for every column of the raw catalog."""
    return profile.text_profile(
        Inputs(spark, data_dir).table("movies"), CATALOG_COLUMNS
    )


def enriched_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and non-null and null counts of each column of the enriched ratings."""
    inputs = Inputs(spark, data_dir)
    return profile.enriched_profile(inputs.table("ratings"), inputs.table("movies"))


def preview_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five movies of the clean catalog in file order."""
    preview_df = profile.preview(
        catalog.clean_catalog(Inputs(spark, data_dir).table("movies"))
    )
    return preview_df.select("row_no", "movie_id", *catalog.METADATA)


def preview_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five enriched ratings in file order."""
    inputs = Inputs(spark, data_dir)
    # Every rating yields at least one enriched row, so only the first five need to be joined.
    first_ratings = profile.preview(inputs.table("ratings")).drop("row_no")
    enriched = catalog.enrich_ratings(first_ratings, inputs.table("movies"))
    preview_df = profile.preview(enriched, order=["row_id", "catalog_row_id"])
    return preview_df.select("row_no", *RATING_COLUMNS, *catalog.METADATA)


def top_titles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ten most rated titles for the popularity chart."""
    inputs = Inputs(spark, data_dir)
    chart_data = profile.top_titles(inputs.table("ratings"), inputs.table("movies"))
    return Outputs(spark, output_dir).publish("top_titles", chart_data)


def rating_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the frequency of each rating value for the distribution chart."""
    inputs = Inputs(spark, data_dir)
    chart_data = profile.rating_distribution(
        inputs.table("ratings"), inputs.table("movies")
    )
    return Outputs(spark, output_dir).publish("rating_distribution", chart_data)


def movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 15,000 movie ids with the most enriched ratings."""
    inputs = Inputs(spark, data_dir)
    ranked = ratings.item_popularity(inputs.table("ratings"), inputs.table("movies"))
    return ranked["movie_id", "rank", "n_ratings"]


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 500 users with the most ratings, and count their distinct movies."""
    ratings_df = Inputs(spark, data_dir).table("ratings")
    top_users = materialize(ratings.active_users(ratings_df))
    ratings_by_user = ratings_df.join(broadcast(top_users), "user_id").groupBy(
        "user_id", "rank", "n_ratings"
    )
    return ratings_by_user.agg(count_distinct("movie_id").alias("n_movies"))


def rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every rated movie with its rating statistics, metadata status and model coverage."""
    inputs = Inputs(spark, data_dir)
    movie_stats = ratings.rating_counts(
        inputs.table("ratings"),
        n_users=count_distinct("user_id"),
        mean_rating=avg("rating"),
    )
    metadata_status = (
        when(isnull("title"), "no_title")
        .when(isnull("genres") | col("genres").isin("", "[]"), "no_genres")
        .otherwise("complete")
    )
    status_df = catalog.clean_catalog(inputs.table("movies"))[
        "movie_id", metadata_status.alias("metadata")
    ]
    joined = movie_stats.join(status_df, "movie_id", "left").fillna(
        "absent", ["metadata"]
    )
    return catalog.flag_members(joined, inputs.table("movie_factors"), "in_model")


def popularity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly ratings concentrate on the most popular movies, by movie percentile."""
    return profile.popularity_concentration(Inputs(spark, data_dir).table("ratings"))


def approx_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies with at least 0.1% of all ratings, in one pass, using approximate counts."""
    heavy_hitters = sketches.heavy_hitters(
        Inputs(spark, data_dir).table("ratings"), "movie_id"
    )
    return heavy_hitters.toDF("movie_id", "approx_ratings", "total_ratings")


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of rating counts per user and per movie to measure sparsity."""
    ratings_df = Inputs(spark, data_dir).table("ratings")
    return union_factor_tables(
        sketches.count_quantiles(ratings_df, "user_id", QUANTILES_PER_MILLE),
        sketches.count_quantiles(ratings_df, "movie_id", QUANTILES_PER_MILLE),
    )
