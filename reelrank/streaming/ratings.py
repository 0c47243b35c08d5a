"""Streaming jobs that consume the rating feed."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
)

from reelrank.functions.times import SECONDS_PER_DAY, day_number, day_start
from reelrank.functions.values import is_liked
from reelrank.operators import catalog, factors, merging, training
from reelrank.operators.joins import lookup
from reelrank.operators.ranking import top_k
from reelrank.runtime import materialize
from reelrank.sources.inputs import Inputs
from reelrank.sources.keyed import KeyedTable
from reelrank.sources.models import ModelStore, load_stored_model
from reelrank.sources.outputs import Outputs
from reelrank.sources.schemas import RATING_COLUMNS
from reelrank.streaming.delivery import StreamRunner

TREND_DAYS = 7


def stream_enrich_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    max_delay: str | None = None,
) -> DataFrame:
    """Enrich each valid rating event with its movie's title and genres, and append it exactly once."""
    runner = StreamRunner(
        Inputs(spark, data_dir), Outputs(spark, output_dir), every, max_delay
    )
    movies = materialize(catalog.clean_catalog(runner.inputs.table("movies")))
    enriched = runner.events_with(movies, "left").selectExpr(
        "event_id",
        *RATING_COLUMNS,
        "row_id IS NOT NULL AS in_catalog",
        *catalog.METADATA,
    )
    return runner.append(enriched, "enriched_events")


def stream_movie_popularity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    max_delay: str | None = None,
) -> DataFrame:
    """Maintain each movie's rating count and mean, initialized from the historical ratings."""
    runner = StreamRunner(
        Inputs(spark, data_dir), Outputs(spark, output_dir), every, max_delay
    )
    table = KeyedTable(runner.outputs.table("movie_totals"), "movie_id")

    def aggregate_ratings(
        ratings: DataFrame, source: str, other_source: str
    ) -> DataFrame:
        agg_exprs = count("*").alias(f"n_{source}"), F.sum("rating").alias(
            f"stars_{source}"
        )
        totals = ratings.groupBy("movie_id").agg(*agg_exprs)
        return totals.selectExpr(
            "*", f"0L AS n_{other_source}", f"0D AS stars_{other_source}"
        )

    def get_latest_totals(versions: DataFrame) -> DataFrame:
        """Take each column's maximum per movie, which is the latest value since totals only increase."""
        total_cols = versions.drop("movie_id").columns
        return versions.groupBy("movie_id").agg(
            *(F.max(name).alias(name) for name in total_cols)
        )

    if not table.exists():
        table.create(
            aggregate_ratings(runner.inputs.table("ratings"), "logged", "streamed")
        )
    streamed_totals = aggregate_ratings(runner.events(), "streamed", "logged")
    return runner.upsert(
        streamed_totals, table, merging.make_aggregate_merge(get_latest_totals)
    ).selectExpr(
        *("movie_id", "n_logged", "n_streamed", "n_logged + n_streamed AS n_ratings"),
        "(stars_logged + stars_streamed) / n_ratings AS mean_rating",
    )


def stream_daily_distribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    max_delay: str | None = None,
) -> DataFrame:
    """Maintain the rating distribution per rating date; late events update earlier dates."""
    runner = StreamRunner(
        Inputs(spark, data_dir), Outputs(spark, output_dir), every, max_delay
    )
    events = runner.events().withColumn("day_epoch", day_start(col("rated_epoch")))
    counts = _maintain_running_totals(
        runner, "daily_rating_counts", events, ["day_epoch", "rating"]
    )
    daily_totals = counts.groupBy("day_epoch").agg(F.sum("n_events").alias("whole_day"))
    share_expr = "n_events / whole_day AS share"
    return lookup(counts, daily_totals, "day_epoch").selectExpr(
        *counts.columns, share_expr
    )


def stream_trending_titles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    max_delay: str | None = None,
) -> DataFrame:
    """Track the ten most rated titles per seven-day window of arrival time, sliding by one day."""
    runner = StreamRunner(
        Inputs(spark, data_dir), Outputs(spark, output_dir), every, max_delay
    )
    titles = materialize(
        catalog.clean_catalog(runner.inputs.table("movies"), ["title"]).dropna()
    )
    day_epoch = day_number(col("received_at")) * SECONDS_PER_DAY
    window_starts = sequence(
        day_epoch - (TREND_DAYS - 1) * SECONDS_PER_DAY, day_epoch, lit(SECONDS_PER_DAY)
    )
    windowed = runner.events_with(titles, "inner").withColumn(
        "window_start_epoch", explode(window_starts)
    )
    counts = _maintain_running_totals(
        runner, "weekly_title_counts", windowed, ["window_start_epoch", "title"]
    )
    top_titles = top_k(counts, "window_start_epoch", [desc("n_events"), "title"], 10)
    return top_titles["window_start_epoch", "rank", "title", "n_events"]


def stream_user_seeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    max_delay: str | None = None,
) -> DataFrame:
    """Track each user's latest liked catalog movie, the seed for live genre recommendations.

    A later low rating retracts a like, reverting the seed to the previous one. The job therefore
    stores the current rating of every user-movie pair and recomputes seeds for each batch's users.
    """
    runner = StreamRunner(
        Inputs(spark, data_dir), Outputs(spark, output_dir), every, max_delay
    )
    movie_ids = materialize(catalog.catalog_ids(runner.inputs.table("movies")))
    rating_versions = merging.rating_events_to_versions(runner.events())
    ratings_table = KeyedTable(runner.outputs.table("current_ratings"), "user_id")
    seeds_table = KeyedTable(runner.outputs.table("user_seeds"), "user_id")

    def compute_seeds(current_ratings: DataFrame) -> DataFrame:
        is_eligible = is_liked() & col("in_catalog")
        latest_like = F.max(
            when(is_eligible, struct("rated_epoch", "sequence", "movie_id"))
        )
        return (
            catalog.flag_members(current_ratings, movie_ids, "in_catalog")
            .groupBy("user_id")
            .agg(
                count("*").alias("n_movies"),
                count_if(is_eligible).alias("n_liked"),
                latest_like["movie_id"].alias("seed_id"),
                latest_like["rated_epoch"].alias("seed_epoch"),
            )
        )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        ratings_table.upsert(
            batch_df, merging.make_aggregate_merge(merging.latest_ratings)
        )
        seeds_table.upsert(
            materialize(compute_seeds(ratings_table.read(batch_df))),
            merging.make_upsert_merge("user_id"),
        )

    if not seeds_table.exists():
        seeds_table.create(compute_seeds(runner.nothing_of(rating_versions)))
    runner.each_batch(rating_versions, upsert_batch)
    return seeds_table.read()


def stream_prediction_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    max_delay: str | None = None,
) -> DataFrame:
    """Monitor the stored model's RMSE, MAE and counts of events with unknown IDs per arrival date."""
    runner = StreamRunner(
        Inputs(spark, data_dir), Outputs(spark, output_dir), every, max_delay
    )
    model = load_stored_model(runner.inputs)
    feed_snapshot = runner.inputs.table("rating_feed")
    day_epoch = day_number(col("received_at")) * SECONDS_PER_DAY
    return _maintain_running_totals(
        runner,
        "daily_errors",
        factors.predict_ratings(model, runner.events(), feed_snapshot).withColumn(
            "day_epoch", day_epoch
        ),
        ["day_epoch"],
        "count_if(NOT known_user) AS n_unknown_user",
        "count_if(NOT known_movie) AS n_unknown_movie",
        "sqrt(avg((est - rating) * (est - rating))) AS rmse",
        "avg(abs(est - rating)) AS mae",
    )


def stream_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    max_delay: str | None = None,
) -> DataFrame:
    """Incrementally train the factors on the feed, publishing a model version after each batch.

    Version 0 is the stored model, and any version can be loaded from the ``ModelStore``. Returns
    the latest factors, with the version in which each ID was last updated.
    """
    runner = StreamRunner(
        Inputs(spark, data_dir), Outputs(spark, output_dir), every, max_delay
    )
    store = ModelStore(runner.outputs, "live_model")

    def add_version_column(
        model: factors.FactorModel, version: int
    ) -> factors.FactorModel:
        select_exprs = "*", f"{version}L AS version"
        users = model.users.selectExpr(*select_exprs)
        movies = model.movies.selectExpr(*select_exprs)
        return replace(model, users=users, movies=movies)

    def train_on_batch(events: DataFrame, batch_id: int) -> None:
        if batch_id > store.settings().last_batch:
            model = store.load()
            changes = add_version_column(
                training.update_from_batch(model, events), store.version() + 1
            )
            store.save(factors.upsert_factors(model, changes), last_batch=batch_id)

    if store.version() is None:
        store.save(
            add_version_column(load_stored_model(runner.inputs), 0), last_batch=-1
        )
    runner.each_batch(
        runner.events().withColumnRenamed("event_id", "row_id"), train_on_batch
    )
    latest_model = store.load()
    return factors.union_factor_tables(latest_model.users, latest_model.movies)


def _maintain_running_totals(
    runner: StreamRunner,
    name: str,
    events: DataFrame,
    key_cols: list[str],
    *extra_aggs: str,
) -> DataFrame:
    """Upsert ``n_events`` and extra aggregates per key into a table bucketed by the first key column."""
    totals = events.groupBy(key_cols).agg(
        count("*").alias("n_events"), *map(expr, extra_aggs)
    )
    return runner.upsert(
        totals,
        KeyedTable(runner.outputs.table(name), key_cols[0]),
        merging.make_upsert_merge(*key_cols),
    )
