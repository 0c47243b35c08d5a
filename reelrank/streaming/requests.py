"""Streaming jobs that consume recommendation requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelrank.functions.times import MICROS_PER_SECOND
from reelrank.functions.values import is_liked, title_key
from reelrank.operators.catalog import clean_catalog, title_index
from reelrank.operators.content import precompute_title_recommendations
from reelrank.operators.joins import SkewedFacts, lookup
from reelrank.operators.merging import make_upsert_merge
from reelrank.operators.spelling import nearest_titles
from reelrank.plans.content import fit_genre_model
from reelrank.runtime import materialize, scratch_scope, create_small_df
from reelrank.sources.inputs import Inputs
from reelrank.sources.keyed import KeyedTable
from reelrank.sources.outputs import Outputs
from reelrank.streaming.delivery import StreamRunner

OUTCOME_SECONDS = 3_600

_SUGGESTION_SCHEMA = "rank int, movie_id bigint, title string, distance int"


def stream_title_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append recommendations once per incoming title request; an unknown title gets a rank-0 row."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    recommendations = outputs.publish_once(
        "lists_by_title",
        lambda: precompute_title_recommendations(fit_genre_model(inputs)),
    )
    request_stream, request_snapshot = (
        read("title_requests").select("request_id", title_key())
        for read in (inputs.stream, inputs.table)
    )
    responses = (
        SkewedFacts(request_stream, "title_key", request_snapshot)
        .join(recommendations, "left")
        .fillna(0, ["rank"])
    )
    responses = responses["request_id", "rank", "seed_id", "movie_id", "title", "score"]
    return StreamRunner(inputs, outputs, every, max_delay=None).append(
        responses, "title_answers"
    )


def stream_title_suggestions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Suggest the closest catalog titles for incoming requests with no title match.

    Each unmatched request is appended once to ``missed_requests``. Each distinct misspelling is
    searched only on first arrival, and its suggestions are stored in ``suggestions_by_title``.
    The two tables join on ``title_key``. The catalog is snapshotted on the first run.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    outputs.claim(k)
    raw_movies = inputs.table("movies")
    movies = outputs.publish_once(
        "titles", lambda: clean_catalog(raw_movies, ["title"])
    )
    index = outputs.publish_once("title_index", lambda: title_index(movies))
    request_stream, request_snapshot = (
        read("title_requests").select("request_id", "title", title_key())
        for read in (inputs.stream, inputs.table)
    )
    unmatched = SkewedFacts(request_stream, "title_key", request_snapshot).join(
        index, "left_anti"
    )
    suggestions_table = KeyedTable(outputs.table("suggestions_by_title"), "title_key")
    if not suggestions_table.exists():
        suggestions_table.create(
            create_small_df(spark, [], _SUGGESTION_SCHEMA).select(title_key(), "*")
        )

    def upsert_suggestions(new_titles: DataFrame, _: int) -> None:
        with scratch_scope(spark):
            suggestions = materialize(nearest_titles(movies, new_titles, k))
            suggestions_table.upsert(
                suggestions, make_upsert_merge("title_key", "rank")
            )

    runner = StreamRunner(inputs, outputs, every, max_delay=None)
    requests = unmatched.drop("title")
    runner.append_beside(requests, "missed_requests")
    runner.each_batch(
        unmatched["title_key", "title"].dropDuplicates(["title_key"]),
        upsert_suggestions,
    )
    requests = spark.read.schema(requests.schema).parquet(
        outputs.path("missed_requests")
    )
    return lookup(requests, suggestions_table.read(), "title_key").drop("title_key")


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    max_delay: str | None = None,
) -> DataFrame:
    """Join each user request to the ratings that the user submits within the next hour.

    The stream-stream join is keyed on user and hourly bucket, with each request exploded into its
    own hour and the next. Rows are thus only compared with those close in time, even for very
    active users.
    """
    runner = StreamRunner(
        Inputs(spark, data_dir), Outputs(spark, output_dir), every, max_delay
    )
    hour_bucket = f"floor(unix_seconds(event_time) / {OUTCOME_SECONDS})"
    ratings = runner.events().selectExpr("*", f"{hour_bucket} AS hour")
    requests = runner.timed("user_requests", "requested_at").selectExpr(
        *("request_id", "user_id AS asker", "event_time AS asked_time"),
        f"explode(array({hour_bucket}, {hour_bucket} + 1)) AS open_hour",
    )
    join_condition = (
        "user_id = asker AND hour = open_hour AND event_time >= asked_time "
        f"AND event_time < asked_time + INTERVAL {OUTCOME_SECONDS} SECONDS"
    )
    delay_expr = (
        f"(unix_micros(event_time) - unix_micros(asked_time)) div {MICROS_PER_SECOND}"
    )
    outcomes = ratings.join(requests, expr(join_condition)).select(
        *("request_id", "event_id", "user_id", "movie_id", "rating"),
        expr(delay_expr).alias("delay_seconds"),
        is_liked().alias("liked"),
    )
    return runner.append(outcomes, "request_outcomes")
