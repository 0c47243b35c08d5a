"""Jobs that load raw deliveries into typed tables."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, expr

from reelrank.operators import ratings
from reelrank.operators.joins import lookup
from reelrank.runtime import materialize, store_with_metrics, run_concurrently
from reelrank.sources.csv import (
    parse_catalog_files,
    parse_rating_lines,
    read_catalog_records,
)
from reelrank.sources.csv_records import MAX_RECORD_LINES
from reelrank.sources.inputs import Inputs
from reelrank.sources.outputs import Outputs
from reelrank.sources.schemas import RATING_COLUMNS

IS_OK = "outcome = 'ok'"


def ingest_catalog_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    catalog_csv: str | None = None,
    max_record_lines: int | None = MAX_RECORD_LINES,
) -> DataFrame:
    """Load catalog CSV files and return the parse outcome of every record.

    Records with a valid id are added to ``delivered_movies`` and all others to a quarantine table.
    Records are keyed by file name and record number, so a rerun inserts only new records. Files are
    read from ``catalog_csv`` if given, treating a quote as unclosed after ``max_record_lines``, and
    otherwise from the ``movie_files`` table.
    """
    records = materialize(
        catalog_records(Inputs(spark, data_dir), catalog_csv, max_record_lines)
    )
    key_cols = ["file_name", "record_no"]
    _load_with_quarantine(
        Outputs(spark, output_dir), "delivered_movies", records, key_cols, "record_text"
    )
    return records.select(
        *key_cols, "id", "title", "genres", "overview", "outcome", "movie_id"
    )


def ingest_rating_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load rating CSV lines and return the parse outcome of every line.

    Valid lines are added to ``delivered_ratings`` and all others, with their raw text, to a
    quarantine table. A rerun inserts only new lines.
    """
    lines = materialize(
        parse_rating_lines(Inputs(spark, data_dir).table("rating_lines"))
    )
    _load_with_quarantine(
        Outputs(spark, output_dir), "delivered_ratings", lines, ["line_id"], "line_text"
    )
    return lines.drop("line_text")


def catalog_records(
    inputs: Inputs,
    catalog_csv: str | None = None,
    max_record_lines: int | None = MAX_RECORD_LINES,
) -> DataFrame:
    """Parse catalog records from ``catalog_csv`` if given, otherwise from ``movie_files``."""
    if catalog_csv:
        return read_catalog_records(inputs.spark, catalog_csv, max_record_lines).drop(
            "row_id"
        )
    return parse_catalog_files(inputs.table("movie_files"))


def validate_deliveries(
    outputs: Outputs, parsed_catalog: DataFrame, rating_lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the valid catalog records and rating lines, and report read and rejected counts."""
    metrics = {"read": count("*"), "rejected": count_if(~expr(IS_OK))}
    catalog_df = parsed_catalog.selectExpr(
        "file_name AS catalog_file",
        "record_no",
        "movie_id",
        "title",
        "genres",
        "outcome",
    )
    ratings_df = parse_rating_lines(rating_lines).drop("file_name", "line_text")
    (catalog_df, record_counts), (ratings_df, line_counts) = run_concurrently(
        outputs.spark,
        lambda: store_with_metrics(catalog_df, **metrics),
        lambda: store_with_metrics(ratings_df, **metrics),
    )
    outputs.report(
        "delivery_report",
        catalog_records_read=record_counts["read"],
        catalog_records_rejected=record_counts["rejected"],
        rating_lines_read=line_counts["read"],
        rating_lines_rejected=line_counts["rejected"],
    )
    return catalog_df.filter(IS_OK).drop("outcome"), ratings_df.filter(IS_OK).drop(
        "outcome"
    )


def enrich_delivered_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join both CSV deliveries into one table of ratings with title and genres.

    Neither side is deduplicated, and ratings without a catalog record are kept with null metadata.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    catalog_df, ratings_df = validate_deliveries(
        outputs, catalog_records(inputs), inputs.table("rating_lines")
    )
    joined = lookup(ratings_df, catalog_df, "movie_id", "left")
    columns = [
        "line_id",
        "catalog_file",
        "record_no",
        *RATING_COLUMNS,
        "title",
        "genres",
    ]
    return outputs.publish("enriched_deliveries", joined[columns])


def to_interactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert purchases to (user, item, rating) interactions from customer, part and quantity."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    line_items = inputs.table("lineitem")
    orders = inputs.table("orders").withColumnRenamed("o_orderkey", "l_orderkey")
    purchases = lookup(line_items, orders, "l_orderkey")
    interactions = ratings.to_interactions(
        purchases, "o_custkey", "l_partkey", "l_quantity"
    )
    observation = Observation()
    published = outputs.publish(
        "interactions", interactions.observe(observation, count("*").alias("rows"))
    )
    n_read = line_items.count()
    outputs.report(
        "interactions_report", n_read=n_read, n_dropped=n_read - observation.get["rows"]
    )
    return published


def _load_with_quarantine(
    outputs: Outputs,
    name: str,
    parsed: DataFrame,
    key_cols: list[str],
    raw_text_col: str,
) -> None:
    valid_df = parsed.filter(IS_OK).drop("outcome", raw_text_col)
    run_concurrently(
        outputs.spark,
        lambda: outputs.table(name).add_missing(valid_df, key_cols),
        lambda: outputs.table(f"{name}_quarantine").add_missing(
            parsed.filter(f"NOT {IS_OK}"), key_cols
        ),
    )
