"""Merge functions for upserts: each takes existing rows and updates and returns the merged rows.

The ``latest_*`` functions deduplicate all versions of a key to one row with the same schema. They
are idempotent, and the result does not depend on input order or batching, so late-arriving updates
are handled correctly.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from reelrank.operators.catalog import filter_numeric_ids, normalize_key
from reelrank.sources.schemas import RATING_COLUMNS

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def make_upsert_merge(*key_cols: str) -> Merge:
    """Return a merge function that upserts rows by ``key_cols``."""
    return lambda existing, updates: existing.join(
        updates, list(key_cols), "left_anti"
    ).unionByName(updates)


def make_aggregate_merge(aggregate: Callable[[DataFrame], DataFrame]) -> Merge:
    """Return a merge function that aggregates the union of the existing rows and the updates."""
    return lambda existing, updates: aggregate(existing.unionByName(updates))


def rating_log_to_versions(ratings: DataFrame) -> DataFrame:
    """Convert rating log rows to the input schema of ``latest_ratings``."""
    return ratings.selectExpr(
        *RATING_COLUMNS, "false AS from_feed", "row_id AS sequence", "true AS in_log"
    )


def rating_events_to_versions(events: DataFrame) -> DataFrame:
    """Convert valid feed events to the input schema of ``latest_ratings``."""
    return events.selectExpr(
        *RATING_COLUMNS, "true AS from_feed", "event_id AS sequence", "false AS in_log"
    )


def latest_ratings(versions: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie.

    Timestamp ties are broken in favour of feed events, then the higher ``sequence``.
    """
    latest = F.max(struct("rated_epoch", "from_feed", "sequence", "rating"))
    deduplicated = versions.groupBy("user_id", "movie_id").agg(
        latest.alias("latest"), F.max("in_log").alias("in_log")
    )
    return deduplicated.select("user_id", "movie_id", "latest.*", "in_log")


def current_ratings(latest: DataFrame) -> DataFrame:
    """Return the latest ratings with their ``origin``: kept from the log, updated or inserted."""
    origin = when(~col("from_feed"), "kept").when(col("in_log"), "updated")
    return latest.select(*RATING_COLUMNS, origin.otherwise("inserted").alias("origin"))


def catalog_to_versions(catalog: DataFrame) -> DataFrame:
    """Convert cleaned catalog rows to the input schema of ``latest_movies``."""
    return catalog.selectExpr(
        "*",
        "bigint(NULL) AS update_id",
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "false AS is_deleted",
    )


def catalog_updates_to_versions(updates: DataFrame) -> DataFrame:
    """Convert catalog updates that have a valid id to the input schema of ``latest_movies``."""
    return normalize_key(filter_numeric_ids(updates)).selectExpr(
        "*", "bigint(NULL) AS row_id"
    )


def latest_movies(versions: DataFrame) -> DataFrame:
    """Return the latest version of each movie.

    Deletes are kept as tombstones so that older updates cannot restore a deleted movie.
    """
    latest = F.max(struct("changed_at", "update_id", "is_deleted", "title", "genres"))
    deduplicated = versions.groupBy("movie_id").agg(
        latest.alias("latest"), F.max("row_id").alias("row_id")
    )
    return deduplicated.select("movie_id", "row_id", "latest.*")


def current_catalog(latest: DataFrame) -> DataFrame:
    """Return the non-deleted movies with their ``origin``: kept, updated or inserted."""
    origin = when(isnull("update_id"), "kept").when(isnull("row_id"), "inserted")
    active = latest.filter("NOT is_deleted").withColumn(
        "origin", origin.otherwise("updated")
    )
    return active["movie_id", "title", "genres", "origin", "row_id", "update_id"]


def apply_catalog_updates(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply raw updates to a cleaned catalog and return the resulting ``current_catalog``."""
    versions = catalog_to_versions(catalog).unionByName(
        catalog_updates_to_versions(updates)
    )
    return current_catalog(latest_movies(versions))
