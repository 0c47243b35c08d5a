"""Cleans the raw catalog and joins it to ratings and requests.

``row_id`` is a row's position in its source file. It determines which duplicate comes first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, min_by, posexplode, struct, when

from reelrank.functions.text import parse_genres
from reelrank.functions.values import is_digits, parse_id, title_key
from reelrank.operators.joins import lookup
from reelrank.operators.ranking import dedupe_first
from reelrank.runtime import checkpoint

METADATA = ("title", "genres")


def filter_numeric_ids(df: DataFrame, column: str = "id") -> DataFrame:
    """Keep rows whose id consists only of ASCII digits."""
    return df.filter(is_digits(col(column)))


def normalize_key(
    df: DataFrame, column: str = "id", new_name: str = "movie_id"
) -> DataFrame:
    """Cast a column of digits to bigint and rename it, dropping rows that overflow."""
    parsed = df.withColumn(column, col(column).try_cast("bigint"))
    return parsed.withColumnRenamed(column, new_name).filter(col(new_name).isNotNull())


def item_features(movies: DataFrame, columns: Sequence[str] = METADATA) -> DataFrame:
    """Select ``movie_id``, ``row_id`` and the given columns from all raw rows with a valid id."""
    return normalize_key(filter_numeric_ids(movies)).select(
        "movie_id", "row_id", *columns
    )


def clean_catalog(movies: DataFrame, columns: Sequence[str] = METADATA) -> DataFrame:
    """Keep the first row for each valid id, without filling missing values from later rows."""
    return dedupe_first(item_features(movies, columns), "movie_id")


def catalog_ids(movies: DataFrame) -> DataFrame:
    """Return the clean catalog's ``movie_id`` column without the cost of picking first rows."""
    return item_features(movies, ()).select("movie_id").distinct()


def invalid_id_reason(raw_id: Column) -> Column:
    """Return the reason an id is invalid, or null if it is valid."""
    return (
        when(raw_id.isNull() | (raw_id == ""), "missing_id")
        .when(~is_digits(raw_id), "not_digits")
        .when(parse_id(raw_id).isNull(), "too_large")
    )


def invalid_rows(movies: DataFrame) -> DataFrame:
    """Return the raw rows with an invalid id, with a ``reason`` column."""
    return movies.withColumn("reason", invalid_id_reason(col("id"))).filter(
        "reason IS NOT NULL"
    )


def rejected_rows(movies: DataFrame) -> DataFrame:
    """Return raw rows dropped by cleaning; duplicates include ``kept_row_id`` and ``conflicts``."""
    retained = clean_catalog(movies).select(
        "movie_id", col("row_id").alias("kept_row_id"), struct(*METADATA).alias("kept")
    )
    duplicates = (
        lookup(movies.withColumn("movie_id", parse_id(col("id"))), retained, "movie_id")
        .filter("row_id != kept_row_id")
        .withColumn("reason", lit("repeated_id"))
        .withColumn("conflicts", ~struct(*METADATA).eqNullSafe(col("kept")))
        .drop("movie_id", "kept")
    )
    return invalid_rows(movies).unionByName(duplicates, allowMissingColumns=True)


def fill_missing_text(df: DataFrame, column: str) -> DataFrame:
    """Replace nulls in a text column with empty strings."""
    return df.fillna("", [column])


def enrich_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``catalog_row_id``, title and genres with a left join on ``movie_id``.

    The raw catalog is not deduplicated first, so a duplicate id fans out its ratings.
    """
    features = item_features(movies).withColumnRenamed("row_id", "catalog_row_id")
    return lookup(ratings, features, "movie_id", "left")


def restrict_to_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep rows whose movie is in the catalog."""
    return lookup(df, catalog.select("movie_id"), "movie_id", "left_semi")


def flag_members(df: DataFrame, members: DataFrame, flag_column: str) -> DataFrame:
    """Flag rows whose movie is in ``members``, which must be unique by ``movie_id``."""
    member_flags = members.select("movie_id", lit(True).alias(flag_column))
    return lookup(df, member_flags, "movie_id", "left").fillna(False, [flag_column])


def attach_metadata(
    recommendations: DataFrame, catalog: DataFrame, columns: Sequence[str] = METADATA
) -> DataFrame:
    """Add catalog columns to recommendations. Unknown movies are dropped, leaving gaps in ranks."""
    return lookup(
        recommendations, catalog.select("movie_id", *columns), "movie_id", costly=True
    )


def resolve_titles(
    catalog: DataFrame, requests: DataFrame, columns: Sequence[str] = ("movie_id",)
) -> DataFrame:
    """Add ``n_matches`` and columns of the first movie whose ``title`` matches the request's."""
    return look_up_titles(title_index(catalog, columns), requests)


def title_index(
    catalog: DataFrame, columns: Sequence[str] = ("movie_id",)
) -> DataFrame:
    """Build an index with ``n_matches`` and the first movie's columns for each title."""
    first_values = (min_by(name, "row_id").alias(name) for name in columns)
    return catalog.groupBy(title_key()).agg(
        *first_values, count("*").alias("n_matches")
    )


def look_up_titles(index: DataFrame, requests: DataFrame) -> DataFrame:
    """Like ``resolve_titles``, but with a prebuilt ``title_index`` reusable across batches."""
    resolved = lookup(requests.select("*", title_key()), index, "title_key", "left")
    return resolved.drop("title_key").fillna(0, ["n_matches"])


def resolve_requested_movie_ids(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the distinct ``movie_id`` values that the requested titles resolve to."""
    resolved = resolve_titles(catalog, requests.select("title").distinct())
    return resolved.select("movie_id").dropna()


def movie_genres(catalog: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return a row per movie and distinct genre, with the name and position of its first entry."""
    entries = _parse_distinct_genres(catalog).select(
        "*", posexplode("entries").alias("at", "entry")
    )
    first_entries = entries.filter(
        "array_position(entries.id, entry.id) = at + 1"
    ).selectExpr(
        "genres",
        "entry.id AS genre_id",
        "entry.name AS genre_name",
        "at + 1 AS list_no",
    )
    joined = lookup(catalog, first_entries, "genres")
    return joined.select("movie_id", "genre_id", "genre_name", "list_no", *carry)


def find_unparsed_genres(catalog: DataFrame) -> DataFrame:
    """Return movies whose ``genres`` string is non-empty but does not parse as a complete list."""
    malformed = (
        _parse_distinct_genres(catalog).filter("entries IS NULL").select("genres")
    )
    return lookup(catalog, malformed, "genres", "left_semi")


def _parse_distinct_genres(catalog: DataFrame) -> DataFrame:
    """Parse each distinct ``genres`` string once, since many movies share the same value."""
    genre_strings = catalog.select("genres").filter("genres != ''").distinct()
    return checkpoint(genre_strings.withColumn("entries", parse_genres(col("genres"))))
