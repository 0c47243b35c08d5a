"""Explicit schemas for all inputs. Schema inference is never used."""

# Catalog record fields, in file order. All arrive as strings.
CATALOG_COLUMNS = (
    "adult",
    "saga",
    "budget",
    "genres",
    "homepage",
    "id",
    "external_ref",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "poster_path",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "release_status",
    "tagline",
    "title",
    "video",
    "vote_average",
    "vote_count",
)
CATALOG_RECORD_SCHEMA = ", ".join(f"{field} string" for field in CATALOG_COLUMNS)

# The header of a ratings file and the schema of its data rows.
RATING_HEADER = "userId,movieId,rating,timestamp"
RATING_RECORD_SCHEMA = (
    "user_id bigint, movie_id bigint, rating double, rated_epoch bigint"
)
RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_epoch")

TABLE_SCHEMAS = {
    "movies": f"row_id bigint, {CATALOG_RECORD_SCHEMA}",
    "ratings": f"row_id bigint, {RATING_RECORD_SCHEMA}",
    "movie_files": "file_name string, csv_text string",
    "rating_lines": "line_id bigint, file_name string, line_text string",
    "rating_feed": f"event_id bigint, {RATING_RECORD_SCHEMA}, received_at timestamp_ntz",
    "movie_updates": (
        "update_id bigint, id string, title string, genres string, "
        "is_deleted boolean, changed_at timestamp_ntz"
    ),
    "title_requests": "request_id bigint, title string, requested_at timestamp_ntz",
    "user_requests": "request_id bigint, user_id bigint, requested_at timestamp_ntz",
    "user_factors": "user_id bigint, bias double, features array<double>",
    "movie_factors": "movie_id bigint, bias double, features array<double>",
    "stop_words": "word string",
    "documents": "doc_id bigint, text string",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double",
}
