"""Jobs that merge changes into published tables. All merges are idempotent."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, isnull, when

from reelrank.functions.scores import round_score
from reelrank.functions.values import is_valid_event
from reelrank.operators import catalog, content, merging
from reelrank.operators.ranking import with_position
from reelrank.plans.content import fit_genre_model
from reelrank.runtime import store_with_count, run_concurrently
from reelrank.sources.inputs import Inputs
from reelrank.sources.keyed import KeyedTable
from reelrank.sources.outputs import Outputs


def merge_rating_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the table of current ratings per user and movie.

    The table is initialized from the rating log. The row with the latest ``rated_epoch`` is kept,
    so a late-arriving event with an older timestamp has no effect.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    table = KeyedTable(outputs.table("current_ratings"), "user_id")
    merge = merging.make_aggregate_merge(merging.latest_ratings)
    if not table.exists():
        table.upsert(merging.rating_log_to_versions(inputs.table("ratings")), merge)
    feed = inputs.table("rating_feed")
    run_concurrently(
        spark,
        lambda: outputs.publish(
            "event_quarantine", feed.filter(~is_valid_event()).distinct()
        ),
        lambda: table.upsert(
            merging.rating_events_to_versions(feed.filter(is_valid_event())), merge
        ),
    )
    return merging.current_ratings(table.read())


def merge_catalog_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply inserts, updates and deletes to the catalog, keeping each movie's latest change."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    table = KeyedTable(outputs.table("current_catalog"), "movie_id")
    merge = merging.make_aggregate_merge(merging.latest_movies)
    if not table.exists():
        table.create(
            merging.catalog_to_versions(catalog.clean_catalog(inputs.table("movies")))
        )
    updates = inputs.table("movie_updates")
    run_concurrently(
        spark,
        lambda: outputs.publish(
            "update_quarantine", catalog.invalid_rows(updates).distinct()
        ),
        lambda: table.upsert(merging.catalog_updates_to_versions(updates), merge),
    )
    return merging.current_catalog(table.read())


def refresh_similar_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored neighbour table after catalog changes, and return the changed neighbours.

    Any update shifts the inverse document frequencies, so the model is refitted. Score-only changes
    are merged but not returned. Changes are published before they are merged, and a run that finds
    no new changes returns those of the previous refresh.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    key_cols = ["seed_id", "rank"]
    table = KeyedTable(outputs.table("neighbours"), "seed_id")
    changes_table = outputs.table("neighbour_changes")

    def load_or_create_neighbours() -> DataFrame:
        if not table.exists():
            table.create(content.similar_items(fit_genre_model(inputs)))
        return table.read().filter("movie_id IS NOT NULL")

    old_df, new_df = run_concurrently(
        spark, load_or_create_neighbours, partial(_compute_updated_neighbours, inputs)
    )
    old_df = old_df.selectExpr(
        *key_cols, "movie_id AS old_movie_id", "score AS old_score"
    )
    movie_changed = ~col("movie_id").eqNullSafe(col("old_movie_id"))
    score_changed = round_score("score") != round_score("old_score")
    changes, n_changes = store_with_count(
        old_df.join(new_df, key_cols, "full").filter(movie_changed | score_changed)
    )
    if n_changes or not changes_table.exists():
        changes_table.replace(changes)
        table.upsert(changes[new_df.columns], merging.make_upsert_merge(*key_cols))

    action = when(isnull("old_movie_id"), "insert").when(isnull("movie_id"), "delete")
    changed_neighbours = changes_table.read().filter(movie_changed)
    return changed_neighbours.select(
        *key_cols,
        action.otherwise("update").alias("action"),
        "old_movie_id",
        col("movie_id").alias("new_movie_id"),
        col("score").alias("new_score"),
    )


def _compute_updated_neighbours(inputs: Inputs) -> DataFrame:
    """Compute neighbours in the updated catalog; on ties, inserted movies rank last, by id."""
    movies = catalog.clean_catalog(inputs.table("movies"))
    updated = merging.apply_catalog_updates(movies, inputs.table("movie_updates"))
    ordered, _ = with_position(
        updated.drop("title"), [asc_nulls_last("row_id"), "movie_id"]
    )
    renumbered = ordered.selectExpr("movie_id", "position AS row_id", "genres")
    return content.similar_items(
        content.fit_content_model(renumbered, inputs.stop_words())
    )
