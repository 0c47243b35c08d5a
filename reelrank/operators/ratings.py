"""Per-movie and per-user views of the rating log."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, min_by, struct

from reelrank.functions.values import LIKE_THRESHOLD, is_liked
from reelrank.operators.catalog import clean_catalog, enrich_ratings
from reelrank.operators.joins import lookup
from reelrank.operators.ranking import first_free_positions, top_k, top_n, with_position

POPULAR_MOVIES = 15_000
ACTIVE_USERS = 500


def to_interactions(
    df: DataFrame, user_col: str, item_col: str, rating_col: str
) -> DataFrame:
    """Cast the given columns to ``(user_id, item_id, rating)``, dropping invalid rows."""
    interactions = df.select(
        col(user_col).try_cast("bigint").alias("user_id"),
        col(item_col).try_cast("bigint").alias("item_id"),
        col(rating_col).try_cast("double").alias("rating"),
    )
    return interactions.dropna().filter(F.abs("rating") < math.inf)


def rating_counts(
    ratings: DataFrame, key: str = "movie_id", **extra_aggs: Column
) -> DataFrame:
    """Compute ``n_ratings`` and any additional named aggregates per movie or user."""
    aliased_aggs = (aggregate.alias(name) for name, aggregate in extra_aggs.items())
    return ratings.groupBy(key).agg(F.count("*").alias("n_ratings"), *aliased_aggs)


def distinct_items(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``movie_id`` values in ``ratings``."""
    return ratings.select("movie_id").distinct()


def distinct_users(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` values in ``ratings``."""
    return ratings.select("user_id").distinct()


def item_popularity(
    ratings: DataFrame, movies: DataFrame, n: int = POPULAR_MOVIES
) -> DataFrame:
    """Rank the top ``n`` movie ids by enriched rating count, whether in the catalog or not."""
    enriched = enrich_ratings(rating_counts(ratings), movies)
    totals = enriched.groupBy("movie_id").agg(F.sum("n_ratings").alias("n_ratings"))
    return top_n(totals, [desc("n_ratings"), "movie_id"], n)


def popular_catalog(
    ratings: DataFrame, movies: DataFrame, n: int = POPULAR_MOVIES
) -> DataFrame:
    """Filter the cleaned catalog to the ``n`` most rated ids, returning at most ``n`` rows."""
    return clean_catalog(movies).join(
        item_popularity(ratings, movies, n).drop("rank"), "movie_id"
    )


def active_users(ratings: DataFrame, n: int = ACTIVE_USERS) -> DataFrame:
    """Return the ``n`` users with the most ratings, with their ``rank``."""
    return top_n(rating_counts(ratings, "user_id"), [desc("n_ratings"), "user_id"], n)


def ratings_of(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Filter ``ratings`` to the given users."""
    return lookup(ratings, users.select("user_id"), "user_id", "left_semi")


def user_history(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Return the given users' rating count, latest rating and its timestamp for each movie."""
    return latest_per_pair(ratings_of(ratings, users))


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """Return the rating count, latest rating and its timestamp for each user-movie pair."""
    latest = F.max(struct("rated_epoch", "row_id", "rating"))
    return ratings.groupBy("user_id", "movie_id").agg(
        F.count("*").alias("n_ratings"),
        latest["rating"].alias("last_rating"),
        latest["rated_epoch"].alias("last_epoch"),
    )


def liked_items(ratings: DataFrame, threshold: float = LIKE_THRESHOLD) -> DataFrame:
    """Return distinct user-movie pairs rated at least ``threshold``, with the first such row id."""
    liked = ratings.filter(is_liked(threshold)).groupBy("user_id", "movie_id")
    return liked.agg(F.min("row_id").alias("first_row_id"))


def seed_items(liked: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return each user's first liked movie in log order as ``seed_id``, along with ``n_liked``."""
    return liked.groupBy("user_id").agg(
        min_by("movie_id", "first_row_id").alias("seed_id"),
        F.count("*").alias("n_liked"),
        *(min_by(name, "first_row_id").alias(name) for name in carry),
    )


def relevant_items(liked: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the liked user-movie pairs, excluding each user's seed."""
    seed_pairs = seeds.select("user_id", col("seed_id").alias("movie_id"))
    return liked.join(seed_pairs, ["user_id", "movie_id"], "left_anti")


def unseen_candidate_counts(
    ratings: DataFrame, users: DataFrame, candidates: DataFrame, **flag_cols: str
) -> DataFrame:
    """Count each user's seen (``n_seen``) and unseen (``n_candidates``) candidates.

    Each entry in ``flag_cols`` adds a count of the unseen candidates with that flag set. Seen
    counts are subtracted from the totals to avoid a cross join of users and candidates.
    """
    counts = {
        "n_candidates": F.count("*"),
        **{n: count_if(flag) for n, flag in flag_cols.items()},
    }
    aggregates = [count.alias(name) for name, count in counts.items()]
    totals = candidates.agg(*aggregates).first()
    seen_pairs = ratings_of(ratings, users).select("user_id", "movie_id").distinct()
    seen_counts = (
        lookup(seen_pairs, candidates, "movie_id").groupBy("user_id").agg(*aggregates)
    )
    return (
        users.join(seen_counts, "user_id", "left")
        .fillna(0)
        .select(
            "user_id",
            col("n_candidates").alias("n_seen"),
            *((totals[name] - col(name)).alias(name) for name in counts),
        )
    )


def popular_unseen(
    counts: DataFrame,
    users: DataFrame,
    seen: DataFrame,
    k: int = 10,
    tiebreak: str = "movie_id",
) -> DataFrame:
    """Return each user's top ``k`` unseen movies, ranked by ``n_ratings`` in ``counts``."""
    popularity, n_movies = with_position(counts, [desc("n_ratings"), tiebreak])
    seen_positions = lookup(seen, popularity["movie_id", "position"], "movie_id")
    list_lengths = users.select("user_id", lit(n_movies).alias("length"))
    unseen_positions = first_free_positions(
        list_lengths, seen_positions, ["user_id"], k
    )
    ranked = top_k(unseen_positions, "user_id", ["position"], k)
    return lookup(ranked, popularity, "position", costly=True).select(
        "user_id", "rank", "movie_id", "n_ratings"
    )
