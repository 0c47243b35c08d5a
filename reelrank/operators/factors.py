"""Scoring and recommending with a biased matrix factorization (Koren, Bell and Volinsky 2009)."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    coalesce,
    col,
    lit,
    size,
    sqrt,
    try_divide,
    zip_with,
)

from reelrank.functions.scores import ranking_order, clip, dot, zeros
from reelrank.operators.catalog import attach_metadata
from reelrank.operators.joins import SkewedFacts
from reelrank.operators.merging import make_upsert_merge
from reelrank.operators.ranking import top_k
from reelrank.operators.ratings import distinct_items, ratings_of
from reelrank.operators.search.dense import dense_top_k, root_sized
from reelrank.runtime import (
    in_waves,
    is_broadcastable,
    spread,
    store_with_count,
    hash_wave_filters,
)

# Estimates are clipped to this range, although ratings themselves start at half a star.
ESTIMATE_SCALE = (1.0, 5.0)

_USER_FACTOR_COLUMNS = ("bias AS user_bias", "features AS taste")


@dataclass(frozen=True)
class FactorModel:
    """Estimates a rating as ``global_mean + user bias + movie bias + dot product of features``.

    ``users`` and ``movies`` have the columns ``user_id`` or ``movie_id``, ``bias`` and
    ``features``. For an unknown id, its bias and the dot product are treated as zero.
    """

    global_mean: float
    users: DataFrame
    movies: DataFrame
    n_factors: int
    scale: tuple[float, float] = ESTIMATE_SCALE


def union_factor_tables(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union the user and movie tables into one table keyed by ``side`` and ``id``."""

    def tag_side(side: str, df: DataFrame) -> DataFrame:
        return df.select(lit(side).alias("side"), "*").withColumnRenamed(
            f"{side}_id", "id"
        )

    return tag_side("user", users).unionByName(tag_side("movie", movies))


def upsert_factors(model: FactorModel, updates: FactorModel) -> FactorModel:
    """Return a copy of the model with the user and movie factors in ``updates`` upserted."""
    users = make_upsert_merge("user_id")(model.users, updates.users)
    return replace(
        model,
        users=users,
        movies=make_upsert_merge("movie_id")(model.movies, updates.movies),
    )


def predict_ratings(
    model: FactorModel, pairs: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Add ``est``, ``known_user`` and ``known_movie`` columns to user-movie pairs.

    Streaming input requires ``keys_like``, a static DataFrame to sample for hot user and movie ids.
    """
    keys_like = pairs if keys_like is None else keys_like
    user_factors = model.users.selectExpr("user_id", *_USER_FACTOR_COLUMNS)
    joined = SkewedFacts(pairs, "user_id", keys_like).join(user_factors, "left")
    return _estimates(model, joined, pairs.columns, keys_like)


def predict_in_batches(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Run ``predict_ratings`` in batches of users, as each pair is shuffled with a user vector."""
    if not model.n_factors or is_broadcastable(pairs) or is_broadcastable(model.movies):
        return predict_ratings(model, pairs)
    spark, (pairs, n_pairs) = pairs.sparkSession, store_with_count(pairs)

    def predict_batch(in_batch: Column) -> DataFrame:
        return predict_ratings(
            replace(model, users=model.users.filter(in_batch)), pairs.filter(in_batch)
        )

    # User vectors (doubles) are shuffled for the user join, then with each pair for the movie join.
    shuffle_bytes = 2 * n_pairs * 8 * model.n_factors
    return in_waves(
        spark, hash_wave_filters(spark, "user_id", shuffle_bytes), predict_batch
    )


def predict_bucketed(model: FactorModel, pairs: DataFrame, key: list[str]) -> DataFrame:
    """Predict like ``predict_ratings`` when pairs and user factors are co-bucketed on ``key``.

    The user join needs no shuffle on either side.
    """
    user_factors = model.users.selectExpr(*key, *_USER_FACTOR_COLUMNS)
    return _estimates(
        model, pairs.join(user_factors.hint("merge"), key, "left"), pairs.columns, pairs
    )


def top_k_per_user(
    predictions: DataFrame, k: int = 10, tiebreak: str = "row_id"
) -> DataFrame:
    """Return each user's top ``k`` rows by ``est``, with their ``rank``."""
    return top_k(predictions, "user_id", ranking_order("est", tiebreak), k)


def best_unseen(
    model: FactorModel,
    users: DataFrame,
    candidates: DataFrame,
    seen: DataFrame,
    k: int = 10,
    stretch: float = 1.0,
) -> DataFrame:
    """Return each user's top ``k`` unseen candidates as ``(user_id, rank, movie_id, est)``.

    ``users`` and ``candidates`` must not contain duplicates. The search is exact unless ``stretch``
    makes it approximate; see ``dense_top_k``.
    """
    features = coalesce("features", zeros(model.n_factors))
    bias = coalesce("bias", lit(0.0))
    # Append 1 to user vectors and the bias to movie vectors so the dot product includes that bias.
    user_factors = users.select("user_id").join(model.users, "user_id", "left")
    queries = user_factors.select(
        col("user_id").alias("query_id"),
        array_append(features, 1.0).alias("vector"),
        (bias + model.global_mean).alias("offset"),
    )
    movie_factors = candidates.select("movie_id").join(model.movies, "movie_id", "left")
    items = movie_factors.select("movie_id", array_append(features, bias)).toDF(
        "item_id", "vector"
    )
    excluded = seen.withColumnsRenamed({"user_id": "query_id", "movie_id": "item_id"})
    index_options = (
        {} if stretch == 1 else {"stretch": stretch, "cell_size": root_sized}
    )
    results = dense_top_k(
        queries, items, k, excluded=excluded, bounds=model.scale, **index_options
    )
    return results.selectExpr(
        "query_id AS user_id", "rank", "item_id AS movie_id", "score AS est"
    )


def top_unseen_from_log(
    model: FactorModel, ratings: DataFrame, users: DataFrame, k: int = 10
) -> DataFrame:
    """Run ``best_unseen`` for ``users`` over all rated movies, whether in the catalog or not."""
    return best_unseen(
        model, users, distinct_items(ratings), ratings_of(ratings, users), k
    )


def recommend_for_users(
    model: FactorModel,
    ratings: DataFrame,
    catalog: DataFrame,
    users: DataFrame,
    k: int = 10,
) -> DataFrame:
    """Return each user's top ``k`` unseen movies from the rating log, with titles.

    Movies missing from the catalog are dropped after top-k selection, so ranks can have gaps.
    """
    recs = attach_metadata(
        top_unseen_from_log(model, ratings, users, k), catalog, ["title"]
    )
    return recs["user_id", "rank", "movie_id", "est", "title"]


def closest_by_cosine(
    factors: DataFrame,
    key: str,
    seeds: DataFrame | None = None,
    k: int = 10,
    stretch: float = 1.0,
) -> DataFrame:
    """Return nearest neighbours by cosine similarity as ``(seed_id, rank, neighbour_id, score)``.

    Self-matches are excluded, as are zero vectors, whose cosine similarity is undefined.
    """
    norms = array_repeat(sqrt(dot("features", "features")), size("features"))
    nonzero = spread(factors, key).filter(
        "array_min(features) < 0 OR array_max(features) > 0"
    )
    items = nonzero.select(
        col(key).alias("item_id"),
        zip_with("features", norms, try_divide).alias("vector"),
    )
    queries = items.withColumnRenamed("item_id", "query_id")
    if seeds is not None:
        queries = queries.join(
            seeds.select(col(key).alias("query_id")), "query_id", "left_semi"
        )
    results = dense_top_k(queries, items, k + 1, stretch=stretch, cell_size=root_sized)
    neighbours = top_k(results.filter("query_id != item_id"), "query_id", ["rank"], k)
    return neighbours.selectExpr(
        "query_id AS seed_id", "rank", "item_id AS neighbour_id", "score"
    )


def _estimates(
    model: FactorModel,
    with_user_factors: DataFrame,
    columns: list[str],
    keys_like: DataFrame,
) -> DataFrame:
    movie_factors = model.movies.selectExpr(
        "movie_id", "bias AS movie_bias", "features AS traits"
    )
    joined = SkewedFacts(with_user_factors, "movie_id", keys_like).join(
        movie_factors, "left"
    )
    terms = (
        col("user_bias"),
        col("movie_bias"),
        dot("taste", "traits", model.n_factors),
    )
    estimate = sum((coalesce(term, lit(0.0)) for term in terms), lit(model.global_mean))
    return joined.select(
        *columns,
        clip(estimate, model.scale).alias("est"),
        col("user_bias").isNotNull().alias("known_user"),
        col("movie_bias").isNotNull().alias("known_movie"),
    )
