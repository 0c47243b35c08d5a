"""Jobs that analyze user ratings and likes without a trained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from reelrank.operators import catalog, graph, ratings
from reelrank.operators.co_liking import top_co_liked_movies, recommend_by_neighbours
from reelrank.operators.factors import union_factor_tables
from reelrank.operators.joins import lookup
from reelrank.runtime import materialize
from reelrank.sources.by_user import UserStore
from reelrank.sources.inputs import Inputs


def liked_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's liked catalog movies, labeling the first as seed and the rest as relevant."""
    inputs = Inputs(spark, data_dir)
    catalog_ids = catalog.catalog_ids(inputs.table("movies"))
    likes = ratings.liked_items(
        catalog.restrict_to_catalog(inputs.table("ratings"), catalog_ids)
    )
    seeds = ratings.seed_items(likes).selectExpr(
        "user_id", "seed_id AS movie_id", "'seed' AS role"
    )
    return likes.join(seeds, ["user_id", "movie_id"], "left").fillna(
        "relevant", ["role"]
    )


def user_history(
    spark: SparkSession,
    data_dir: str,
    user_id: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Return each requesting user's latest rating of every movie they have rated.

    ``user_id`` overrides the requests table. With ``store_dir``, the ratings are stored there
    partitioned by user, and only the requesting users' partitions are read.
    """
    inputs = Inputs(spark, data_dir)
    users = inputs.requesting_users(user_id)
    if store_dir:
        return UserStore(inputs, store_dir).history(users)
    return ratings.user_history(inputs.table("ratings"), users)


def unseen_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each requesting user's unseen movies: in total, in the model and in the catalog."""
    inputs = Inputs(spark, data_dir)
    ratings_df = inputs.table("ratings")
    candidates = ratings.distinct_items(ratings_df)
    candidates = catalog.flag_members(
        candidates, inputs.table("movie_factors"), "in_model"
    )
    candidates = catalog.flag_members(
        candidates, catalog.catalog_ids(inputs.table("movies")), "in_catalog"
    )
    return ratings.unseen_candidate_counts(
        ratings_df,
        inputs.requesting_users(),
        materialize(candidates),
        n_in_model="in_model",
        n_in_catalog="in_catalog",
    )


def popular_unseen_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user the ten most-rated unseen catalog movies, as a popularity baseline."""
    inputs = Inputs(spark, data_dir)
    ratings_df = inputs.table("ratings")
    catalog_ids = catalog.catalog_ids(inputs.table("movies"))
    counts = catalog.restrict_to_catalog(ratings.rating_counts(ratings_df), catalog_ids)
    return ratings.popular_unseen(
        counts, ratings.distinct_users(ratings_df), ratings_df
    )


def co_liked_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's ten nearest neighbours by overlap in the users who liked them."""
    return top_co_liked_movies(
        ratings.liked_items(Inputs(spark, data_dir).table("ratings"))
    )


def recommend_by_co_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each requesting user up to ten unseen movies co-liked with their liked movies."""
    inputs = Inputs(spark, data_dir)
    user_ratings = materialize(
        ratings.ratings_of(inputs.table("ratings"), inputs.requesting_users())
    )
    return recommend_by_neighbours(co_liked_movies(spark, data_dir), user_ratings)


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the bipartite user-movie graph of likes.

    Collaborative filtering has no signal across components. Each component is identified by its
    lowest user id.
    """
    likes = materialize(ratings.liked_items(Inputs(spark, data_dir).table("ratings")))
    # Linking each user's movies to one anchor movie preserves connectivity without user nodes.
    anchors = materialize(
        likes.groupBy("user_id").agg(F.min("movie_id").alias("anchor"))
    )
    edges = lookup(likes, anchors, "user_id").selectExpr(
        "anchor AS source", "movie_id AS target"
    )
    movies = graph.connected_components(edges.distinct()).toDF("movie_id", "component")
    users = lookup(anchors, movies.toDF("anchor", "component"), "anchor").drop("anchor")
    nodes = materialize(union_factor_tables(users, movies))
    component_stats = nodes.groupBy("component").agg(
        expr("min(if(side = 'user', id, NULL)) AS component_id"),
        expr("count_if(side = 'user') AS n_users"),
        expr("count_if(side = 'movie') AS n_movies"),
    )
    return lookup(nodes, component_stats, "component").drop("component")
