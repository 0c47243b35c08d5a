"""Content-based recommendation jobs that use genres or plot summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull

from reelrank.operators import catalog, content, graph, merging, ratings, tfidf
from reelrank.operators.content import ContentModel
from reelrank.runtime import materialize
from reelrank.sources.inputs import Inputs
from reelrank.sources.outputs import Outputs

MIN_OVERVIEW_SCORE = 0.3
RECOMMENDATION_COLUMNS = [
    "request_id",
    "rank",
    "seed_id",
    "movie_id",
    "title",
    "genres",
    "score",
]


def fit_genre_model(inputs: Inputs) -> ContentModel:
    """Fit TF-IDF genre vectors on the full cleaned catalog."""
    movies = catalog.clean_catalog(inputs.table("movies"))
    return content.fit_content_model(movies, inputs.stop_words())


def genre_similarity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the genre similarity matrix as scores between groups of same-genre movies."""
    scores, members = content.item_similarity(fit_genre_model(Inputs(spark, data_dir)))
    return Outputs(spark, output_dir).publish_all(
        genre_scores=scores, genre_groups=members
    )[0]


def similar_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each movie's ten nearest genre neighbours, skipping the top-ranked match."""
    neighbours = content.similar_items(fit_genre_model(Inputs(spark, data_dir)))
    return Outputs(spark, output_dir).publish("similar_movies", neighbours)


def similar_movies_without_self(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each movie's ten nearest genre neighbours, excluding the movie itself."""
    return content.similar_items(
        fit_genre_model(Inputs(spark, data_dir)), exclude="self"
    )


def recommend_by_title(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    title: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Recommend the ``k`` catalog movies most similar in genre to each requested title.

    ``title`` overrides the requests table. Requests whose title is not in the catalog are
    published as ``unknown_titles``.
    """
    inputs = Inputs(spark, data_dir)
    model = fit_genre_model(inputs)
    requests = inputs.title_requests(title)
    seeds = content.resolve_seeds(model, requests)
    recommendations = content.recommend_by_seed(model, seeds, k).filter("rank > 0")
    return Outputs(spark, output_dir).publish_all(
        title_recommendations=catalog.fill_missing_text(recommendations, "genres")[
            RECOMMENDATION_COLUMNS
        ],
        unknown_titles=seeds.filter("seed_id IS NULL")[requests.columns],
    )[0]


def recommend_by_typed_title(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    title: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Recommend by genre for each requested title, fuzzy-matching typos against the catalog.

    Each row has the lookup ``outcome``: exact, corrected (edit distance of at most 2) or unknown. A
    request with no recommendations gets a single row with rank 0. Also publishes
    ``title_corrections``, which counts requests per misspelling and matched movie.
    """
    inputs = Inputs(spark, data_dir)
    model = fit_genre_model(inputs)
    requests = inputs.title_requests(title).selectExpr(
        "request_id", "title", "title AS as_typed"
    )
    seeds = content.resolve_seeds_fuzzy(model, requests)
    seed_columns = ["seed_id", "seed_title", "distance"]
    recommendations = content.recommend_by_seed(model, seeds, k)
    corrections = seeds.filter("outcome = 'corrected'").groupBy(
        "as_typed", *seed_columns
    )
    return Outputs(spark, output_dir).publish_all(
        typed_title_recommendations=recommendations.select(
            "request_id", "rank", "outcome", *seed_columns, "movie_id", "title", "score"
        ),
        title_corrections=corrections.agg(count("*").alias("n_requests")),
    )[0]


def recommend_popular_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend by title within the 15,000 most-rated movies; unmatched titles get a rank-0 row."""
    inputs = Inputs(spark, data_dir)
    popular_movies = ratings.popular_catalog(
        inputs.table("ratings"), inputs.table("movies")
    )
    model = content.fit_content_model(popular_movies, inputs.stop_words())
    recommendations = content.recommend_by_title(model, inputs.table("title_requests"))
    return recommendations.filter("rank > 0 OR seed_id IS NULL")[
        RECOMMENDATION_COLUMNS
    ].drop("genres")


def recommend_by_taste_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each requesting user the ten unseen movies closest to their liked-genre profile."""
    inputs = Inputs(spark, data_dir)
    model = fit_genre_model(inputs)
    user_ratings = materialize(
        ratings.ratings_of(inputs.table("ratings"), inputs.requesting_users())
    )
    profiles = content.build_taste_profiles(model, ratings.liked_items(user_ratings))
    return content.recommend_unseen(model, profiles, user_ratings)


def new_movie_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest existing movies for each new movie, without refitting the vocabulary."""
    inputs = Inputs(spark, data_dir)
    model = fit_genre_model(inputs)
    updated = merging.apply_catalog_updates(
        model.movies.drop("text_key"), inputs.table("movie_updates")
    )
    new_movies = updated.filter("origin = 'inserted'").withColumnRenamed(
        "movie_id", "query_id"
    )
    counts = tfidf.term_counts(new_movies, "query_id", "genres", inputs.stop_words())
    vectors = tfidf.unit_vectors(tfidf.apply_idf(counts, model.idf), "query_id")
    neighbours = content.closest_movies(model, vectors, k=10, keep_zeros=False)
    return neighbours.withColumnRenamed("query_id", "new_id")


def neighbour_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's hop count from the requested titles in the genre neighbour graph.

    ``hops`` is the shortest path length from any requested title, or null if unreachable.
    """
    inputs = Inputs(spark, data_dir)
    model = fit_genre_model(inputs)
    edges = content.similar_items(model).selectExpr(
        "seed_id AS source", "movie_id AS target"
    )
    source_ids = catalog.resolve_requested_movie_ids(
        model.movies, inputs.table("title_requests")
    )
    distances = graph.shortest_path_lengths(edges, source_ids.toDF("id")).toDF(
        "movie_id", "hops"
    )
    movies = model.movies.select("movie_id").join(distances, "movie_id", "left")
    return movies.withColumn("reachable", isnotnull("hops"))


def recommend_by_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each requested movie, recommend the ten others with the most similar plot summaries."""
    inputs = Inputs(spark, data_dir)
    model = _fit_overview_model(inputs)
    seeds = catalog.resolve_requested_movie_ids(
        model.movies, inputs.table("title_requests")
    )
    return content.similar_items(model, seeds, exclude="self", keep_zeros=False)


def approx_similar_overviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """List up to ten neighbours per movie with plot similarity of at least ``MIN_OVERVIEW_SCORE``.

    The threshold lets the search prune common terms without missing any match that meets it.
    """
    model = _fit_overview_model(Inputs(spark, data_dir))
    return content.similar_items(
        model, exclude="self", min_score=MIN_OVERVIEW_SCORE
    ).drop("rank")


def similar_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    min_score: float = MIN_OVERVIEW_SCORE,
) -> DataFrame:
    """Publish each document's ``k`` nearest neighbours by TF-IDF, as related-reading suggestions.

    Documents are not truncated, and results are exact for matches scoring at least ``min_score``.
    Ties are broken by lowest id. Documents with null text or no terms are excluded both as queries
    and as neighbours.
    """
    inputs = Inputs(spark, data_dir)
    documents = inputs.table("documents").selectExpr(
        "doc_id AS movie_id", "doc_id AS row_id", "text"
    )
    model = content.fit_content_model(documents, inputs.stop_words(), text="text")
    neighbours = content.similar_items(
        model, k=k, exclude="self", keep_zeros=False, min_score=min_score
    )
    neighbours = neighbours.toDF("doc_id", "rank", "similar_id", "score")
    return Outputs(spark, output_dir).publish("similar_documents", neighbours)


def _fit_overview_model(inputs: Inputs) -> ContentModel:
    movies = catalog.clean_catalog(inputs.table("movies"), ["title", "overview"])
    return content.fit_content_model(movies, inputs.stop_words(), text="overview")
