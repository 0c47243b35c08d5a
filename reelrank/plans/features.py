"""Jobs that build TF-IDF features from text. Genre lists are treated as plain text, not parsed."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import tfidf
from reelrank.operators.catalog import catalog_ids, clean_catalog
from reelrank.runtime import checkpoint, materialize
from reelrank.sources.inputs import Inputs
from reelrank.sources.outputs import Outputs


def genre_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies for each movie's ``genres`` text."""
    inputs = Inputs(spark, data_dir)
    movies = clean_catalog(inputs.table("movies"))
    return tfidf.term_counts(movies, "movie_id", "genres", inputs.stop_words())


def genre_idf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the genre vocabulary with its smoothed inverse document frequencies."""
    n_movies = catalog_ids(Inputs(spark, data_dir).table("movies")).count()
    vocabulary = tfidf.fit_idf(genre_term_counts(spark, data_dir), n_movies)
    return Outputs(spark, output_dir).publish("genre_vocabulary", vocabulary)


def genre_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the L2-normalized TF-IDF genre vector of every movie, one row per term."""
    n_movies = catalog_ids(Inputs(spark, data_dir).table("movies")).count()
    weights = _compute_tfidf(genre_term_counts(spark, data_dir), n_movies, "movie_id")
    return weights["movie_id", "term", "weight"]


def document_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build L2-normalized TF-IDF vectors for long multilingual documents, one row per term."""
    inputs = Inputs(spark, data_dir)
    documents = inputs.table("documents")
    counts = tfidf.term_counts(documents, "doc_id", "text", inputs.stop_words())
    return _compute_tfidf(counts, documents.count(), "doc_id")[
        "doc_id", "term", "tf", "weight"
    ]


def _compute_tfidf(counts: DataFrame, n_documents: int, key: str) -> DataFrame:
    counts = checkpoint(counts)
    return tfidf.tfidf(counts, materialize(tfidf.fit_idf(counts, n_documents)), key)
