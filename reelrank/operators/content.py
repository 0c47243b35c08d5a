"""Content-based recommendation: movies are alike when their TF-IDF vectors are.

Movies with the same terms share one vector, named by its ``text_key``. Searches run over these
distinct vectors and only then turn to movies, so a text that a third of the catalog has costs no
more than any other.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    explode,
    expr,
    md5,
    size,
    sort_array,
    when,
)

from reelrank.functions.scores import ranking_order, round_score, sparse_dot
from reelrank.functions.text import tokenize
from reelrank.operators.catalog import (
    METADATA,
    look_up_titles,
    resolve_titles,
    title_index,
)
from reelrank.operators.joins import SkewedFacts, lookup
from reelrank.operators.ranking import first_free_positions, top_k, with_position
from reelrank.operators.search.pairs import similarity_matrix
from reelrank.operators.search.sparse import sparse_top_k
from reelrank.operators.spelling import correct_titles
from reelrank.operators.tfidf import fit_idf, unit_vectors, apply_idf
from reelrank.runtime import (
    materialize_with_cleanup,
    is_broadcastable,
    materialize,
    materialize_all,
    spread,
    store_with_count,
    run_concurrently,
)


@dataclass(frozen=True)
class ContentModel:
    """TF-IDF vectors fitted to a catalog.

    ``movies`` is the catalog with each movie's ``text_key``; its ``row_id`` breaks ties.
    ``vectors`` has ``text_key``, ``vector``, ``n_movies``, ``first_row_id`` and ``first_movie_id``;
    the vector of a text without terms is empty. ``idf`` is the vocabulary.
    """

    movies: DataFrame
    vectors: DataFrame
    idf: DataFrame

    def with_text_key(self, rows: DataFrame) -> DataFrame:
        """Add the ``text_key`` of each row's ``movie_id``; unknown movies drop out."""
        return lookup(rows, self.movies["movie_id", "text_key"], "movie_id")

    def with_vector(self, rows: DataFrame) -> DataFrame:
        """Add the ``vector`` of each row's ``movie_id``; unknown movies drop out."""
        keyed = self.with_text_key(rows)
        return lookup(keyed, self.vectors["text_key", "vector"], "text_key").drop(
            "text_key"
        )

    def offering(self, movies: DataFrame, tiebreak: str) -> "ContentModel":
        """The model for ``recommend_unseen`` to pick from some movies only, in another order."""
        offered = self.movies.join(movies.select("movie_id"), "movie_id", "left_semi")
        return replace(self, movies=offered.withColumn("row_id", col(tiebreak)))


def fit_content_model(
    catalog: DataFrame, stop_words: Sequence[str], text: str = "genres"
) -> ContentModel:
    """Fit the vocabulary and the distinct vectors of one text column, taken as plain text."""
    bag = array_join(sort_array(tokenize(col(text), stop_words)), " ")
    described = [name for name in METADATA if name in catalog.columns]
    tokenized = spread(catalog, "row_id").select(
        "movie_id", "row_id", *described, bag.alias("bag")
    )
    movies, n_movies = store_with_count(tokenized.withColumn("text_key", md5("bag")))
    texts = movies.groupBy("text_key").agg(
        count("*").alias("n_movies"),
        F.min("row_id").alias("first_row_id"),
        F.min("movie_id").alias("first_movie_id"),
        F.min("bag").alias("bag"),
    )
    key = texts.drop("bag").columns

    def vocabulary(counts: DataFrame) -> DataFrame:
        return fit_idf(counts, n_movies, F.sum("n_movies"))

    def vectors() -> DataFrame:
        counts = _term_counts(texts if is_broadcastable(movies) else materialize(texts))
        # A text without terms has one empty term here, which gets no weight but keeps its row.
        weight = when(col("term") != "", col("weight"))
        return unit_vectors(
            apply_idf(counts, vocabulary(counts)).withColumn("weight", weight), *key
        )

    idf = vocabulary(_term_counts(texts)).filter("term != ''")
    return ContentModel(
        movies.drop("bag"), materialize_with_cleanup(catalog.sparkSession, vectors), idf
    )


def item_similarity(model: ContentModel) -> tuple[DataFrame, DataFrame]:
    """The whole similarity matrix as scores between groups of equal movies, and each movie's group.

    A group is named by its lowest ``movie_id``. Pairs without a row score 0.
    """
    groups = model.vectors.filter(size("vector") > 0).withColumnRenamed(
        "first_movie_id", "id"
    )
    scores = similarity_matrix(groups["id", "n_movies", "vector"]).selectExpr(
        "id_a AS group_a", "id_b AS group_b", "n_movies_a", "n_movies_b", "score"
    )
    members = lookup(
        model.movies["movie_id", "text_key"], groups["text_key", "id"], "text_key"
    )
    return scores, members.selectExpr("movie_id", "id AS group_id")


def similar_items(
    model: ContentModel,
    seeds: DataFrame | None = None,
    k: int = 10,
    exclude: Literal["first", "self"] = "first",
    keep_zeros: bool = True,
    min_score: float = 0.0,
) -> DataFrame:
    """``(seed_id, rank, movie_id, score)``: the ``k`` neighbours of the seeds, or of all movies.

    ``exclude="first"`` drops the best match, whichever it is, so a seed with an earlier twin lists
    itself. ``exclude="self"`` drops the seed. Matches below ``min_score`` are not searched for.
    """
    if exclude not in ("first", "self"):
        raise ValueError(f"exclude must be 'first' or 'self', not {exclude!r}")
    if seeds is not None:
        seeds = materialize(model.with_text_key(seeds.select("movie_id").distinct()))
    lists = _neighbours_per_text(
        model, seeds, k + 1, keep_zeros=keep_zeros, min_score=min_score
    )
    return _neighbours_per_seed(
        model.movies if seeds is None else seeds, lists, k, exclude
    )


def closest_movies(
    model: ContentModel,
    queries: DataFrame,
    k: int,
    carry: Sequence[str] = (),
    **limits: float,
) -> DataFrame:
    """``(query_id, rank, movie_id, score)``: the ``k`` movies closest to each query vector.

    ``carry`` names further columns of the movies, and ``limits`` are those of ``sparse_top_k``.
    """
    texts = model.vectors.selectExpr("first_row_id AS item_id", "text_key", "vector")
    scored = sparse_top_k(queries, texts, k, **limits)["query_id", "text_key", "score"]
    # Only the first k movies of a text can place.
    members = model.movies.select("text_key", "movie_id", "row_id", *carry)
    leaders = top_k(members, "text_key", ["row_id"], k).drop("rank")
    candidates = lookup(scored, leaders, "text_key", costly=True)
    ranked = top_k(candidates, "query_id", ranking_order("score", "row_id"), k)
    return ranked.select("query_id", "rank", "movie_id", "score", *carry)


def recommend_by_title(
    model: ContentModel, requests: DataFrame, k: int = 10
) -> DataFrame:
    """Answer rows that have a ``title`` with the neighbours of the first movie of that title.

    The title gives way to ``seed_id`` and the neighbour's ``rank``, ``movie_id``, ``title``,
    ``genres`` and ``score``. A request without neighbours keeps one row, with rank 0.
    """
    return recommend_by_seed(model, resolve_seeds(model, requests), k)


def resolve_seeds(model: ContentModel, requests: DataFrame) -> DataFrame:
    """Stored requests with the ``seed_id`` and ``text_key`` of their title, if it is known."""
    resolved = resolve_titles(model.movies, requests, ["movie_id", "text_key"])
    return materialize(
        resolved.drop("n_matches").withColumnRenamed("movie_id", "seed_id")
    )


def resolve_seeds_fuzzy(model: ContentModel, requests: DataFrame) -> DataFrame:
    """``find_seeds`` that forgives typing errors, as ``correct_titles`` does.

    It adds that function's ``outcome`` and ``distance``, and the catalog's title as ``seed_title``.
    """
    corrected = correct_titles(model.movies, requests)
    keys = model.movies["movie_id", "text_key"]
    seeds = lookup(corrected, keys, "movie_id", "left", costly=True)
    return materialize(
        seeds.withColumnsRenamed({"movie_id": "seed_id", "title": "seed_title"})
    )


def recommend_by_seed(model: ContentModel, seeds: DataFrame, k: int = 10) -> DataFrame:
    """``recommend_by_title`` for the result of ``find_seeds``."""
    lists = _drop_top_match(
        _neighbours_per_text(model, seeds, k + 1, METADATA, keep_zeros=True)
    )
    asking = seeds.drop("title").withColumnRenamed("text_key", "query_id")
    return (
        lookup(asking, lists, "query_id", "left").drop("query_id").fillna(0, ["rank"])
    )


def recommend_from_precomputed(
    titles: DataFrame, neighbours: DataFrame, requests: DataFrame
) -> DataFrame:
    """Like ``recommend_by_title``, from a ``title_index`` and neighbours computed beforehand."""
    resolved = look_up_titles(titles, requests).withColumnRenamed("movie_id", "seed_id")
    answers = lookup(resolved.drop("title", "n_matches"), neighbours, "seed_id", "left")
    return answers.fillna(0, ["rank"])


def precompute_title_recommendations(model: ContentModel, k: int = 10) -> DataFrame:
    """What ``recommend_by_title`` answers to every catalog title, under its ``title_key``."""
    seeds = title_index(model.movies, ["movie_id", "text_key"]).selectExpr(
        "title_key", "movie_id AS seed_id", "text_key AS query_id"
    )
    lists = _drop_top_match(
        _neighbours_per_text(model, None, k + 1, ["title"], keep_zeros=True)
    )
    return lookup(seeds, lists, "query_id", "left").drop("query_id").fillna(0, ["rank"])


def build_taste_profiles(model: ContentModel, liked: DataFrame) -> DataFrame:
    """Per user the unit ``vector`` along the sum of the vectors of their distinct liked movies."""
    texts = (
        model.with_text_key(liked["user_id", "movie_id"])
        .groupBy("user_id", "text_key")
        .count()
    )
    entries = lookup(texts, model.vectors["text_key", "vector"], "text_key").select(
        "user_id", "count", explode("vector").alias("term", "weight")
    )
    summed = entries.groupBy("user_id", "term").agg(
        F.sum(expr("count * weight")).alias("weight")
    )
    return unit_vectors(summed, "user_id")


def recommend_unseen(
    model: ContentModel, profiles: DataFrame, seen: DataFrame, k: int = 10
) -> DataFrame:
    """``(user_id, rank, movie_id, score)``: the unseen movies closest to each user's ``vector``.

    A text competes through its first movie. Where the user has seen that one, the text is left out
    of the search and scored directly, so no history is too long for an exact result.
    """
    members, queries = run_concurrently(
        seen.sparkSession,
        lambda: _with_position_in_text(model),
        lambda: materialize(profiles.selectExpr("user_id AS query_id", "vector")),
    )
    texts = members.filter("position = 0").join(
        model.vectors["text_key", "vector"], "text_key"
    )
    seen = lookup(seen, members["movie_id", "item_id", "position"], "movie_id")
    texts, taken = materialize_all(
        texts.selectExpr("row_id AS item_id", "length", "vector"),
        seen.selectExpr("user_id AS query_id", "item_id", "position"),
    )
    begun = taken.filter("position = 0")["query_id", "item_id"]
    fresh = sparse_top_k(queries, texts, k, excluded=begun, keep_zeros=True).drop(
        "rank"
    )
    fresh = _prune_candidate_texts(fresh, taken, k)
    resumed = lookup(begun.distinct(), texts.filter("length > 1"), "item_id")
    resumed = SkewedFacts(resumed, "query_id", begun).join(
        queries.toDF("query_id", "profile")
    )
    lists = fresh.union(
        resumed.withColumn("score", sparse_dot("vector", "profile"))[fresh.columns]
    )

    free = first_free_positions(lists, taken, ["query_id", "item_id"], k)
    candidates = lookup(
        free, members.drop("text_key"), ["item_id", "position"], costly=True
    )
    ranked = top_k(candidates, "query_id", ranking_order("score", "row_id"), k)
    return ranked.selectExpr("query_id AS user_id", "rank", "movie_id", "score")


def _term_counts(texts: DataFrame) -> DataFrame:
    """A row per ``term`` of each sorted ``bag``; its ``tf`` is the length of its run."""
    key = texts.drop("bag").columns
    ends = (
        "filter(sequence(1, size(words)), at -> NOT words[at - 1] <=> get(words, at))"
    )
    run = "struct(words[last - 1] AS term, last - nvl(get(ends, at - 1), 0) AS tf)"
    runs = texts.selectExpr(*key, "split(bag, ' ') AS words").selectExpr(
        "*", f"{ends} AS ends"
    )
    # A plain inline would get a filter before it that splits the bag anew for every word.
    return runs.selectExpr(*key, f"inline_outer(transform(ends, (last, at) -> {run}))")


def _prune_candidate_texts(scored: DataFrame, taken: DataFrame, k: int) -> DataFrame:
    """Drop the texts behind closer ones that hold ``k`` movies more than the user has seen."""
    so_far = Window.partitionBy("query_id").orderBy(round_score("score").desc())
    tied = so_far.rangeBetween(Window.currentRow, Window.currentRow)
    n_closer = F.sum("length").over(so_far) - F.sum("length").over(tied)
    n_seen = taken.groupBy("query_id").agg(count("*").alias("n_seen"))
    counted = scored.withColumn("n_closer", n_closer).join(
        n_seen.hint("merge"), "query_id", "left"
    )
    return counted.filter(f"n_closer < {k} + ifnull(n_seen, 0)")[scored.columns]


def _with_position_in_text(model: ContentModel) -> DataFrame:
    """Each movie's ``position`` among the ``length`` movies of its text.

    ``item_id`` names the text by the ``row_id`` of its first movie.
    """
    order = ["text_key", "row_id"]
    movies, _ = with_position(model.movies.select("movie_id", *order), order)
    texts = movies.groupBy("text_key").agg(
        F.min("row_id").alias("item_id"),
        F.min("position").alias("start"),
        count("*").alias("length"),
    )
    joined = lookup(movies, texts, "text_key")
    return materialize(
        joined.withColumn("position", expr("position - start")).drop("start")
    )


def _neighbours_per_text(
    model: ContentModel,
    seeds: DataFrame | None,
    k: int,
    carry: Sequence[str] = (),
    **limits: float,
) -> DataFrame:
    """The ``closest_movies`` of all texts, or of the ``text_key`` values in ``seeds``."""
    queries = model.vectors["text_key", "vector"]
    if seeds is not None:
        queries = queries.join(
            seeds.select("text_key").distinct(), "text_key", "left_semi"
        )
    return closest_movies(model, queries.toDF("query_id", "vector"), k, carry, **limits)


def _drop_top_match(lists: DataFrame) -> DataFrame:
    return lists.filter("rank > 1").withColumn("rank", col("rank") - 1)


def _neighbours_per_seed(
    seeds: DataFrame, lists: DataFrame, k: int, exclude: str
) -> DataFrame:
    """Hand each seed the ``k + 1`` neighbours of its text, less the excluded one."""
    asking = seeds.selectExpr("movie_id AS seed_id", "text_key AS query_id")
    listed = lookup(asking, lists, "query_id")
    if exclude == "first":
        listed = _drop_top_match(listed)
    else:
        listed = top_k(listed.filter("movie_id != seed_id"), "seed_id", ["rank"], k)
    return listed["seed_id", "rank", "movie_id", "score"]
