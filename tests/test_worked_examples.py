"""Operator tests on small inputs with hand-computed expected results."""

import pytest
from pytest import approx

from reelrank.operators import catalog, content, evaluation, factors
from tests.support import create_df, collect_sorted_rows

DRAMA = "{'id': 18, 'name': 'Drama'}"
CRIME = "{'id': 80, 'name': 'Crime'}"
CATALOG_SCHEMA = "row_id long, movie_id long, title string, genres string"


@pytest.fixture(scope="module")
def model(spark):
    movies = [
        (0, 10, "Alpha", f"[{DRAMA}]"),
        (1, 20, "Beta", f"[{DRAMA}]"),
        (2, 30, "Gamma", f"[{DRAMA}, {CRIME}]"),
        (3, 40, "Twin", f"[{CRIME}]"),
        (4, 50, "Twin", "[{'id': 878, 'name': 'Science Fiction'}]"),
        (5, 60, "Empty", "[]"),
        (6, 70, "Blank", None),
    ]
    return content.fit_content_model(create_df(spark, movies, CATALOG_SCHEMA), ["name"])


def test_ids_must_be_ascii_digits_within_long_range(spark):
    # Deliberately malformed IDs.
    invalid_ids = [
        "-5",
        "+3",
        " 12",
        "1.0",
        "1997-08-20",
        "12\n",
        "²",
        "9" * 20,
        "",
        None,
    ]
    ids_df = create_df(
        spark,
        [(raw_id,) for raw_id in ["12", "007", "0" * 30 + "1", *invalid_ids]],
        "id string",
    )
    assert collect_sorted_rows(
        catalog.normalize_key(catalog.filter_numeric_ids(ids_df))
    ) == [(1,), (7,), (12,)]


def test_idf_is_smoothed_and_counts_movies_without_terms(model):
    expected = {"id": 1.287682} | dict.fromkeys(["18", "drama"], 1.693147)
    expected |= dict.fromkeys(["80", "crime"], 1.980829)
    expected |= dict.fromkeys(["878", "science", "fiction"], 2.386294)
    assert dict(collect_sorted_rows(model.idf, "term", "idf")) == approx(
        expected, abs=1e-6
    )


def test_similarity_is_stored_once_per_group_of_identical_vectors(model):
    scores_df, groups_df = content.item_similarity(model)
    assert collect_sorted_rows(groups_df) == [
        (10, 10),
        (20, 10),
        (30, 30),
        (40, 40),
        (50, 50),
    ]
    score_by_pair = {
        (a, b): score
        for a, b, score in collect_sorted_rows(scores_df, "group_a", "group_b", "score")
    }
    actual = [score_by_pair[pair] for pair in [(10, 10), (10, 30), (30, 40), (10, 40)]]
    assert actual == approx([1, 0.740367, 0.805375, 0.197815], abs=1e-6)


@pytest.mark.parametrize(
    ("exclude", "expected"),
    [
        ("first", [20, 30, 20, 30, 40, 10, 30, 10, 30, 10, 20, 30, 20, 30]),
        ("self", [20, 30, 10, 30, 40, 10, 30, 10, 30, 10, 10, 20, 10, 20]),
    ],
)
def test_similar_items_excludes_top_match_or_seed(model, exclude, expected):
    neighbours_df = content.similar_items(model, k=2, exclude=exclude)
    assert [
        movie
        for _, _, movie in collect_sorted_rows(
            neighbours_df, "seed_id", "rank", "movie_id"
        )
    ] == expected


def test_resolve_titles_returns_first_exact_match(spark, model):
    requests_df = create_df(spark, [("Twin",), ("twin",)], "title string")
    assert collect_sorted_rows(catalog.resolve_titles(model.movies, requests_df)) == [
        ("Twin", 40, 2),
        ("twin", None, 0),
    ]


def test_content_precision_by_id_and_by_title(spark, model):
    ratings = [
        (1, 20, 5.0),
        (1, 30, 4.0),
        (1, 10, 4.5),
        (2, 30, 4.0),
        (2, 10, 5.0),
        (2, 20, 3.5),
    ]
    ratings += [(3, 10, 0.5), (3, 99, 5.0), (4, 30, 4.5), (4, 50, 4.0)]
    rows = [(row_id, *row) for row_id, row in enumerate(ratings)]
    ratings_df = create_df(
        spark, rows, "row_id long, user_id long, movie_id long, rating double"
    )
    assert collect_sorted_rows(
        evaluation.content_precision(model, ratings_df, k=2)
    ) == [approx((3, 1 / 3, 0.5))]


def test_precision_breaks_ties_by_row_id_and_is_one_without_recommendations(spark):
    predictions = [
        (1, 5.0, 4.8),
        (1, 3.0, 4.5),
        (1, 4.0, 4.5),
        (2, 5.0, 3.9),
        (2, 2.0, 3.0),
    ]
    predictions += [(3, 2.0, 4.0), (4, 4.0, 4.0)]
    rows = [(row_id, *row) for row_id, row in enumerate(predictions)]
    predictions_df = create_df(
        spark, rows, "row_id long, user_id long, rating double, est double"
    )
    assert collect_sorted_rows(evaluation.user_precision_at_k(predictions_df, k=2)) == [
        (1, 2, 1, 0.5),
        (2, 0, 0, 1.0),
        (3, 1, 0, 0.0),
        (4, 1, 1, 1.0),
    ]
    assert collect_sorted_rows(evaluation.precision_at_k(predictions_df, k=2)) == [
        (4, 1, 0.625)
    ]


def test_unknown_ids_contribute_zero_and_predictions_are_clipped(spark):
    factor_schema = "bias double, features array<double>"
    users_df = create_df(spark, [(1, 0.5, [2.0])], f"user_id long, {factor_schema}")
    movies_df = create_df(
        spark, [(1, -0.25, [1.0]), (2, 0.0, [-9.0])], f"movie_id long, {factor_schema}"
    )
    pairs_df = create_df(
        spark, [(1, 1), (1, 2), (1, 9), (9, 1), (9, 9)], "user_id long, movie_id long"
    )
    predictions_df = factors.predict_ratings(
        factors.FactorModel(3.5, users_df, movies_df, 1), pairs_df
    )
    predictions = [
        est
        for _, _, est in collect_sorted_rows(
            predictions_df, "user_id", "movie_id", "est"
        )
    ]
    assert predictions == [5.0, 1.0, 4.0, 3.25, 3.5]


def test_genre_parsing_rejects_malformed_lists_and_skips_invalid_entries(spark):
    # Deliberately malformed genre lists.
    malformed = [
        "{'id': 1}",
        "[{'id': 1}",
        "[{'id': 1}] x",
        "[{'id': 1}]]",
        "[{'id': 1}], []",
        "7",
    ]
    partially_valid = "[5, {'id': '2'}, {'id': 2.5}, {'name': \"It's\", 'id': 3}, null, {'id': 4}, {'id': 3}]"
    malformed += ["[{'id': 1}], null]", "[{'id': 1}], ['']]"]
    raw_genres = [partially_valid, "[\"{'id': 3}\"]", "[]", "", None, *malformed]
    movies_df = create_df(
        spark, [(i, i, None, text) for i, text in enumerate(raw_genres)], CATALOG_SCHEMA
    )
    assert collect_sorted_rows(catalog.movie_genres(movies_df)) == [
        (0, 3, "It's", 4),
        (0, 4, None, 6),
    ]
    assert {
        movie.genres for movie in catalog.find_unparsed_genres(movies_df).collect()
    } == set(malformed)
