"""Compare fuzzy title matching with brute-force pairwise edit distance."""

import random

import pyarrow.parquet as pq
import pytest

from reelrank.operators import spelling
from reelrank.operators.spelling import candidate_pairs, nearest_titles
from reelrank.plans.content import recommend_by_typed_title
from reelrank.sources.outputs import Outputs
from tests.support import (
    assert_matches_sql,
    create_df,
    collect_sorted_rows,
    write_tables,
)

LETTERS = "abé\U0001f600"


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (source_char != target_char),
                )
            )
    return row[-1]


def generate_typos(rng, titles):
    for title in titles:
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(title))
            title = (
                title[:pos]
                + rng.choice(["", *LETTERS])
                + title[pos + rng.randint(0, 1) :]
            )
        if title:
            yield title


def get_suggestions(spark, titles, queries, k):
    rows = [(i, i, title) for i, title in enumerate(titles)]
    catalog_df = create_df(spark, rows, "row_id long, movie_id long, title string")
    requests_df = create_df(spark, enumerate(queries), "request_id long, title string")
    return nearest_titles(catalog_df, requests_df, k).filter("rank > 0")


def test_finds_all_titles_within_two_edits(spark):
    rng = random.Random(0)
    titles = ["".join(rng.choices(LETTERS, k=1 + i % 20)) for i in range(120)]
    queries = list(generate_typos(rng, titles * 3))
    result_df = get_suggestions(spark, titles, queries, k=len(titles))
    assert collect_sorted_rows(result_df, "request_id", "movie_id", "distance") == [
        (request_id, movie_id, distance)
        for request_id, query in enumerate(queries)
        for movie_id, title in enumerate(titles)
        if (distance := edit_distance(query, title)) <= 2
    ]


@pytest.mark.parametrize("k", [1, 4])
def test_splitting_skewed_blocks_preserves_nearest_titles_in_catalog_order(
    spark, monkeypatch, k
):
    monkeypatch.setattr(spelling, "CROWD", 1)
    rng = random.Random(k)
    templates = ["{}{}", "{}{}{}{}", "long-saga-{}{}{}", "{}{}-of-the-saga-{}"]
    titles = [
        template.format(*rng.choices(LETTERS, k=4)) for template in templates * 50
    ]
    queries = [*generate_typos(rng, titles * 2), *titles[:20]]

    def find_nearest(query):
        candidates = (
            pair for pair in enumerate(titles) if abs(len(pair[1]) - len(query)) <= 2
        )
        return sorted(
            (edit_distance(query, title), movie_id) for movie_id, title in candidates
        )[:k]

    matches = [
        (request_id, *match)
        for request_id, query in enumerate(queries)
        for match in find_nearest(query)
    ]
    actual = collect_sorted_rows(
        get_suggestions(spark, titles, queries, k), "request_id", "distance", "movie_id"
    )
    assert actual == [match for match in matches if match[1] <= 2]


def test_candidate_pairs_scale_linearly_with_episode_count(spark):
    def count_candidates_per_request(n_episodes):
        episodes_df = spark.range(10_000, 10_000 + n_episodes)
        titles_df = episodes_df.selectExpr(
            "'the long running show, episode ' || id AS known", "id row_id"
        )
        queries_df = episodes_df.selectExpr(
            "'the long runing show, episode ' || id AS typed"
        )
        return candidate_pairs(queries_df, titles_df, 10).count() / n_episodes

    small_catalog_avg = count_candidates_per_request(1_000)
    large_catalog_avg = count_candidates_per_request(4_000)
    assert small_catalog_avg <= large_catalog_avg < 100


def test_misspelled_title_returns_neighbours_of_closest_match(spark, tmp_path):
    titles = ["NIGHT TRAIN", "Night Train", "Light Rain", None]
    queries = [
        "Night Train",
        " night  train",
        "Lihgt Rain",
        "Lihgt Rain",
        "Day Boat",
        "",
        None,
    ]
    input_dir = write_tables(
        tmp_path / "tables",
        movies=[
            {
                "row_id": i,
                "id": str(10 + i),
                "title": title,
                "genres": f"drama kind{i % 2}",
            }
            for i, title in enumerate(titles)
        ],
        title_requests=[
            {"request_id": i, "title": title} for i, title in enumerate(queries)
        ],
    )
    result_df = recommend_by_typed_title(spark, input_dir, str(tmp_path / "out"), k=1)
    assert collect_sorted_rows(
        result_df, "request_id", "rank", "outcome", "seed_id", "distance", "movie_id"
    ) == [
        (0, 1, "exact", 11, 0, 13),
        (1, 1, "corrected", 10, 0, 12),
        (2, 1, "corrected", 12, 2, 12),
        (3, 1, "corrected", 12, 2, 12),
        (4, 0, "unknown", None, None, None),
        (5, 0, "unknown", None, None, None),
        (6, 1, "exact", 13, 0, 13),
    ]
    corrections_df = (
        Outputs(spark, str(tmp_path / "out")).table("title_corrections").read()
    )
    assert_matches_sql(corrections_df, "title_corrections", input_dir)
