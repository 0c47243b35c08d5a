"""End-to-end job tests on four movies and a few users, with hand-computed expected results.

Movies 1 and 2 share one genre and movies 3 and 4 another, so each similarity is 1 or 0. The stored
model is bias-only: the global mean is 3.5, user 1's bias is 0.5, and the movie biases are -1, 0,
0.25 and 1.
"""

from datetime import datetime, timedelta

import pytest
from pytest import approx

from reelrank.jobs import get_all_jobs
from tests.support import collect_sorted_rows, write_tables

JOBS = get_all_jobs()
SECONDS_PER_DAY = 86_400
MOVIES = [(1, "A", "heist"), (2, "B", "heist"), (3, "C", "opera"), (4, "C", "opera")]
RATING_ROWS = [
    (1, 1, 5.0),
    (1, 3, 4.0),
    (2, 1, 4.0),
    (2, 2, 4.5),
    (2, 4, 2.0),
    (3, 4, 3.0),
]

# Each event is (user ID, movie ID, rating, event time, day received).
EVENTS = [(1, 1, 5.0, 10, 0), (1, 3, 4.0, 20, 0), (1, 3, 1.0, 30, 6), (1, 4, 5.0, 5, 7)]
EVENTS += [(2, 99, 5.0, 1, 0), (3, 2, 9.0, 1, 0)]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    feed_rows = [
        (event_id, *event, datetime(1970, 1, 1) + timedelta(days=day))
        for event_id, (*event, day) in enumerate(EVENTS)
    ]
    input_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        movies=[
            {"row_id": movie_id, "id": str(movie_id), "title": title, "genres": genres}
            for movie_id, title, genres in MOVIES
        ],
        ratings=[(i, *rating, i) for i, rating in enumerate(RATING_ROWS)],
        user_factors=[(1, 0.5, [0.0] * 16)],
        movie_factors=[
            (movie_id, bias, [0.0] * 16)
            for movie_id, bias in enumerate([-1, 0, 0.25, 1], start=1)
        ],
        user_requests=[(10, 1), (11, 2), (12, 3), (13, None)],
        title_requests=[(0, "A"), (1, "a  x"), (2, "far away")],
        rating_feed=feed_rows + feed_rows[:1],
    )
    return lambda name, **options: JOBS[name](spark, input_dir, **options)


def test_leave_last_out(run):
    # User 1's held-out movie is 3, ranked second by genre and third by popularity. User 2's is
    # movie 2, which ranks first by genre and wins the popularity tie-break against movie 3.
    assert collect_sorted_rows(run("leave_last_out_hit_rate")) == [
        ("content", 2, 2, 1, (1 / 2 + 1) / 2),
        ("popular", 2, 2, 1, approx((1 / 3 + 1) / 2)),
    ]


def test_metric_grid(run):
    # Predicted/actual ratings by user: 3/5 and 4.25/4; 2.5/4, 3.5/4.5 and 4.5/2; and 4.5/3.
    assert collect_sorted_rows(run("ranking_metric_grid").filter("k = 5")) == [
        approx((5, 3.5, 3, (1 + 1 / 2 + 0) / 3, 4 / 15, 1 / 2)),
        approx((5, 4.0, 3, (1 + 0 + 0) / 3, 4 / 15, 1 / 4)),
        approx((5, 4.5, 3, (1 + 0 + 0) / 3, 2 / 15, 0)),
    ]


def test_exposure(run):
    # Title A yields three recommendations; the three users have two, one and three unseen movies.
    assert collect_sorted_rows(run("recommendation_exposure")) == [
        ("collaborative", 1, 4, 6, 4, 1, 1),
        ("content", 1, 4, 3, 3, 3 / 4, 1),
    ]


def test_trending_titles(run):
    # Ratings arrive on day 0 for title A, and on days 0, 6 and 7 for the two movies titled C.
    rankings_by_day = dict.fromkeys(range(-6, 0), [("A", 1), ("C", 1)]) | {
        0: [("C", 2), ("A", 1)]
    }
    rankings_by_day |= dict.fromkeys(range(1, 7), [("C", 2)]) | {7: [("C", 1)]}
    assert collect_sorted_rows(run("stream_trending_titles")) == [
        (day * SECONDS_PER_DAY, rank, *entry)
        for day, ranking in rankings_by_day.items()
        for rank, entry in enumerate(ranking, start=1)
    ]


def test_retracted_like_restores_previous_seed(run):
    assert collect_sorted_rows(run("stream_user_seeds")) == [
        (1, 3, 2, 1, 10),
        (2, 1, 0, None, None),
    ]
