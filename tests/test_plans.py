"""Tests for the physical plan properties that jobs rely on to scale."""

import pytest

from reelrank.jobs import get_all_jobs
from tests.support import data_folder

JOBS = get_all_jobs()


@pytest.fixture
def plan_of(spark, capsys):
    def explain(name):
        JOBS[name](spark, data_folder("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<movie_id:bigint>" in plan_of("movie_popularity")
    assert "GreaterThanOrEqual(rating,4.0)" in plan_of("liked_movies")


@pytest.mark.parametrize("name", ["top_movies_per_genre"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert "row_number(), 10, Partial" in plan_of(name)


@pytest.mark.parametrize("name", ["rated_movies", "user_precision_at_k"])
def test_unbounded_tables_respect_broadcast_threshold(plan_of, setting, name):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "Broadcast" not in plan_of(name)


def test_approx_popular_movies_avoids_shuffle_by_movie(plan_of):
    assert "hashpartitioning" not in plan_of("approx_popular_movies")
