"""Tests for scoring all ratings when the movie factors are too large to broadcast."""

from reelrank.plans.evaluation import ranking_metric_grid
from tests.support import assert_matches_sql


def test_metric_grid_avoids_joining_ratings_to_factor_vectors(
    spark, odd, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.delattr("reelrank.operators.factors._estimates")
    monkeypatch.setattr("reelrank.operators.tiled_scoring.ROWS_PER_TASK", 400)
    assert_matches_sql(ranking_metric_grid(spark, odd), "ranking_metric_grid", odd)
