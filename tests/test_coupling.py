"""Tests for jointly fitting user and movie biases without reshuffling the ratings."""

import numpy as np
import pyarrow as pa
from numpy.testing import assert_allclose

from reelrank.operators import biases
from reelrank.operators.coupling import BiasLinearSystem
from tests.support import collect_sorted_rows


def test_bias_fit_matches_ridge_solution_with_two_shuffles_per_iteration(
    spark, monkeypatch, capsys
):
    rng = np.random.default_rng(0)
    original_apply = BiasLinearSystem.apply
    users = rng.integers(0, 40, 300) * (rng.random(300) < 0.7)
    movies = rng.integers(0, 3, 300)
    ratings = rng.integers(1, 11, 300) / 2
    columns = {
        "row_id": range(300),
        "user_id": users,
        "movie_id": movies,
        "rating": ratings,
    }

    def apply_and_check_shuffles(self, state, move):
        result = original_apply(self, state, move)
        result.explain()
        assert capsys.readouterr().out.count("Exchange") == 2
        return result

    monkeypatch.setattr(BiasLinearSystem, "apply", apply_and_check_shuffles)
    monkeypatch.setattr(biases, "ROWS_PER_TILE", 70)
    model = biases.fit_converged_biases(spark.createDataFrame(pa.table(columns)))

    design = (
        np.hstack([ids[:, None] == np.unique(ids) for ids in (users, movies)]) * 1.0
    )
    regularization = np.diag([15] * len({*users}) + [10] * 3)
    expected = np.linalg.solve(
        design.T @ design + regularization, design.T @ (ratings - ratings.mean())
    )
    actual = collect_sorted_rows(model.users, "user_id", "bias") + collect_sorted_rows(
        model.movies, "movie_id", "bias"
    )
    assert_allclose([bias for _, bias in actual], expected, rtol=0, atol=1e-8)
