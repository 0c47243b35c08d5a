"""Tests for training shuffle overhead beyond replicating factor vectors to tiles."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import udf

from reelrank.operators import ridge
from reelrank.runtime import materialize, parallelism, scratch_scope
from tests.support import create_df

PENALTY = ridge.Penalty(per_row=0.1)
N_USERS, N_MOVIES = 24, 10
TARGETS = np.random.default_rng(0).normal(size=(N_USERS, N_MOVIES))
FEATURES = np.random.default_rng(1).normal(size=(N_MOVIES, 3))


def build_observations(spark):
    rows = [
        (row_id, *pair, target)
        for row_id, (pair, target) in enumerate(np.ndenumerate(TARGETS))
    ]
    schema = "row_id bigint, user_id bigint, movie_id bigint, target double"
    return ridge.Observations(create_df(spark, rows, schema))


def movies(spark):
    return create_df(
        spark, enumerate(FEATURES.tolist()), "movie_id bigint, features array<double>"
    )


@pytest.mark.parametrize("n_tiles", [3, 6])
def test_als_step_shuffles_vectors_but_not_ratings(spark, monkeypatch, capsys, n_tiles):
    monkeypatch.setattr(ridge, "ROWS_PER_TILE", TARGETS.size // n_tiles)
    with scratch_scope(spark):
        observations = build_observations(spark)
        user_factors_df = materialize(
            observations.regressions("user_id").solve(movies(spark), PENALTY)
        )
        movie_factors_df = observations.regressions("movie_id").solve(
            user_factors_df, PENALTY
        )
        movie_factors_df.explain()
        assert capsys.readouterr().out.count("Exchange") == 1
        assert movie_factors_df.count() == N_MOVIES


def test_fixed_factors_are_read_once_across_waves(spark, monkeypatch):
    monkeypatch.setattr(
        ridge, "ROWS_PER_TILE", TARGETS.size // (3 * parallelism(spark))
    )
    read_count = spark.sparkContext.accumulator(0)

    @udf("array<double>")
    def count_reads(features):
        read_count.add(1)
        return features

    movie_factors_df = movies(spark).withColumn("features", count_reads("features"))
    with scratch_scope(spark):
        user_factors_df = (
            build_observations(spark)
            .regressions("user_id")
            .solve(movie_factors_df, PENALTY)
        )
        actual = np.stack(user_factors_df.orderBy("user_id").toPandas().features)
    gram = FEATURES.T @ FEATURES + 0.1 * N_MOVIES * np.eye(3)
    assert_allclose(actual, np.linalg.solve(gram, (TARGETS @ FEATURES).T).T, atol=1e-12)
    assert read_count.value == N_MOVIES
