"""Validate fitted models against closed-form solutions where available, otherwise by holdout accuracy."""

import hashlib

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from reelrank.operators import solvers
from reelrank.operators import training as operators
from reelrank.operators.factors import predict_ratings
from reelrank.plans import evaluation
from reelrank.sources.inputs import Inputs
from reelrank.sources.models import load_stored_model
from reelrank.sources.outputs import Table
from tests.brute_force import baseline_rmse, rmse
from tests.support import data_folder, parametrize_tables, table


def ridge(design, targets, penalties):
    return np.linalg.solve(design.T @ design + np.diag(penalties), design.T @ targets)


def build_popularity_lists(train):
    popularity = (
        train.groupby("movie_id")
        .user_id.nunique()
        .sort_values(ascending=False, kind="stable")
    )
    pairs = [
        (user, movie)
        for user, seen in train.groupby("user_id").movie_id.agg(set).items()
        for movie in [m for m in popularity.index[: len(seen) + 10] if m not in seen][
            :10
        ]
    ]
    return pd.DataFrame(pairs, columns=["user_id", "movie_id"])


def n_hits(recommendations, relevant):
    return len(
        recommendations.merge(relevant[["user_id", "movie_id"]].drop_duplicates())
    )


@pytest.mark.parametrize(
    "fit", [operators.fit_factor_model, operators.fit_implicit_model]
)
def test_splitting_hot_keys_does_not_change_predictions(spark, odd, request, fit):
    ratings_df = Inputs(spark, odd).table("ratings")

    def fit_and_predict():
        model = fit(
            ratings_df, n_factors=20, stopping=operators.StoppingCriteria(max_sweeps=2)
        )
        return predict_ratings(model, ratings_df).orderBy("row_id").toPandas().est

    unsplit_predictions = fit_and_predict()
    request.getfixturevalue("at_scale")
    assert_allclose(fit_and_predict(), unsplit_predictions, atol=1e-4)


def test_sweep_loss_equals_regularized_squared_error(spark, odd, either_path):
    ratings = table(odd, "ratings")
    inputs = Inputs(spark, odd)
    trainer = operators.Trainer(inputs.table("ratings"))
    initial_factors = operators.get_initial_factors(
        load_stored_model(inputs), inputs.table("ratings"), "movie_id"
    )
    model = trainer.finish(initial_factors, 0.1, 16)
    users, movies = (
        ratings.merge(factors_df.toPandas(), "left")
        for factors_df in (model.users, model.movies)
    )
    user_factors = np.stack(users.features)
    movie_factors = np.stack(movies.features)
    residuals = (
        ratings.rating
        - model.global_mean
        - users.bias
        - movies.bias
        - (user_factors * movie_factors).sum(1)
    )
    expected = (residuals**2).sum() + 0.1 * (user_factors**2 + movie_factors**2).sum()
    assert trainer.sweep(initial_factors, 0.1)[1] == pytest.approx(expected)


@pytest.mark.parametrize(
    "fit", [operators.fit_factor_model, operators.fit_implicit_model]
)
def test_extra_sweep_after_convergence_improves_loss_less_than_tolerance(spark, fit):
    loss_history = []

    class DelayedStoppingCriteria(operators.StoppingCriteria):
        def is_reached(self, losses):
            loss_history[:] = losses
            return super().is_reached(losses[:-1])

    fit(
        Inputs(spark, data_folder("sf0.001")).table("ratings"),
        stopping=DelayedStoppingCriteria(),
    )
    assert (
        3 < len(loss_history) <= operators.MAX_SWEEPS
        and (np.diff(loss_history) < 0).all()
    )
    assert loss_history[-2] - loss_history[-1] < operators.TOLERANCE * loss_history[-1]


def test_block_coordinate_descent_loss_is_close_to_exact_solver(spark, monkeypatch):
    trainer = operators.Trainer(Inputs(spark, data_folder("sf0.001")).table("ratings"))
    loss_curves = []

    class RecordingStoppingCriteria(operators.StoppingCriteria):
        def is_reached(self, losses):
            loss_curves.extend([losses] * (len(losses) == self.max_sweeps))
            return super().is_reached(losses)

    for factors_per_block in (10, operators.N_FACTORS):
        monkeypatch.setattr(solvers, "FACTORS_PER_BLOCK", factors_per_block)
        trainer.fit(stopping=RecordingStoppingCriteria(max_sweeps=4))
    block_losses, exact_losses = loss_curves
    assert block_losses[1:] != pytest.approx(exact_losses[1:], rel=1e-7)
    assert block_losses == pytest.approx(exact_losses, rel=0.003)


@parametrize_tables("odd", "sf0.01")
def test_future_holdout_scores_only_the_last_year(spark, folder, sample):
    ratings = table(folder, "ratings")
    is_holdout = ratings.rated_epoch > ratings.rated_epoch.max() - 365 * 86_400
    result = (
        evaluation.future_holdout_evaluation(spark, folder)
        .toPandas()
        .set_index("recommender")
    )
    assert (result.n_test == is_holdout.sum()).all()
    assert result.rmse["biases"] == pytest.approx(
        baseline_rmse(ratings[~is_holdout], ratings[is_holdout])
    )
    if folder == sample:
        assert result.rmse["factors"] < result.rmse["biases"]
