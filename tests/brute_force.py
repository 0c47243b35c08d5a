"""NumPy and pandas reference implementations of the models, for small inputs."""

import numpy as np
import pandas as pd


def compute_damped_biases(ratings: pd.DataFrame) -> tuple[float, pd.Series, pd.Series]:
    """Return the global mean, user biases and movie biases."""
    mean = ratings.rating.mean()
    movie_residuals = (ratings.rating - mean).groupby(ratings.movie_id)
    movie_biases = movie_residuals.sum() / (movie_residuals.size() + 10)
    user_residuals = (
        ratings.rating - mean - ratings.movie_id.map(movie_biases)
    ).groupby(ratings.user_id)
    return mean, user_residuals.sum() / (user_residuals.size() + 15), movie_biases


def baseline_rmse(train: pd.DataFrame, test: pd.DataFrame) -> float:
    """Fit the damped-bias baseline on ``train`` and return its RMSE on ``test``."""
    mean, user_biases, movie_biases = compute_damped_biases(train)
    biases = test.user_id.map(user_biases).fillna(0) + test.movie_id.map(
        movie_biases
    ).fillna(0)
    return rmse(mean + biases, test)


def rmse(predictions, ratings: pd.DataFrame) -> float:
    """Return the RMSE of predictions clipped to the range 1 to 5."""
    return float(
        np.sqrt(np.mean((np.clip(predictions, 1, 5) - ratings.rating.to_numpy()) ** 2))
    )


def get_model_side(factors: pd.DataFrame, side: str) -> pd.DataFrame:
    """Return a model's user or movie factors, indexed by ID."""
    return factors[factors.side == side].set_index("id").sort_index()


def assert_full_unseen_lists(
    recommendations: pd.DataFrame, score_col: str, seen: pd.DataFrame, user_ids
) -> None:
    """Assert that each user has 10 distinct unseen movies, ranked 1 to 10 by non-increasing score."""
    by_user = recommendations.sort_values(["user_id", "rank"]).groupby("user_id")
    assert set(recommendations.user_id) == set(user_ids)
    assert (by_user["rank"].agg(tuple) == tuple(range(1, 11))).all()
    assert (by_user.movie_id.nunique() == 10).all()
    assert (by_user[score_col].diff().dropna() <= 0).all()
    assert recommendations.merge(seen, on=["user_id", "movie_id"]).empty
