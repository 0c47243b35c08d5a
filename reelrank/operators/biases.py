"""Baseline models with no latent factors: the global mean plus damped user and movie biases."""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from reelrank.functions.scores import zeros
from reelrank.operators.coupling import BiasLinearSystem
from reelrank.operators.factors import ESTIMATE_SCALE, FactorModel
from reelrank.operators.joins import lookup
from reelrank.operators.packs import Arrays
from reelrank.operators.ratings import rating_counts
from reelrank.operators.user_tiles import UserTiles
from reelrank.runtime import (
    materialize_with_cleanup,
    iteration,
    materialize,
    materialize_all,
    store_with_metrics,
)

# Damping shrinks a bias toward zero, as if the user or movie had this many extra average ratings.
USER_DAMPING = 15
MOVIE_DAMPING = 10

MAX_ITERATIONS = 1_000
ROWS_PER_TILE = 2_500_000


def fit_biases(ratings: DataFrame) -> FactorModel:
    """Fit movie biases, then user biases on the residuals. Both tables include ``n_ratings``."""
    movies, metrics = store_with_metrics(
        rating_counts(ratings, stars=F.sum("rating")),
        mean=F.sum("stars") / F.sum("n_ratings"),
    )
    mean = sum(ESTIMATE_SCALE) / 2 if metrics["mean"] is None else metrics["mean"]
    bias = (col("stars") - mean * col("n_ratings")) / (col("n_ratings") + MOVIE_DAMPING)
    return _with_user_biases(
        ratings, mean, movies["movie_id", "n_ratings", bias.alias("bias")]
    )


def fit_converged_biases(ratings: DataFrame, tolerance: float = 1e-9) -> FactorModel:
    """Fit the user and movie biases that jointly minimize the regularized squared error.

    Given the movie biases, user biases have a closed form. Substituting it leaves one symmetric
    linear system in the movie biases, which the conjugate gradient method solves in far fewer
    passes than alternating least squares (ALS). The Chronopoulos and Gear (1989) variant needs one
    pass per iteration. A movie's ``shift`` is the update that an ALS step would apply.
    """
    spark, mean = ratings.sparkSession, ratings.agg(avg("rating")).first()[0]
    mean = sum(ESTIMATE_SCALE) / 2 if mean is None else mean

    def prepare() -> tuple[UserTiles, BiasLinearSystem]:
        tiles = UserTiles(ratings, ROWS_PER_TILE)
        return tiles, BiasLinearSystem(tiles, mean, USER_DAMPING, MOVIE_DAMPING)

    def fit(prepared: tuple[UserTiles, BiasLinearSystem]) -> list[DataFrame]:
        tiles, system = prepared
        with iteration(spark) as advance:
            state = _iterate_until_converged(system, advance, tolerance)
            users, movies = materialize_all(
                system.whole_users(state), system.movies(state)
            )
        if tiles.has_split_users:
            split_users = _with_user_biases(
                tiles.rows.filter("is_split"), mean, movies
            ).users
            users = users.union(materialize(split_users[users.columns]))
        return [df.withColumn("features", zeros(0)) for df in (users, movies)]

    return FactorModel(
        mean, *materialize_with_cleanup(spark, prepare, fit), n_factors=0
    )


def _iterate_until_converged(
    system: BiasLinearSystem, advance: Callable, tolerance: float
) -> DataFrame:
    """Run conjugate gradient until no ``bias`` update exceeds the tolerance; return that state."""
    state = advance(
        partial(system.apply, system.first_state, _initial_guess), system.store
    )
    update_fn = _init_solver_state
    prev_sq_norm = math.inf
    step = 1.0
    for _ in range(MAX_ITERATIONS):
        state = advance(partial(system.apply, state, update_fn), system.store)
        block_stats = state["size", "curvature", "largest"].collect()
        if all(block.largest <= tolerance for block in block_stats):
            return state
        sq_norm, curvature, _ = map(math.fsum, zip(*block_stats))
        carry = sq_norm / prev_sq_norm
        prev_sq_norm = sq_norm
        step = sq_norm / (curvature - carry * sq_norm / step)
        update_fn = partial(_descend, step=step, carry=carry)
    raise RuntimeError(f"the biases did not settle within {MAX_ITERATIONS} iterations")


def _initial_guess(held: Arrays) -> Arrays:
    return {"shift": held["excess"] / held["weight"]}


def _init_solver_state(held: Arrays) -> Arrays:
    shift = (held["wanted"] - held["effect"]) / held["weight"]
    zero_vector = np.zeros(len(shift))
    return {
        "bias": held["shift"],
        "shift": shift,
        "direction": zero_vector,
        "response": zero_vector,
    }


def _descend(held: Arrays, step: float, carry: float) -> Arrays:
    direction = held["shift"] + carry * held["direction"]
    response = held["effect"] + carry * held["response"]
    return {
        "bias": held["bias"] + step * direction,
        "shift": held["shift"] - step * response / held["weight"],
        "direction": direction,
        "response": response,
    }


def _with_user_biases(
    ratings: DataFrame, mean: float, movies: DataFrame
) -> FactorModel:
    residual_sum = F.sum(col("rating") - mean - col("bias"))
    users = rating_counts(
        lookup(ratings, movies["movie_id", "bias"], "movie_id"),
        "user_id",
        bias=residual_sum / (count("*") + USER_DAMPING),
    )
    tables = (table.withColumn("features", zeros(0)) for table in (users, movies))
    return FactorModel(mean, *tables, n_factors=0)
