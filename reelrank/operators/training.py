"""Train matrix factorization models with alternating least squares (Zhou et al. 2008).

A sweep is one ALS iteration: a solve for the user factors followed by one for the movie factors.

MLlib's ALS is not used because it only supports 32-bit ids, cannot warm-start from a stored model
and processes all ratings of a hot movie in a single task.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, arrow_udf, coalesce, col, lit, xxhash64

from reelrank.functions.scores import UNBOUNDED, zeros
from reelrank.operators.biases import MOVIE_DAMPING, USER_DAMPING, fit_biases
from reelrank.operators.factors import FactorModel, predict_ratings
from reelrank.operators.joins import lookup
from reelrank.operators.ratings import distinct_items, rating_counts
from reelrank.operators.ridge import Observations, Penalty, Regressions
from reelrank.operators.sampling import SEED
from reelrank.operators.tiles import gram_matrix, to_lists, to_matrix, to_packed
from reelrank.runtime import (
    checkpoint,
    materialize_with_cleanup,
    iteration,
    materialize,
    materialize_all,
    spread,
    store_with_metrics,
    run_concurrently,
)

log = logging.getLogger(__name__)

N_FACTORS = 100
PENALTY = 0.1
MAX_SWEEPS = 20
TOLERANCE = 0.001
JOINT_PENALTY = 0.02
JOINT_MAX_SWEEPS = 200
JOINT_TOLERANCE = 0.0099
RATING_COLUMNS = ["row_id", "user_id", "movie_id", "rating"]

# L2 penalty on the change in features during an incremental update from a batch of new ratings.
FEATURE_UPDATE_PENALTY = 5.0


@dataclass(frozen=True)
class StoppingCriteria:
    """Stop at ``max_sweeps``, or once the relative loss improvement is at most ``tolerance``."""

    max_sweeps: int = MAX_SWEEPS
    tolerance: float = TOLERANCE

    def __post_init__(self):
        if self.max_sweeps < 1:
            raise ValueError("max_sweeps must be positive")

    def is_reached(self, losses: list[float]) -> bool:
        """Return whether training should stop, given the loss after each sweep so far."""
        if len(losses) > 1 and losses[-2] - losses[-1] <= self.tolerance * losses[-1]:
            return True
        if len(losses) == self.max_sweeps:
            log.warning("the loss has not settled within %d sweeps", self.max_sweeps)
        return len(losses) == self.max_sweeps


class Trainer:
    """ALS trainer that preprocesses the ratings once so several models can be fitted to them.

    Biases are fixed to those of ``baseline`` (by default, damped biases fitted to the ratings), and
    the features are fitted to the residuals.
    """

    def __init__(self, ratings: DataFrame, baseline: FactorModel | None = None):
        ratings = spread(ratings[RATING_COLUMNS], "row_id")
        if baseline is None:
            baseline = fit_biases(ratings)
            baseline = replace(baseline, users=materialize(baseline.users))
        self.baseline = baseline
        self._spark = ratings.sparkSession
        residuals = _residuals(_to_bias_only_model(baseline), ratings)
        self._by_user, self._by_movie, self._squared_targets = _build_regressions(
            residuals
        )

    def fit(
        self,
        n_factors: int = N_FACTORS,
        penalty: float = PENALTY,
        stopping: StoppingCriteria = StoppingCriteria(),
        seed: int = SEED,
    ) -> FactorModel:
        """Fit features from a random initialization; ``penalty`` is applied once per rating."""
        if n_factors < 1 or penalty <= 0:
            raise ValueError("n_factors and penalty must be positive")
        state = _random_features(self.baseline.movies, n_factors, seed)
        losses = []
        l2_penalty = Penalty(per_row=penalty)
        with iteration(self._spark) as run_step:
            while not stopping.is_reached(losses):
                run_sweep = partial(
                    self._by_movie.sweep, self._by_user, state, l2_penalty
                )
                state, gain = run_step(run_sweep, _materialize_with_gain)
                losses.append(self._squared_targets - gain)
            movies = state.filter("wanted_by IS NOT NULL")
            return _materialize_model(
                self._spark,
                lambda: self._model(
                    self._by_user.solve(movies, l2_penalty), movies, n_factors
                ),
            )

    def sweep(self, movies: DataFrame, penalty: float) -> tuple[DataFrame, float]:
        """Solve exactly for users, then movies; return the movie factors and the regularized loss.

        The ``wanted_by`` column of the returned movie factors is only valid for this trainer.
        """
        l2_penalty = Penalty(per_row=penalty)
        solved, gain = materialize_with_cleanup(
            self._spark,
            lambda: self._by_movie.solve(
                self._by_user.solve(movies, l2_penalty), l2_penalty
            ),
            _materialize_with_gain,
        )
        return solved, self._squared_targets - gain

    def finish(self, movies: DataFrame, penalty: float, n_factors: int) -> FactorModel:
        """Run one final sweep and return the resulting model."""

        def run_final_sweep() -> FactorModel:
            l2_penalty = Penalty(per_row=penalty)
            users = checkpoint(self._by_user.solve(movies, l2_penalty))
            return self._model(
                users, self._by_movie.solve(users, l2_penalty), n_factors
            )

        return _materialize_model(self._spark, run_final_sweep)

    def _model(
        self, users: DataFrame, movies: DataFrame, n_factors: int
    ) -> FactorModel:
        def join_biases(solved: DataFrame, biases: DataFrame, key: str) -> DataFrame:
            joined = solved[key, "features"].join(biases.drop("features"), key, "left")
            return joined.fillna(0.0, ["bias"])

        return replace(
            self.baseline,
            users=join_biases(users, self.baseline.users, "user_id"),
            movies=join_biases(movies, self.baseline.movies, "movie_id"),
            n_factors=n_factors,
        )


def fit_factor_model(
    ratings: DataFrame, **settings: float | StoppingCriteria
) -> FactorModel:
    """Fit biases and features to the ratings; ``settings`` are passed to ``Trainer.fit``."""
    return materialize_with_cleanup(
        ratings.sparkSession, lambda: Trainer(ratings), partial(Trainer.fit, **settings)
    )


def fit_joint_model(
    ratings: DataFrame,
    n_factors: int = N_FACTORS,
    penalty: float = JOINT_PENALTY,
    stopping: StoppingCriteria = StoppingCriteria(JOINT_MAX_SWEEPS, JOINT_TOLERANCE),
    seed: int = SEED,
) -> tuple[FactorModel, list[float]]:
    """Fit biases and features jointly; return the model and the loss after each sweep.

    Each rating contributes its squared error after mean-centering, plus ``penalty`` times the
    squared norms of both biases and both feature vectors. Only the user step of the last sweep is
    kept: the returned users are optimal for the previous sweep's movies, and the last sweep's loss
    reduction bounds the improvement still available from re-solving the movies.
    """
    if n_factors < 1 or penalty <= 0:
        raise ValueError("n_factors and penalty must be positive")
    ratings, spark = spread(ratings[RATING_COLUMNS], "row_id"), ratings.sparkSession
    losses = []

    def solve_factors(regressions: Regressions, fixed_factors: DataFrame) -> DataFrame:
        return regressions.solve(
            fixed_factors, Penalty(per_row=penalty), with_bias=True
        )

    def join_counts(solved: DataFrame, key: str) -> DataFrame:
        return solved[key, "features"].join(rating_counts(ratings, key), key)

    def prepare() -> tuple[FactorModel, Regressions, Regressions, float]:
        baseline = fit_biases(ratings)
        centered = ratings.withColumn(
            "target", col("rating") - baseline.global_mean
        ).drop("rating")
        return baseline, *_build_regressions(centered)

    def fit(
        prepared: tuple[FactorModel, Regressions, Regressions, float],
    ) -> FactorModel:
        baseline, by_user, by_movie, squared_targets = prepared

        def run_sweep(movie_factors: DataFrame) -> DataFrame:
            return solve_factors(by_movie, solve_factors(by_user, movie_factors))

        movies = _random_features(baseline.movies, n_factors, seed, with_bias=True)
        with iteration(spark, kept=2) as run_step, iteration(spark) as run_final_step:
            while not stopping.is_reached(losses):
                prev_movies = movies
                movies, gain = run_step(
                    partial(run_sweep, prev_movies), _materialize_with_gain
                )
                losses.append(squared_targets - gain)
            users, gain = run_final_step(
                partial(solve_factors, by_user, prev_movies), _materialize_with_gain
            )
            losses[-1] = squared_targets - gain
            factor_dfs = materialize_all(
                join_counts(users, "user_id"), join_counts(prev_movies, "movie_id")
            )
        tables = (
            _split_bias_from_features(_unpack_features(df), df.columns[0], "n_ratings")
            for df in factor_dfs
        )
        return FactorModel(baseline.global_mean, *tables, n_factors)

    return materialize_with_cleanup(spark, prepare, fit), losses


def fit_implicit_model(
    ratings: DataFrame,
    n_factors: int = 16,
    confidence: float = 5.0,
    penalty: float = 30.0,
    stopping: StoppingCriteria = StoppingCriteria(),
    seed: int = SEED,
) -> FactorModel:
    """Fit an implicit-feedback model that ignores rating values (Hu, Koren and Volinsky 2008).

    A rated pair has preference 1 and weight ``1 + confidence``; any other pair has preference 0 and
    weight 1. Unrated pairs are accounted for through the Gram matrix of the fixed factors and are
    never materialized.
    """
    pairs = ratings.groupBy("user_id", "movie_id").agg(F.min("row_id").alias("row_id"))
    spark = ratings.sparkSession
    target = 1 + 1 / confidence

    def fit(prepared: tuple[Regressions, Regressions, float]) -> list[DataFrame]:
        by_user, by_movie, squared_targets = prepared

        def solve_factors(
            regressions: Regressions, fixed_factors: DataFrame
        ) -> tuple[DataFrame, float]:
            """Return the user or movie features and their loss divided by ``confidence``."""
            gram = gram_matrix(fixed_factors, "features", n_factors)
            gram_penalty = Penalty(
                constant=(gram + penalty * np.eye(n_factors)) / confidence
            )
            solved, gain = run_step(
                partial(regressions.solve, fixed_factors, gram_penalty),
                _materialize_with_gain,
            )
            loss_at_zero = (
                squared_targets / target + penalty * gram.trace() / confidence
            )
            return solved, loss_at_zero - gain

        movies = _random_features(distinct_items(ratings), n_factors, seed)
        losses = []
        with iteration(spark, kept=2) as run_step:
            while not stopping.is_reached(losses):
                users, _ = solve_factors(by_user, movies)
                movies, loss = solve_factors(by_movie, users)
                losses.append(loss)
            return materialize_all(
                users["user_id", "features"], movies["movie_id", "features"]
            )

    factor_dfs = materialize_with_cleanup(
        spark, lambda: _build_regressions(pairs.withColumn("target", lit(target))), fit
    )
    users, movies = (
        _unpack_features(df).withColumn("bias", lit(0.0)) for df in factor_dfs
    )
    return FactorModel(0.0, users, movies, n_factors, UNBOUNDED)


def fold_in_users(
    model: FactorModel, ratings: DataFrame, penalty: float = 0.1
) -> DataFrame:
    """Compute ``bias``, ``features`` and ``n_ratings`` for users that are not in the model.

    Only their ratings of movies in the model are used.
    """
    new_user_ratings = lookup(
        ratings, model.users.select("user_id"), "user_id", "left_anti"
    )
    matched = lookup(new_user_ratings, model.movies["movie_id", "bias"], "movie_id")
    target = col("rating") - model.global_mean - col("bias")
    observations = materialize(
        matched["row_id", "user_id", "movie_id", target.alias("target")]
    )
    l2_penalty = Penalty(
        constant=[USER_DAMPING] + [0.0] * model.n_factors,
        per_row=[0.0] + [penalty] * model.n_factors,
    )
    solved = _solve_with_bias(observations, "user_id", model.movies, l2_penalty)
    return solved.join(rating_counts(observations, "user_id"), "user_id")


def update_from_batch(model: FactorModel, ratings: DataFrame) -> FactorModel:
    """Return updated factors for only the users and movies in a batch of ratings.

    Users are updated first, then movies, each minimizing the batch error plus an L2 penalty on the
    change. Unlike a gradient step this cannot overshoot, however many ratings an id has in the
    batch.
    """
    users, movies = run_concurrently(
        ratings.sparkSession,
        lambda: checkpoint(get_initial_factors(model, ratings, "user_id")),
        lambda: checkpoint(get_initial_factors(model, ratings, "movie_id")),
    )
    residuals = _residuals(replace(model, users=users, movies=movies), ratings)
    users = _update_factors(
        users,
        movies,
        residuals,
        [USER_DAMPING] + [FEATURE_UPDATE_PENALTY] * model.n_factors,
    )
    residuals = _residuals(replace(model, users=users, movies=movies), ratings)
    movies = _update_factors(
        movies,
        users,
        residuals,
        [MOVIE_DAMPING] + [FEATURE_UPDATE_PENALTY] * model.n_factors,
    )
    return replace(model, users=users, movies=movies)


def get_initial_factors(model: FactorModel, ratings: DataFrame, key: str) -> DataFrame:
    """Look up the bias and features of each user or movie in the ratings, defaulting to zeros."""
    stored_factors = model.users if key == "user_id" else model.movies
    joined = (
        ratings.select(key)
        .distinct()
        .join(stored_factors, key, "left")
        .fillna(0.0, ["bias"])
    )
    features = coalesce("features", zeros(model.n_factors))
    return joined.select(key, "bias", features.alias("features"))


def _update_factors(
    factors: DataFrame,
    fixed_factors: DataFrame,
    residuals: DataFrame,
    penalties: list[float],
) -> DataFrame:
    """Fit regularized deltas to the residuals and add them to the biases and features."""
    key = factors.columns[0]
    deltas = _solve_with_bias(
        residuals, key, fixed_factors, Penalty(constant=penalties)
    )
    updated = factors.join(deltas.toDF(key, "bias_move", "moves"), key).selectExpr(
        key,
        "bias + bias_move AS bias",
        "zip_with(features, moves, (a, b) -> a + b) AS features",
    )
    return checkpoint(updated)


def _to_bias_only_model(model: FactorModel) -> FactorModel:
    users = model.users.withColumn("features", zeros(0))
    movies = model.movies.withColumn("features", zeros(0))
    return replace(model, users=users, movies=movies, n_factors=0)


def _residuals(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Return each rating's residual against the unclipped prediction as ``target``."""
    predictions = predict_ratings(
        replace(model, scale=UNBOUNDED), ratings[RATING_COLUMNS]
    )
    return predictions.selectExpr(
        "row_id", "user_id", "movie_id", "rating - est AS target"
    )


def _materialize_with_gain(solved: DataFrame) -> tuple[DataFrame, float]:
    checkpointed, metrics = store_with_metrics(solved, checkpoint, gain=F.sum("gain"))
    return checkpointed, metrics["gain"] or 0.0


def _materialize_model(
    spark: SparkSession, build_model: Callable[[], FactorModel]
) -> FactorModel:
    """Build a model and materialize its two factor tables; features are unpacked lazily on read."""

    def materialize_factors(model: FactorModel) -> FactorModel:
        users, movies = map(
            _unpack_features, materialize_all(model.users, model.movies)
        )
        return replace(model, users=users, movies=movies)

    return materialize_with_cleanup(spark, build_model, materialize_factors)


def _build_regressions(df: DataFrame) -> tuple[Regressions, Regressions, float]:
    """Return the per-user regressions, the per-movie regressions and the sum of squared targets."""

    def build(observations: Observations) -> tuple[Regressions, Regressions, float]:
        tasks = (
            partial(observations.regressions, key) for key in ("user_id", "movie_id")
        )
        return *run_concurrently(df.sparkSession, *tasks), observations.squared_targets

    return materialize_with_cleanup(df.sparkSession, lambda: Observations(df), build)


def _solve_with_bias(
    observations: DataFrame, key: str, fixed_factors: DataFrame, penalty: Penalty
) -> DataFrame:
    """Solve for features and a bias by prepending a constant intercept feature of 1."""
    with_intercept = fixed_factors.withColumn(
        "features", array_prepend("features", 1.0)
    )
    solved = Observations(observations).regressions(key).solve(with_intercept, penalty)
    return _split_bias_from_features(solved, key)


def _split_bias_from_features(solved: DataFrame, key: str, *carry: str) -> DataFrame:
    return solved.selectExpr(
        key,
        "features[0] AS bias",
        "slice(features, 2, size(features)) AS features",
        *carry,
    )


def _random_features(
    movies: DataFrame, n_factors: int, seed: int, with_bias: bool = False
) -> DataFrame:
    """Generate packed random feature vectors of roughly unit norm.

    Values are derived from a hash of the movie id, so task retries are deterministic.
    """
    multipliers = np.random.default_rng(seed).integers(2**63, size=n_factors) | 1
    scale = math.sqrt(3 / n_factors) / 2**63

    @arrow_udf("binary")
    def init_features(hashes: pa.Array, biases: pa.Array) -> pa.Array:
        features = np.outer(hashes.to_numpy(), multipliers) * scale
        return to_packed(np.column_stack([biases, features]) if with_bias else features)

    bias = col("bias") if with_bias else lit(0.0)
    return movies.select(
        "movie_id", init_features(xxhash64("movie_id"), bias).alias("features")
    )


def _unpack_features(solved: DataFrame) -> DataFrame:
    """Convert packed binary ``features`` to ``array<double>``; a no-op if already unpacked."""

    @arrow_udf("array<double>")
    def unpack(features: pa.Array) -> pa.Array:
        return to_lists(to_matrix(features))

    is_packed = dict(solved.dtypes)["features"] == "binary"
    return solved.withColumn("features", unpack("features")) if is_packed else solved
