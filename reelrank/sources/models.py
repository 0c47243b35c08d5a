"""Loading and saving factor models."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Row

from reelrank.operators.factors import FactorModel
from reelrank.runtime import create_single_row_df, scratch_scope
from reelrank.sources import filesystem
from reelrank.sources.inputs import Inputs
from reelrank.sources.outputs import Outputs

# The user_factors and movie_factors input tables do not record the global mean or factor count.
STORED_MEAN = 3.5
STORED_FACTORS = 16


def load_stored_model(inputs: Inputs) -> FactorModel:
    """Load the model from the ``user_factors`` and ``movie_factors`` input tables."""
    users = inputs.table("user_factors")
    movies = inputs.table("movie_factors")
    return FactorModel(STORED_MEAN, users, movies, STORED_FACTORS)


class ModelStore:
    """Versioned model storage. Each version is a directory with two factor tables and settings.

    The settings are written last and act as the commit marker, so readers never mix user and movie
    factors from different versions.
    """

    def __init__(self, outputs: Outputs, name: str = "model"):
        self._spark = outputs.spark
        self._path = outputs.path(name)

    def version(self) -> int | None:
        """Return the latest committed version (zero-based), or None if there is none."""
        versions = reversed(
            filesystem.list_numeric_suffixes(self._spark, self._path, "version-")
        )
        return next(
            (n for n in versions if self._tables(n).table("settings").exists()), None
        )

    def settings(self, version: int | None = None) -> Row:
        """Return the settings and metadata of a version, defaulting to the latest."""
        tables = self._tables(self.version() if version is None else version)
        return tables.table("settings").read().first()

    def load(self, version: int | None = None) -> FactorModel:
        """Load a model version, defaulting to the latest."""
        version = self.version() if version is None else version
        tables = self._tables(version)
        settings = self.settings(version)
        users, movies = (
            tables.table(name).read() for name in ("user_factors", "movie_factors")
        )
        scale = (settings.lowest, settings.highest)
        return FactorModel(
            settings.global_mean, users, movies, settings.n_factors, scale
        )

    def save(self, model: FactorModel, **metadata: float) -> FactorModel:
        """Save a model as the next version and return it backed by the saved tables."""
        latest_version = self.version()
        tables = self._tables(0 if latest_version is None else latest_version + 1)
        users, movies = tables.publish_all(
            user_factors=model.users, movie_factors=model.movies
        )
        settings = create_single_row_df(
            self._spark,
            global_mean=model.global_mean,
            n_factors=model.n_factors,
            lowest=model.scale[0],
            highest=model.scale[1],
            **metadata,
        )
        tables.publish("settings", settings)
        return replace(model, users=users, movies=movies)

    def save_fitted(
        self, fit: Callable[[], FactorModel], **metadata: float
    ) -> FactorModel:
        """Fit and save a model, then clean up the intermediate training data."""
        with scratch_scope(self._spark):
            return self.save(fit(), **metadata)

    def save_once(self, fit: Callable[[], FactorModel]) -> FactorModel:
        """Load the latest model, or fit and save one if none exists."""
        return self.save_fitted(fit) if self.version() is None else self.load()

    def _tables(self, version: int | None) -> Outputs:
        return Outputs(self._spark, f"{self._path}/version-{version or 0}")
