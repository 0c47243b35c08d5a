"""Linear model that predicts the mean rating of unrated movies from their TF-IDF vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    explode_outer,
    expr,
    from_json,
    lit,
    struct,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from reelrank.functions.scores import clip, round_score
from reelrank.operators.content import ContentModel
from reelrank.operators.factors import ESTIMATE_SCALE
from reelrank.operators.joins import lookup
from reelrank.operators.ranking import with_position
from reelrank.runtime import materialize, store_with_metrics

# L2 regularization strength, equivalent to this many extra movies per term with an average rating.
DAMPING = 10.0


@dataclass(frozen=True)
class RatingRegression:
    """A fitted intercept and ``(term, coefficient)`` table. Unknown terms contribute zero."""

    intercept: float
    coefficients: DataFrame


def fit_rating_regression(content: ContentModel, means: DataFrame) -> RatingRegression:
    """Fit a ridge regression of ``mean_rating`` on all terms of the movies in ``means``.

    Movies with the same vector are aggregated into one weighted training example.
    """
    examples = content.with_text_key(means).groupBy("text_key")
    examples = examples.agg(avg("mean_rating").alias("label"), count("*").alias("n"))
    examples, metrics = store_with_metrics(
        examples.join(content.vectors["text_key", "vector"], "text_key"),
        n=F.sum("n"),
        mean=expr("sum(n * label) / sum(n)"),
        varies=F.min("label") < F.max("label"),
        squares=expr("sum(n * label * label) - pow(sum(n * label), 2) / sum(n)"),
        freedom=expr("sum(n) - sum(pow(n, 2)) / sum(n)"),
    )
    entries = _explode_vectors(examples)
    vocabulary, n_terms = with_position(
        entries.select("term").dropna().distinct(), ["term"]
    )

    intercept = metrics["mean"] or sum(ESTIMATE_SCALE) / 2
    coef_values = np.zeros(n_terms)
    if metrics["varies"]:
        grouped = lookup(entries, vocabulary, "term", "left").groupBy(
            "text_key", "label", "n"
        )
        # MLlib divides the penalty by the label standard deviation and the loss by the total weight.
        reg_param = (
            DAMPING * np.sqrt(metrics["squares"] / metrics["freedom"]) / metrics["n"]
        )
        ridge = LinearRegression(
            weightCol="n", regParam=reg_param, standardization=False
        )
        ridge.setParams(solver="l-bfgs", maxIter=1_000, tol=1e-12)
        model = ridge.fit(
            materialize(grouped.agg(_sparse_vector(n_terms).alias("features")))
        )
        intercept = model.intercept
        coef_values = model.coefficients.toArray()
    coef_table = pa.table({"position": np.arange(n_terms), "coefficient": coef_values})
    coefficients = vocabulary.join(
        means.sparkSession.createDataFrame(coef_table), "position"
    )
    return RatingRegression(intercept, coefficients.drop("position"))


def estimate_mean_ratings(
    content: ContentModel, regression: RatingRegression
) -> DataFrame:
    """Return the predicted mean rating of every movie as ``(movie_id, est)``."""
    entries = _explode_vectors(content.vectors["text_key", "vector"])
    estimate = regression.intercept + zeroifnull(expr("sum(weight * coefficient)"))
    estimates = (
        lookup(entries, regression.coefficients, "term", "left")
        .groupBy("text_key")
        .agg(round_score(clip(estimate, ESTIMATE_SCALE)).alias("est"))
    )
    return lookup(content.movies["movie_id", "text_key"], estimates, "text_key").drop(
        "text_key"
    )


def _explode_vectors(vectors: DataFrame) -> DataFrame:
    """Explode vectors into ``term`` and ``weight`` rows; both are null for an empty vector."""
    return vectors.select("*", explode_outer("vector").alias("term", "weight")).drop(
        "vector"
    )


def _sparse_vector(size: int) -> Column:
    """Aggregate ``position`` and ``weight`` into an MLlib sparse vector, built via its JSON form."""
    entries = expr(
        "sort_array(collect_list(if(term IS NULL, NULL, struct(position, weight))))"
    )
    fields = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        entries["position"].alias("indices"),
        entries["weight"].alias("values"),
    )
    return from_json(to_json(array(fields)), ArrayType(VectorUDT()))[0]
