"""Column expressions for dot products, score rounding and ranking order."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    map_entries,
    rint,
    try_element_at,
    zip_with,
)

SCORE_DECIMALS = 9
MAX_UNROLLED_TERMS = 16
UNBOUNDED = (-math.inf, math.inf)


def round_score(score: Column | str) -> Column:
    """Round a score to ranking precision so that summation order cannot reorder ties."""
    value = col(score) if isinstance(score, str) else score
    return rint(value * 10.0**SCORE_DECIMALS) / 10.0**SCORE_DECIMALS


def ranking_order(score_col: str, tiebreak_col: str) -> list[Column]:
    """Return the sort order for all rankings: rounded score descending, then ``tiebreak_col``."""
    return [round_score(score_col).desc(), col(tiebreak_col)]


def dot(left: str, right: str, length: int | None = None) -> Column:
    """Compute the dot product of two equal-length array columns, or null if either is null.

    The sum is unrolled when ``length`` is known and small, because Spark generates code for plain
    arithmetic but interprets higher-order functions.
    """
    if length and length <= MAX_UNROLLED_TERMS:
        return expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(length)))
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def get_term_weight(term: Column, vector: Column | str) -> Column:
    """Look up a term in a term-to-weight map, defaulting to 0."""
    return coalesce(try_element_at(vector, term), lit(0.0))


def sparse_dot(shorter: Column | str, longer: Column | str) -> Column:
    """Compute the dot product of two small term-to-weight maps."""

    def add_product(acc: Column, entry: Column) -> Column:
        return acc + entry["value"] * get_term_weight(entry["key"], longer)

    return aggregate(map_entries(shorter), lit(0.0), add_product)


def zeros(length: int) -> Column:
    """Return an array column of ``length`` zeros."""
    return array_repeat(lit(0.0), length)


def clip(value: Column, bounds: tuple[float, float]) -> Column:
    """Clip a non-null value to the given bounds."""
    return least(greatest(value, lit(bounds[0])), lit(bounds[1]))
