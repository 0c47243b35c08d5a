"""Column expressions for validating ids and ratings and detecting likes and missing values."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, expr, length, lit, repeat, when
from pyspark.sql.types import DoubleType, FloatType, StructField

# Ratings use half-star increments; four stars or more counts as a like.
MIN_RATING = 0.5
MAX_RATING = 5.0
LIKE_THRESHOLD = 4.0


def is_digits(text: Column) -> Column:
    """Check that the text is only ASCII digits. A cast alone would accept signs and padding."""
    return text.rlike(r"\A[0-9]+\z")


def parse_id(text: Column) -> Column:
    """Parse an all-digit string as a bigint, returning null for other text or on overflow."""
    return when(is_digits(text), text.try_cast("bigint"))


def is_valid_rating(rating: Column) -> Column:
    """Check that a rating is within the allowed range. NaN is invalid."""
    return rating.between(MIN_RATING, MAX_RATING)


def is_valid_event() -> Column:
    """Check that a feed event has all required fields and a valid rating. Never returns null."""
    is_complete = expr(
        "user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_epoch IS NOT NULL"
    )
    return is_complete & coalesce(is_valid_rating(col("rating")), lit(False))


def is_liked(threshold: float = LIKE_THRESHOLD) -> Column:
    """Check whether the ``rating`` column is at or above the threshold."""
    return col("rating") >= threshold


def is_missing(field: StructField) -> Column:
    """Check whether a column is null or, for floating-point columns, NaN."""
    value = col(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        return value.isNull() | value.isNaN()
    return value.isNull()


def title_key() -> Column:
    """Build a null-safe, exact-match join key from ``title``."""
    return coalesce(concat(lit("="), "title"), lit("")).alias("title_key")


def power_of_ten_bucket(count: Column) -> Column:
    """Round a positive count down to a power of ten, based on its number of digits."""
    return concat(lit("1"), repeat(lit("0"), length(count.cast("string")) - 1)).cast(
        "bigint"
    )
