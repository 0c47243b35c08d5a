"""Column helpers shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    crc32,
    inline,
    lit,
    make_valid_utf8,
    md5,
    sequence,
    struct,
    transform,
    unhex,
    when,
)

WHITE_SPACE = r"\x20\x09-\x0D"


def text_or_empty(name: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def row_key() -> Column:
    """Return a 128-bit key that identifies a document even if ``doc_id`` is null or duplicated."""
    return unhex(md5(concat(text_or_empty("doc_id"), lit(":"), text_or_empty())))


def assign_fold(n_folds: int) -> Column:
    """Assign each document to a fold by the CRC32 of its id. Null ids map to fold 0."""
    return crc32(text_or_empty("doc_id")) % n_folds


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often it is used."""
    return transform(array(value), lambda x: body(x))[0]


def compute_once(**values: Column) -> Column:
    """Build named columns for a ``select`` that downstream filters and lambdas never recompute."""
    return inline(array(struct(*(value.alias(name) for name, value in values.items()))))


def index_range(length: Column) -> Column:
    """Return the integers in ``[0, length)``, or an empty array if ``length`` is not positive."""
    return when(length > 0, sequence(lit(0), length - 1)).otherwise(array())


def total(numbers: Column) -> Column:
    """Return the sum of an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)
