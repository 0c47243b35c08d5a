"""Deterministic, exact-size sampling and train/test splits.

Rows are sampled in order of a seeded hash of their ``row_id``. To avoid sorting the table, a
histogram locates the cutoff hash, and the sample itself is a plain filter. Hashes are uniformly
distributed, so fine bins in a narrow band around the expected cutoff usually find it in one pass.
"""

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count,
    expr,
    lit,
    md5,
    struct,
    substring,
)

from reelrank.functions.times import SECONDS_PER_DAY

SEED = 42
BAND_DEVIATIONS = 4
MAX_BINS = 2**17

# Number of leading hex digits of a digest that fit in a bigint.
_HEX_DIGITS = 15


def seeded_hash(purpose: str, key: str = "row_id", seed: int = SEED) -> Column:
    """Return the hex MD5 of ``purpose:seed:key``; different purposes give independent samples."""
    return md5(concat(lit(f"{purpose}:{seed}:"), col(key).cast("string")))


def sample_exact(
    rows: DataFrame, n: int | Callable[[int], int], seed: int = SEED
) -> DataFrame:
    """Sample exactly ``n`` rows without replacement; ``n`` may be a function of the row count."""
    n_rows = rows.count()
    sample_size = n(n_rows) if callable(n) else n
    return rows.filter(
        _is_drawn(rows, seeded_hash("sample", seed=seed), sample_size, n_rows)
    )


def train_test_split(
    rows: DataFrame,
    test_size: float = 0.2,
    seed: int = SEED,
    purpose: str = "split",
    n_rows: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into training and test sets; pass ``n_rows``, if known, to skip a count."""
    n_rows = rows.count() if n_rows is None else n_rows
    digest = seeded_hash(purpose, seed=seed)
    is_test = _is_drawn(rows, digest, holdout_size(n_rows, test_size), n_rows)
    return rows.filter(~is_test), rows.filter(is_test)


def holdout_size(n_rows: int, test_size: float) -> int:
    """Return the number of test rows: ``test_size * n_rows``, rounded up."""
    return math.ceil(Fraction(str(test_size)) * n_rows)


def split_by_time(rows: DataFrame, test_days: int) -> tuple[DataFrame, DataFrame]:
    """Return ``(train, test)``, holding out the ``test_days`` up to the latest ``rated_epoch``."""
    latest = rows.agg(F.max("rated_epoch")).first()[0] or 0
    is_test = col("rated_epoch") > latest - test_days * SECONDS_PER_DAY
    return rows.filter(~is_test), rows.filter(is_test)


def _is_drawn(rows: DataFrame, digest: Column, wanted: int, total: int) -> Column:
    """Return a predicate that selects the ``wanted`` rows with the smallest digests."""
    if not 0 <= wanted <= total:
        raise ValueError(f"cannot draw {wanted} rows from {total} without replacement")
    if wanted in (0, total):
        return lit(wanted > 0)

    prefix = substring(digest, 1, _HEX_DIGITS)
    hash_value = conv(prefix, 16, 10).cast("bigint")
    margin = BAND_DEVIATIONS * math.sqrt(total) / 2
    low, high = (
        int(16**_HEX_DIGITS * (wanted + sign * margin) / total) for sign in (-1, 1)
    )
    while True:
        n_before, n_within, low, high = _find_bin_for_rank(
            rows.select(hash_value), wanted, low, high
        )
        cutoff_prefix = f"{high:0{_HEX_DIGITS}x}"
        if n_before + n_within == wanted:
            return prefix <= cutoff_prefix
        if low == high:
            key = struct(digest.alias("digest"), "row_id")
            tied = (
                rows.filter(prefix == cutoff_prefix)
                .select(key.alias("key"))
                .orderBy("key")
            )
            return key <= tied.limit(wanted - n_before).select(F.max("key")).scalar()


def _find_bin_for_rank(
    hash_values: DataFrame, rank: int, low: int, high: int
) -> tuple[int, int, int, int]:
    """Return ``(rows before, rows within, min hash, max hash)`` for the bin containing ``rank``.

    The range from ``low`` to ``high`` is finely binned, with one overflow bin on each side.
    """
    bin_expr = f"(least(place, {high + 1}) - {low}) div {(high - low) // MAX_BINS + 1}"
    bins = hash_values.toDF("place").groupBy(expr(f"if(place < {low}, -1, {bin_expr})"))
    histogram = bins.agg(count("*"), F.min("place"), F.max("place")).collect()
    n_before = 0
    for _, n_within, bin_min, bin_max in sorted(histogram):
        if n_before + n_within >= rank:
            return n_before, n_within, bin_min, bin_max
        n_before += n_within
    raise RuntimeError("the table changed while it was being sampled")
