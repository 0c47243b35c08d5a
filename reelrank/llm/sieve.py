"""Bitmap pre-filter that separates out rows with no match in another table, without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, shiftright

# The broadcast bitmap has at most 2 ** SIEVE_BITS 64-bit words, regardless of the number of keys.
SIEVE_BITS = 22


def split_by_bitmap_filter(
    rows: DataFrame, wanted: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches on the 64-bit hash ``key``.

    The bitmap is built from ``wanted``. False positives increase as it fills up, so an exact join
    must follow. Rows with a null key are always non-matches.
    """
    word_index = shiftright(key, 64 - SIEVE_BITS).alias("sieve_word")
    bit_mask = expr(f"shiftleft(1L, int({key} & 63))")
    bitmap = wanted.groupBy(word_index).agg(bit_or(bit_mask).alias("sieve_bits"))
    joined = rows.select("*", word_index).join(broadcast(bitmap), "sieve_word", "left")
    may_match = col("sieve_bits").bitwiseAND(bit_mask) != 0
    return (
        joined.filter(may_match)[rows.columns],
        joined.filter(~may_match.eqNullSafe(True))[rows.columns],
    )
