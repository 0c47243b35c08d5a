"""Test that the bitmap filter loses no rows and has no false negatives, even when saturated."""

import pytest
from pyspark.sql.functions import col, expr

from reelrank.llm import sieve
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("sieve_bits", "n_wanted", "most_passed"),
    [(sieve.SIEVE_BITS, 500, 510), (sieve.SIEVE_BITS, 0, 0), (1, 500, 5_000)],
)
def test_split_preserves_all_rows_without_false_negatives(
    spark, monkeypatch, sieve_bits, n_wanted, most_passed
):
    monkeypatch.setattr(sieve, "SIEVE_BITS", sieve_bits)
    df = spark.range(-1, 5_000).withColumn(
        "hash", expr("if(id < 0, null, xxhash64(id))")
    )
    keys_df = df.filter(col("id") < n_wanted)
    candidates, unmatched = (
        collect_sorted_rows(split_df, "id")
        for split_df in sieve.split_by_bitmap_filter(df, keys_df.union(keys_df), "hash")
    )
    assert sorted(candidates + unmatched) == collect_sorted_rows(df, "id")
    assert candidates[:n_wanted] == [(i,) for i in range(n_wanted)]
    assert len(candidates) <= most_passed and (-1,) in unmatched
