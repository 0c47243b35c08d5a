"""Test the token length histogram and its derived statistics against a NumPy reference."""

import numpy as np
import pytest

from reelrank.llm import token_counts
from tests.llm.support import (
    documents,
    independent_encoder,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

ROWS = [*edge_case_documents(), *((i, generate_text(i, i % 40)) for i in range(186))]


@pytest.fixture(scope="module")
def lengths():
    return np.sort(
        [len(independent_encoder().encode_ordinary(row[1] or "")) for row in ROWS]
    )


@pytest.fixture(scope="module")
def histogram(spark, vocabulary):
    return token_counts.length_histogram(
        with_clashing_columns(documents(spark, ROWS)), vocabulary
    )


def test_suffix_sums_carry_across_length_bands(histogram, lengths):
    assert lengths.max() > token_counts.LENGTHS_PER_BAND
    assert collect_sorted_rows(histogram) == [
        (
            *(n, sum(lengths == n), sum(lengths >= n), lengths[lengths >= n].sum()),
            *(
                len(lengths),
                lengths.sum(),
                np.mean(lengths <= n),
                lengths.clip(max=n).sum(),
            ),
        )
        for n in np.unique(lengths)
    ]


def test_totals_and_quantiles(histogram, lengths):
    assert collect_sorted_rows(token_counts.compute_totals(histogram)) == [
        (200, lengths.sum(), lengths.max())
    ]
    index_by_quantile = {0: 0, 0.07: 13, 0.5: 99, 0.501: 100, 1: 199}
    actual = token_counts.length_quantiles(histogram, list(index_by_quantile))
    assert collect_sorted_rows(actual) == [
        (quantile, lengths[index]) for quantile, index in index_by_quantile.items()
    ]


def test_truncated_totals_for_limits_missing_from_histogram(histogram, lengths):
    limits = [0, 1, 37, 2_048, 10**9]
    assert collect_sorted_rows(token_counts.truncated_totals(histogram, limits)) == [
        (n, sum(lengths > n), lengths.clip(max=n).sum(), (lengths - n).clip(0).sum())
        for n in limits
    ]


def test_empty_table_has_zero_totals_and_null_quantiles(spark, vocabulary):
    histogram = token_counts.length_histogram(documents(spark, []), vocabulary)
    assert collect_sorted_rows(token_counts.compute_totals(histogram)) == [(0, 0, 0)]
    assert collect_sorted_rows(token_counts.length_quantiles(histogram, [0.5])) == [
        (0.5, None)
    ]
    assert collect_sorted_rows(token_counts.truncated_totals(histogram, [8])) == [
        (8, 0, 0, 0)
    ]
