"""Tests that queries resolved by the highest-norm items bypass the dense vector index."""

import numpy as np
import pytest

from reelrank.functions.scores import UNBOUNDED
from reelrank.operators.search import cells, dense
from tests.test_search import K, assert_ranking_matches, exclusions, vectors


@pytest.mark.parametrize("bounds", [UNBOUNDED, (0.0, 25.0)])
def test_most_queries_bypass_index(spark, monkeypatch, bounds):
    indexed_query_counts = []
    original_build = cells.build
    monkeypatch.setattr(
        cells,
        "build",
        lambda *a: indexed_query_counts.append(a[0].count()) or original_build(*a),
    )
    monkeypatch.setattr(dense, "BLOCK_NUMBERS", 1_600)
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(60, 4))
    items = rng.normal(size=(2_000, 4)) * rng.lognormal(size=(2_000, 1))
    excluded_mask, excluded_df = exclusions(spark, rng, (60, 2_000))
    vector_dfs = vectors(spark, "query_id", queries), vectors(spark, "item_id", items)
    actual = dense.dense_top_k(*vector_dfs, K, excluded=excluded_df, bounds=bounds)
    assert_ranking_matches(actual, (queries @ items.T).clip(*bounds), ~excluded_mask)
    assert 2 <= sum(indexed_query_counts) < 10
