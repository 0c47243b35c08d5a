"""Tests for the data shuffled by a dense vector index search."""

import numpy as np

from reelrank import runtime
from reelrank.operators.search import dense, scan
from tests.test_search import K, assert_ranking_matches, vectors


def test_routed_queries_retain_vectors_and_matches_are_merged_once(spark, monkeypatch):
    merge_calls = []
    probe_columns = []
    original_merge = scan.Scan.merge
    original_visit = scan.Scan._visit
    monkeypatch.setattr(
        scan.Scan,
        "merge",
        lambda *args: merge_calls.append(args) or original_merge(*args),
    )
    monkeypatch.setattr(
        scan.Scan,
        "_visit",
        lambda *args: probe_columns.append(args[1].columns) or original_visit(*args),
    )
    monkeypatch.setattr(dense, "MIN_CELLS", 1)
    monkeypatch.setattr(runtime, "WAVE_BYTES_PER_CORE", 1)
    monkeypatch.setattr(runtime, "MAX_WAVES", 2)
    items = np.random.default_rng(0).normal(size=(300, 4))
    input_dfs = vectors(spark, "query_id", items), vectors(spark, "item_id", items)
    result_df = dense.dense_top_k(*input_dfs, K, cell_size=lambda _: 30)
    assert_ranking_matches(result_df, items @ items.T, np.ones((300, 300), bool))
    assert len(merge_calls) == 1
    assert ["vector" in columns for columns in probe_columns] == [True] * 4
