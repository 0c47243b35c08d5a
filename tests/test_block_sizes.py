"""Tests that dense search bounds block sizes, since each task holds one block in memory."""

import numpy as np

from reelrank.operators.search import dense
from tests.support import collect_sorted_rows
from tests.test_search import K, vectors


def test_block_size_is_bounded_with_skewed_cells(spark, monkeypatch):
    monkeypatch.setattr(dense, "BLOCK_NUMBERS", 4 * 1_000)
    monkeypatch.setattr(
        dense, "_search_cells", lambda _, queries, assigned_items, *args: assigned_items
    )
    scales = np.repeat([8.0, 4.0, 2.0, 1.0], [900, 1_900, 700, 1_500])
    items = np.outer(scales + np.arange(5_000) / 1e8, [1, 2, 3, 4])
    vector_dfs = vectors(spark, "query_id", np.eye(4)), vectors(spark, "item_id", items)
    assigned_items = dense.dense_top_k(*vector_dfs, K, cell_size=lambda _: 1_000)
    sizes = [
        size for _, size in collect_sorted_rows(assigned_items.groupBy("block").count())
    ]
    assert sum(sizes) == len(items) and max(sizes) < 1_100
