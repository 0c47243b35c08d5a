"""Tests for sparse search over packed term vectors, checked against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from reelrank.functions.scores import UNBOUNDED
from reelrank.operators.search import pruning, sparse
from reelrank.operators.search.scan import Matches, Scan, Tile
from tests.test_search import (
    K,
    assert_ranking_matches,
    near_duplicate_vectors,
    random_term_vectors,
    vectors,
)


@pytest.fixture
def in_packs(monkeypatch):
    monkeypatch.setattr(sparse, "ONE_BLOCK_ENTRIES", 0)
    monkeypatch.setattr(sparse, "MAX_COPIED_ENTRIES", 0)
    monkeypatch.setattr(sparse, "ENTRIES_PER_PACK", 500)


@pytest.mark.parametrize("keep_zeros", [False, True])
def test_packed_search_does_not_replicate_vectors_to_term_blocks(
    spark, in_packs, monkeypatch, keep_zeros
):
    monkeypatch.delattr(Scan, "_score")
    rng = np.random.default_rng(0)
    queries = random_term_vectors(rng, 60)
    items = random_term_vectors(rng, 300)
    vector_dfs = vectors(spark, "query_id", queries, True), vectors(
        spark, "item_id", items, True
    )
    scores = queries @ items.T
    actual = sparse.sparse_top_k(*vector_dfs, K, keep_zeros=keep_zeros)
    assert_ranking_matches(actual, scores, keep_zeros | (scores > 0))


def test_search_matches_across_near_duplicate_and_packed_vectors(
    spark, in_packs, monkeypatch
):
    monkeypatch.setattr(sparse, "POSTINGS_PER_BLOCK", 64)
    rng = np.random.default_rng(1)
    near_duplicates = near_duplicate_vectors(rng, 100, 30, 2)
    matrix = np.vstack(
        [near_duplicates, 3 * near_duplicates[:40] * (rng.random((40, 130)) < 0.25)]
    )
    vector_dfs = vectors(spark, "query_id", matrix, True), vectors(
        spark, "item_id", matrix, True
    )
    scores = matrix @ matrix.T
    assert_ranking_matches(
        sparse.sparse_top_k(*vector_dfs, K, min_score=0.3), scores, scores >= 0.3
    )


@pytest.mark.parametrize("postings_per_item", [0.05, 100])
def test_tail_pruning_keeps_matches_tied_with_threshold(monkeypatch, postings_per_item):
    def to_map_array(matrix):
        maps = [[(term, row[term]) for term in np.flatnonzero(row)] for row in matrix]
        return pa.array(maps, pa.map_(pa.int64(), pa.float64()))

    monkeypatch.setattr(pruning, "_MAX_POSTINGS_PER_ITEM", postings_per_item)
    rng = np.random.default_rng(2)
    queries = random_term_vectors(rng, 300)
    items = random_term_vectors(rng, 2_000)
    scores = queries @ items.T
    thresholds = np.sort(scores)[:, -K].clip(1e-6)
    extra_columns = {
        "offset": 0 * thresholds,
        "excluded": pa.array([[]] * 300, pa.list_(pa.int64())),
    }
    query_table = pa.table(
        {"vector": to_map_array(queries), "floor": thresholds, **extra_columns}
    )
    tile = Tile(
        query_table,
        pa.table({"item_id": range(2_000), "vector": to_map_array(items)}),
        K,
        UNBOUNDED,
    )
    actual = Matches.of(pruning.score_by_tails(tile))
    top_k_ids = np.argsort(-scores.round(9), kind="stable")[:, :K]
    expected = [
        (query, item)
        for (query, _), item in np.ndenumerate(top_k_ids)
        if scores[query, item]
    ]
    assert (
        sorted(zip(actual.queries, actual.items), key=lambda pair: pair[0]) == expected
    )
