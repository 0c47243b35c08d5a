"""Compare top-k search with brute force on ties, duplicates, zero vectors and long exclusion lists."""

import numpy as np
import pyarrow as pa
import pytest

from reelrank.functions.scores import UNBOUNDED
from reelrank.operators.search import cells, dense, sparse, tree
from reelrank.operators.search.dense import dense_top_k, root_sized
from reelrank.operators.search.products import rowwise_dot_product
from reelrank.operators.search.scan import Scan, Tile
from reelrank.operators.search.sparse import sparse_top_k
from reelrank.operators.tiles import normalize_rows, to_lists
from tests.support import create_df, collect_sorted_rows

K = 5


def vectors(spark, id_col, matrix, as_maps=False):
    if as_maps:
        maps = [
            {f"t{term}": row[term] for term in np.flatnonzero(row)} for row in matrix
        ]
        return create_df(
            spark, enumerate(maps), f"{id_col} long, vector map<string, double>"
        )
    return spark.createDataFrame(
        pa.table({id_col: range(len(matrix)), "vector": to_lists(matrix)})
    )


@pytest.fixture
def visits(monkeypatch):
    """Record the number of (query, block) probes in each search pass."""
    probe_counts, original_blocks = [], Scan.blocks

    def blocks_spy(self, probes, n_probes, *args):
        probe_counts.append(n_probes)
        return original_blocks(self, probes, n_probes, *args)

    monkeypatch.setattr(Scan, "blocks", blocks_spy)
    return probe_counts


@pytest.fixture
def entries_sent(monkeypatch):
    """Return a function that counts the vector entries sent to blocks since its last call."""
    sent_dfs, original_score = [], Scan._score

    def score_spy(self, probes, block_items, tasks):
        sent_dfs.extend([probes, block_items])
        return original_score(self, probes, block_items, tasks)

    def count_and_reset():
        sizes = [df.selectExpr("sum(size(vector))").first()[0] or 0 for df in sent_dfs]
        sent_dfs.clear()
        return sum(sizes)

    monkeypatch.setattr(Scan, "_score", score_spy)
    return count_and_reset


def exclusions(spark, rng, shape):
    """Return random excluded (query, item) pairs as a boolean mask and a DataFrame.

    Query 0 excludes every item, and query 1 excludes at least all but the last three.
    """
    excluded_mask = rng.random(shape) < rng.choice([0.02, 0.7], (shape[0], 1))
    excluded_mask[0], excluded_mask[1, :-3] = True, True
    pairs = np.argwhere(excluded_mask).tolist()
    return excluded_mask, create_df(
        spark, pairs + pairs[:9] + [[2, 10**9]], "query_id long, item_id long"
    )


def assert_ranking_matches(result_df, scores, allowed_mask):
    expected = [
        (query, rank, item, pytest.approx(row[item]))
        for query, row in enumerate(scores)
        for rank, item in enumerate(
            sorted(
                np.flatnonzero(allowed_mask[query]), key=lambda idx: -round(row[idx], 9)
            )[:K],
            start=1,
        )
    ]
    assert (
        collect_sorted_rows(result_df, "query_id", "rank", "item_id", "score")
        == expected
    )


def random_term_vectors(rng, n_rows):
    """Generate unit vectors with skewed term frequencies; some rows are all zeros."""
    counts = rng.integers(1, 4, (n_rows, 40)) * (
        rng.random((n_rows, 40)) < 0.7 / np.arange(1, 41)
    )
    weights = counts * np.log(np.arange(2, 42))
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-9)


@pytest.mark.parametrize("bounds", [UNBOUNDED, (1.0, 5.0)])
def test_dense_search_is_exact(spark, either_path, bounds):
    rng = np.random.default_rng(0)
    queries = rng.integers(-3, 4, (60, 4)) * rng.choice([0, 0.01, 0.5, 1], (60, 1))
    items = rng.integers(-3, 4, (1800, 4)) * rng.choice(
        [0, 0.1, 0.25, 0.25, 1], (1800, 1)
    )
    items[::3] = [3, 3, -3, 3]
    excluded_mask, excluded_df = exclusions(spark, rng, (60, 1800))
    input_dfs = vectors(spark, "query_id", queries), vectors(spark, "item_id", items)
    result_df = dense_top_k(*input_dfs, K, excluded=excluded_df, bounds=bounds)
    assert_ranking_matches(result_df, (queries @ items.T).clip(*bounds), ~excluded_mask)


@pytest.mark.parametrize("stretch", [[1, 1, 1, 1], [30, 1, 1, 0.1]])
def test_dense_search_prunes_most_blocks(spark, visits, stretch):
    rng = np.random.default_rng(1)
    queries = rng.normal(size=(50, 4))
    items = rng.normal(size=(5000, 4))
    queries = queries / stretch
    items = items * stretch * rng.lognormal(size=(5000, 1))
    input_dfs = vectors(spark, "query_id", queries), vectors(spark, "item_id", items)
    result_df = dense_top_k(*input_dfs, K, cell_size=lambda _: 50)
    assert_ranking_matches(result_df, queries @ items.T, np.ones((50, 5000), bool))
    assert sum(visits) < 0.05 * 50 * 100


@pytest.mark.parametrize("keep_zeros", [False, True])
def test_sparse_search_is_exact(spark, either_path, keep_zeros):
    rng = np.random.default_rng(2)
    queries = random_term_vectors(rng, 60)
    items = random_term_vectors(rng, 300)
    excluded_mask, excluded_df = exclusions(spark, rng, (60, 300))
    input_dfs = vectors(spark, "query_id", queries, True), vectors(
        spark, "item_id", items, True
    )
    result_df = sparse_top_k(*input_dfs, K, excluded=excluded_df, keep_zeros=keep_zeros)
    scores = queries @ items.T
    assert_ranking_matches(
        result_df, scores, ~excluded_mask & (keep_zeros | (scores > 0))
    )


def test_threshold_search_finds_long_near_duplicates(spark, either_path):
    matrix = np.zeros((3, 900))
    matrix[0, :400] = matrix[1, 40:440] = matrix[2, 390:790] = 0.05
    input_dfs = vectors(spark, "query_id", matrix, True), vectors(
        spark, "item_id", matrix, True
    )
    result_df = (
        sparse_top_k(*input_dfs, K, min_score=0.3)
        .filter("query_id != item_id")
        .drop("rank")
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, pytest.approx(0.9)),
        (1, 0, pytest.approx(0.9)),
    ]


def test_probe_count_scales_linearly_with_near_duplicate_cluster_size(
    spark, at_scale, visits
):
    for size in (200, 800):
        matrix = np.hstack([np.full((size, 12), 0.25), np.eye(size) / 2])
        input_dfs = vectors(spark, "query_id", matrix, True), vectors(
            spark, "item_id", matrix, True
        )
        scores = matrix @ matrix.T
        assert_ranking_matches(
            sparse_top_k(*input_dfs, K, min_score=0.3), scores, scores >= 0.3
        )
        assert sum(visits) <= 3 * size
        visits.clear()


def near_duplicate_vectors(rng, size, n_common, n_replaced):
    """Generate unit vectors that each replace a few shared terms with one unique term."""
    common_weights = np.tile(1 + rng.random(n_common) / 5, (size, 1))
    np.put_along_axis(
        common_weights, rng.integers(0, n_common, (size, n_replaced)), 0, axis=1
    )
    return normalize_rows(
        np.hstack([common_weights, np.diag(1 + rng.random(size) / 5)])
    )[0]


def test_search_is_exact_for_near_duplicate_clusters_and_their_neighbours(
    spark, at_scale
):
    rng = np.random.default_rng(6)
    matrix = np.zeros((460, 420))
    matrix[:200, :230], matrix[200:350, 240:410] = (
        near_duplicate_vectors(rng, *shape) for shape in ((200, 30, 3), (150, 20, 1))
    )
    matrix[200:350, :10] = matrix[200:350, 240:260].max(axis=1, keepdims=True)
    matrix[:200:9, 5] *= 2
    matrix[350:400, :40] = random_term_vectors(rng, 50)
    matrix[400:] = matrix[:300:5] * (rng.random((60, 420)) < 0.7)
    excluded_mask, excluded_df = exclusions(spark, rng, (460, 460))
    input_dfs = vectors(spark, "query_id", matrix, True), vectors(
        spark, "item_id", matrix, True
    )
    scores = matrix @ matrix.T
    assert_ranking_matches(
        sparse_top_k(*input_dfs, K, excluded=excluded_df),
        scores,
        ~excluded_mask & (scores > 0),
    )


def test_near_duplicates_without_ties_shuffle_only_deltas(
    spark, monkeypatch, entries_sent
):
    monkeypatch.setattr(sparse, "ONE_BLOCK_ENTRIES", 0)
    monkeypatch.setattr(sparse, "POSTINGS_PER_BLOCK", 64)
    entries_per_vector = []
    for size in (400, 1_600):
        matrix = near_duplicate_vectors(np.random.default_rng(7), size, 40, 1)
        input_dfs = vectors(spark, "query_id", matrix, True), vectors(
            spark, "item_id", matrix, True
        )
        scores = matrix @ matrix.T
        assert_ranking_matches(
            sparse_top_k(*input_dfs, K, min_score=0.3), scores, scores >= 0.3
        )
        entries_per_vector.append(entries_sent() / size)
    assert (
        entries_per_vector[0] < 40
        and entries_per_vector[1] < 1.2 * entries_per_vector[0]
    )


def test_shuffled_entries_scale_linearly_with_document_length(
    spark, monkeypatch, entries_sent
):
    monkeypatch.setattr(sparse, "ONE_BLOCK_ENTRIES", 0)
    rng = np.random.default_rng(8)
    for length in (300, 1_200):
        weights = rng.random((60, 10 * length)) * (rng.random((60, 10 * length)) < 0.1)
        matrix, _ = normalize_rows(weights)
        input_dfs = vectors(spark, "query_id", matrix, True), vectors(
            spark, "item_id", matrix, True
        )
        assert_ranking_matches(
            sparse_top_k(*input_dfs, K), matrix @ matrix.T, np.ones((60, 60), bool)
        )
        assert entries_sent() <= 2 * np.count_nonzero(matrix)


def test_cosine_search_scans_smaller_fraction_as_catalog_grows(
    spark, monkeypatch, visits
):
    monkeypatch.setattr(dense, "MIN_CELLS", 1)
    unit_vectors, _ = normalize_rows(np.random.default_rng(3).normal(size=(200_000, 8)))
    scanned_fractions = []
    for items in (unit_vectors[:20_000], unit_vectors):
        input_dfs = vectors(spark, "query_id", unit_vectors[:20]), vectors(
            spark, "item_id", items
        )
        scores = unit_vectors[:20] @ items.T
        assert_ranking_matches(
            dense_top_k(*input_dfs, K, cell_size=root_sized), scores, scores > 0.8
        )
        scanned_fractions.append(sum(visits) * root_sized(len(items)) / scores.size)
        visits.clear()
    assert scanned_fractions[1] < 0.75 * scanned_fractions[0]


def test_tree_routing_matches_flat_index_and_scales_sublinearly(monkeypatch):
    rng = np.random.default_rng(9)
    examined_counts = []
    original_axes_among = tree.Node.axes_among

    def axes_among_spy(node, axes):
        examined_counts.append(len(node.axes))
        return original_axes_among(node, axes)

    def route_queries(queries, root):
        cell_index = cells.CellIndex(
            np.eye(4), axes, cell_ids, cell_ids, 1 + 0 * cell_ids, root
        )
        for i in range(len(queries)):
            first_pass = cells.most_promising(queries[i : i + 1], cell_index, np.inf)
            second_pass = cells.within_reach(
                queries[i : i + 1], cell_index, UNBOUNDED, 1.0
            )
            yield [
                sorted(cell for _, probed_cells in probes for cell in probed_cells)
                for probes in (first_pass, second_pass)
            ]

    monkeypatch.setattr(tree.Node, "axes_among", axes_among_spy)
    unit_vectors = normalize_rows(rng.normal(size=(30, 4)))[0]
    costs = []
    for n_cells in (1_000, 16_000):
        axes, cell_ids = normalize_rows(rng.normal(size=(n_cells, 4)))[0], np.arange(
            n_cells
        )
        norms = 2.0 ** -(cell_ids % 4)
        angles = np.full(n_cells, n_cells ** (-1 / 3))
        thresholds = np.sort(unit_vectors @ axes.T * norms, axis=1)[:, -K]
        query_columns = {
            "offset": 0 * thresholds,
            "floor": thresholds,
            "floor_item": [0] * 30,
        }
        queries = pa.record_batch({"vector": to_lists(unit_vectors), **query_columns})
        flat_root = tree.Node(
            cell_ids, tree.Cones(0 * angles, angles, norms, cell_ids, cell_ids)
        )
        expected = list(route_queries(queries, flat_root))
        root = tree.build_tree(axes, cell_ids, cell_ids % 4, angles, norms, cell_ids)
        examined_counts.clear()
        assert list(route_queries(queries, root)) == expected
        costs.append(sum(examined_counts))
    assert costs[1] < 3 * costs[0]


def test_ties_at_upper_bound_keep_probe_count_bounded_as_catalog_grows(spark, visits):
    rng = np.random.default_rng(4)
    queries = rng.normal(size=(20, 8)) * 4
    catalog = rng.normal(size=(50_000, 8))
    for items in (catalog[:5_000], catalog):
        input_dfs = vectors(spark, "query_id", queries), vectors(
            spark, "item_id", items
        )
        result_df = dense_top_k(*input_dfs, K, bounds=(1, 5), cell_size=lambda _: 100)
        scores = (queries @ items.T).clip(1, 5)
        assert_ranking_matches(result_df, scores[:, :200], scores[:, :200] == 5)
        assert sum(visits) <= 2 * len(queries)
        visits.clear()


def test_ties_at_upper_bound_terminate_block_scan_early(monkeypatch):
    rng = np.random.default_rng(5)
    queries = rng.normal(size=(20, 8)) * 4
    items = rng.normal(size=(100_000, 8))
    initial_state = {
        "offset": [0.0] * 20,
        "floor": [-np.inf] * 20,
        "excluded": [[0]] * 20,
    }
    query_table = pa.table({"vector": to_lists(queries), **initial_state})
    tile = Tile(
        query_table,
        pa.table({"item_id": range(100_000), "vector": to_lists(items)}),
        K,
        (1, 5),
    )
    scored_counts = []
    original_contenders = tile.contenders
    monkeypatch.setattr(
        tile,
        "contenders",
        lambda *args: scored_counts.append(args[2].size) or original_contenders(*args),
    )
    matched_items = np.concatenate(
        [matches.items for matches in dense._score_tile(tile)]
    )
    ties_per_query = (np.flatnonzero(row >= 5) for row in queries @ items.T)
    assert matched_items.tolist() == [
        item for tied in ties_per_query for item in tied[tied > 0][:K]
    ]
    assert sum(scored_counts) < 0.02 * 20 * 100_000


def test_rowwise_dot_product_treats_null_and_empty_vectors_as_zero(spark):
    rows = [
        (0, {"a": 2.0, "b": 3.0}, {"b": 4.0}),
        (1, {"a": 1.0}, None),
        (2, {}, {"a": 1.0}),
    ]
    pairs_df = create_df(
        spark, rows, "id long, x map<string, double>, y map<string, double>"
    )
    result_df = pairs_df.select("id", rowwise_dot_product("x", "y").alias("dot"))
    assert collect_sorted_rows(result_df) == [(0, 12), (1, 0), (2, 0)]
