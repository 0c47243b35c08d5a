"""Test hard-negative mining against brute-force and SQL references."""

import math

import numpy as np
import pytest

from reelrank.llm import hard_negatives, queries
from reelrank.llm.bond import MAX_SCORE, ColumnBlock
from reelrank.llm.hard_negatives import MiningConfig, mine_hard_negatives
from reelrank.operators.tiles import map_tiles
from reelrank.runtime import store_with_count
from tests.llm.support import TABLE_SCHEMAS, run_sql_rows, with_clashing_columns
from tests.support import create_df, collect_sorted_rows


def brute_force_negatives(anchors, rows, config):
    def quantized_dot(*vectors):
        return sum(
            math.prod(math.floor(config.scale * x) for x in pair)
            for pair in zip(*vectors)
        )

    for anchor_id, anchor, anchor_label in sorted(anchors):
        ranked = sorted(
            (-quantized_dot(anchor, vector), vec_id, label == anchor_label)
            for vec_id, vector, label in rows
        )
        positives = [
            (vec_id, -sort_key)
            for sort_key, vec_id, same_label in ranked
            if same_label and vec_id != anchor_id
        ]
        negatives = [
            (vec_id, -sort_key)
            for sort_key, vec_id, same_label in ranked
            if not same_label
        ]
        for positive_id, positive_score in sorted(positives[: config.n_positives]):
            low, high = (
                config.min_percent * positive_score,
                config.max_percent * positive_score,
            )
            in_window = [
                negative for negative in negatives if low <= 100 * negative[1] <= high
            ]
            for rank, (negative_id, negative_score) in enumerate(
                in_window[: config.n_negatives], start=1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


def run_mining(
    spark, anchors, rows, *args, schema=TABLE_SCHEMAS["embeddings"], **options
):
    input_dfs = (
        with_clashing_columns(create_df(spark, data, schema))
        for data in (anchors, rows)
    )
    return collect_sorted_rows(mine_hard_negatives(*input_dfs, *args, **options))


@pytest.mark.parametrize(
    ("mining", "sizes"),
    [
        (MiningConfig(), {}),
        (MiningConfig(4, 3, 7, 50, 120), {"block_rows": 100, "batch_anchors": 16}),
    ],
)
def test_triples_match_brute_force_with_ties_and_skew(spark, mining, sizes):
    rng = np.random.default_rng(0)
    vectors = (
        rng.integers(-9, 10, (600, 20)) / 16 * rng.choice([0, 1, 1, 1, 300], (600, 1))
    )
    vectors[::3] = vectors[1:40].mean(axis=0).astype(np.float32)
    labels = rng.choice([0, 0, 0, 1, 2, 3], 600).tolist()
    rows = [
        *zip(range(-300, 300), vectors.tolist(), labels),
        (2**62, vectors[0].tolist(), 9),
    ]
    expected = list(brute_force_negatives(rows[::20], rows, mining))
    assert (
        len(expected) > 200
        and run_mining(spark, rows[::20], rows, mining, **sizes) == expected
    )


def test_later_rounds_prune_rows_that_cannot_reach_top_k(spark, monkeypatch):
    rows_per_tile = []

    def map_tiles_spy(*args):
        matches_df, n_rows = store_with_count(map_tiles(*args))
        rows_per_tile.append(n_rows / args[-1])
        return matches_df

    monkeypatch.setattr(hard_negatives, "map_tiles", map_tiles_spy)
    monkeypatch.setattr(hard_negatives, "parallelism", lambda _: 1)
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 10, (12_000, 8)) / 16
    labels = rng.integers(0, 3, 12_000)
    rows = list(zip(range(12_000), vectors.tolist(), labels.tolist()))
    expected = list(brute_force_negatives(rows[::1_000], rows, MiningConfig()))
    assert run_mining(spark, rows[::1_000], rows, block_rows=1_000) == expected
    assert len(rows_per_tile) == 6
    for first, second, third in (rows_per_tile[:3], rows_per_tile[3:]):
        assert first > second > third and third < first / 3


def test_drops_invalid_rows_and_deduplicates(spark):
    valid_rows = [
        (0, [1.0, 1.0], "a"),
        (1, [1.0], "a"),
        (2, [0.5, 0.375, 9.0], "b"),
        (3, [], "b"),
    ]
    valid_rows += [
        (4, [-1.0, 1.0], "a"),
        (5, [-1.0, 0.0], "a"),
        (6, [-0.875, 0.0], "b"),
    ]
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
        [1e30, -1e30],
    ]
    invalid_rows = [
        (10 + i, vector, label)
        for i, vector in enumerate(invalid_vectors)
        for label in "ab"
    ]
    rows = [
        *valid_rows,
        *valid_rows,
        *invalid_rows,
        (None, [1.0, 0.0], "b"),
        (20, [1.0, 0.0], None),
    ]
    actual = run_mining(
        spark, rows, rows, schema="vec_id long, embedding array<double>, label string"
    )
    assert actual == list(brute_force_negatives(valid_rows, valid_rows, MiningConfig()))
    assert actual[:2] == [(0, 1, 1, 2, 65_536, 57_344), (0, 4, 1, 3, 0, 0)]
    assert (
        run_mining(spark, [(0, [1.0], 1)], [])
        == run_mining(spark, [], [(0, [], 1)])
        == []
    )


def test_scan_skips_most_cells_when_few_dimensions_dominate():
    rng = np.random.default_rng(1)
    vectors = (rng.random((5_000, 128)) * 255).astype(np.int16)
    anchor = rng.permutation(
        (255 * 0.6 ** np.arange(128) + (np.arange(128) < 64)).astype(int)
    )
    block = ColumnBlock(vectors.T.copy())
    scores = vectors @ anchor
    windows = np.array([[-MAX_SCORE, MAX_SCORE], [0, np.sort(scores)[-40]]])
    actual = block.scan(anchor, np.ones(5_000, bool), windows, 5)
    ranked = np.argsort(-scores, kind="stable").tolist()
    assert [rows.tolist() for rows, _ in actual] == [ranked[:5], ranked[39:44]]
    assert block.cells_read < 0.15 * vectors.size


def test_residual_norm_bound_prunes_random_unit_vectors():
    vectors = np.random.default_rng(2).normal(size=(20_000, 64))
    vectors = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(
        np.int64
    )
    block = ColumnBlock(vectors[1:].T.astype(np.int16))
    anchor = vectors[0]
    ((rows, _),) = block.scan(
        anchor, np.ones(19_999, bool), np.array([[-MAX_SCORE, MAX_SCORE]]), 5
    )
    assert (
        rows.tolist() == np.argsort(-(vectors[1:] @ anchor), kind="stable")[:5].tolist()
    )
    assert block.cells_read < 0.5 * vectors.size


@pytest.mark.parametrize(
    ("peak", "kind"), [(1, np.int8), (127, np.int8), (2**27, np.int32)]
)
def test_pruning_preserves_top_k_in_every_score_window(peak, kind):
    rng = np.random.default_rng(peak)
    for _ in range(300):
        n_rows, n_dims, k = rng.integers(1, [200, 40, 7])
        vectors = rng.integers(-peak, peak + 1, (n_rows, n_dims))
        anchor = vectors[0] * rng.choice([0, 1, 1, 1, -1])
        # The norm bound is tight for copies of the anchor and its negation.
        vectors[::5], vectors[1::7] = anchor, -anchor
        scores, is_candidate = vectors @ anchor, rng.random(n_rows) < rng.random()
        windows = np.vstack([rng.choice(scores, (3, 2)), [-MAX_SCORE, MAX_SCORE]])
        ranked = [
            row for row in np.argsort(-scores, kind="stable") if is_candidate[row]
        ]
        actual = ColumnBlock(vectors.T.astype(kind)).scan(
            anchor, is_candidate, windows, k
        )
        assert [list(zip(*window)) for window in actual] == [
            [(row, scores[row]) for row in ranked if low <= scores[row] <= high][:k]
            for low, high in windows
        ]


def test_sample_triples_match_sql_reference(spark, sample):
    actual = collect_sorted_rows(queries.hard_negative_triples(spark, sample))
    assert actual and actual == run_sql_rows("hard_negative_triples", sample)
