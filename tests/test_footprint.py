"""Tests for peak disk and memory usage, and that batched execution leaves results unchanged."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from numpy.testing import assert_allclose

from reelrank import runtime
from reelrank.jobs import get_all_jobs
from reelrank.operators import co_liking, factors, ridge, spelling, tfidf, training
from reelrank.operators.ranking import first_free_positions
from reelrank.operators.search import accumulate, dense, scan, sparse
from reelrank.sources.inputs import Inputs
from reelrank.sources.models import load_stored_model
from tests.support import assert_matches_sql, create_df, collect_sorted_rows
from tests.test_search import (
    K,
    assert_ranking_matches,
    exclusions,
    random_term_vectors,
    vectors,
)

JOBS = get_all_jobs()
SINGLE_SWEEP_OPTIONS = {"max_sweeps": 1}


@pytest.fixture
def scratch_tables(spark, tmp_path, monkeypatch):
    """Return a function listing this session's intermediate tables, isolated from other sessions."""
    runtime.shared_folder(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    monkeypatch.setattr(runtime, "shared_folder", lambda _: str(tmp_path))
    return lambda: {*tmp_path.glob("reelrank-scratch/*"), *checkpoint_dir.glob("rdd-*")}


@pytest.fixture
def waves_of(monkeypatch):
    """Force two batches and return a function that records a module's ``in_waves`` batch counts."""
    monkeypatch.setattr(runtime, "WAVE_BYTES_PER_CORE", 1)
    monkeypatch.setattr(runtime, "MAX_WAVES", 2)

    def track_batch_counts(module):
        batch_counts = []

        def spy_in_waves(spark, batches, build):
            batch_counts.append(len(batches))
            return runtime.in_waves(spark, batches, build)

        monkeypatch.setattr(module, "in_waves", spy_in_waves)
        return batch_counts

    return track_batch_counts


@pytest.mark.parametrize("store", [runtime.materialize, runtime.checkpoint])
def test_shuffle_cleanup_is_enabled_only_while_materializing(spark, monkeypatch, store):
    conf_changes = []
    original_set = type(spark.conf).set
    monkeypatch.setattr(
        type(spark.conf),
        "set",
        lambda *a: conf_changes.append(a[1:]) or original_set(*a),
    )
    assert store(spark.range(9).repartition(2)).count() == 9
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    assert conf_changes == [(conf_key, True), (conf_key, False)]


def test_iteration_retains_only_latest_checkpoints(spark, scratch_tables):
    tables_before, df = scratch_tables(), spark.range(3)
    with runtime.iteration(spark, kept=2) as run_step:
        for _ in range(4):
            df = run_step(lambda: runtime.checkpoint(df).selectExpr("id + 1 AS id"))
        (folder,) = scratch_tables() - tables_before
        assert len(list(folder.iterdir())) == 2
        assert sorted(row.id for row in df.collect()) == [4, 5, 6]
    assert scratch_tables() <= tables_before


def test_batched_training_matches_unbatched(spark, odd, monkeypatch, waves_of):
    ratings = Inputs(spark, odd).table("ratings")
    batch_counts = waves_of(ridge)

    def fit_and_predict():
        model = training.fit_factor_model(
            ratings, n_factors=20, stopping=training.StoppingCriteria(2)
        )
        return factors.predict_ratings(model, ratings).orderBy("row_id").toPandas().est

    expected = fit_and_predict()
    batch_counts.clear()
    monkeypatch.setattr(ridge, "ROWS_PER_TILE", ratings.count() // 8)
    monkeypatch.setattr(ridge, "MAX_ROWS_PER_ID", 50)
    assert_allclose(fit_and_predict(), expected, atol=1e-4)
    assert set(batch_counts) == {2}


@pytest.mark.parametrize(
    ("name", "options", "n_needed"),
    [
        ("holdout_evaluation", SINGLE_SWEEP_OPTIONS, 0),
        ("stream_title_suggestions", {}, 1),
    ],
)
def test_jobs_clean_up_intermediate_tables(
    spark, odd, scratch_tables, name, options, n_needed
):
    tables_before = scratch_tables()
    result = JOBS[name](spark, odd, **options)
    assert len(scratch_tables() - tables_before) <= n_needed
    assert result.collect()


def test_batched_predictions_match_unbatched(spark, odd, setting, waves_of):
    inputs = Inputs(spark, odd)
    batch_counts = waves_of(factors)
    model = load_stored_model(inputs)
    ratings = inputs.table("ratings")
    expected = collect_sorted_rows(factors.predict_ratings(model, ratings))
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert collect_sorted_rows(factors.predict_in_batches(model, ratings)) == expected
    assert batch_counts == [2]


@pytest.mark.parametrize("queries_per_tile", [10, 1_000])
def test_batched_dense_search_is_exact(spark, monkeypatch, waves_of, queries_per_tile):
    monkeypatch.setattr(dense, "BLOCK_NUMBERS", 400)
    monkeypatch.setattr(scan, "QUERIES_PER_TILE", queries_per_tile)
    rng = np.random.default_rng(0)
    batch_counts = waves_of(scan)
    queries = rng.normal(size=(30, 4))
    items = rng.normal(size=(300, 4))
    excluded_mask, excluded_df = exclusions(spark, rng, (30, 300))
    vector_dfs = vectors(spark, "query_id", queries), vectors(spark, "item_id", items)
    assert_ranking_matches(
        dense.dense_top_k(*vector_dfs, K, excluded=excluded_df),
        queries @ items.T,
        ~excluded_mask,
    )
    assert set(batch_counts) == {2}


def test_batched_co_like_recommendations_match_sql(spark, odd, monkeypatch, waves_of):
    monkeypatch.setattr(co_liking, "HEAVY_USER_LIKES", 12)
    monkeypatch.setattr(co_liking, "number_of_pieces", lambda *_: 8)
    monkeypatch.setattr(co_liking, "TILES_PER_CORE", 1)
    batch_counts = waves_of(co_liking)
    assert_matches_sql(
        JOBS["recommend_by_co_likes"](spark, odd), "recommend_by_co_likes", odd
    )
    assert batch_counts == [2]


def assert_exact_indexed_search(spark, monkeypatch):
    monkeypatch.setattr(sparse, "ONE_BLOCK_ENTRIES", 0)
    rng = np.random.default_rng(1)
    queries = random_term_vectors(rng, 30)
    items = random_term_vectors(rng, 200)
    excluded_mask, excluded_df = exclusions(spark, rng, (30, 200))
    vector_dfs = vectors(spark, "query_id", queries, True), vectors(
        spark, "item_id", items, True
    )
    scores = queries @ items.T
    actual = sparse.sparse_top_k(*vector_dfs, K, excluded=excluded_df)
    assert_ranking_matches(actual, scores, ~excluded_mask & (scores > 0))


def test_batched_short_text_search_is_exact(spark, monkeypatch, waves_of):
    threshold_batch_counts = waves_of(sparse)
    scan_batch_counts = waves_of(scan)
    assert_exact_indexed_search(spark, monkeypatch)
    assert threshold_batch_counts == scan_batch_counts == [2]


def test_long_text_search_scans_one_block_per_batch(spark, monkeypatch, waves_of):
    monkeypatch.setattr(runtime, "MAX_WAVES", 1)
    monkeypatch.setattr(accumulate, "MAX_SHORT_TERMS", 3)
    batch_counts = waves_of(accumulate)
    assert_exact_indexed_search(spark, monkeypatch)
    assert batch_counts == [2]


def test_query_title_patterns_are_not_broadcast(spark, setting, capsys):
    def build_patterns(text_col, n_titles, length_deltas):
        titles = create_df(
            spark, ((f"title {i}",) for i in range(n_titles)), f"{text_col} string"
        )
        materialized = runtime.materialize(titles.coalesce(1))
        return spelling._refine_patterns(
            spelling._initial_patterns(materialized, text_col, length_deltas), text_col
        )

    setting("spark.sql.autoBroadcastJoinThreshold", "64k")
    query_patterns = build_patterns("typed", 1_000, [-1, 0, 1])
    catalog_patterns = build_patterns("known", 10_000, [0])
    spelling._build_probes(query_patterns, catalog_patterns, spelling.CROWD).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_distinct_user_count_bounds_partition_size(spark, odd, monkeypatch, capsys):
    n_ratings = Inputs(spark, odd).table("ratings").count()
    monkeypatch.setattr("reelrank.plans.genres.RATINGS_PER_TASK", n_ratings / 8.5)
    stats = JOBS["genre_rating_stats"](spark, odd)
    stats.explain()
    assert ", 9), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert_matches_sql(stats, "genre_rating_stats", odd)


def test_large_vocabulary_join_shuffles_only_rare_terms(
    spark, odd, setting, monkeypatch
):
    shuffled_dfs, original_lookup = [], tfidf.lookup
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(tfidf, "COMMON_TERMS", 3)
    monkeypatch.setattr(
        tfidf, "lookup", lambda *a: shuffled_dfs.append(a[0]) or original_lookup(*a)
    )
    weights = JOBS["document_tfidf"](spark, odd)
    assert_matches_sql(weights, "document_tfidf", odd)
    assert (
        len(
            {*collect_sorted_rows(weights, "term")}
            - {*collect_sorted_rows(shuffled_dfs[0], "term")}
        )
        == 3
    )
