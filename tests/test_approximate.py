"""Tests that approximate jobs stay within their error bounds relative to exact results."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from reelrank.plans import content, genres, profiling
from tests.support import parametrize_tables, run_sql_to_pandas, table, write_tables


@parametrize_tables("odd", "sf0.1")
def test_approx_popular_movies_finds_heavy_hitters_within_error_bound(spark, folder):
    counts = table(folder, "ratings").movie_id.value_counts()
    actual = (
        profiling.approx_popular_movies(spark, folder).toPandas().set_index("movie_id")
    )
    total = counts.sum()
    assert (actual.total_ratings == total).all()
    assert set(counts[counts >= total / 1000].index) <= set(actual.index)
    assert (counts[actual.index] >= total / 2000).all()
    assert ((actual.approx_ratings - counts[actual.index]).abs() <= total / 2000).all()


@parametrize_tables("odd", "sf0.1")
def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    ratings = table(folder, "ratings")
    quantiles = profiling.approx_activity_quantiles(spark, folder).collect()
    assert len(quantiles) == 12
    for entity, per_mille, n_ids, count in quantiles:
        counts = np.sort(ratings[f"{entity}_id"].value_counts())
        assert n_ids == len(counts)
        rank_errors = np.abs(
            np.flatnonzero(counts == count) + 1 - n_ids * per_mille / 1000
        )
        assert rank_errors.min() <= n_ids / 2000 + 1


@parametrize_tables("odd", "sf0.1")
def test_approx_genre_audience_is_within_five_percent(spark, folder):
    genre_ratings = table(folder, "ratings").merge(
        run_sql_to_pandas("movie_genres", folder)
    )
    years = pd.to_datetime(genre_ratings.rated_epoch, unit="s").dt.year.astype(str)
    period_ratings = pd.concat(
        [genre_ratings.assign(period=years), genre_ratings.assign(period="all")]
    )
    exact = period_ratings.groupby(["genre_id", "period"]).user_id.agg(
        ["size", "nunique"]
    )
    actual = genres.approx_genre_audience(spark, folder).toPandas()
    actual = actual.set_index(["genre_id", "period"]).sort_index()
    assert actual.n_ratings.equals(exact["size"])
    assert (
        (actual.approx_users - exact["nunique"]).abs()
        <= (exact["nunique"] / 20).clip(2)
    ).all()


@pytest.fixture
def only_the_index(monkeypatch):
    """Make dense search fail if it uses a brute-force scan instead of the index."""
    monkeypatch.delattr("reelrank.operators.search.scan.Scan.one_block")


@parametrize_tables("odd", "sf0.01")
def test_approx_similar_overviews_meets_recall_target(spark, folder):
    similar_pairs = run_sql_to_pandas("overview_scores", folder).query("score >= 0.3")
    exact_top_k = (
        similar_pairs.sort_values("score", ascending=False).groupby("seed_id").head(10)
    )
    actual = content.approx_similar_overviews(spark, folder).toPandas()
    joined = actual.merge(
        similar_pairs, on=["seed_id", "movie_id"], how="left", validate="1:1"
    )
    assert_allclose(joined.score_x, joined.score_y)
    assert actual.groupby("seed_id").size().max() <= 10
    cutoff_scores = actual.seed_id.map(exact_top_k.groupby("seed_id").score.min())
    assert (actual.score >= cutoff_scores - 1e-6).sum() >= 0.9 * len(exact_top_k)


@pytest.mark.parametrize("n_shared", [12, 30, 300])
def test_approx_similar_overviews_finds_near_duplicates(spark, tmp_path, n_shared):
    shared_text = " ".join(f"word{i}" for i in range(n_shared))
    overviews = [
        f"{shared_text} ep{i}" if i < 50 else f"aa{i} bb{i}" for i in range(2_000)
    ]
    movies = [
        {"row_id": i, "id": str(i), "overview": text}
        for i, text in enumerate(overviews)
    ]
    folder = write_tables(tmp_path, movies=movies)
    actual = content.approx_similar_overviews(spark, folder).toPandas()
    assert (
        len(actual) == 500 and actual.movie_id.max() < 50 and actual.score.min() > 0.8
    )
