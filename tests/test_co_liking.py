"""Tests for co-like similarity with many heavy users, checked against a matrix product."""

import numpy as np
import pyarrow as pa
import pytest

from reelrank.operators import co_liking
from tests.support import collect_sorted_rows


def test_top_k_is_exact_without_enumerating_heavy_user_pairs(spark, monkeypatch):
    rng = np.random.default_rng(0)
    like_probs = np.r_[np.full(300, 0.85), np.full(1_000, 0.005)]
    like_matrix = rng.random((len(like_probs), 2_500)) < like_probs[:, None]
    pair_counts = []
    original_through_baskets = co_liking._through_baskets

    def spy_through_baskets(likes, listed, n_partners, k):
        pair_counts.extend([n_partners, listed.count() ** 2])
        return original_through_baskets(likes, listed, n_partners, k)

    monkeypatch.setattr(co_liking, "_through_baskets", spy_through_baskets)
    likes = spark.createDataFrame(
        pa.table(list(np.nonzero(like_matrix)), ["user_id", "movie_id"])
    )
    actual = collect_sorted_rows(
        co_liking.top_co_liked_movies(likes), "seed_id", "rank", "movie_id", "n_common"
    )

    co_counts = like_matrix.T.astype(float) @ like_matrix
    scores = co_counts / np.sqrt(
        np.outer(co_counts.diagonal(), co_counts.diagonal())
    ) - np.eye(2_500)
    top_k_ids = np.argsort(-scores.round(9), kind="stable")[:, :10]
    assert actual == [
        (seed, rank + 1, movie, co_counts[seed, movie])
        for (seed, rank), movie in np.ndenumerate(top_k_ids)
    ]
    assert sum(pair_counts) < 0.01 * (like_matrix.sum(axis=1) ** 2).sum()


@pytest.mark.parametrize("heavy_user_likes", [30, 2_000])
def test_likes_are_packed_once_and_hot_movies_are_split_across_tiles(
    spark, monkeypatch, heavy_user_likes
):
    rng = np.random.default_rng(1)
    like_matrix = rng.random((900, 200)) < np.outer(
        rng.lognormal(size=900), 1 / np.arange(1, 201)
    )
    captured_inputs = []
    original_pack_tiles = co_liking.pack_tiles

    def spy_pack_tiles(df, *args):
        captured_inputs.append(df.where("user_id IS NOT NULL").toPandas())
        return original_pack_tiles(df, *args)

    monkeypatch.setattr(co_liking, "pack_tiles", spy_pack_tiles)
    monkeypatch.setattr(co_liking, "LIKES_PER_PACK", 800)
    monkeypatch.setattr(co_liking, "HEAVY_USER_LIKES", heavy_user_likes)
    monkeypatch.setattr(co_liking, "_PARTNERS_PER_SLICE", 500)
    likes = spark.createDataFrame(
        pa.table(list(np.nonzero(like_matrix)), ["user_id", "movie_id"])
    )
    actual = collect_sorted_rows(
        co_liking.top_co_liked_movies(likes, 3),
        "seed_id",
        "rank",
        "movie_id",
        "n_common",
    )

    co_counts = like_matrix.T.astype(float) @ like_matrix
    scores = co_counts / np.sqrt(
        np.outer(co_counts.diagonal(), co_counts.diagonal())
    ) - 2 * np.eye(200)
    top_k_ids = np.argsort(-scores.round(9), kind="stable")[:, :3]
    assert actual == [
        (seed, rank + 1, movie, co_counts[seed, movie])
        for (seed, rank), movie in np.ndenumerate(top_k_ids)
    ]
    (packed,) = captured_inputs
    assert len(packed) == like_matrix[like_matrix.sum(axis=1) <= heavy_user_likes].sum()
    assert packed[packed.movie_id == 0].tile.nunique() == 2
