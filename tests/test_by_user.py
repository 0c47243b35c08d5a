"""Tests for per-user ratings layouts: shuffle-free joins, bucket balance and partition pruning."""

import re
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    input_file_name,
    sin,
    spark_partition_id,
)

from reelrank.jobs import get_all_jobs
from reelrank.operators import factors, tiled_scoring
from reelrank.plans import by_user
from reelrank.sources.by_user import ALIGNED_KEY, UserLogLayouts
from reelrank.sources.inputs import Inputs
from reelrank.sources.outputs import Outputs
from tests.support import assert_matches_sql, collect_sorted_rows, run_sql_to_pandas


@pytest.fixture(scope="module")
def store_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("store"))


def test_hot_user_is_spread_across_buckets(spark, tmp_path):
    ratings = spark.range(30_000).selectExpr(
        "id AS row_id", "if(id % 3 = 0, 1, id) AS user_id"
    )
    layouts = UserLogLayouts(Outputs(spark, str(tmp_path)), ratings, n_buckets=16)
    users = layouts.bucketed_beside("users", ratings.select("user_id").distinct())
    joined = layouts.bucketed_ratings().join(users.hint("merge"), ALIGNED_KEY)
    sizes = [
        size
        for _, size in collect_sorted_rows(joined.groupBy(spark_partition_id()).count())
    ]
    assert sum(sizes) == 30_000 and max(sizes) < 2.2 * 30_000 / 16


@pytest.mark.parametrize("n_factors", [0, 5])
def test_tiled_scoring_is_bounded_and_exact_with_hot_keys(spark, at_scale, n_factors):
    ratings = spark.range(9_000).selectExpr(
        "id AS row_id",
        "if(id % 3 = 0, 1, id div 10) AS user_id",
        "if(id % 2 = 0, 7, id % 50) AS movie_id",
    )

    def build_factors(key, n):
        features = F.slice(array(*(sin(col("id") + i) for i in range(5))), 1, n_factors)
        return (
            spark.range(n)
            .select("id", cos("id"), features)
            .toDF(key, "bias", "features")
        )

    model = factors.FactorModel(
        3.5, build_factors("user_id", 700), build_factors("movie_id", 40), n_factors
    )
    tiled = tiled_scoring.deal_by_user(ratings)
    vectors = tiled_scoring.vectors_by_tile(model, tiled)
    sizes = [size for _, size in collect_sorted_rows(tiled.groupBy("tile").count())]
    assert max(sizes) < 1.5 * tiled_scoring.ROWS_PER_TILE
    assert vectors.where("side = 'movie' AND id = 7").count() == len(sizes)
    assert vectors.where("side = 'user' AND id != 1").count() == 699
    predictions = tiled_scoring.predict_in_tiles(model, tiled, vectors)
    assert collect_sorted_rows(predictions) == collect_sorted_rows(
        factors.predict_ratings(model, ratings)
    )


def build_uniform_log_and_model(spark):
    ratings = spark.range(24_000).selectExpr(
        "id AS row_id", "id div 2 user_id", "id % 6000 movie_id"
    )
    factors_df = spark.range(12_000, numPartitions=1).selectExpr(
        "id", "0d bias", "array(1d) features"
    )
    users, movies = (
        factors_df.withColumnRenamed("id", key) for key in ("user_id", "movie_id")
    )
    return ratings, factors.FactorModel(3.5, users, movies, 1)


@pytest.mark.parametrize("n_buckets", [7, 12])
def test_stored_tiles_are_balanced_across_buckets(
    spark, tmp_path, monkeypatch, n_buckets
):
    monkeypatch.setattr(tiled_scoring, "ROWS_PER_TILE", 1_000)
    ratings, model = build_uniform_log_and_model(spark)
    for bucketed_df in UserLogLayouts(
        Outputs(spark, str(tmp_path)), ratings, n_buckets
    ).tiles("vectors", model):
        sizes = [
            size
            for _, size in collect_sorted_rows(
                bucketed_df.groupBy(input_file_name()).count()
            )
        ]
        assert len(sizes) == n_buckets and max(sizes) < 1.15 * sum(sizes) / n_buckets


def test_vector_lookup_bounds_partition_size(spark, setting, monkeypatch):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("reelrank.operators.joins.ROWS_PER_TASK", 2_000)
    ratings, model = build_uniform_log_and_model(spark)
    vectors = tiled_scoring.vectors_by_tile(
        model, ratings.selectExpr("*", "row_id div 1000 AS tile")
    )
    sizes = [
        size
        for _, size in collect_sorted_rows(
            vectors.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(sizes) == 12_000 + 24_000 and max(sizes) <= 2_000


def test_single_user_lookup_uses_partition_pruning(spark, odd, tmp_path, capsys):
    expected = run_sql_to_pandas("user_history", odd)
    user_id = int(expected.user_id.iloc[0])
    history = by_user.history_from_partitions(
        spark, odd, str(tmp_path), user_id=user_id
    )
    history.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: \[.*\(bucket#\d+ = \d+\)", plan)
    assert f"LessThanOrEqual(user_id,{user_id})" in plan
    expected_history = expected[expected.user_id == user_id]
    assert collect_sorted_rows(history) == sorted(
        expected_history.itertuples(index=False, name=None)
    )


@pytest.mark.parametrize(
    "name",
    [
        "prediction_error_by_segment",
        "user_history",
        "user_precision_at_k",
    ],
)
def test_jobs_match_sql_with_shared_store(spark, odd, store_dir, name):
    assert_matches_sql(get_all_jobs()[name](spark, odd, store_dir=store_dir), name, odd)


def test_populated_store_avoids_reading_ratings_and_user_factors(
    spark, odd, store_dir, monkeypatch
):
    all_recs = collect_sorted_rows(
        by_user.recommend_from_partitions(spark, odd, store_dir)
    )
    user_id = all_recs[0][0]
    original_table = Inputs.table

    def guarded_table(inputs, name):
        df = original_table(inputs, name)
        is_in_store = name in ("ratings", "user_factors")
        return (
            df.where(f"boolean(raise_error('{name} was read'))") if is_in_store else df
        )

    monkeypatch.setattr(Inputs, "table", guarded_table)
    user_recs = by_user.recommend_from_partitions(
        spark, odd, store_dir, user_id=user_id
    )
    assert collect_sorted_rows(user_recs) == [
        row for row in all_recs if row[0] == user_id
    ]
    with pytest.raises(Exception, match="ratings was read"):
        get_all_jobs()["user_history"](spark, odd, user_id=user_id).collect()


def test_input_version_changes_only_with_data_files(spark, odd, tmp_path):
    inputs = Inputs(spark, str(tmp_path))
    folder = tmp_path / "ratings.parquet"
    (folder / "day=2").mkdir(parents=True)
    versions = [inputs.version("ratings")]
    for name in ("first.parquet", "day=2/second.parquet", "_SUCCESS"):
        shutil.copy(f"{odd}/ratings.parquet", folder / name)
        versions.append(inputs.version("ratings"))
    assert len(set(versions)) == 3 and versions[-1] == versions[-2]
