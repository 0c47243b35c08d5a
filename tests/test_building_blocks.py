"""Tests for joins, ranking, sampling, graph operators and intermediate storage."""

import hashlib
import random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import collect_list, desc, spark_partition_id

from reelrank.operators import graph, ranking, sampling
from reelrank.operators.joins import lookup
from reelrank.plans import audience
from reelrank.runtime import (
    checkpoint,
    apply_stages,
    materialize,
    scratch_scope,
    shared_folder,
    run_concurrently,
)
from reelrank.sources import filesystem
from tests.support import create_df, parametrize_tables, collect_sorted_rows, table

EDGE_SCHEMA = "source long, target long"


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, at_scale, how):
    keys = [1] * 200 + [None] * 80 + list(range(50))
    facts = create_df(spark, enumerate(keys), "row_id long, key long")
    names = create_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, name string"
    )
    assert collect_sorted_rows(lookup(facts, names, "key", how)) == collect_sorted_rows(
        facts.join(names, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.shuffle.partitions", "16")
    facts = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined = lookup(facts, spark.range(60_000).toDF("key"), "key")
    assert (
        max(n for _, n in joined.groupBy(spark_partition_id()).count().collect())
        < 10_000
    )


def test_positions_follow_global_sort_order(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    indexed_df, n_rows = ranking.with_position(spark.range(1000), [desc("id")])
    assert n_rows == 1000
    assert collect_sorted_rows(indexed_df) == [
        (value, 999 - value) for value in range(1000)
    ]


@pytest.mark.parametrize("k", [10, 64, 150])
def test_first_free_positions_skips_full_pages(spark, k):
    occupied = {
        0: [],
        1: range(200),
        2: range(1, 130),
        3: range(64, 200),
        4: range(297),
        5: range(60),
    }
    occupied_df = create_df(
        spark,
        [(key, pos) for key in occupied for pos in occupied[key]],
        "key long, position long",
    )
    lengths_df = create_df(
        spark, [(key, 300) for key in occupied], "key long, length long"
    )
    free_df = ranking.first_free_positions(
        lengths_df, occupied_df.union(occupied_df), ["key"], k
    )
    assert collect_sorted_rows(
        ranking.top_k(free_df, "key", ["position"], k), "key", "position"
    ) == [
        (key, pos)
        for key in occupied
        for pos in sorted(set(range(300)) - set(occupied[key]))[:k]
    ]


@pytest.mark.parametrize("n", [0, 1, 7_001, 20_000])
def test_sample_selects_rows_with_smallest_hashes(spark, either_path, n):
    ids_by_hash = sorted(
        range(20_000), key=lambda i: hashlib.md5(b"sample:42:%d" % i).hexdigest()
    )
    sample = sampling.sample_exact(spark.range(20_000).toDF("row_id"), n)
    assert {row_id for (row_id,) in sample.collect()} == set(ids_by_hash[:n])


def test_sample_breaks_hash_prefix_ties_by_full_hash(spark, monkeypatch):
    df = spark.range(1_000).toDF("row_id")
    expected = collect_sorted_rows(sampling.sample_exact(df, 333))
    monkeypatch.setattr(sampling, "_HEX_DIGITS", 1)
    assert collect_sorted_rows(sampling.sample_exact(df, 333)) == expected


def test_sample_larger_than_table_raises(spark):
    with pytest.raises(ValueError, match="cannot draw 11 rows from 10"):
        sampling.sample_exact(spark.range(10).toDF("row_id"), 11)


@pytest.mark.parametrize(
    ("n_rows", "test_size", "n_test"), [(1, 0.2, 1), (16, 0.2, 4), (100, 0.07, 7)]
)
def test_split_is_complete_and_exactly_sized(spark, n_rows, test_size, n_test):
    train, test = sampling.train_test_split(
        spark.range(n_rows).toDF("row_id"), test_size
    )
    assert test.count() == n_test
    assert collect_sorted_rows(train.union(test)) == [(i,) for i in range(n_rows)]


def test_connected_components_of_chain_star_and_self_loop(spark, either_path):
    chain = random.Random(0).sample(range(150), 150)
    star = [(1000, leaf) for leaf in range(1001, 1100)]
    edges = create_df(
        spark, [*zip(chain, chain[1:]), *star, (-5, -5), (2**62, 2000)], EDGE_SCHEMA
    )
    components = (
        graph.connected_components(edges).groupBy("component").agg(collect_list("id"))
    )
    assert sorted(sorted(ids) for _, ids in components.collect()) == [
        [-5],
        list(range(150)),
        list(range(1000, 1100)),
        [2000, 2**62],
    ]


@parametrize_tables("odd", "sf0.01")
def test_rating_graph_components_match_label_propagation(spark, folder):
    likes = table(folder, "ratings").query("rating >= 4")
    labels, previous_labels = likes.user_id, None
    while not labels.equals(previous_labels):
        previous_labels = labels
        labels = labels.groupby(likes.movie_id).transform("min")
        labels = labels.groupby(likes.user_id).transform("min")
    expected = {
        (entity, key, label, rows.user_id.nunique(), rows.movie_id.nunique())
        for label, rows in likes.groupby(labels)
        for entity in ("user", "movie")
        for key in rows[f"{entity}_id"].unique()
    }
    actual = audience.rating_graph_components(spark, folder).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_shortest_paths_respect_edge_direction(spark, either_path):
    edges = create_df(
        spark,
        [(0, 1), (1, 2), (2, 0), (0, 2), (2, 3), (3, 3), (3, 4), (9, 0)],
        EDGE_SCHEMA,
    )
    distances = graph.shortest_path_lengths(edges, create_df(spark, [(0,)], "id long"))
    assert collect_sorted_rows(distances) == [(0, 0), (1, 1), (2, 1), (3, 2), (4, 3)]


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: checkpoint(spark.range(3)))
        files = scoped_df.inputFiles()
    assert files and not any(filesystem.exists(spark, file) for file in files)
    assert outer_df.count() == 3


def test_nested_scratch_scope_restores_outer_scope(spark):
    with scratch_scope(spark):
        with scratch_scope(spark):
            materialize(spark.range(3))
        files = materialize(spark.range(3)).inputFiles()
    assert files and not any(filesystem.exists(spark, file) for file in files)


def test_apply_stages_retains_only_input_and_final_result(spark):
    input_df = materialize(spark.range(3))
    files = []
    live_file_counts = []

    def double(df):
        doubled = materialize(df.selectExpr("2 * id AS id"))
        files.extend([df.inputFiles()[0], doubled.inputFiles()[0]])
        live_file_counts.append(sum(filesystem.exists(spark, file) for file in files))
        return doubled

    result = apply_stages(input_df, [double] * 3)
    assert sorted(row.id for row in result.collect()) == [
        0,
        8,
        16,
    ] and live_file_counts == [2, 3, 3]
    assert [filesystem.exists(spark, file) for file in files] == [True] + [False] * 5


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
