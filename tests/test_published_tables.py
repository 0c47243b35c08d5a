"""Tests for published tables and the jobs that merge changes into them."""

from pathlib import Path

import pytest

from reelrank.operators.merging import make_upsert_merge
from reelrank.plans import maintenance
from reelrank.sources.keyed import KeyedTable
from reelrank.sources.outputs import Table
from tests.odd_tables import edge_case_tables
from tests.support import (
    assert_matches_sql,
    create_df,
    collect_sorted_rows,
    write_tables,
)


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="on purpose"):
        table.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('on purpose'), id) AS id")
        )
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == [(0,), (1,)]
    assert collect_sorted_rows(table.replace(spark.range(5, 6))) == [(5,)]


def test_writes_never_remove_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    paths_before = set(Path(tmp_path).rglob("*"))
    table.replace(spark.range(3))
    assert paths_before < set(Path(tmp_path).rglob("*"))


def test_upsert_is_idempotent_and_rewrites_only_affected_buckets(spark, tmp_path):
    table = KeyedTable(Table(spark, str(tmp_path)), "key", n_buckets=8)
    table.create(spark.range(100).selectExpr("id AS key", "0L AS n"))
    for rows in ([(7, 1)], [(7, 1)], [], [(7, 2), (500, 2)]):
        table.upsert(
            create_df(spark, rows, "key long, n long"), make_upsert_merge("key")
        )
    assert len(list(tmp_path.glob("edition=2/bucket=*"))) == 1
    reopened = KeyedTable(Table(spark, str(tmp_path)), "key", n_buckets=3)
    assert collect_sorted_rows(reopened.read()) == [
        *((key, 2 * (key == 7)) for key in range(100)),
        (500, 2),
    ]
    assert collect_sorted_rows(
        reopened.read(create_df(spark, [(7,), (7,), (None,)], "key int"))
    ) == [(7, 2)]
    assert len(reopened.read().inputFiles()) == 8


def test_failed_upsert_leaves_existing_rows_readable(spark, tmp_path):
    table = KeyedTable(Table(spark, str(tmp_path)), "id")
    table.create(spark.range(9).selectExpr("id", "0L AS n"))
    failing_df = spark.range(9).selectExpr(
        "id", "if(id = 8, raise_error('on purpose'), 1L) AS n"
    )
    with pytest.raises(Exception, match="on purpose"):
        table.upsert(failing_df, make_upsert_merge("id"))
    table.upsert(create_df(spark, [(0, 2)], "id long, n long"), make_upsert_merge("id"))
    assert collect_sorted_rows(table.read()) == [
        (key, 2 * (key == 0)) for key in range(9)
    ]


def test_point_lookup_scans_small_fraction_of_table(spark, tmp_path, setting):
    table = KeyedTable(Table(spark, str(tmp_path)), "key", n_buckets=16)
    table.create(spark.range(-500_000, 500_000).selectExpr("id * 3 AS key", "1L AS n"))
    setting("spark.sql.adaptive.enabled", "false")
    result_df = table.read(spark.range(300, 301).toDF("key"))
    assert [row.n for row in result_df.collect()] == [1]
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 20_000


def test_reading_before_publishing_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


@pytest.mark.parametrize(
    ("job", "changes"),
    [
        (maintenance.merge_rating_feed, "rating_feed"),
        (maintenance.merge_catalog_updates, "movie_updates"),
    ],
)
def test_merge_handles_overlapping_and_out_of_order_batches(
    spark, odd, tmp_path, job, changes
):
    tables = edge_case_tables()
    rows = tables[changes]
    for batch_idx, batch in enumerate([rows[40:], rows[:20], rows[10:50], rows[40:]]):
        input_dir = write_tables(
            tmp_path / f"piece_{batch_idx}", **tables | {changes: batch}
        )
        merged_df = job(spark, input_dir, f"{tmp_path}/out")
    assert_matches_sql(merged_df, job.__name__, odd)
