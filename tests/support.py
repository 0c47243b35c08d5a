"""Shared test helpers."""

import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.session import build_session
from reelrank.sources.outputs import Table
from reelrank.sources.schemas import TABLE_SCHEMAS
from reelrank.sql import equivalent_sql


def build_local_session(checkpoint_dir: Path) -> SparkSession:
    """Build a small local session with cross joins disabled and a time zone far from UTC."""
    spark = build_session(
        "reelrank tests",
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.crossJoin.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.ui.explainMode": "simple",
            "spark.buffer.pageSize": "1m",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(str(checkpoint_dir))
    return spark


def data_folder(scale: str) -> str:
    """Return the path of the sample dataset for ``scale`` under ``TEST_DATA_DIR``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def parametrize_tables(*names: str) -> pytest.MarkDecorator:
    """Parametrize a test's ``folder`` fixture over the named datasets."""
    return pytest.mark.parametrize("folder", names, indirect=True)


def create_arrow_table(rows: Iterable[tuple | dict], schema: str) -> pa.Table:
    """Create an Arrow table from tuples or dicts; omitted columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: str
) -> DataFrame:
    """Create a DataFrame from in-memory rows and a DDL schema."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_tables(folder: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write every input table as Parquet; tables that are not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(name: str, folder: str) -> pa.Table:
    """Run the named reference query in DuckDB against the tables in ``folder``."""
    with duckdb.connect() as connection:
        for view in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{view}.parquet").create_view(view)
        return connection.sql(equivalent_sql(name)).to_arrow_table()


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_before(table_name: str) -> Iterator[None]:
    """Inject and expect a failure before a write to a table whose path ends in ``table_name``."""
    original_write = Table.write

    def write_or_fail(self, *args):
        if self.path.endswith(table_name):
            raise SimulatedJobFailure("stopped on purpose")
        return original_write(self, *args)

    with patch.object(Table, "write", write_or_fail), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


def table(folder: str, name: str) -> pd.DataFrame:
    """Read an input table into a pandas DataFrame."""
    return pd.read_parquet(f"{folder}/{name}.parquet")


def run_sql_to_pandas(name: str, folder: str) -> pd.DataFrame:
    """Run the named reference query against ``folder`` and return a pandas DataFrame."""
    return run_sql(name, folder).to_pandas()


def assert_matches_sql(result: DataFrame | pa.Table, name: str, folder: str) -> None:
    """Assert that a result has the same columns, types and rows as the named reference query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(name, folder)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-10, atol=1e-12, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {field.name}"
