"""Atomically published Parquet tables.

Each edition (version) of a table is a plain Parquet directory, ``edition=N``, and is committed once
Spark writes its ``_SUCCESS`` marker. Nothing is overwritten or deleted, so an interrupted job
leaves the previous edition readable. Concurrent writers to one table are not supported.
"""

import logging
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from reelrank.runtime import (
    dropping_shuffles,
    new_scratch_path,
    create_single_row_df,
    run_concurrently,
)
from reelrank.sources import filesystem

log = logging.getLogger(__name__)

_EDITION_PREFIX = "edition="


class Table:
    """A versioned Parquet table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def editions(self) -> Iterator[str]:
        """Yield the paths of committed editions, newest first."""
        for edition in reversed(
            filesystem.list_numeric_suffixes(self.spark, self.path, _EDITION_PREFIX)
        ):
            if filesystem.exists(
                self.spark, f"{self.path}/{_EDITION_PREFIX}{edition}/_SUCCESS"
            ):
                yield f"{self.path}/{_EDITION_PREFIX}{edition}"

    def exists(self) -> bool:
        """Return whether any edition has been committed."""
        return any(self.editions())

    def folder(self) -> str:
        """Return the path of the latest committed edition."""
        if edition_path := next(self.editions(), None):
            return edition_path
        raise FileNotFoundError(f"nothing has been published at {self.path}")

    def read(self) -> DataFrame:
        """Read the latest committed edition."""
        return self.spark.read.parquet(self.folder())

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and read them back."""
        return self.spark.read.schema(df.schema).parquet(self.write(df.write))

    def add_missing(self, df: DataFrame, key_cols: list[str]) -> None:
        """Append only the rows with new keys, so that repeated loads are idempotent."""
        if self.exists():
            new_rows = df.join(self.read(), key_cols, "left_anti")[df.columns]
            new_rows.write.parquet(self.folder(), mode="append")
        else:
            self.replace(df)

    def write(
        self,
        writer: DataFrameWriter,
        save: Callable[[DataFrameWriter, str], None] = DataFrameWriter.parquet,
    ) -> str:
        """Write the next edition with a configured writer and return its path."""
        last_edition = max(
            filesystem.list_numeric_suffixes(self.spark, self.path, _EDITION_PREFIX),
            default=0,
        )
        edition_path = f"{self.path}/{_EDITION_PREFIX}{last_edition + 1}"
        with dropping_shuffles(self.spark):
            save(
                writer.option(
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
                ),
                edition_path,
            )
        return edition_path


class Outputs:
    """A job's output directory; defaults to a new path in the shared scratch directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = output_dir or new_scratch_path(spark, "outputs")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, self.path(name))

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's contents with ``df`` and read them back."""
        log.info("publishing %s", self.path(name))
        return self.table(name).replace(df)

    def publish_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Publish several tables concurrently."""
        write_tasks = [
            lambda table=table: self.publish(*table) for table in tables.items()
        ]
        return run_concurrently(self.spark, *write_tasks)

    def publish_once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read a table if it is already published; otherwise build and publish it."""
        table = self.table(name)
        return table.read() if table.exists() else self.publish(name, build())

    def claim(self, *settings: float | str | None) -> None:
        """Record a restartable run's settings, raising if the directory already has different ones."""
        saved_settings = self.publish_once(
            "settings", lambda: create_single_row_df(self.spark, run=repr(settings))
        )
        if saved_settings.first()[0] != repr(settings):
            raise ValueError(f"{self.folder} holds a run with other settings")

    def report(self, name: str, **metrics: int | float | str) -> None:
        """Log metrics and publish them as a single-row table."""
        log.info("%s: %s", name, metrics)
        self.publish(name, create_single_row_df(self.spark, **metrics))
