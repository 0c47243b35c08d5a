"""Typed readers for input tables, each stored as a Parquet file or directory ``NAME.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.text import STOP_WORDS
from reelrank.runtime import create_single_row_df, create_small_df
from reelrank.sources import filesystem
from reelrank.sources.schemas import TABLE_SCHEMAS

MAX_STOP_WORDS = 100_000
MAX_BATCH_BYTES = 64 * 2**30


@dataclass(frozen=True)
class Inputs:
    """Reader for a job's input tables."""

    spark: SparkSession
    folder: str

    def has(self, name: str) -> bool:
        """Return whether the table exists in the input directory."""
        return filesystem.exists(self.spark, f"{self.folder}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def version(self, name: str) -> str:
        """Hash a table's file paths, sizes and modification times without opening the files."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reader.load(f"{self.folder}/{name}.parquet")
        checksum = "ifnull(bit_xor(xxhash64(path, length, modificationTime)), 0)"
        return files.selectExpr(f"lower(hex({checksum}))").first()[0]

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream that picks up new files as they arrive."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        # The streaming file source only accepts a single file through a glob, hence the braces.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(pattern)

    def stop_words(self) -> list[str]:
        """Collect the small ``stop_words`` table, falling back to the built-in list."""
        if not self.has("stop_words"):
            return STOP_WORDS
        rows = self.table("stop_words").limit(MAX_STOP_WORDS + 1).collect()
        if len(rows) > MAX_STOP_WORDS:
            raise ValueError(f"stop_words may hold at most {MAX_STOP_WORDS} words")
        return sorted(row.word for row in rows)

    def title_requests(self, title: str | None = None) -> DataFrame:
        """Return the title requests table, or a single request if ``title`` is given."""
        if title is None:
            return self.table("title_requests")
        request = {"request_id": 0, "title": title}
        return create_small_df(self.spark, [request], TABLE_SCHEMAS["title_requests"])

    def requests(self, title: str | None, user_id: int | None) -> list[DataFrame]:
        """Return title and user requests from the arguments, or from the tables if both are None."""
        rows_by_table = {
            "title_requests": {"title": title},
            "user_requests": {"user_id": user_id},
        }
        if title is None and user_id is None:
            return [self.table(name) for name in rows_by_table]
        return [
            create_small_df(
                self.spark, [{"request_id": 0, **row}], TABLE_SCHEMAS[name]
            ).dropna(subset=[*row])
            for name, row in rows_by_table.items()
        ]

    def requesting_users(self, user_id: int | None = None) -> DataFrame:
        """Return the distinct signed-in users with requests, or only ``user_id`` if given."""
        if user_id is not None:
            return create_single_row_df(self.spark, user_id=user_id)
        return self.table("user_requests").select("user_id").dropna().distinct()
