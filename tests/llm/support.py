"""Shared test data and helpers for the text operators. All texts are synthetic."""

import base64
import os
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from reelrank.sql import equivalent_sql
from tests.support import create_arrow_table, create_df

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Column names the operators use internally, which could collide with input columns.
CLASHING_COLUMNS = (
    "key row kept score words tokens window place item size count node group host page lines "
    "statistics is_good quality fingerprint class_id n_tokens ids segment held_out tile draw "
    "tagged cell position"
).split()

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def generate_text(
    seed: int, n_words: int = 60, syllables: str = "ka lo mi nu re sa ti vo ben dar"
) -> str:
    """Generate seeded text whose words each have one to three random syllables."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def edge_case_documents() -> list[tuple]:
    """Return null, blank, short and very long texts, unusual characters, and duplicate rows and ids."""
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "12 + 3",
        "A\u00a0b\u2003É\x00\U0001f600",
        "x" * 50_000,
    ]
    rows = [
        (doc_id, text, "en")
        for doc_id, text in enumerate([*texts, generate_text(1, 60_000)])
    ]
    rows += [
        (20, generate_text(2), "en"),
        (20, generate_text(2), "en"),
        (20, generate_text(3), None),
    ]
    return [
        *rows,
        (None, generate_text(4), "en"),
        (None, None, None),
        (-(2**63), generate_text(5), "en"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from rows that may omit trailing columns."""
    return create_df(spark, rows, TABLE_SCHEMAS["documents"])


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add ``CLASHING_COLUMNS`` as map columns, which Spark can neither hash nor compare."""
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, create_map(lit("a"), lit(1))))


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all text tables as Parquet; tables that are not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_sql_rows(query_name: str, data_dir: str) -> list[tuple]:
    """Run the named SQL query on the text tables in DuckDB and return sorted rows, nulls first."""
    with duckdb.connect() as connection:
        for view in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{view}.parquet").create_view(view)
        return connection.sql(
            f"{equivalent_sql(query_name)} ORDER BY ALL NULLS FIRST"
        ).fetchall()


@cache
def independent_encoder() -> tiktoken.Encoding:
    """Load the default vocabulary into tiktoken to serve as an independent reference."""
    lines = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
