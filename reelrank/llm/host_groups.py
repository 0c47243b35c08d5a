"""Parses and compresses web pages, and partitions them into per-host groups of bounded size.

Duplicates of a page land in the same group, where they count once. A heavily duplicated page would
skew its group, so these hot keys are detected by sampling and salted: their duplicates are spread
across all groups of the host, and only one of them is marked ``is_counted``.
"""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lower, regexp_extract, xxhash64

from reelrank.llm.batches import make_batch_udf, compress, decompressed, to_struct_array
from reelrank.llm.expressions import text_or_empty
from reelrank.llm.html_blocks import BLOCK_FIELDS, read_blocks
from reelrank.operators.joins import lookup
from reelrank.operators.tiles import MAX_TASKS
from reelrank.runtime import (
    materialize,
    parallelism,
    store_with_metrics,
    run_concurrently,
)

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"

# A page is hot if a 1-in-SAMPLE_STEP sample has at least HOT_KEY_SAMPLE_COUNT copies of it.
SAMPLE_STEP = 64
HOT_KEY_SAMPLE_COUNT = 4

MIN_GROUP_PAGES = 100


def assign_page_groups(
    pages: DataFrame, pages_per_group: int | None, bytes_per_group: int
) -> tuple[DataFrame, int]:
    """Return the parsed pages with their ``group``, and the number of tasks the groups need.

    Each page has its text ``lines`` (null if there are none), their hash ``key`` and their
    ``fields``. It also has its ``host``, the host's ``n_groups`` and, if that exceeds 1, the host's
    size in ``host_bytes``.
    """
    spark = pages.sparkSession
    n_tasks = max(
        parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    host = xxhash64(lower(regexp_extract(text_or_empty("url"), HOST_PATTERN, 1))).alias(
        "host"
    )
    pages = pages.select("page_id", "url", host, text_or_empty("html").alias("html"))
    pages = pages.withColumn("row", xxhash64("page_id", "url", "html"))

    host_sizes = pages.groupBy("host").agg(
        expr("count(*) n"), expr("sum(octet_length(html)) size")
    )
    sample = _parse_pages(pages.filter(col("row") % SAMPLE_STEP == 0)).groupBy(
        "host", "key"
    )
    key_counts = sample.agg(count("*").alias("copies"), F.min("row").alias("first"))
    (host_sizes, totals), hot_keys = run_concurrently(
        spark,
        lambda: store_with_metrics(host_sizes, n=F.sum("n"), size=F.sum("size")),
        lambda: materialize(
            key_counts.filter(col("copies") >= HOT_KEY_SAMPLE_COUNT).drop("copies")
        ),
    )
    pages_per_group = pages_per_group or max(
        MIN_GROUP_PAGES, (totals["n"] or 0) // n_tasks
    )
    n_groups_sql = (
        f"ceil(greatest(n / {pages_per_group}, size / {bytes_per_group})) AS n_groups"
    )
    large_hosts = materialize(
        host_sizes.selectExpr("host", "size host_bytes", n_groups_sql).filter(
            "n_groups > 1"
        )
    )

    enriched = lookup(
        _parse_pages(pages), hot_keys, ["host", "key"], "left", costly=True
    )
    enriched = lookup(enriched, large_hosts, "host", "left", costly=True).fillna(
        1, ["n_groups"]
    )
    assigned = enriched.selectExpr(
        "* EXCEPT (row, first)",
        "first IS NOT NULL AS is_hot",
        "nvl(first = row, true) AS is_counted",
        "xxhash64(host, pmod(if(first IS NULL, xxhash64(key), row), n_groups)) AS group",
    )
    return assigned, min(
        max(n_tasks, (totals["size"] or 0) // bytes_per_group), MAX_TASKS
    )


def get_host_groups() -> Column:
    """Return the ids of all groups of a row's ``host``."""
    return expr(
        "transform(sequence(0L, n_groups - 1), number -> xxhash64(host, number))"
    )


def get_distinct_pages(group: pa.Table) -> pa.Table:
    """Return the group's pages that have text and ``is_counted`` set, deduplicated by ``key``."""
    pages = group.filter(pc.field("is_counted") & pc.field("lines").is_valid())
    pages = pages.sort_by([("key", "ascending"), ("fields", "ascending")])
    return pages.take(pc.index_in(pages["key"].unique(), pages["key"]))


def unpack_block_texts(pages: pa.Table) -> list[list[str]]:
    """Decompress the block texts of each page."""
    texts = pages["lines"].to_pylist()
    return [decompressed(text).decode().split("\n") if text else [] for text in texts]


def unpack_block_fields(pages: pa.Table) -> dict[str, np.ndarray]:
    """Return one array per field in ``BLOCK_FIELDS``, covering all blocks of the given pages."""
    values = np.frombuffer(
        b"".join(map(decompressed, pages["fields"].to_pylist())), "<i4"
    )
    return dict(zip(BLOCK_FIELDS, values.reshape(-1, len(BLOCK_FIELDS)).T))


def _parse_pages(pages: DataFrame) -> DataFrame:
    page = make_batch_udf(_parse_page_batch, "key binary, lines binary, fields binary")(
        "html"
    )
    other_columns = pages.drop("html").columns
    return pages.select(*other_columns, page.alias("page")).select(
        *other_columns, "page.*"
    )


def _parse_page_batch(pages: pa.Array) -> pa.StructArray:
    texts, fields = zip(*map(read_blocks, pages.to_pylist()))
    lines = ["\n".join(blocks).encode() for blocks in texts]
    return to_struct_array(
        key=pa.array(
            [hashlib.blake2b(text, digest_size=16).digest() for text in lines]
        ),
        lines=pa.array(
            [compress(text) if text else None for text in lines], pa.binary()
        ),
        fields=pa.array(
            [compress(np.array(blocks, "<i4").tobytes()) for blocks in fields]
        ),
    )
