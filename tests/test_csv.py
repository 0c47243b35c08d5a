"""Tests for CSV parsing against Python's csv module, using synthetic and malformed records."""

import csv
import io
import random

import pytest

from reelrank.plans import ingestion
from reelrank.sources.outputs import Table
from reelrank.sources.schemas import CATALOG_COLUMNS
from tests.support import (
    parametrize_tables,
    collect_sorted_rows,
    run_sql_to_pandas,
    table,
    write_tables,
)

WIDTH = len(CATALOG_COLUMNS)
ID = CATALOG_COLUMNS.index("id")
FIELD_FRAGMENTS = [
    "",
    "7",
    "007",
    "NA",
    " ",
    ",",
    '"',
    '""',
    "\\",
    '\\"',
    "\n",
    "\r\n",
    "\n\n",
    "#",
    "é😀",
]


def random_records(rng, n, widths=(WIDTH,), fragments=FIELD_FRAGMENTS):
    return [
        [
            "".join(rng.choices(fragments, k=rng.randint(0, 3)))
            for _ in range(rng.choice(widths))
        ]
        for _ in range(n)
    ]


def to_csv(records, line_terminator="\n", quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
        [CATALOG_COLUMNS, *records]
    )
    return buffer.getvalue()


def parse_with_python_csv(files):
    for name, text in sorted(files):
        records = [
            record for record in csv.reader(io.StringIO(text, newline="")) if record
        ]
        for record_no, record in enumerate(records[1:], start=1):
            fields = [field or None for field in record] + [None] * (
                WIDTH - len(record)
            )
            raw_id = fields[ID] or ""
            if len(record) > WIDTH:
                yield (name, record_no, *[None] * WIDTH, "too_many_fields", None)
            elif raw_id.isascii() and raw_id.isdigit() and int(raw_id) < 2**63:
                yield (name, record_no, *fields, "ok", int(raw_id))
            else:
                yield (name, record_no, *fields, "bad_id", None)


@parametrize_tables("odd", "sf0.01")
def test_ingested_files_are_joined_without_deduplication(spark, folder, tmp_path):
    files = table(folder, "movie_files").itertuples(index=False, name=None)
    records = [(record[-1], *record[:2]) for record in parse_with_python_csv(files)]
    lines = run_sql_to_pandas("ingest_rating_lines", folder)
    expected = [
        (line.line_id, *record_key)
        for line in lines[lines.outcome == "ok"].sort_values("line_id").itertuples()
        for record_key in [r[1:] for r in records if r[0] == line.movie_id]
        or [(None, None)]
    ]
    joined = ingestion.enrich_delivered_files(spark, folder, str(tmp_path))
    assert (
        collect_sorted_rows(joined, "line_id", "catalog_file", "record_no") == expected
    )
    n_bad_records = sum(r[0] is None for r in records)
    n_bad_lines = sum(lines.outcome != "ok")
    assert collect_sorted_rows(Table(spark, f"{tmp_path}/delivery_report").read()) == [
        (len(records), n_bad_records, len(lines), n_bad_lines)
    ]


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (ingestion.ingest_catalog_files, "delivered_movies"),
        (ingestion.ingest_rating_lines, "delivered_ratings"),
    ],
)
def test_ingestion_is_idempotent_and_incremental(spark, tmp_path, job, name):
    text = to_csv([["7"] * WIDTH, ["7"] * WIDTH, ["x"] * WIDTH])
    lines = [(i, "a", line) for i, line in enumerate(["1,7,4,5", "1,7,4,5", "x"] * 2)]
    for n_batches in (1, 1, 2):
        folder = write_tables(
            tmp_path / f"inputs_{n_batches}",
            movie_files=[("a", text), ("b", text)][:n_batches],
            rating_lines=lines[: 3 * n_batches],
        )
        job(spark, folder, str(tmp_path))
        assert Table(spark, f"{tmp_path}/{name}").read().count() == 2 * n_batches
        assert Table(spark, f"{tmp_path}/{name}_quarantine").read().count() == n_batches
