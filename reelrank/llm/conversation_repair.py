"""Validate conversations and repair malformed ones with minimum-cost edits.

Each row is assigned the first fault that applies: *blank* if it contains only whitespace;
*duplicate* if an earlier row in the conversation has the same role and text; *truncated* if it does
not end in ``.``, ``!`` or ``?``. The edit operations are Keep, Rerole (to user or assistant), Delete
(required for blank and duplicate rows) and Insert (an empty user or assistant turn). Roles are
compared by their first letter.

Conversations are parsed in segments of bounded length. For long conversations, the segments' root
cells are merged level by level in additional shuffles that carry no text.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    expr,
    get,
    inline,
    isnull,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    translate,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from reelrank.llm.cyk import (
    DOOMED,
    FOREIGN,
    VALID_ROLE_TRANSITIONS,
    NONTERMINALS,
    START_SYMBOLS,
    Cell,
    RepairParser,
)
from reelrank.llm.expressions import WHITE_SPACE, compute_once, let, text_or_empty
from reelrank.llm.segments import (
    SEGMENT_KEY_COLUMNS,
    split_into_segments,
    group_by_segment,
)
from reelrank.runtime import materialize

BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt."

_CELL_SCHEMA = "array<struct<cost: bigint, audit: string>>"
_CELL_ARROW_TYPE = pa.list_(pa.struct([("cost", pa.int64()), ("audit", pa.string())]))
_CHART_CACHE_SIZE = 2**14


@dataclass(frozen=True)
class RepairResult:
    """A validation report and the repaired conversations.

    ``report`` has one row per ``conv_id``, with counts of ``gaps`` in the turn numbers, ``blank``,
    ``duplicate`` and ``truncated`` rows and ``illegal`` role transitions; the repair ``cost``; and
    the ``audit`` string, which lists the first letter of each edit in order.

    ``segments`` has ``conv_id``, ``segment``, ``n_segments`` and the repaired ``turns``, each with
    ``role``, ``text``, the ``edit`` that produced it and its original ``turn``, if any.
    """

    report: DataFrame
    segments: DataFrame


def repair_conversations(
    turns: DataFrame,
    parser: RepairParser = RepairParser(),
    turns_per_segment: int = 128,
) -> RepairResult:
    """Repair ``(conv_id, turn, role, text)`` rows, breaking cost ties by the smallest audit string.

    A null role or text is treated as empty. Rows with a null ``turn`` sort first and create no gap,
    ties are ordered by role and text, and a repeated row counts as a duplicate. Rows with a null
    ``conv_id`` form one conversation. Texts and conversations are never truncated, and the segment
    size does not affect the result. Other columns are ignored, and empty input returns no rows.
    """
    fields = "turn", text_or_empty("role").alias("role"), text_or_empty().alias("text")
    turn = struct(*fields, lit(False).alias("is_repeat"))
    rows = turns.select(struct("conv_id").alias("key"), turn.alias("turn"))
    split = split_into_segments(rows, turns_per_segment)
    segmented_turns = (
        split.whole
        if split.long is None
        else split.whole.unionByName(_flag_duplicate_turns(split.long))
    )
    segments = materialize(_parse_segments(group_by_segment(segmented_turns), parser))

    def filter_segments(single_segment: bool) -> DataFrame:
        return segments.where((col("n_segments") == 1) == single_segment)

    parses = _select_best_parse(filter_segments(True))
    with_edits = parses.selectExpr(
        *SEGMENT_KEY_COLUMNS, "turns", "audit AS edits", "0L AS after"
    )
    if split.long is not None:
        long_parses = materialize(
            _select_best_parse(
                _combine_segments(filter_segments(False), parser, split.max_segments)
            )
        )
        segment_edits = long_parses.select(
            "key", inline(_split_audit_by_segment(turns_per_segment))
        )
        with_edits = with_edits.union(
            filter_segments(False).join(segment_edits, ["key", "segment"])[
                with_edits.columns
            ]
        )
        parses = parses[long_parses.columns].union(long_parses)

    repaired = _apply_edits(col("turns"), col("edits"), col("after")).alias("turns")
    return RepairResult(
        _build_report(parses, rows),
        with_edits.select("key.conv_id", *SEGMENT_KEY_COLUMNS[1:], repaired),
    )


def compute_repaired_digests(segments: DataFrame) -> DataFrame:
    """Return ``(conv_id, repaired_sha256)``, the digest of each conversation's ``role:text`` lines.

    Partial SHA-256 digests cannot be merged, so the segments of a long conversation are streamed
    through a single hasher without being held in memory together.
    """
    lines = transform("turns", lambda turn: concat(turn.role, lit(":"), turn.text))
    segment_texts = segments.select(
        "conv_id", *SEGMENT_KEY_COLUMNS[1:], array_join(lines, "\n").alias("lines")
    )
    short_digests = segment_texts.where("n_segments = 1").selectExpr(
        "conv_id", "sha2(lines, 256) repaired_sha256"
    )
    schema = to_arrow_schema(short_digests.schema)

    def hash_conversation(conv_id: int | None, rows: Iterator[dict]) -> dict:
        hasher = hashlib.sha256()
        for i, text in enumerate(filter(None, map(itemgetter("lines"), rows))):
            hasher.update(f"\n{text}".encode() if i else text.encode())
        return {"conv_id": conv_id, "repaired_sha256": hasher.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            hash_conversation(*group) for group in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    long_segments = segment_texts.where("n_segments > 1").repartition("conv_id")
    sorted_segments = long_segments.sortWithinPartitions("conv_id", "segment")
    return short_digests.union(
        sorted_segments.mapInArrow(hash_partition, short_digests.schema)
    )


def _flag_duplicate_turns(long_turns: DataFrame) -> DataFrame:
    """Flag turns that repeat an earlier role and text, including across segments."""
    content_hashes = sha2("turn.role", 256), sha2("turn.text", 256)
    first_seen = long_turns.groupBy("key", *content_hashes).agg(
        F.min("position").alias("position")
    )
    first_seen = first_seen.select("key", "position", lit(True).alias("is_first"))
    flagged = long_turns.join(first_seen, ["key", "position"], "left")
    turn = col("turn").withField("is_repeat", isnull("is_first"))
    return flagged.select(*SEGMENT_KEY_COLUMNS, turn.alias("turn"))


def _parse_segments(segments: DataFrame, parser: RepairParser) -> DataFrame:
    """Add one-letter role and fault codes for each turn, and the ``cell`` spanning the segment."""
    contents = transform("turns", lambda turn: struct(turn.role, turn.text))

    def classify_fault(turn: Column, index: Column) -> Column:
        is_duplicate = turn.is_repeat | (
            array_position("said", col("said")[index]) <= index
        )
        return (
            when(~turn.text.rlike(f"[^{WHITE_SPACE}]"), BLANK)
            .when(is_duplicate, DUPLICATE)
            .when(~turn.text.rlike(rf"[.!?][{WHITE_SPACE}]*+\z"), TRUNCATED)
            .otherwise(SOUND)
        )

    def encode_role(turn: Column) -> Column:
        initial = substring(turn.role, 1, 1)
        return when(
            initial.isin(sorted(set("".join(VALID_ROLE_TRANSITIONS)))), initial
        ).otherwise(FOREIGN)

    @arrow_udf(_CELL_SCHEMA)
    def parse_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        @lru_cache(_CHART_CACHE_SIZE)
        def parse_span(initials: str, faults: str) -> Cell:
            terminals = (
                DOOMED if f in (BLANK, DUPLICATE) else i
                for i, f in zip(initials, faults)
            )
            return parser.parse(
                [parser.leaf(t, f == TRUNCATED) for t, f in zip(terminals, faults)]
            )

        def parse_segment(initials: str, faults: str) -> Cell:
            spans = (
                slice(start, start + parser.width)
                for start in range(0, len(faults), parser.width)
            )
            return parser.parse(
                [parse_span(initials[span], faults[span]) for span in spans]
            )

        for initials, faults in batches:
            yield _cells_to_arrow(
                map(parse_segment, initials.to_pylist(), faults.to_pylist())
            )

    codes = compute_once(
        initials=array_join(transform("turns", encode_role), ""),
        faults=array_join(transform("turns", classify_fault), ""),
    )
    encoded = segments.select("*", compute_once(said=contents)).select(
        *segments.columns, codes
    )
    return encoded.withColumn("cell", parse_udf("initials", "faults"))


def _combine_segments(
    segments: DataFrame, parser: RepairParser, n_cells: int
) -> DataFrame:
    """Tree-reduce segments to one row per conversation, using each level's cells as chart leaves."""

    def decode_cell(entries: list[dict | None]) -> Cell:
        return {
            name: (e["cost"], e["audit"]) for name, e in zip(NONTERMINALS, entries) if e
        }

    @arrow_udf(_CELL_SCHEMA)
    def parse_udf(charts: pa.Array) -> pa.Array:
        return _cells_to_arrow(
            parser.parse([*map(decode_cell, row)]) for row in charts.to_pylist()
        )

    parts = sort_array(collect_list(struct("segment", "initials", "faults", "cell")))
    while n_cells > 1:
        charts = segments.groupBy("key", expr(f"segment div {parser.width} AS chart"))
        segments = charts.agg(parts.alias("parts")).select(
            "key",
            col("chart").alias("segment"),
            *(
                array_join(f"parts.{name}", "").alias(name)
                for name in ("initials", "faults")
            ),
            parse_udf("parts.cell").alias("cell"),
        )
        n_cells = -(-n_cells // parser.width)
    return segments


def _cells_to_arrow(cells: Iterator[Cell]) -> pa.Array:
    return pa.array(
        [[cell.get(name) for name in NONTERMINALS] for cell in cells], _CELL_ARROW_TYPE
    )


def _select_best_parse(conversations: DataFrame) -> DataFrame:
    """Replace each root ``cell`` with the ``cost`` and ``audit`` of its best start symbol."""
    best = least(*(col("cell")[NONTERMINALS.index(name)] for name in START_SYMBOLS))
    return conversations.withColumns({"cost": best.cost, "audit": best.audit}).drop(
        "cell"
    )


def _split_audit_by_segment(segment_size: int) -> Column:
    """Return each ``segment`` with its ``edits`` and the number of repaired turns ``after`` it."""
    entry_type = pa.struct(
        [("segment", pa.int64()), ("edits", pa.string()), ("after", pa.int64())]
    )
    segment_pattern = re.compile(f"(?:I*[DKR]){{1,{segment_size}}}(?:I+$)?")

    def split_audit(audit: str) -> list[tuple]:
        edits = segment_pattern.findall(audit)
        cumulative_turns = list(
            accumulate(len(part) - part.count("D") for part in edits)
        )
        return [
            (i, part, cumulative_turns[-1] - cumulative_turns[i])
            for i, part in enumerate(edits)
        ]

    @arrow_udf("array<struct<segment: bigint, edits: string, after: bigint>>")
    def split_audit_udf(audits: pa.Array) -> pa.Array:
        return pa.array(map(split_audit, audits.to_pylist()), pa.list_(entry_type))

    return split_audit_udf("audit")


def _apply_edits(turns: Column, edits: Column, n_turns_after: Column) -> Column:
    """Return the repaired turns. Roles alternate backward from the final assistant turn."""
    output_edits = translate(edits, "D", "")
    input_edits = translate(edits, "I", "")

    def char_at(string: Column, index: Column) -> Column:
        return substr(string, index + 1, lit(1))

    def build_turn(retained_turns: Column, edit: Column, index: Column) -> Column:
        row = when(
            edit != "I",
            get(retained_turns, length(translate(left(output_edits, index), "I", ""))),
        )
        expected_role = when(
            (length(output_edits) + n_turns_after - index) % 2 == 0, "user"
        ).otherwise("assistant")
        return struct(
            when(edit == "K", row.role).otherwise(expected_role).alias("role"),
            coalesce(row.text, lit("")).alias("text"),
            edit.alias("edit"),
            row.turn.alias("turn"),
        )

    return let(
        F.filter(turns, lambda _, index: char_at(input_edits, index) != "D"),
        lambda retained_turns: transform(
            regexp_extract_all(output_edits, lit("."), 0),
            lambda edit, index: build_turn(retained_turns, edit, index),
        ),
    )


def _build_report(parses: DataFrame, rows: DataFrame) -> DataFrame:
    def count_matches(col_name: str, pattern: str) -> Column:
        return regexp_count(col_name, lit(pattern)).cast("bigint")

    span = F.max("turn.turn").cast("decimal(20)") - F.min("turn.turn") + 1
    gaps = zeroifnull(span - count_distinct("turn.turn")).try_cast("bigint")
    return parses.join(rows.groupBy("key").agg(gaps.alias("gaps")), "key").select(
        "key.conv_id",
        "gaps",
        count_matches("faults", BLANK).alias("blank"),
        count_matches("faults", DUPLICATE).alias("duplicate"),
        count_matches("faults", TRUNCATED).alias("truncated"),
        count_matches(
            "initials", f"(?!{'|'.join(VALID_ROLE_TRANSITIONS)}).(?=.)"
        ).alias("illegal"),
        "cost",
        "audit",
    )
