"""Formats conversations for fine-tuning and parses them back, using only Spark expressions.

    <s>[SYS]Be brief.[/SYS][INST]Hello[TURN]Anyone there?[/INST][REPLY]Yes.</s>

Consecutive turns with the same role are merged into one message, separated by ``[TURN]``. Roles
other than system, user and assistant are written as ``[ROLE]tool[TURN]...[/ROLE]``. A control
string inside a text is escaped by inserting a backslash after its first character, in addition to
any already there. This prevents turn injection and is reversible. All other text is unchanged.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from reelrank.llm.expressions import compute_once, let, index_range, text_or_empty
from reelrank.llm.segments import split_into_segments, group_by_segment

BEGIN, NEXT_TURN = "<s>", "[TURN]"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
DEFAULT_ROLE_MARKERS = ("[ROLE]", "[/ROLE]")
TRAINED_ROLE = "assistant"

_OPENERS, _CLOSERS = zip(*ROLE_MARKERS.values(), DEFAULT_ROLE_MARKERS)
CONTROL_STRINGS = (BEGIN, NEXT_TURN, *_OPENERS, *_CLOSERS)
_ADJACENT_ROLE_COLUMNS = ("role_before", "role_after")
_CONTROL_SUFFIX_PATTERN = (
    r"\\*+(?:" + "|".join(re.escape(control[1:]) for control in CONTROL_STRINGS) + ")"
)


def escape(text: Column) -> Column:
    """Escape every control string in the text."""
    return regexp_replace(text, rf"([<\[])(?={_CONTROL_SUFFIX_PATTERN})", r"$1\\")


def unescape(text: Column) -> Column:
    """Restore text escaped by ``escape``."""
    return regexp_replace(text, rf"([<\[])\\(?={_CONTROL_SUFFIX_PATTERN})", "$1")


def format_conversations(turns: DataFrame, turns_per_segment: int = 512) -> DataFrame:
    """Apply the chat template to ``(conv_id, turn, role, text)`` rows, ordered by ``turn``.

    The result has ``conv_id``, ``formatted``, ``loss_spans`` and ``n_messages``. A span holds the
    zero-based ``start`` and the ``length``, in code points, of an assistant text in ``formatted``.
    Each conversation produces one row unless it exceeds ``turns_per_segment`` turns. It is then
    split into ``n_segments`` rows, indexed from 0 by ``segment``, so that no task collects an
    unbounded conversation. Concatenating the segments' texts and summing their message counts gives
    the same result as formatting the conversation unsplit.

    A null role or text is treated as empty. Rows with a null ``turn`` sort last, ties are broken by
    role and text, and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation.
    Long texts are never split or truncated. Other columns are ignored, and empty input produces an
    empty result.
    """
    fields = (
        isnull("turn"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    keyed_turns = turns.select(
        struct("conv_id").alias("key"), struct(*fields).alias("turn")
    )
    segment_cols = ["conv_id", "segment", "n_segments"]
    segments = _build_segments(keyed_turns, turns_per_segment).select(
        "*", "key.conv_id"
    )
    merged = segments.select(
        *segment_cols,
        *_ADJACENT_ROLE_COLUMNS,
        compute_once(messages=_merge_adjacent_turns(col("turns"))),
    )
    pieces = flatten(transform("messages", _pieces))
    is_continuation = col("messages")[0].role.eqNullSafe(col("role_before")).cast("int")
    return merged.select("*", compute_once(pieces=pieces)).select(
        *segment_cols,
        _concatenate(col("pieces")).alias("formatted"),
        _loss_spans(col("pieces")).alias("loss_spans"),
        (size("messages") - is_continuation).alias("n_messages"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a complete formatted conversation into an array of its ``(role, text)`` turns."""

    def parse_message(message: Column) -> Column:
        opener = regexp_extract(message, f"^(?:{_regex_alternation(_OPENERS)})", 0)
        role_prefixes = {
            marker: role + NEXT_TURN for role, (marker, _) in ROLE_MARKERS.items()
        }
        content = substr(message, F.length(opener) + 1)
        body = concat(_map_values(opener, role_prefixes, lit("")), content)
        return let(
            transform(F.split(body, re.escape(NEXT_TURN)), unescape),
            lambda parts: transform(
                F.slice(parts, 2, size(parts)),
                lambda text: struct(parts[0].alias("role"), text.alias("text")),
            ),
        )

    messages = F.split(
        substr(formatted, lit(len(BEGIN) + 1)), _regex_alternation(_CLOSERS)
    )
    return flatten(transform(array_remove(messages, ""), parse_message))


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the texts covered by a segment's loss spans."""
    return transform(
        loss_spans,
        lambda span: unescape(substr(formatted, span.start + 1, span.length)),
    )


def _build_segments(keyed_turns: DataFrame, segment_size: int) -> DataFrame:
    """Collect each segment's sorted ``turns`` and the roles of the turns just before and after."""
    split = split_into_segments(keyed_turns, segment_size)
    unsplit_df = group_by_segment(split.whole).withColumns(
        dict.fromkeys(_ADJACENT_ROLE_COLUMNS, lit(None).cast("string"))
    )
    if split.long is None:
        return unsplit_df
    next_turn_segment, prev_turn_segment = (
        f"(position + {step}) div {segment_size}" for step in (1, -1)
    )
    stack_expr = f"stack(2, {next_turn_segment}, turn.role, NULL, {prev_turn_segment}, NULL, turn.role)"
    adjacent_roles = (
        split.long.selectExpr(
            "key", "segment AS own", f"{stack_expr} AS (segment, before, after)"
        )
        .filter("segment != own")
        .groupBy("key", "segment")
        .agg(F.max("before").alias("role_before"), F.max("after").alias("role_after"))
    )
    return unsplit_df.unionByName(
        group_by_segment(split.long).join(adjacent_roles, ["key", "segment"])
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into ``(role, texts)`` messages."""

    def append_message_start(starts: Column, index: Column) -> Column:
        is_same_role = turns[index].role == turns[element_at(starts, -1)].role
        return when(is_same_role, starts).otherwise(array_append(starts, index))

    def build_messages(starts: Column) -> Column:
        ends = array_append(F.slice(starts, 2, size(starts)), size(turns))
        return zip_with(
            starts,
            ends,
            lambda start, end: struct(
                turns[start].role.alias("role"),
                F.slice(turns, start + 1, end - start).text.alias("texts"),
            ),
        )

    return aggregate(
        index_range(size(turns)), array(lit(0)), append_message_start, build_messages
    )


def _pieces(message: Column, number: Column) -> Column:
    """Return each escaped text of a message with the markers ``before`` and ``after`` it."""
    default_opener = concat(
        lit(DEFAULT_ROLE_MARKERS[0]), escape(message.role), lit(NEXT_TURN)
    )
    opener = _map_values(
        message.role, dict(zip(ROLE_MARKERS, _OPENERS)), default_opener
    )
    closer = _map_values(
        message.role, dict(zip(ROLE_MARKERS, _CLOSERS)), lit(DEFAULT_ROLE_MARKERS[1])
    )
    is_first = number == 0
    is_last = number == size("messages") - 1
    opener = when(is_first & (message.role == col("role_before")), NEXT_TURN).otherwise(
        opener
    )
    closer = when(is_last & (message.role == col("role_after")), "").otherwise(closer)
    return transform(
        message.texts,
        lambda text, index: struct(
            when(index == 0, opener).otherwise(NEXT_TURN).alias("before"),
            escape(text).alias("text"),
            when(index == size(message.texts) - 1, closer).otherwise("").alias("after"),
            (message.role == TRAINED_ROLE).alias("is_trained"),
        ),
    )


def _begin_marker() -> Column:
    return when(col("segment") == 0, BEGIN).otherwise("")


def _concatenate(pieces: Column) -> Column:
    strings = transform(
        pieces, lambda piece: concat(piece.before, piece.text, piece.after)
    )
    return concat_ws("", _begin_marker(), strings)


def _loss_spans(pieces: Column) -> Column:
    def accumulate_spans(acc: Column, piece: Column) -> Column:
        start = acc.end + F.length(piece.before)
        length = F.length(piece.text)
        span = struct(start.alias("start"), length.alias("length"))
        spans = when(piece.is_trained, array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return struct(
            (start + length + F.length(piece.after)).alias("end"), spans.alias("spans")
        )

    empty_spans = array().cast("array<struct<start: int, length: int>>")
    initial = struct(F.length(_begin_marker()).alias("end"), empty_spans.alias("spans"))
    return aggregate(pieces, initial, accumulate_spans).spans


def _map_values(value: Column, mapping: dict[str, str], default: Column) -> Column:
    return coalesce(*(when(value == old, new) for old, new in mapping.items()), default)


def _regex_alternation(strings: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, strings))
