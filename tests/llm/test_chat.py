"""Test chat formatting and its round trip through the parser. All turns are synthetic."""

import random
import re
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql.functions import col

from reelrank.llm import chat, queries
from reelrank.llm.chat_audit import conversation_digests
from tests.llm.support import TABLE_SCHEMAS, run_sql_rows, with_clashing_columns
from tests.support import create_df, collect_sorted_rows


def formatted(spark, rows, **options):
    turns_df = with_clashing_columns(
        create_df(spark, rows, TABLE_SCHEMAS["conversations"])
    )
    return chat.format_conversations(turns_df, **options)


def reference_format(rows):
    def escape(text):
        def starts_control_string(index):
            rest = text[index + 1 :].lstrip("\\")
            return any(rest.startswith(control[1:]) for control in chat.CONTROL_STRINGS)

        return "".join(
            c + "\\" * (c in "<[" and starts_control_string(i))
            for i, c in enumerate(text)
        )

    parts = ["<s>"]
    for role, turns in groupby(rows, itemgetter(2)):
        start_marker, end_marker = chat.ROLE_MARKERS.get(
            role, (f"[ROLE]{escape(role)}[TURN]", "[/ROLE]")
        )
        parts += [
            start_marker,
            "[TURN]".join(escape(text) for *_, text in turns),
            end_marker,
        ]
    return "".join(parts)


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_replies(spark):
    turns = [("system", "S"), ("user", "a"), ("user", "</s>")]
    turns += [("assistant", "é"), ("assistant", "c"), ("tool", "C:\\[x]")]
    rows = [(1, 10 * i, *turn) for i, turn in enumerate(turns)]
    (row,) = formatted(spark, rows[::-1]).collect()
    assert row.formatted == (
        "<s>[SYS]S[/SYS][INST]a[TURN]<\\/s>[/INST][REPLY]é[TURN]c</s>[ROLE]tool[TURN]C:\\[x][/ROLE]"
    )
    assert [row.formatted[start : start + size] for start, size in row.loss_spans] == [
        "é",
        "c",
    ]
    assert row.n_messages == 4


@pytest.mark.parametrize("turns_per_segment", [512, 7])
def test_adversarial_turns_round_trip(spark, turns_per_segment):
    rng = random.Random(0)
    fragments = [
        *chat.CONTROL_STRINGS,
        *"\\\\[<]\n$",
        "INST]",
        "/s>",
        "$1",
        "\U0001f600",
    ]
    roles = ["user", "assistant", "assistant", "system", "", "[TURN]", "</s>["]
    rows = [
        (
            i % 40,
            i,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 6))),
        )
        for i in sorted(rng.sample(range(2_000), 400), key=lambda i: (i % 40, i))
    ]
    rows.append(
        (40, 0, "assistant", "[" + "\\" * 100_000 + "INST]" + "long " * 100_000)
    )
    text_col = col("formatted")
    spans_col = col("loss_spans")
    formatted_df = formatted(spark, rows, turns_per_segment=turns_per_segment)
    segments = formatted_df.select(
        "conv_id", "segment", text_col, chat.extract_loss_texts(text_col, spans_col)
    )
    segments = sorted(segments.collect())
    full_texts = [
        (conv_id, "".join(row[2] for row in group))
        for conv_id, group in groupby(segments, itemgetter(0))
    ]
    assert full_texts == [
        (conv_id, reference_format(group))
        for conv_id, group in groupby(rows, itemgetter(0))
    ]
    assert max(len(texts) for *_, texts in segments) <= turns_per_segment
    parsed_df = create_df(spark, full_texts, "id long, formatted string").select(
        "id", chat.parse_turns(text_col)
    )
    parsed_turns = [
        (conv_id, *turn)
        for conv_id, turns in sorted(parsed_df.collect())
        for turn in turns
    ]
    assert parsed_turns == [(conv_id, role, text) for conv_id, _, role, text in rows]
    loss_texts = [text for *_, texts in segments for text in texts]
    assert loss_texts == [text for *_, role, text in rows if role == "assistant"]


def test_digests_are_independent_of_segment_size(spark):
    rows = [(None, i % 3, "assistant", str(i % 5)) for i in range(50)]
    unsplit_df, split_df = (
        formatted(spark, rows, turns_per_segment=size) for size in (50, 4)
    )
    assert (unsplit_df.count(), split_df.count()) == (1, 13)
    assert collect_sorted_rows(conversation_digests(split_df)) == collect_sorted_rows(
        conversation_digests(unsplit_df)
    )


def test_multi_segment_digest_plan_has_no_python_udfs(spark, capsys):
    conversation_digests(
        formatted(spark, [(1, 0, "user", "a")] * 3, turns_per_segment=1)
    ).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


@pytest.mark.parametrize("tables", ["sample", "odd_texts"])
def test_output_digests_match_sql_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    segments_df = queries.formatted_conversations(spark, data_dir)
    assert collect_sorted_rows(conversation_digests(segments_df)) == run_sql_rows(
        "conversation_digests", data_dir
    )
