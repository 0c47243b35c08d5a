"""Test conversation repair against a shortest-path reference. All turns are synthetic."""

import random
from itertools import product

import pytest

from reelrank.llm.conversation_repair import (
    repair_conversations,
    compute_repaired_digests,
)
from reelrank.llm.cyk import DOOMED, FOREIGN, START_SYMBOLS, EditCosts, RepairParser
from tests.llm.plain_repair import find_min_cost_repair, build_reference_report
from tests.llm.support import TABLE_SCHEMAS, generate_text, with_clashing_columns
from tests.support import create_df, collect_sorted_rows

ROWS = [(DOOMED, False), *product(["s", "u", "a", FOREIGN], [False, True])]


def best(parser, rows):
    cell = parser.parse([parser.leaf(*row) for row in rows])
    return min(cell[symbol] for symbol in START_SYMBOLS if symbol in cell)


def run_repair(spark, rows, **options):
    turns_df = with_clashing_columns(
        create_df(spark, rows, TABLE_SCHEMAS["conversations"])
    )
    return repair_conversations(turns_df, **options)


def assert_repair_matches_reference(spark, rows, **options):
    repair = run_repair(spark, rows, **options)
    digests = dict(collect_sorted_rows(compute_repaired_digests(repair.segments)))
    actual = {
        conv_id: (*rest, digests[conv_id])
        for conv_id, *rest in collect_sorted_rows(repair.report)
    }
    conv_ids = {row[0] for row in rows}
    assert actual == {
        id_: build_reference_report(row[1:] for row in rows if row[0] == id_)
        for id_ in conv_ids
    }
    return repair


def test_parser_finds_min_cost_and_audit_for_all_short_conversations():
    for rows in (
        rows for length in range(1, 5) for rows in product(ROWS, repeat=length)
    ):
        faults = [
            "blank" if role == DOOMED else "truncated" * is_truncated
            for role, is_truncated in rows
        ]
        turns = [(role, "") for role, _ in rows]
        assert best(RepairParser(), rows) == find_min_cost_repair(turns, faults)[:2]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(0, 1, 1, 0), EditCosts(9, 2, 5, 1)]
)
def test_hierarchical_parse_matches_single_chart_parse(costs):
    rng = random.Random(0)
    for rows in (rng.choices(ROWS, k=length) for length in range(5, 30)):
        assert (
            len({best(RepairParser(costs, width), rows) for width in (2, 3, len(rows))})
            == 1
        )


def test_repairs_example_conversation(spark):
    input_turns = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
    ]
    input_turns += [("assistant", " \t"), ("user", "And then")]
    repair = run_repair(
        spark, [(1, 2 * i, *turn) for i, turn in enumerate(input_turns)]
    )
    assert collect_sorted_rows(repair.report) == [(1, 5, 1, 1, 1, 2, 15, "KKDRDD")]
    ((repaired_turns,),) = collect_sorted_rows(repair.segments, "turns")
    assert [tuple(turn) for turn in repaired_turns] == [
        ("system", "Be brief.", "K", 0),
        ("user", "Hi!", "K", 2),
        ("assistant", "Hello.", "R", 6),
    ]


@pytest.mark.parametrize("turns_per_segment", [1_000, 3])
def test_repair_of_random_corruption_is_independent_of_segment_size(
    spark, turns_per_segment
):
    rng = random.Random(1)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "tool",
        "ünknown",
        "unknown",
        "",
        None,
    ]
    suffixes = ["", ".", "! \n", "?\v", ". ", ". x"]

    def generate_row(conv_id, turn):
        text = rng.choice(
            [
                None,
                " ",
                *[f"{rng.randrange(2 + turn)}{suffix}" for suffix in suffixes] * 2,
            ]
        )
        return (
            conv_id,
            rng.choice([None, turn - 1, *[turn] * 9]),
            rng.choice(roles),
            text,
        )

    lengths = {conv_id: 1 + conv_id % 12 for conv_id in range(120)} | {None: 7, -1: 400}
    rows = [
        generate_row(conv_id, turn)
        for conv_id, length in lengths.items()
        for turn in range(length)
    ]
    repair = assert_repair_matches_reference(
        spark, rows, turns_per_segment=turns_per_segment
    )
    assert repair.segments.filter("conv_id = -1").count() == -(
        -400 // turns_per_segment
    )


def test_handles_long_texts_and_duplicate_rows(spark):
    rows = [
        (1, 0, "user", generate_text(0, 100_000) + "."),
        (1, 1, "assistant", "." + " " * 300_000),
    ]
    rows += [(2, None, None, None), *[(3, 5, "user", "Again.")] * 300]
    assert_repair_matches_reference(spark, rows)


def test_empty_input_returns_no_rows(spark):
    assert_repair_matches_reference(spark, [])
