"""Test decontamination on synthetic questions, and on the sample against a substring search."""

import re
from itertools import product

import pytest

from reelrank.llm import decontamination, queries, sieve
from tests.llm.support import (
    TABLE_SCHEMAS,
    documents,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_rows, table

QUESTION_TEMPLATE = "{} walks {} {} to visit {} and then {} walks another {} {} to meet {} before lunch is served."
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Ann", "Tom", 3, "miles", "Ann"
)
NUMERIC_TEXT = "Sum 1 2 3 4 5 6 7 8 9 10 11 12 13 14 now"
PASSAGE = generate_text(50, 40)
BENCHMARK = [
    (0, ORIGINAL_QUESTION),
    (1, PASSAGE),
    (2, "why is the sky blue"),
    (3, NUMERIC_TEXT),
    (4, "yes sir"),
]

CASES = {
    "copy": (ORIGINAL_QUESTION, 0),
    "upper case": (ORIGINAL_QUESTION.upper(), 0),
    "title case and other spacing": (ORIGINAL_QUESTION.title().replace(" ", ",\n "), 0),
    "new values": (
        QUESTION_TEMPLATE.format("Zoë", 4.5, "km", "Raj", "Zoë", 4.5, "km", "Raj"),
        0,
    ),
    "number words": (
        QUESTION_TEMPLATE.format("Al", "ten", "m", "Bo", "Al", "ten", "m", "Bo"),
        0,
    ),
    "one name for two": (
        QUESTION_TEMPLATE.format("Al", 7, "km", "Al", "Al", 7, "km", "Al"),
        None,
    ),
    "two names for one": (
        QUESTION_TEMPLATE.format("Al", 7, "km", "Bo", "Cy", 7, "km", "Bo"),
        None,
    ),
    "two numbers for one": (
        QUESTION_TEMPLATE.format("Al", 7, "km", "Bo", "Al", 8, "km", "Bo"),
        None,
    ),
    "wrong kinds": (QUESTION_TEMPLATE.format(1, "Al", "km", 2, 1, "Al", "km", 2), None),
    "thirteen words": (" ".join(PASSAGE.split()[9:22]), 1),
    "twelve words": (" ".join(PASSAGE.split()[9:21]), None),
    "an inserted word": (
        " ".join([*PASSAGE.split()[:10], "um", *PASSAGE.split()[10:20]]),
        1,
    ),
    "short item": ("Why is the sky blue?", 2),
    "the same figures": (NUMERIC_TEXT, 3),
    "other figures": ("Row 21 22 23 24 25 26 27 28 29 30 31 32 33 34 now", None),
    "too short to tell": ("yes sir", None),
}


@pytest.mark.parametrize("sieve_bits", [sieve.SIEVE_BITS, 1])
def test_detects_copies_and_consistent_substitutions(
    spark, monkeypatch, setting, sieve_bits
):
    monkeypatch.setattr(sieve, "SIEVE_BITS", sieve_bits)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        (name, f"{generate_text(7)} xx {text} xx") for name, (text, _) in CASES.items()
    ]
    docs_df = create_df(spark, rows, "doc_id string, text string")
    leaks = decontamination.find_leaks(
        docs_df, create_df(spark, BENCHMARK, TABLE_SCHEMAS["benchmark"])
    ).collect()
    expected = [
        (name, item_id) for name, (_, item_id) in CASES.items() if item_id is not None
    ]
    assert sorted((leak.doc_id, leak.item_id) for leak in leaks) == sorted(expected)
    changed = {
        leak.doc_id: (leak.share, leak.n_changed) for leak in leaks if leak.n_changed
    }
    assert changed == {"new values": (1, 8), "number words": (1, 8)}


def test_allows_pronouns_and_plurals_to_agree_with_substituted_values(spark):
    template = (
        "{} cuts {} off {} rope and a friend hands {} another {} so how much has {} now"
    )
    item = template.format("Ann", "2 yards", "her", "her", "3 yards", "she")
    lengths = [("1 meter", "5 meters"), ("4 feet", "1 foot"), ("1 inch", "9 inches")]
    lengths += [("1 meter", "5 hours")]
    texts = [
        template.format("Raj", removed, "his", "him", added, "he")
        for removed, added in lengths
    ]
    benchmark_df = create_df(spark, [(0, item)], TABLE_SCHEMAS["benchmark"])
    leaks_df = decontamination.find_leaks(
        documents(spark, enumerate(texts)), benchmark_df
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "share") == [(0, 1), (1, 1), (2, 1)]


def test_detects_short_items_and_requires_full_text_match_for_shortest(spark):
    benchmark_df = create_df(
        spark,
        [(0, "Who wrote Hamlet?"), (1, "Define entropy")],
        TABLE_SCHEMAS["benchmark"],
    )
    texts = ["Who wrote Hamlet?", "So who wrote Hamlet, then?", "Who wrote Emma?"]
    texts += ["Define entropy.", "We define entropy as follows."]
    leaks_df = decontamination.find_leaks(
        documents(spark, enumerate(texts)), benchmark_df
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [
        (0, 0),
        (1, 0),
        (3, 1),
    ]


def test_detects_multi_word_substitutions_matched_by_regex_reference(spark):
    template = (
        "{} has {} apples and gives {} apples to {}. How many apples does {} have left?"
    )
    names = ["Al", "Mary Jane", "Li Wei", "Jean-Luc"]
    numbers = ["7", "twenty five", "forty-two"]
    name_regex = "|".join(names)
    number_regex = "|".join(numbers)
    slots = (
        f"({name_regex})",
        f"(?:{number_regex})",
        f"(?:{number_regex})",
        rf"(?!\1)(?:{name_regex})",
        r"\1",
    )
    slot_values = product(names, numbers, numbers[:2], names, names)
    texts = [
        f"{generate_text(i, 9)}. {template.format(*values)} Ok."
        for i, values in enumerate(slot_values)
    ]
    expected_ids = [
        i for i, text in enumerate(texts) if re.search(template.format(*slots), text)
    ]
    items = [
        template.format(name, 3, "two hundred", "Ann", name)
        for name in ("Tom", "Tom Lee")
    ]
    benchmark_df = create_df(spark, enumerate(items), TABLE_SCHEMAS["benchmark"])
    leaks_df = decontamination.find_leaks(
        documents(spark, enumerate(texts)), benchmark_df
    )
    actual = collect_sorted_rows(leaks_df.filter("share = 1"), "doc_id", "item_id")
    assert len(expected_ids) == 72 and set(actual) >= set(
        product(expected_ids, range(2))
    )
    assert len({doc_id for doc_id, _ in actual}) - len(expected_ids) < 0.1 * len(texts)


def test_detects_items_in_scripts_without_spaces(spark):
    # Synthetic questions, embedded in the surrounding text without a delimiter.
    items = [
        "为什么天空在白天是蓝色的",
        "コーヒーはどこの国で作られますか",
        "ทำไมท้องฟ้าจึงเป็นสีฟ้า",
    ]
    items += ["Python的列表怎样排序"]
    texts = [
        *(f"他问{item}没有人知道" for item in items),
        "今天的天空很蓝，我们去公园散步。",
    ]
    benchmark_df = create_df(spark, enumerate(items), TABLE_SCHEMAS["benchmark"])
    leaks_df = decontamination.find_leaks(
        documents(spark, enumerate(texts)), benchmark_df
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "share") == [
        (i, i, 1) for i in range(len(items))
    ]


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark):
    long_leak = (40, f"{generate_text(8, 60_000)} {ORIGINAL_QUESTION}")
    docs_df = with_clashing_columns(
        documents(spark, [*edge_case_documents(), long_leak])
    )
    items = [
        (0, ORIGINAL_QUESTION),
        (None, generate_text(4, 20)),
        (1, generate_text(2, 20)),
        (1, generate_text(2, 20)),
        (2, None),
    ]
    items += [(3, "absent " * n_words) for n_words in (5, 6, 7)]
    benchmark_df = with_clashing_columns(
        create_df(spark, items, TABLE_SCHEMAS["benchmark"])
    )
    report = collect_sorted_rows(
        decontamination.build_contamination_report(docs_df, benchmark_df)
    )
    assert len(report) == docs_df.count()
    flagged = [
        (doc_id, n_items, item_id)
        for doc_id, contaminated, n_items, item_id, *_ in report
        if contaminated
    ]
    assert flagged == [(None, 1, None), (20, 1, 1), (20, 1, 1), (40, 1, 0)]

    clean_df = decontamination.decontaminate(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes and clean_df.count() == len(report) - len(
        flagged
    )
    assert decontamination.decontaminate(
        docs_df, benchmark_df.filter("false")
    ).count() == len(report)


def test_sample_contamination_matches_substring_search(spark, sample):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = table(sample, "benchmark").text.map(normalize)
    docs = table(sample, "documents")
    expected_flags = [
        any(item in text for item in items) for text in docs.text.map(normalize)
    ]
    actual = collect_sorted_rows(
        queries.benchmark_contamination(spark, sample), "doc_id", "contaminated"
    )
    assert any(expected_flags) and actual == sorted(zip(docs.doc_id, expected_flags))
