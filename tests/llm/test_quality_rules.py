"""Test statistics and learned rules against SQL, plain Python, known rules and held-out labels."""

from dataclasses import astuple

import numpy as np
import pytest

from reelrank.llm import quality_rules, queries
from reelrank.llm.rule_learning import Condition, Rule, learn_rules
from tests.llm import plain_rules
from tests.llm.support import (
    TABLE_SCHEMAS,
    documents,
    edge_case_documents,
    generate_text,
    run_sql_rows,
    with_clashing_columns,
)
from tests.support import data_folder, create_df, collect_sorted_rows, table


@pytest.mark.parametrize("tables", ["sample", "odd_texts"])
def test_statistics_match_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    actual = collect_sorted_rows(queries.quality_rule_verdicts(spark, folder))
    assert [row[:7] for row in actual] == run_sql_rows("base_text_statistics", folder)
    assert not any(base_failed and kept for *_, base_failed, kept, _ in actual)


def test_statistics_match_worked_example(spark):
    text = "a b c d e f g h\n\nX# 7\n \na b c d e f g h\n\n" + "z " * 9
    row = quality_rules.evaluate_rules(documents(spark, [(1, text)]), []).first()
    assert row[1:12] == (27, 28, 1, 1, 25, 4, 11, 8, 1, 1, 1)
    assert (row.base_failed, row.kept, row.rule) == (
        True,
        False,
        "repeated_word_share > 0.3",
    )


def test_all_statistics_match_python_reference(spark):
    texts = [
        *table(data_folder("sf0.001"), "documents").text,
        *(row[1] for row in edge_case_documents()),
    ]
    expected = [plain_rules.statistics(text) for text in texts]
    evaluated_df = quality_rules.evaluate_rules(documents(spark, enumerate(texts)), [])
    assert collect_sorted_rows(evaluated_df, "doc_id", *expected[0]) == [
        (i, *counts.values()) for i, counts in enumerate(expected)
    ]


@pytest.mark.parametrize("seed", range(5))
def test_learned_rules_match_exhaustive_threshold_search(seed):
    rng = np.random.default_rng(seed)
    x, y, z = rng.integers(0, 9, (3, 400)).astype(float)
    is_bad = (((x > 5) & (y < 4)) | (z > 7)) ^ (rng.random(400) < 0.05)
    features = {"x": x, "y": y, "z": z}
    examples = [
        dict(zip([*features, "is_bad"], row)) for row in zip(x, y, z, is_bad.tolist())
    ]
    actual = [
        ([astuple(condition) for condition in rule.conditions], rule.n_bad, rule.n_good)
        for rule in learn_rules(features, is_bad)
    ]
    assert actual and actual == plain_rules.fit_decision_list(examples, features)


def test_recovers_known_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)
    x, y, z, noise = rng.random((4, 6_000))
    is_bad = ((x > 0.6) & (y <= 0.5)) | (z > 0.9)
    is_bad ^= rng.random(6_000) < 0.02
    actual = [
        sorted(
            (condition.feature, condition.is_above, round(condition.threshold, 1))
            for condition in rule.conditions
        )
        for rule in learn_rules({"x": x, "y": y, "z": z, "noise": noise}, is_bad)
    ]
    assert sorted(actual) == [[("x", True, 0.6), ("y", False, 0.5)], [("z", True, 0.9)]]


@pytest.mark.parametrize("bad_share", [0, 0.2, 1])
def test_random_or_constant_labels_produce_no_rules(bad_share):
    x, y, noise = np.random.default_rng(1).random((3, 2_000))
    assert learn_rules({"x": x, "y": y, "flat": 0 * x}, noise < bad_share) == []


def test_rejects_by_first_matching_rule_and_keeps_other_rows_unchanged(spark):
    mostly_upper_case = Condition("upper_case_share", True, 0.5)
    rules = [
        Rule((mostly_upper_case, Condition("n_words", False, 30)), 9, 0),
        Rule((mostly_upper_case,), 9, 0),
    ]
    texts = [
        generate_text(0, 30).upper(),
        generate_text(1).upper(),
        generate_text(2),
        generate_text(2),
        generate_text(3, 19),
        None,
    ]
    docs = with_clashing_columns(documents(spark, enumerate(texts)))
    assert [
        rule
        for _, rule in collect_sorted_rows(
            quality_rules.evaluate_rules(docs, rules), "doc_id", "rule"
        )
    ] == [
        "upper_case_share > 0.5 AND n_words <= 30",
        "upper_case_share > 0.5",
        *(None, None, "n_words < 20", "n_words < 20"),
    ]
    assert quality_rules.filter_by_rules(docs, rules).collect() == docs.collect()[2:4]


def test_rules_generalize_to_held_out_documents(spark, sample):
    docs, labels = (
        queries.read_table(spark, sample, name) for name in ("documents", "labels")
    )
    rules = quality_rules.fit_decision_list(docs, labels.where("doc_id % 2 = 0"))
    evaluated_df = quality_rules.evaluate_rules(docs, rules).where(
        "NOT base_failed AND doc_id % 2 = 1"
    )
    keep_rate = (
        evaluated_df.join(labels, "doc_id").toPandas().groupby("quality").kept.mean()
    )
    assert keep_rate[1] > 0.98 and keep_rate[0] < 0.1
    assert (
        quality_rules.fit_decision_list(
            docs, create_df(spark, [], TABLE_SCHEMAS["labels"])
        )
        == []
    )
