"""Document quality filtering with a human-readable decision list learned from labels.

Two fixed base rules apply first: too few words, and too many words in repeated passages. The learned
rules follow in order, and all compile to one Spark ``CASE`` expression over the text statistics.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when, xxhash64

from reelrank.llm.expressions import compute_once, let, text_or_empty
from reelrank.llm.labels import with_sampled_labels
from reelrank.llm.rule_learning import Rule, learn_rules
from reelrank.llm.text_statistics import FEATURES, feature, text_statistics

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def fit_decision_list(
    docs: DataFrame, labels: DataFrame, max_labels: int = 20_000
) -> list[Rule]:
    """Learn rules that predict ``quality`` 0 from a sample of up to ``max_labels`` labelled documents.

    Documents that fail a base rule are excluded. Examples are deduplicated by statistics and label
    so that duplicates cannot inflate a rule's support. Returns an empty list if there are too few
    bad examples.
    """
    labelled = with_sampled_labels(docs, labels, max_labels).dropna(subset="is_good")
    statistics = col("statistics")
    is_bad = expr("NOT is_good AS is_bad")
    examples = (
        labelled.select(is_bad, compute_once(statistics=text_statistics(col("text"))))
        .filter(_first_failed_base_rule(statistics).isNull())
        .select("is_bad", *(feature(statistics, name).alias(name) for name in FEATURES))
        .distinct()
    )
    # Enforce the limit even when many texts share a labelled id.
    rows = examples.orderBy(xxhash64(*FEATURES), "is_bad").limit(max_labels).collect()
    targets, *feature_columns = np.array(rows, float).reshape(-1, 1 + len(FEATURES)).T
    return learn_rules(dict(zip(FEATURES, feature_columns)), targets > 0)


def first_failed_rule(rules: Sequence[Rule], statistics: Column) -> Column:
    """Return the description of the first rule that rejects a text statistics struct, or null."""
    case_expr = _first_failed_base_rule(statistics)
    for rule in rules:
        predicates = (
            cond.holds(feature(statistics, cond.feature)) for cond in rule.conditions
        )
        case_expr = case_expr.when(reduce(and_, predicates), str(rule))
    return case_expr


def evaluate_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``doc_id``, the text statistics, ``base_failed``, ``kept`` and ``rule`` for each row.

    ``base_failed`` is true if a base rule rejects the text, which includes all null and empty
    texts. ``rule`` describes the first rule that rejects it. Rows are evaluated independently,
    regardless of id. Long texts are not truncated, at the cost of sorting their windows. Other
    columns are ignored, and empty input returns no rows.
    """
    statistics = col("statistics")
    failed_rule = first_failed_rule(rules, statistics)
    return docs.select(
        "doc_id", compute_once(statistics=text_statistics(text_or_empty()))
    ).select(
        "doc_id",
        "statistics.*",
        _first_failed_base_rule(statistics).isNotNull().alias("base_failed"),
        failed_rule.isNull().alias("kept"),
        failed_rule.alias("rule"),
    )


def filter_by_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that ``evaluate_rules`` marks as ``kept``, unchanged and without a shuffle."""
    failed_rule = let(
        text_statistics(text_or_empty()),
        lambda statistics: first_failed_rule(rules, statistics),
    )
    return docs.filter(failed_rule.isNull())


def _first_failed_base_rule(statistics: Column) -> Column:
    n_words = statistics["n_words"]
    n_repeated = statistics["n_repeat_words"]
    return when(n_words < MIN_WORDS, f"n_words < {MIN_WORDS}").when(
        100 * n_repeated > MAX_REPEATED_PERCENT * n_words,
        f"repeated_word_share > {MAX_REPEATED_PERCENT / 100}",
    )
