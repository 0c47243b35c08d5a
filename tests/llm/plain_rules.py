"""Brute-force reference implementations of text statistics and sequential covering."""

import math
import re
import unicodedata
from collections import Counter
from itertools import pairwise


def statistics(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    chars = "".join(words)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    categories = [unicodedata.category(char) for char in chars]
    return {
        "n_words": len(words),
        "word_chars": len(chars),
        "n_symbols": sum(char in "#*$%&|<>" for char in chars),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_distinct_words": len(set(words)),
        "n_echoes": sum(first == second for first, second in pairwise(words)),
        "n_upper": categories.count("Lu"),
        "n_digits": sum(category[0] == "N" for category in categories),
        "n_punctuation": sum(category[0] in "PS" for category in categories),
    }


def fit_decision_list(examples, feature_names):
    """Return ``(conditions, n_bad, n_good)`` per rule, given dicts of features and ``is_bad``."""
    rules = []
    while _count_labels(examples)[0] >= 3:
        rows_by_class = [
            [row for row in examples if row["is_bad"] == label]
            for label in (True, False)
        ]
        pruning_set = [row for rows in rows_by_class for row in rows[2::3]]
        unpruned_rule = _grow_rule(
            [row for rows in rows_by_class for row in rows[::3] + rows[1::3]],
            feature_names,
        )
        prefixes = [unpruned_rule[: length + 1] for length in range(len(unpruned_rule))]
        rule = max(
            prefixes, key=lambda prefix: _rule_margin(prefix, pruning_set), default=[]
        )
        n_bad, n_good = _count_labels([row for row in examples if _covers(rule, row)])
        if (
            not rule
            or _rule_margin(rule, pruning_set) <= 0
            or n_bad < max(3, 0.8 * (n_bad + n_good))
        ):
            break
        rules.append((rule, n_bad, n_good))
        examples = [row for row in examples if not _covers(rule, row)]
    return rules


def _grow_rule(rows, feature_names):
    def foil_gain(condition):
        n_bad, n_good = _count_labels(
            [row for row in rows if _covers([condition], row)]
        )
        base_rate = _count_labels(rows)[0] / len(rows)
        return n_bad and n_bad * math.log2(n_bad / (n_bad + n_good) / base_rate)

    rule = []
    while len(rule) < 4 and all(_count_labels(rows)):
        conditions = [
            (feature, is_above, (first + second) / 2)
            for feature in feature_names
            for is_above in (True, False)
            for first, second in pairwise(
                sorted({row[feature] for row in rows}, reverse=is_above)
            )
        ]
        best = max(conditions, key=foil_gain, default=None)
        if best is None or foil_gain(best) <= 0:
            break
        rule.append(best)
        rows = [row for row in rows if _covers([best], row)]
    return rule


def _covers(rule, row):
    return all(
        (row[feature] > threshold) == is_above for feature, is_above, threshold in rule
    )


def _rule_margin(rule, rows):
    n_bad, n_good = _count_labels([row for row in rows if _covers(rule, row)])
    return n_bad - n_good


def _count_labels(rows):
    n_bad = sum(row["is_bad"] for row in rows)
    return n_bad, len(rows) - n_bad
