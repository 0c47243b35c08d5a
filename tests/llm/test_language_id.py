"""Test Kneser-Ney models against the textbook recursion and predictions on held-out accuracy."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import kneser_ney, language_id, queries
from tests.llm.support import (
    documents,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows, table

# Synthetic languages, each defined by its syllables.
LANGUAGE_SYLLABLES = {"aa": "ka lo mi nu", "bb": "щу пе ды жё"}
TRAINING_ROWS = [
    (i, generate_text(i, 50, LANGUAGE_SYLLABLES[lang]), lang)
    for i, lang in enumerate([*LANGUAGE_SYLLABLES] * 150)
]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [(None, "zzz zzz", None), (-1, None, "cc"), (-2, "123", "cc")]
    docs = with_clashing_columns(documents(spark, TRAINING_ROWS + invalid_rows))
    return language_id.fit_language_identifier(docs, order=3)


def trigrams(text):
    padded = f"  {text} "
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / kneser_ney.ALPHABET_SIZE
    lower_order_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    context_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(count) for count in (1, 2))
    discount = (n1 + 1) / (n1 + 2 * n2 + 2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def test_cross_entropies_match_reference_recursion(identifier):
    raw_to_normalized = {"Kalo, 42 MI!": "kalo mi", "ЩУка  q": "щука q"}
    ngrams = kneser_ney.extract_ngrams(pa.array(list(raw_to_normalized)), 3)
    for lang, actual in zip(
        LANGUAGE_SYLLABLES,
        kneser_ney.compute_cross_entropies(ngrams, identifier.models).T,
    ):
        counts = Counter(
            g
            for _, text, doc_lang in TRAINING_ROWS
            if doc_lang == lang
            for g in trigrams(text)
        )
        probabilities = [
            [reference_probability(counts, g) for g in trigrams(t)]
            for t in raw_to_normalized.values()
        ]
        assert actual == pytest.approx([-np.log2(row).mean() for row in probabilities])


def test_pruned_model_probabilities_sum_to_one(spark):
    pruned = language_id.fit_language_identifier(
        documents(spark, TRAINING_ROWS), order=3, max_ngrams=40
    )
    assert sum(len(model.direct.hashes) for model in pruned.models) <= 40
    indices = np.arange(kneser_ney.ALPHABET_SIZE + 1)
    code_points = np.column_stack(
        np.broadcast_arrays(ord("k"), ord("a"), indices[:-1])
    ).astype("<u4")
    cross_entropies = kneser_ney.compute_cross_entropies(
        kneser_ney.NGrams(code_points, indices[:-1], indices), pruned.models
    )
    assert (2**-cross_entropies).sum(axis=0) == pytest.approx([1, 1])


@pytest.mark.parametrize("max_ngrams", [1, 40])
def test_memory_limit_does_not_change_predictions(spark, identifier, max_ngrams):
    training_df = documents(spark, TRAINING_ROWS)
    pruned = language_id.fit_language_identifier(
        training_df, order=3, max_ngrams=max_ngrams
    )
    assert pruned.limits == pytest.approx(identifier.limits)
    texts = [text for _, text, _ in TRAINING_ROWS[:4] + edge_case_documents()]
    docs = documents(spark, enumerate(texts))
    actual, expected = (
        collect_sorted_rows(language_id.identify_languages(model, docs))
        for model in (pruned, identifier)
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_rejects_unknown_languages_and_marks_texts_without_letters_undetermined(
    spark, identifier
):
    known_language_texts = [
        generate_text(-1, 50, syllables) for syllables in LANGUAGE_SYLLABLES.values()
    ]
    docs = documents(
        spark,
        enumerate(
            [
                *known_language_texts,
                generate_text(0, 50, "ak ol zz"),
                None,
                "",
                "12 ?! \u0301",
            ]
        ),
    )
    predictions = collect_sorted_rows(language_id.identify_languages(identifier, docs))
    assert [(lang, rejected) for _, lang, _, _, rejected in predictions] == [
        *(("aa", False), ("bb", False), ("aa", True)),
        *[("und", True)] * 3,
    ]
    assert [round(score) for _, _, score, *_ in predictions] == [1, 1, 1, 0, 0, 0]


def test_returns_prediction_for_every_edge_case_row(spark, identifier):
    docs = with_clashing_columns(documents(spark, edge_case_documents()))
    predictions = language_id.identify_languages(identifier, docs).toPandas()
    assert len(predictions) == docs.count() and predictions.score.between(0, 1).all()


def test_scores_long_texts_in_full_and_duplicate_rows_consistently(spark, identifier):
    long_text = f"{generate_text(0, 5_000, LANGUAGE_SYLLABLES['aa'])} {generate_text(0, 50_000, LANGUAGE_SYLLABLES['bb'])}"
    short_text = generate_text(1, 20, LANGUAGE_SYLLABLES["aa"])
    docs = documents(
        spark, [(None, short_text), (1, short_text), (1, short_text), (2, long_text)]
    )
    predictions = collect_sorted_rows(language_id.identify_languages(identifier, docs))
    assert [row[:2] for row in predictions] == [
        (None, "aa"),
        (1, "aa"),
        (1, "aa"),
        (2, "bb"),
    ]
    assert [row[1:] for row in predictions[:2]] == [
        pytest.approx(predictions[2][1:])
    ] * 2


@pytest.mark.parametrize(
    ("training", "expected"),
    [([], ("und", 0)), ([(1, "same", "yy"), (2, "same", "xx")], ("xx", 0.5))],
)
def test_handles_empty_training_set_and_tied_languages(spark, training, expected):
    model = language_id.fit_language_identifier(documents(spark, training))
    predictions = language_id.identify_languages(model, documents(spark, [(1, "some")]))
    assert collect_sorted_rows(predictions, "lang_pred", "score") == [expected]


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample):
    predictions = (
        queries.language_predictions(spark, sample)
        .toPandas()
        .merge(table(sample, "documents"))
    )
    held_out = predictions[predictions.held_out]
    accuracy = (held_out.lang_pred == held_out.lang).mean()
    assert accuracy > 0.98 and abs(held_out.score.mean() - accuracy) < 0.03
    assert held_out.rejected.mean() < 0.05
