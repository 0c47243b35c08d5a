"""Test the hidden Markov model against brute-force path enumeration and its scores against SQL."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from reelrank.llm import lm_scoring, queries
from reelrank.llm.batches import lengths_to_offsets
from reelrank.llm.hidden_markov import HiddenMarkovModel
from tests.llm.support import (
    documents,
    generate_text,
    run_sql_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

SEQUENCES = [[0, 1], [3], [2, 2, 0, 1, 3], [1, 0, 1]]
BILINGUAL_ROWS = [
    (i, generate_text(i, 40, "ka lo mi" if i % 2 else "zu pe wy")) for i in range(60)
]


def enumerate_state_paths(model, symbols):
    """Yield every state path with its joint probability."""
    for path in product(range(len(model.start)), repeat=len(symbols)):
        transition_prob = np.prod(
            [model.transition[state_pair] for state_pair in pairwise(path)]
        )
        yield path, model.start[path[0]] * transition_prob * model.emission[
            symbols, path
        ].prod()


def test_likelihoods_and_expected_counts_match_brute_force():
    dirichlet = np.random.default_rng(0).dirichlet
    model = HiddenMarkovModel(
        dirichlet([1] * 3), dirichlet([1] * 3, 3), dirichlet([1] * 4, 3).T.copy()
    )
    likelihoods = [
        sum(prob for _, prob in enumerate_state_paths(model, symbols))
        for symbols in SEQUENCES
    ]
    expected = np.zeros((2 + 3 + 4, 3))
    expected[0] = np.log(likelihoods).sum()
    for symbols, likelihood in zip(SEQUENCES, likelihoods):
        for path, prob in enumerate_state_paths(model, symbols):
            np.add.at(
                expected,
                ([1, *(2 + state for state in path[:-1])], path),
                prob / likelihood,
            )
            np.add.at(expected, (5 + np.array(symbols), path), prob / likelihood)
    packed = np.concatenate(SEQUENCES), lengths_to_offsets(list(map(len, SEQUENCES)))
    assert_allclose(model.log10_likelihoods(*packed), np.log10(likelihoods))
    assert_allclose(model.expected_counts(*packed), expected)


def test_training_improves_monotonically_and_is_independent_of_partitioning(spark):
    docs = documents(spark, BILINGUAL_ROWS)
    single_partition, multi_partition = (
        lm_scoring.fit_language_model(docs.repartition(n), n_states=4) for n in (1, 5)
    )
    assert (np.diff(single_partition.training_curve) > 0).all()
    assert_allclose(
        single_partition.states.transition, multi_partition.states.transition, atol=1e-4
    )


@pytest.mark.parametrize("n_common", [2**18, 5])
def test_scores_match_forward_algorithm(spark, monkeypatch, n_common):
    monkeypatch.setattr(lm_scoring, "MAX_COMMON_WORDS", n_common)
    model = lm_scoring.fit_language_model(
        documents(spark, BILINGUAL_ROWS), n_states=3, max_passes=3
    )
    counts = Counter(word for _, text in BILINGUAL_ROWS for word in [*text.split(), ""])

    def look_up_symbols(words):
        return model.common.look_up(pa.array(words))[0]

    symbol_mass = np.bincount(
        look_up_symbols(list(counts)), [n + 1 for n in counts.values()]
    )
    symbol_mass[1 : lm_scoring.N_SPELLING_SYMBOLS] += 1
    assert_allclose(model.symbol_mass, symbol_mass)

    def log10_probability(text):
        words = [*text.lower().split(), ""]
        state_probs = model.states.start.astype(float)
        for word, symbol in zip(words, look_up_symbols(words)):
            state_probs = (
                state_probs
                * model.states.emission[symbol]
                * (counts[word] + 1)
                / symbol_mass[symbol]
            )
            state_probs = state_probs @ model.states.transition
        return np.log10(state_probs.sum())

    texts = ["", "KA unheard ka", generate_text(99, 30, "ka lo zu")]
    docs = with_clashing_columns(documents(spark, enumerate(texts)))
    _, scores = zip(
        *collect_sorted_rows(lm_scoring.score_documents(model, docs), "doc_id", "score")
    )
    assert_allclose(scores, list(map(log10_probability, texts)), rtol=1e-5)


def test_uncapped_vocabulary_assigns_unique_symbol_to_each_frequent_word(spark):
    words = [f"w{i}" for i in range(70_000)]
    texts = [" ".join(words[i : i + 100]) for i in range(0, 70_000, 100)]
    docs = documents(spark, enumerate(texts * lm_scoring.MIN_SYMBOL_COUNT))
    model = lm_scoring.fit_language_model(
        docs, n_states=2, max_passes=2, word_symbols=None
    )
    symbols, _ = model.common.look_up(pa.array(words))
    assert sorted(symbols - lm_scoring.N_SPELLING_SYMBOLS) == list(range(70_000))
    assert_allclose(model.states.emission[symbols].mean(axis=1), 1 / 70_700, rtol=0.2)


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = lm_scoring.fit_language_model(documents(spark, []))
    row = lm_scoring.score_documents(model, documents(spark, [(1, "a b")])).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert -np.inf < row.score < 0


@pytest.mark.parametrize("tables", ["sample", "odd_texts"])
def test_baseline_matches_sql_and_model_outperforms_it_on_held_out_texts(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    actual = collect_sorted_rows(queries.language_model_scores(spark, folder))
    expected = run_sql_rows("unigram_scores", folder)
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert_allclose([row[5] for row in actual], [row[5] for row in expected], rtol=1e-9)
    assert all(-np.inf < row[6] < 0 for row in actual)
    if tables == "sample":
        base_scores, model_scores = np.array([row[5:7] for row in actual if row[1]]).T
        assert (
            model_scores.sum() > 0.92 * base_scores.sum()
            and np.mean(model_scores > base_scores) > 0.95
        )
