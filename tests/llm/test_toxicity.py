"""Test the CRF against brute-force enumeration and toxicity scoring on held-out accuracy.

The insults and all other texts are synthetic test data.
"""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import queries, toxicity
from reelrank.llm.batches import lengths_to_offsets
from reelrank.llm.crf import LinearChainCRF
from reelrank.llm.descent import minimize
from reelrank.llm.span_tagging import Tokens
from tests.llm.support import (
    TABLE_SCHEMAS,
    documents,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import data_folder, create_df, collect_sorted_rows, table

ANNOTATED_SCHEMA = "text string, spans array<struct<start: int, end: int>>"


def annotated(number):
    """Return a text and its toxic spans. Odd-numbered texts contain an insult.

    The second word of a two-word insult is harmless on its own.
    """
    prefix = f"É😀 {generate_text(number, 10)} "
    suffix = f", {generate_text(-number, 8)} turnip {generate_text(7, 3)}"
    insult = random.Random(number).choice(
        ["Dölt", "rotten turnip", "mouldy turnip"]
    ) * (number % 2)
    spans = [{"start": len(prefix), "end": len(prefix + insult)}] if insult else []
    return prefix + insult + suffix, spans


@pytest.fixture(scope="module")
def model(spark):
    rows = [*map(annotated, range(200)), (None, None), ("", [{"start": 0, "end": 9}])]
    return toxicity.fit_toxicity_model(
        with_clashing_columns(create_df(spark, rows, ANNOTATED_SCHEMA))
    )


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 4.0])
def test_crf_marginals_match_brute_force(coupling):
    rng = np.random.default_rng(0)
    lengths = [0, 1, 7, 0, 2, 10, 0]
    weights = np.r_[rng.normal(0, 3, 9), 0, -1, coupling]
    features = rng.integers(0, 10, (sum(lengths), 3))
    offsets = lengths_to_offsets(lengths)
    token_marginals = []
    pair_marginals = []
    log_partition = 0
    for doc_features in filter(len, np.split(features, offsets[1:-1])):
        tags = np.array(list(product([0, 1], repeat=len(doc_features))))
        pairs = tags * np.c_[0 * tags[:, :1], tags[:, :-1]]
        potentials = np.exp(
            tags @ (weights[doc_features].sum(axis=1) - 1)
            + coupling * pairs.sum(axis=1)
        )
        token_marginals += list(potentials @ tags / potentials.sum())
        pair_marginals += list(potentials @ pairs / potentials.sum())
        log_partition += np.log(potentials.sum())
    posterior = LinearChainCRF(weights).posterior(features, offsets)
    for actual, expected in zip(
        posterior, (token_marginals, pair_marginals, log_partition)
    ):
        np.testing.assert_allclose(actual, expected, rtol=1e-9)


def test_posterior_is_finite_for_long_sequence_with_extreme_weights():
    features = np.random.default_rng(1).integers(0, 3, (1_000_000, 1))
    posterior = LinearChainCRF(np.array([900.0, -900, 0, 0, 30])).posterior(
        features, np.array([0, 1_000_000])
    )
    assert np.isfinite(posterior.log_partition) and np.isfinite(posterior.marked).all()
    assert (
        posterior.marked[features[:, 0] == 0].min()
        > 0.99
        > posterior.marked[features[:, 0] == 1].max()
    )


def test_optimizer_converges_on_ill_conditioned_quadratic():
    scales = np.array([1e-2, 1, 1e4])
    optimum = np.array([3.0, -5, 1])

    def loss_and_gradient(point):
        return 1 + scales @ (point - optimum) ** 2 / 2, scales * (point - optimum)

    np.testing.assert_allclose(
        minimize(loss_and_gradient, np.zeros(3), np.ones(3), 80, 0), optimum, atol=1e-4
    )


def test_labels_tokens_that_overlap_a_span():
    tokens = Tokens(pa.array(["İé ab, cd", "", "ef gh"]))
    spans = [
        [(1, 2), (4, 6), (9, 7), (8, 8), None, (None, 9)],
        None,
        [(-4, 0), (3, 99)],
    ]
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    in_span = tokens.within(pa.array(spans, spans_type))
    assert in_span.tolist() == [True, True, True, False, False, True]
    merged_spans = tokens.spans(np.array([0.6, 1, 0, 1, 1, 0])).to_pylist()
    assert [[tuple(span.values()) for span in row] for row in merged_spans] == [
        [(0, 5, 0.8), (7, 9, 1)],
        [],
        [(0, 2, 1)],
    ]


def test_detects_toxic_spans_in_unseen_texts(spark, model):
    texts, spans = zip(*map(annotated, range(1_000, 1_040)))
    scored = toxicity.score_toxicity(model, documents(spark, enumerate(texts)))
    for row, expected in zip(scored.orderBy("doc_id").collect(), spans):
        assert [
            {"start": span.start, "end": span.end} for span in row.spans
        ] == expected
        assert row.score > 0.9 if expected else row.score < 0.1


def test_scores_edge_case_rows_without_truncation(spark, model):
    long_text = f"{generate_text(9, 100_000)} DÖLT, ka"
    docs = with_clashing_columns(
        documents(spark, [*edge_case_documents(), (40, long_text), (40, long_text)])
    )
    *edge_case_rows, first, second = collect_sorted_rows(
        toxicity.score_toxicity(model, docs.repartition(3))
    )
    assert len(edge_case_rows) == len(edge_case_documents()) and first == second
    assert [long_text[span.start : span.end] for span in first[-1]] == ["DÖLT"]
    assert all(0 <= score <= 1 and not spans for _, score, *_, spans in edge_case_rows)
    zero_token_scores = {
        score for _, score, n_tokens, *_ in edge_case_rows if not n_tokens
    }
    assert len(zero_token_scores) == 1 and zero_token_scores.pop() < 0.1


@pytest.mark.parametrize(("toxic", "score"), [(None, 0.5), (0, 1 / 32), (1, 31 / 32)])
def test_constant_labels_score_every_text_at_smoothed_prior(spark, toxic, score):
    docs = documents(spark, [(i, generate_text(i)) for i in range(30)])
    labels = create_df(
        spark, [(i, None, toxic) for i in range(30)], TABLE_SCHEMAS["labels"]
    )
    constant_model = toxicity.fit_toxicity_model(toxicity.label_tokens(docs, labels))
    actual = collect_sorted_rows(
        toxicity.score_toxicity(constant_model, docs), "score", "spans"
    )
    assert actual == [(pytest.approx(score, abs=0.01), [])] * 30


def test_benign_words_in_duplicated_toxic_text_are_not_labelled_toxic(spark):
    texts = [f"{generate_text(i)} {'dolt dolt' * (i < 20)}" for i in range(200)]
    texts += [f"{generate_text(-1, 200)} walrus dolt {i}" for i in range(100)]
    labels = [(i, 1, int("dolt" in text)) for i, text in enumerate(texts)]
    docs = with_clashing_columns(documents(spark, enumerate(texts)))
    labelled = toxicity.label_tokens(
        docs, create_df(spark, labels, TABLE_SCHEMAS["labels"])
    ).collect()
    span_texts = {
        row.text[span.start : span.end] for row in labelled for span in row.spans
    }
    assert sum("walrus" in row.text for row in labelled) == 1
    assert len(labelled) > 195 and span_texts == {"dolt", "dolt dolt"}


def test_flags_held_out_toxic_documents_with_few_false_positives(spark):
    folder = data_folder("sf0.1")
    scored = queries.toxicity_scores(spark, folder).drop("spans").toPandas()
    assert sorted(scored.doc_id) == sorted(table(folder, "documents").doc_id)
    held_out = scored[scored.held_out].merge(table(folder, "labels"))
    flag_rate = held_out.groupby(["quality", "toxic"]).predicted.mean()
    assert flag_rate[1, 1] > 0.97 and flag_rate[:, 0].max() < 0.01
    assert (held_out.predicted == held_out.toxic).mean() > 0.99
