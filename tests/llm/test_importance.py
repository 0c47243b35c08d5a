"""Test importance resampling on held-out accuracy and Gumbel top-k on sampling probabilities."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import importance
from reelrank.llm.labels import with_sampled_labels
from reelrank.llm.queries import read_table
from reelrank.llm.selection import limit_by_value, kth_largest
from tests.llm.support import (
    TABLE_SCHEMAS,
    documents,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import data_folder, create_df, collect_sorted_rows, table


@pytest.fixture(scope="module")
def model(spark, sample):
    tables = (read_table(spark, sample, name) for name in ("documents", "labels"))
    return importance.fit_importance_model(*tables)


def test_filters_held_out_low_quality_and_toxic_documents(spark):
    folder = data_folder("sf0.1")
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    model = importance.fit_importance_model(docs, labels.where("doc_id % 2 = 0"))
    decisions = importance.resample(docs, model).decisions()
    held_out = decisions.join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    assert (held_out.drawn == held_out.quality).mean() > 0.99
    keep_rate = held_out.groupby(["quality", "toxic"]).kept.mean()
    assert keep_rate[1, 0] > 0.98 and keep_rate[0, 0] < 0.03 and keep_rate[1, 1] < 0.05


def test_positive_only_labels_rank_low_quality_below_clean_text(spark, sample):
    docs, labels = (read_table(spark, sample, name) for name in ("documents", "labels"))
    target_labels = labels.where("doc_id % 2 = 0 AND quality = 1").drop("toxic")
    decisions = importance.resample(
        docs, importance.fit_importance_model(docs, target_labels)
    ).decisions()
    held_out = decisions.join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    assert (held_out.kept == held_out.quality).mean() > 0.97


@pytest.mark.parametrize("shrinkage", [1.0, 2.0])
def test_log_weights_match_target_to_raw_likelihood_ratio(spark, shrinkage):
    texts = [
        generate_text(i, 30, "zu pe wy fa" if i < 30 else "ka lo mi nu re")
        for i in range(60)
    ]
    features = [
        importance._extract_features(pa.array([text]))[0].tolist() for text in texts
    ]
    raw_counts = Counter(sum(features, []))
    target_counts = Counter(sum(features[:20], []))

    def shrunk_ratio(bucket):
        ratio = (target_counts[bucket] + 4) / (
            raw_counts[bucket] * target_counts.total() / raw_counts.total() + 4
        )
        return max(ratio / shrinkage, 1) * min(ratio * shrinkage, 1)

    scale = raw_counts.total() / sum(
        count * shrunk_ratio(bucket) for bucket, count in raw_counts.items()
    )
    docs = documents(spark, enumerate([*texts, *[texts[-1]] * 7]))
    labels = create_df(spark, [(i, 1) for i in range(20)], TABLE_SCHEMAS["labels"])
    model = importance.fit_importance_model(docs, labels, shrinkage=shrinkage)
    decisions = importance.resample(docs, model, 0.3).decisions()
    actual = collect_sorted_rows(decisions, "doc_id", "log_weight", "kept")
    expected = [
        sum(np.log(scale * shrunk_ratio(bucket)) for bucket in buckets)
        for buckets in features
    ]
    assert [weight for _, weight, _ in actual[:60]] == pytest.approx(expected, abs=1e-3)
    assert sum(kept for *_, kept in actual) == 20


def test_keeps_clean_text_whose_copies_are_a_third_of_the_corpus(spark, sample):
    labelled_docs = table(sample, "documents").merge(table(sample, "labels"))
    text = labelled_docs.query(
        "quality == 1 and toxic == 0 and n_chars > 1000"
    ).text.iloc[0]
    copies = documents(spark, [(-1 - i, f"{text} copy {i}") for i in range(500)])
    docs = read_table(spark, sample, "documents").union(copies)
    model = importance.fit_importance_model(docs, read_table(spark, sample, "labels"))
    assert (
        importance.resample(docs, model).keep(docs).where("doc_id < 0").count() == 500
    )


def test_keeps_clean_documents_when_corpus_is_almost_all_clean(spark, sample):
    docs, labels = (read_table(spark, sample, name) for name in ("documents", "labels"))
    clean_labels = labels.where("quality = 1 AND toxic = 0")
    docs = docs.join(clean_labels.union(labels.where("quality = 0").limit(1)), "doc_id")
    filtered_df = importance.resample(
        docs, importance.fit_importance_model(docs, labels, 250)
    ).keep(docs)
    assert filtered_df.where("quality = 1").count() >= 0.99 * clean_labels.count()


def test_does_not_penalize_language_correlated_with_toxic_labels(spark):
    doc_syllables = ["ka lo mi"] * 300 + ["zu pe wy"] * 200
    texts = [
        generate_text(i, 80, syllables) for i, syllables in enumerate(doc_syllables)
    ]
    texts += [
        f"{generate_text(-i, 80, doc_syllables[-1])} dolt dolt" for i in range(100)
    ]
    docs = documents(spark, enumerate(texts))
    labels = create_df(
        spark, [(i, 1, int(i >= 500)) for i in range(600)], TABLE_SCHEMAS["labels"]
    )
    filtered_df = importance.resample(
        docs, importance.fit_importance_model(docs, labels)
    ).keep(docs)
    assert collect_sorted_rows(filtered_df, "doc_id") == [(i,) for i in range(500)]


@pytest.mark.parametrize("k", [0, 137, 5_000])
def test_samples_exactly_the_top_k_keys(spark, sample, model, k):
    docs = with_clashing_columns(read_table(spark, sample, "documents"))
    resampled = importance.resample(docs, model, k)
    decisions = resampled.decisions().toPandas()
    assert set(decisions.doc_id[decisions.drawn]) == set(
        decisions.nlargest(k, "key").doc_id
    )
    filtered_df = resampled.keep(docs.repartition(3))
    assert filtered_df.dtypes == docs.dtypes
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(filtered_df, "doc_id")
    ] == sorted(decisions.doc_id[decisions.kept])


def test_samples_rows_in_proportion_to_weight(spark, model):
    # Each token has three features, so a second word triples the weight of a text.
    log_weights = np.full_like(model.quality, np.log(3) / 3)
    uniform_model = importance.ImportanceModel(log_weights, 0 * log_weights, 0.0)
    docs = documents(spark, [(i, "a b" if i % 2 else "a") for i in range(60_000)])
    sampled_df = importance.resample(docs, uniform_model, k=2_000).keep(docs)
    assert sampled_df.where("text = 'a b'").count() / 2_000 == pytest.approx(
        0.75, abs=0.03
    )


def test_drops_only_blank_texts_without_labels(spark):
    docs = documents(spark, edge_case_documents())
    model = importance.fit_importance_model(
        docs, create_df(spark, [], TABLE_SCHEMAS["labels"])
    )
    resampled = importance.resample(docs, model)
    assert resampled.decisions().count() == docs.count()
    assert collect_sorted_rows(resampled.keep(docs)) == [
        row for row in collect_sorted_rows(docs) if (row[1] or "").strip()
    ]


def test_label_sampling_is_bounded_and_resolves_conflicts_to_worse_label(spark):
    docs = documents(spark, [(i, str(i)) for i in range(1_000)])
    rows = [(i, quality, 1 - quality) for i in range(500, 1_500) for quality in (0, 1)]
    sample = with_sampled_labels(
        docs, create_df(spark, rows, TABLE_SCHEMAS["labels"]), 40
    )
    assert collect_sorted_rows(sample.groupBy("is_good", "is_toxic").count()) == [
        (None, None, 960),
        (False, True, 40),
    ]


def test_order_statistics_with_ties_and_outliers(spark):
    values = [1e12, 2.0, 2.0, 2.0, 1 + 1e-12, 1.0, -1e12]
    df = create_df(spark, [(value,) for value in [*values, None]], "x double")
    assert [kth_largest(df, "x", k) for k in (1, 3, 5, 6, 8)] == [
        1e12,
        2,
        1 + 1e-12,
        1,
        None,
    ]
    assert [limit_by_value(df, "x", limit).count() for limit in (3, 4)] == [1, 4]
