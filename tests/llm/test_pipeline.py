"""Test the pipeline on injected documents, and every text job on edge-case and empty tables."""

import re
from pathlib import Path

import pytest

import corpus_pipeline
from reelrank.jobs import discover_jobs
from reelrank.llm import queries
from reelrank.runtime import materialize, shared_folder
from tests.llm.support import (
    documents,
    independent_encoder,
    generate_text,
    with_clashing_columns,
    write_tables,
)
from tests.support import data_folder, collect_sorted_rows, table

JOBS = discover_jobs(queries) | {"pipeline": corpus_pipeline.run}


def test_each_stage_removes_its_injected_documents(spark, sample, tmp_path):
    docs, labels, benchmark = (
        table(sample, name) for name in ("documents", "labels", "benchmark")
    )
    source_texts = (
        docs.merge(labels).query("quality == 1 and toxic == 0 and n_chars > 3000").text
    )
    # Synthetic test data: clean texts in reverse word order, plus corrupted variants of them.
    clean_texts = [" ".join(reversed(text.split())) for text in source_texts[:5]]
    texts_by_stage = {
        "quality_classifier": [
            clean_texts[0].replace(" ", "### "),
            clean_texts[1] + " idiot moron" * 9,
            None,
        ],
        "quality_rules": [" ".join(clean_texts[2].split()[:19])],
        "near_duplicates": [clean_texts[3], clean_texts[3] + " the"],
        "decontamination": [f"{clean_texts[4]} {benchmark.text[0].lower()}"],
        "nothing": [clean_texts[3]],
    }
    cases = [(stage, text) for stage, texts in texts_by_stage.items() for text in texts]
    rows = [
        {"doc_id": -1 - i, "text": text, "source": stage_name}
        for i, (stage_name, text) in enumerate(cases)
    ]
    folder = write_tables(
        tmp_path,
        documents=docs.to_dict("records") + rows,
        labels=labels.to_dict("records"),
        benchmark=benchmark.to_dict("records"),
    )
    filtered_df = with_clashing_columns(queries.read_table(spark, folder, "documents"))
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_df, filtered_df = filtered_df, materialize(
            stage(spark, filtered_df, folder)
        )
        cases = [case for case in cases if case[0] != name]
        assert (
            filtered_df.dtypes == input_df.dtypes
            and filtered_df.count() > 0.7 * input_df.count()
        )
        assert collect_sorted_rows(
            filtered_df.where("doc_id < 0"), "source", "text"
        ) == sorted(cases)
    assert collect_sorted_rows(
        tokenize(spark, filtered_df, folder), "doc_id", "ids", "round_trips"
    ) == [
        (doc_id, independent_encoder().encode_ordinary(text), True)
        for doc_id, text in collect_sorted_rows(filtered_df, "doc_id", "text")
    ]


def test_full_run_leaves_only_final_output_in_shared_folder(spark):
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    folder = data_folder("sf0.001")
    existing_paths = set(shared_dir.glob("reelrank-scratch/*"))
    actual = collect_sorted_rows(corpus_pipeline.run(spark, folder), "doc_id", "ids")
    assert len(set(shared_dir.glob("reelrank-scratch/*")) - existing_paths) == 1
    texts = table(folder, "documents").set_index("doc_id").text
    assert len(texts) / 2 < len(actual) < len(texts)
    assert all(
        ids == independent_encoder().encode_ordinary(texts[doc_id])
        for doc_id, ids in actual
    )


def test_learns_rules_from_low_quality_documents_removed_upstream(spark, tmp_path):
    # Synthetic test data: the low-quality documents are upper-case text.
    corpus = [
        (i, generate_text(i) if i % 2 else generate_text(i).upper()) for i in range(102)
    ]
    labels = [(i, i % 2, 0) for i in range(100)]
    folder = write_tables(tmp_path, documents=corpus, labels=labels)
    filtered_df = corpus_pipeline.apply_quality_rules(
        spark, documents(spark, corpus[99:]), folder
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [(99,), (101,)]


@pytest.mark.parametrize(
    ("name", "removed"),
    [
        ("quality_classifier", [None, 0, 1, 2]),
        ("quality_rules", [None, 0, 1, 2, 3, 4, 5, 6]),
        ("near_duplicates", [20]),
        ("decontamination", [3, 20]),
        ("bpe_encoding", []),
    ],
)
def test_every_stage_handles_edge_case_rows(spark, odd_texts, name, removed):
    docs = with_clashing_columns(queries.read_table(spark, odd_texts, "documents"))
    output_ids = materialize(
        dict(corpus_pipeline.STAGES)[name](spark, docs, odd_texts)
    ).select("doc_id")
    assert collect_sorted_rows(docs.select("doc_id").exceptAll(output_ids)) == [
        (doc_id,) for doc_id in removed
    ]
    assert output_ids.count() == docs.count() - len(removed)


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_produce_no_rows(spark, tmp_path, name):
    assert JOBS[name](spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "name",
    ["benchmark_contamination", "quality_rule_verdicts", "formatted_conversations"],
)
def test_native_expression_jobs_use_no_python_udfs(
    spark, odd_texts, monkeypatch, capsys, name
):
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: df.explain() or original_write(df))
    )
    materialize(JOBS[name](spark, odd_texts))
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
