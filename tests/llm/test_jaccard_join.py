"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import chosen_path, exact_links, jaccard_join, shingles, sieve
from reelrank.llm.chosen_path import SearchConfig
from reelrank.operators.graph import local_connected_components
from tests.llm.support import (
    documents,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_rows, table


def shingle_set(text):
    words = (text or "").lower().encode().split()
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_clusters(rows):
    sets = [shingle_set(row[1]) for row in rows]
    clusters = [{i} for i in range(len(rows))]
    n_links = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 5 * overlap >= 4 * (len(sets[a]) + len(sets[b]) - overlap):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    ids = [row[0] for row in rows]
    cluster_ids = [
        min({ids[i] for i in members} - {None}, default=None) for members in clusters
    ]
    return sorted(zip(ids, cluster_ids, n_links), key=str)


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def numbered(prefix, n_words):
    return " ".join(f"{prefix}w{i}" for i in range(n_words))


def build_sketches(spark, texts):
    sketches = shingles.compute_sketches(
        *shingles.compute_shingle_sets(pa.array(texts), 5)
    )
    return create_df(
        spark, enumerate(map(bytes, sketches)), "node bigint, sketch binary"
    )


def test_clusters_and_links_match_brute_force_on_sample_and_edge_cases(spark, sample):
    rows = [
        (100 + row.doc_id, row.text) for row in table(sample, "documents").itertuples()
    ]
    # Sharing 80 of 100 shingles is exactly at the threshold; 79 of 100 is below it.
    text_specs = [("a", 104), ("a", 84), ("b", 104), ("b", 83)]
    rows += [(50 + i, numbered(*spec)) for i, spec in enumerate(text_specs)]
    rows += [
        *edge_case_documents(),
        (30, "ONE\n"),
        (31, generate_text(4)),
        (32, apply_random_edits(generate_text(1, 60_000), 0, 9)),
    ]
    actual = jaccard_join.cluster_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    )
    assert sorted(collect_sorted_rows(actual), key=str) == brute_force_clusters(rows)


def test_large_clusters_chains_and_shared_passages_with_small_blocks(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(exact_links, "SETS_PER_BLOCK", 40)
    chain_words = numbered("c", 400).split()
    texts = [
        apply_random_edits(generate_text(0, 150), seed, seed % 6) for seed in range(200)
    ]
    texts += [
        f"{generate_text(1, 70)} {generate_text(100 + seed, 50)}" for seed in range(200)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    rows = list(enumerate(texts))
    actual = jaccard_join.cluster_near_duplicates(
        documents(spark, rows), search=SearchConfig(small_bucket=16)
    )
    assert sorted(collect_sorted_rows(actual), key=str) == brute_force_clusters(rows)


@pytest.mark.parametrize("recall", [0.7, 0.999])
def test_meets_target_recall_for_pairs_at_threshold(spark, recall):
    texts = [numbered(pair, n_words) for pair in range(1_000) for n_words in (54, 44)]
    edges = collect_sorted_rows(
        chosen_path.find_candidate_edges(
            build_sketches(spark, texts), SearchConfig(recall=recall)
        )
    )
    assert all(source // 2 == target // 2 for source, target in edges)
    assert len(edges) >= recall * 1_000


def test_connects_near_duplicates_without_enumerating_all_pairs(spark):
    texts = [
        apply_random_edits(generate_text(0, 200), seed, 1) for seed in range(3_000)
    ]
    assert (
        2_999
        <= chosen_path.find_candidate_edges(
            build_sketches(spark, texts), SearchConfig()
        ).count()
        < 30_000
    )


def test_deep_search_runs_only_on_sets_in_oversized_buckets(spark, monkeypatch):
    input_counts = []
    original_descend = chosen_path._descend

    def descend_spy(sets, *args):
        input_counts.append(sets.count())
        return original_descend(sets, *args)

    monkeypatch.setattr(chosen_path, "_descend", descend_spy)
    texts = [
        f"{numbered('a', 100)} {numbered(i // 2, 50 + i % 2 * 30)}" for i in range(600)
    ]
    texts += [numbered(-i, 50) for i in range(1, 400)]
    edges = collect_sorted_rows(
        chosen_path.find_candidate_edges(
            build_sketches(spark, texts), SearchConfig(small_bucket=32)
        )
    )
    ids, component_ids = local_connected_components(*np.transpose(edges))
    assert (
        ids.tolist() == list(range(600))
        and (component_ids[::2] == component_ids[1::2]).all()
    )
    assert input_counts[0] == len(texts) and 0 < input_counts[1] <= 600


def test_counts_links_in_dense_cluster_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(exact_links, "_compare", None)
    docs = documents(
        spark, [(i, apply_random_edits(numbered("a", 100), i, 1)) for i in range(5_000)]
    )
    actual = (
        jaccard_join.cluster_near_duplicates(docs)
        .groupBy("class_id", "n_links")
        .count()
    )
    assert collect_sorted_rows(actual) == [(0, 4_999, 5_000)]


def test_skips_comparison_of_texts_that_only_share_a_passage(spark, monkeypatch):
    captured_dfs = []
    original_with_kinds = exact_links._with_kinds

    def with_kinds_spy(differences, threshold):
        captured_dfs.extend([differences, original_with_kinds(differences, threshold)])
        return captured_dfs[-1]

    monkeypatch.setattr(exact_links, "_with_kinds", with_kinds_spy)
    texts = [f"{numbered('a', 79)} {numbered(i, 25)}" for i in range(3_000)]
    docs = documents(spark, enumerate([*texts, texts[0] + " too"]))
    linked_df = jaccard_join.cluster_near_duplicates(docs).filter("n_links > 0")
    assert collect_sorted_rows(linked_df) == [(0, 0, 1), (3_000, 0, 1)]
    assert captured_dfs[0].count() > 2_900 and captured_dfs[1].count() == 2


@pytest.mark.parametrize("sieve_bits", [sieve.SIEVE_BITS, 1])
def test_keeps_bitmap_filter_false_positives(spark, monkeypatch, sieve_bits):
    monkeypatch.setattr(sieve, "SIEVE_BITS", sieve_bits)
    originals = [(i, numbered(i, 100)) for i in range(400)]
    duplicates = [
        (1_000 + i, apply_random_edits(text, i, i % 2)) for i, text in originals[:200]
    ]
    docs = documents(spark, [*originals, *duplicates, (500, ""), (500, "")])
    deduplicated_df = jaccard_join.drop_near_duplicates(docs)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        *originals,
        (500, ""),
    ]


def test_keeps_one_unchanged_row_per_cluster(spark):
    rows = [
        (3, generate_text(0, 200)),
        (1, apply_random_edits(generate_text(0, 200), 0, 1)),
        (None, generate_text(0, 200)),
    ]
    rows += [
        (5, generate_text(1), "en"),
        (5, generate_text(1), "de"),
        (5, generate_text(2)),
        (6, None),
        (7, ""),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated_df = jaccard_join.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [rows[1], (5, generate_text(1)), *rows[5:]]
    assert sorted(
        collect_sorted_rows(deduplicated_df, "doc_id", "text"), key=str
    ) == sorted(expected, key=str)
