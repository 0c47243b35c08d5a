"""Joins documents on the Jaccard similarity of their word shingles and removes near duplicates.

Documents with identical shingle sets are searched only once. The Chosen Path search groups
candidate sets into connected components. Only the candidates' texts are prefiltered and shuffled,
to count the exact similarity links within each component.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
    zeroifnull,
)

from reelrank.llm.batches import make_batch_udf, to_binary_array, to_struct_array
from reelrank.llm.chosen_path import SearchConfig, find_candidate_edges
from reelrank.llm.exact_links import count_links, assign_blocks
from reelrank.llm.expressions import row_key, text_or_empty
from reelrank.llm.shingles import (
    compute_fingerprints,
    compute_shingle_sets,
    compute_sketches,
)
from reelrank.llm.sieve import split_by_bitmap_filter
from reelrank.operators.graph import connected_components
from reelrank.operators.joins import lookup
from reelrank.operators.ranking import dedupe_first
from reelrank.runtime import materialize


def cluster_near_duplicates(
    docs: DataFrame, width: int = 5, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``(doc_id, class_id, n_links)`` for each row of ``docs``.

    Two rows are linked if their sets of lowercased ``width``-word shingles have a Jaccard
    similarity of at least ``search.threshold``. ``n_links`` counts the other rows that a row is
    linked to, including exact copies and duplicate rows. ``class_id`` is the lowest ``doc_id`` in
    the row's connected component. Every link is verified on the full shingle sets.

    A text shorter than ``width`` words forms a single shingle. Null texts and texts without words
    have no links. A null id is used as ``class_id`` only if the cluster has no other id. Other
    columns are ignored, and empty input returns no rows. A very long text is shingled in full by a
    single task.
    """
    clusters_df = _assign_clusters(docs, width, search)
    return clusters_df.select(
        "identity.doc_id", col("leader.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the lowest-``doc_id`` row of each ``cluster_near_duplicates`` cluster, unchanged.

    Rows with the same id and text are deduplicated, with ties broken by a hash of the row.
    Rows that are certain to be kept are split off first and reach the output without a shuffle.
    """
    should_drop = expr("identity.key != leader.key AS goes")
    grouped = _assign_clusters(docs, width, search).groupBy(
        "identity.doc_id", "identity.key", should_drop
    )
    duplicates_df = materialize(grouped.count().filter("goes OR count > 1"))
    candidates_df, passthrough_df = _prefilter_by_id(docs, duplicates_df)
    deduplicated_df = _deduplicate_by_key(candidates_df).join(
        duplicates_df.filter("goes"), "key", "left_anti"
    )
    return passthrough_df.union(deduplicated_df.select("row")).select("row.*")


def _assign_clusters(docs: DataFrame, width: int, search: SearchConfig) -> DataFrame:
    """Return ``(identity, leader, n_links)`` per row; ``leader`` is its cluster's first identity."""
    signature_udf = make_batch_udf(
        lambda texts: _compute_signatures(texts, width),
        "fingerprint binary, size bigint, sketch binary",
    )
    identity = struct(
        isnull("doc_id").alias("is_last"), "doc_id", row_key().alias("key")
    )
    signatures_df = docs.select(
        identity.alias("identity"), signature_udf(text_or_empty()).alias("summary")
    )
    signatures_df = materialize(signatures_df.select("identity", "summary.*"))
    sets_df = signatures_df.filter("size > 0").groupBy("fingerprint", "size", "sketch")
    sets_df = sets_df.agg(F.min("identity").alias("first"), count("*").alias("copies"))
    sets_df = materialize(sets_df.withColumn("node", monotonically_increasing_id()))
    assignments_df = sets_df.join(
        _link_similar_sets(docs, sets_df, width, search), "node", "left"
    ).select(
        "fingerprint",
        coalesce("leader", "first").alias("leader"),
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
    )
    assignments_df = materialize(assignments_df.filter("n_links > 0"))
    return lookup(
        signatures_df["identity", "fingerprint"], assignments_df, "fingerprint", "left"
    ).select(
        "identity",
        coalesce("leader", "identity").alias("leader"),
        zeroifnull("n_links").alias("n_links"),
    )


def _link_similar_sets(
    docs: DataFrame, sets_df: DataFrame, width: int, search: SearchConfig
) -> DataFrame:
    """Return ``(node, n_links, leader)`` for each distinct shingle set linked to another."""
    components_df = connected_components(find_candidate_edges(sets_df, search)).toDF(
        "node", "component"
    )
    candidates_df = materialize(sets_df.drop("sketch").join(components_df, "node"))
    blocks_df = assign_blocks(
        candidates_df.select("node", "component", "copies", "size", "first.key")
    )
    candidate_docs_df, _ = _prefilter_by_id(
        docs["doc_id", "text"], candidates_df.select("first.doc_id")
    )
    texts_df = (
        _deduplicate_by_key(candidate_docs_df)
        .join(blocks_df, "key")
        .withColumn("text", text_or_empty("row.text"))
    )
    links_df = materialize(
        count_links(texts_df.drop("key", "row"), width, search.threshold)
    )
    edges_df = links_df.selectExpr("node AS source", "partner AS target")
    clusters_df = connected_components(edges_df).toDF("node", "component")
    link_counts_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_df = materialize(
        candidates_df["node", "first"]
        .join(clusters_df, "node")
        .join(link_counts_df, "node")
    )
    leaders_df = linked_df.groupBy("component").agg(F.min("first").alias("leader"))
    return lookup(linked_df.drop("first"), leaders_df, "component").drop("component")


def _prefilter_by_id(docs: DataFrame, ids_df: DataFrame) -> list[DataFrame]:
    """Split documents, as ``row`` structs, into possible ``ids_df`` matches and non-matches."""
    id_hash = xxhash64("doc_id").alias("id_hash")
    hashed_df = docs.select(id_hash, struct("*").alias("row"))
    return [
        split_df.select("row")
        for split_df in split_by_bitmap_filter(
            hashed_df, ids_df.select(id_hash), "id_hash"
        )
    ]


def _deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Return one ``(key, row)`` per id and text; a join on the key reuses the partitioning."""
    keyed_df = df.select("row.*").select(
        row_key().alias("key"), struct("*").alias("row")
    )
    tiebreaker = xxhash64(col("row").withField("text", lit("")).cast("string"))
    return dedupe_first(keyed_df, "key", [tiebreaker])


def _compute_signatures(texts: pa.Array, width: int) -> pa.StructArray:
    def pack_rows(matrix: np.ndarray) -> pa.Array:
        return to_binary_array(
            matrix.ravel(), np.arange(len(matrix) + 1) * matrix[0].nbytes
        )

    shingles, offsets = compute_shingle_sets(texts, width)
    return to_struct_array(
        fingerprint=pack_rows(compute_fingerprints(shingles, offsets)),
        size=np.diff(offsets),
        sketch=pack_rows(compute_sketches(shingles, offsets)),
    )
