"""Mines hard negatives for contrastive training: rows of other labels scoring just below a positive.

Vectors are quantized and packed once into column blocks of bounded size. Bounded batches of anchors
scan the blocks twice: first to find their positives, then to find the negatives in each positive's
score window. A task emits only the top k rows per window.

Blocks are scanned in waves of increasing size. After each wave, the lower bound of every full window
is raised to its k-th score, so later blocks are pruned more aggressively and emit only rows that can
still enter the top k.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from reelrank.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from reelrank.llm.bond import MAX_SCORE, ColumnBlock
from reelrank.operators.ranking import dedupe_first, top_k
from reelrank.operators.tiles import group_by_tile, expand_ranges, flat, map_tiles
from reelrank.runtime import (
    materialize,
    number_of_pieces,
    parallelism,
    store_with_count,
)

# Each wave multiplies the total number of scanned blocks by this factor.
WAVE_GROWTH_FACTOR = 8

_MIN_BLOCK_ROWS = 2_048
_MATCH_SCHEMA = "anchor_id bigint, place bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    A vector component ``x`` is quantized to ``floor(scale * x)``. Each anchor gets ``n_positives``
    positives, and each positive gets ``n_negatives`` negatives that score between ``min_percent``
    and ``max_percent`` of the positive's score.
    """

    scale: float = 256.0
    n_positives: int = 5
    n_negatives: int = 5
    min_percent: int = 80
    max_percent: int = 100

    def __post_init__(self):
        if min(self.scale, self.n_positives, self.n_negatives) <= 0:
            raise ValueError("scale, n_positives and n_negatives must be positive")


def mine_hard_negatives(
    anchors: DataFrame,
    corpus: DataFrame,
    config: MiningConfig = MiningConfig(),
    block_rows: int = 32_768,
    batch_anchors: int = 8_192,
) -> DataFrame:
    """Find the hard negatives of each anchor by exact search.

    Returns ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Both inputs have ``vec_id``, ``embedding`` and ``label``. A score is the inner product of two
    quantized vectors, and matches are ordered by descending score, then ascending id. An anchor's
    positives are the top corpus rows with the same label and a different id. A positive's
    negatives, ranked from 1, are the top rows with a different label within its score window. A
    positive with an empty window produces no rows.

    Rows with a null id, label, vector or component are dropped, as are rows with a component that
    is not finite or is large enough for a score to overflow bigint. Shorter vectors are
    zero-padded. Rows are deduplicated by id, using a content hash as the tiebreaker. Other columns
    are ignored, empty inputs produce no rows, and ``block_rows`` and ``batch_anchors`` never affect
    the result.
    """
    n_blocks = number_of_pieces(
        corpus.sparkSession, corpus.count(), _MIN_BLOCK_ROWS, block_rows
    )
    blocks = _pack_blocks(
        _filter_valid_vectors(corpus, config.scale), n_blocks, config.scale
    )
    unique_anchors = dedupe_first(
        _filter_valid_vectors(anchors, config.scale), "vec_id", ["draw"]
    )
    anchors, n_anchors = store_with_count(
        unique_anchors.select(
            col("vec_id").alias("anchor_id"),
            "embedding",
            col("label").try_cast(corpus.schema["label"].dataType).alias("label"),
        )
    )
    n_batches = max(1, math.ceil(n_anchors / batch_anchors))

    def scan_wave(
        queries: DataFrame, wave: range, same_label: bool, k: int
    ) -> DataFrame:
        batch = pmod(xxhash64("anchor_id"), lit(n_batches))
        n_tiles = n_batches * len(wave)
        query_tiles = sequence(batch * len(wave), (batch + 1) * len(wave) - 1)
        block_tiles = sequence(
            col("block") - wave.start, lit(n_tiles - 1), lit(len(wave))
        )
        wave_blocks = blocks.filter(col("block").between(wave[0], wave[-1]))
        return map_tiles(
            queries.withColumn("tile", explode(query_tiles)),
            wave_blocks.withColumn("tile", explode(block_tiles)),
            lambda query_batch, block: _scan_tile(
                query_batch, block, same_label, k, config.scale
            ),
            _MATCH_SCHEMA,
            n_tiles,
        )

    def search_windows(queries: DataFrame, same_label: bool, k: int) -> DataFrame:
        """Return ``rank``, ``vec_id`` and ``score`` of the top k per ``place`` in ``windows``."""
        first_wave, *later_waves = _waves(
            n_blocks, math.ceil(parallelism(corpus.sparkSession) / n_batches)
        )
        top_matches = _top_k_matches(scan_wave(queries, first_wave, same_label, k), k)
        for wave in later_waves:
            top_matches = materialize(top_matches)
            narrowed = _raise_score_thresholds(
                queries, top_matches.filter(col("rank") == k)
            )
            top_matches = _top_k_matches(
                top_matches.drop("rank").union(
                    scan_wave(narrowed, wave, same_label, k)
                ),
                k,
            )
        return top_matches

    positive_queries = anchors.withColumn("windows", lit([-MAX_SCORE, MAX_SCORE]))
    by_anchor = search_windows(positive_queries, True, config.n_positives).groupBy(
        "anchor_id"
    )
    sorted_matches = sort_array(collect_list(struct("rank", "vec_id", "score")))
    positives = materialize(by_anchor.agg(sorted_matches.alias("positives")))

    windows = flatten(
        transform(
            "positives.score", lambda score: _negative_score_bounds(score, config)
        )
    )
    negative_queries = anchors.join(
        positives.select("anchor_id", windows.alias("windows")), "anchor_id"
    )
    negatives = search_windows(negative_queries, False, config.n_negatives)
    return negatives.join(positives, "anchor_id").selectExpr(
        "anchor_id",
        "positives[place].vec_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positives[place].score AS positive_score",
        "score AS negative_score",
    )


def _waves(n_blocks: int, first_wave_size: int) -> Iterator[range]:
    start, stop = 0, first_wave_size
    while start < n_blocks:
        yield range(start, min(stop, n_blocks))
        start, stop = stop, stop * WAVE_GROWTH_FACTOR


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_k(matches, ["anchor_id", "place"], [desc("score"), "vec_id"], k)


def _raise_score_thresholds(queries: DataFrame, kth_matches: DataFrame) -> DataFrame:
    """Raise each full window's lower bound to its k-th score, inclusive since lower ids win ties."""
    lower_bounds = expr(
        "map_from_entries(collect_list(struct(int(2 * place), score))) AS floors"
    )
    joined = queries.join(
        kth_matches.groupBy("anchor_id").agg(lower_bounds), "anchor_id", "left"
    )
    new_windows = transform(
        "windows", lambda bound, i: coalesce(try_element_at("floors", i), bound)
    )
    return joined.withColumn("windows", new_windows).drop("floors")


def _filter_valid_vectors(rows: DataFrame, scale: float) -> DataFrame:
    """Return the valid rows. NaN sorts above all numbers, so the range check also removes it."""
    typed = rows.select(
        col("vec_id").cast("bigint").alias("vec_id"), "embedding", "label"
    )
    max_abs = (
        greatest(array_max("embedding"), -array_min("embedding"), lit(0.0)) * scale + 1
    )
    is_in_range = max_abs * max_abs * size("embedding") < MAX_SCORE / 2
    is_complete = size(array_compact("embedding")) == size("embedding")
    non_null = typed.filter(
        "vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL"
    )
    tiebreaker = xxhash64("label", "embedding")
    return non_null.filter(is_complete & is_in_range).withColumn("draw", tiebreaker)


def _negative_score_bounds(score: Column, config: MiningConfig) -> Column:
    """Return the minimum and maximum integer score for a negative, given the positive's score."""
    one_percent = score.cast("decimal(19)") / 100
    bounds = ceil(one_percent * config.min_percent), floor(
        one_percent * config.max_percent
    )
    clamped = (
        greatest(least(bound, lit(MAX_SCORE)), lit(-MAX_SCORE)) for bound in bounds
    )
    return array(*clamped).cast("array<bigint>")


def _pack_blocks(corpus: DataFrame, n_blocks: int, scale: float) -> DataFrame:
    """Materialize one row per block with sorted ``ids``, ``labels`` and serialized ``columns``."""

    def pack_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("vec_id", "ascending"), ("draw", "ascending")])
        ids, first_indices = np.unique(rows["vec_id"].to_numpy(), return_index=True)
        rows = rows.take(first_indices)
        values, offsets = _quantize(rows["embedding"], scale)
        sizes = np.diff(offsets)
        min_dtype = np.min_scalar_type(-1 - np.abs(values).max(initial=0))
        columns = np.zeros((sizes.max(), len(ids)), min_dtype)
        columns[expand_ranges(0 * sizes, sizes), offsets_to_parent_indices(offsets)] = (
            values
        )
        block = {
            "block": rows["tile"][:1],
            "number_type": [min_dtype.str],
            "columns": [columns.tobytes()],
            "ids": to_list_array(ids, [0, len(ids)]),
            "labels": to_list_array(rows["label"].combine_chunks(), [0, len(ids)]),
        }
        return pa.table(block)

    schema = StructType.fromDDL(
        "block long, number_type string, columns binary, ids array<long>"
    )
    schema.add("labels", ArrayType(corpus.schema["label"].dataType))
    tiled = corpus.withColumn("tile", pmod(xxhash64("vec_id"), lit(n_blocks)))
    return materialize(group_by_tile(tiled, n_blocks).applyInArrow(pack_block, schema))


def _quantize(
    embeddings: pa.ChunkedArray, scale: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the quantized components as a flat integer array, and the offsets of each vector."""
    values = np.floor(flat(embeddings).astype(np.float64) * scale).astype(np.int64)
    return values, lengths_to_offsets(pc.list_value_length(embeddings).to_numpy())


def _scan_tile(
    anchors: pa.Table, packed: pa.Table, same_label: bool, k: int, scale: float
) -> pa.Table:
    def iter_matches() -> Iterator[np.ndarray]:
        ids = flat(packed["ids"])
        labels = packed["labels"][0].values.dictionary_encode()
        components = np.frombuffer(
            packed["columns"][0].as_buffer(), packed["number_type"][0].as_py()
        )
        block = ColumnBlock(components.reshape(-1, len(ids)))
        codes = labels.indices.to_numpy()
        anchor_codes = (
            pc.index_in(anchors["label"], labels.dictionary).fill_null(-1).to_numpy()
        )
        values, offsets = _quantize(anchors["embedding"], scale)
        for i, anchor_id in enumerate(anchors["anchor_id"].to_numpy()):
            has_same_label = codes == anchor_codes[i]
            is_candidate = (
                has_same_label & (ids != anchor_id) if same_label else ~has_same_label
            )
            windows = anchors["windows"][i].values.to_numpy().reshape(-1, 2)
            matches = block.scan(
                values[offsets[i] : offsets[i + 1]], is_candidate, windows, k
            )
            for window_index, (rows, scores) in enumerate(matches):
                yield np.stack(
                    np.broadcast_arrays(anchor_id, window_index, ids[rows], scores)
                )

    chunks = iter_matches() if len(anchors) and len(packed) else ()
    columns = np.hstack([np.empty((4, 0), np.int64), *chunks])
    return pa.table(list(columns), ["anchor_id", "place", "vec_id", "score"])
