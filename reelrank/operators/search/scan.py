"""Score queries against blocks of items. Shared by dense and sparse search."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from reelrank.functions.scores import SCORE_DECIMALS, UNBOUNDED, ranking_order
from reelrank.operators.joins import lookup
from reelrank.operators.packs import Arrays, unpack_to_arrow, map_pack_pairs, pack_tiles
from reelrank.operators.ranking import top_k
from reelrank.operators.tiles import expand_ranges, flat, map_tiles
from reelrank.runtime import (
    in_waves,
    number_of_pieces,
    store_with_count,
    hash_wave_filters,
)

QUERIES_PER_TILE = 65_536
MIN_QUERIES_PER_TILE = 256
SCORE_SLACK = 2 * 10.0**-SCORE_DECIMALS

# Above this many candidates per rank, it is faster to filter by the k-th score before sorting.
_SORTABLE_PER_RANK = 4

# Load is skewed across blocks, so tiles are spread over more tasks than an even split would need.
_TASKS_PER_PIECE = 3

# Odd stride between the tile ids of one block, so that they are assigned to different tasks.
_TILE_STRIDE = 2**31 - 1
_ROUTING_COLUMNS = ("block", "shares", "tile", "task")
_WORKING_COLUMNS = (
    "vector",
    "offset",
    "floor",
    "excluded",
    "elsewhere",
    *_ROUTING_COLUMNS,
)


class Matches(NamedTuple):
    """Scored query-item pairs within a tile, identified by row index."""

    queries: np.ndarray = np.empty(0, np.int64)
    items: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0)

    @staticmethod
    def of(parts: Iterable["Matches"]) -> "Matches":
        """Concatenate several sets of matches."""
        return Matches(*map(np.concatenate, zip(Matches(), *parts)))

    def pick(self, selector: np.ndarray) -> "Matches":
        """Select matches by index array or boolean mask."""
        return Matches(*(values[selector] for values in self))


class Tile:
    """The queries and items of one task, with items sorted by ``item_id``.

    ``floors`` holds each query's score threshold for new matches. ``kth_items`` is the tie-breaker:
    a match that only equals the threshold must have a lower item row index.
    """

    def __init__(
        self, queries: pa.Table, items: pa.Table, k: int, bounds: tuple[float, float]
    ):
        self.queries = queries
        self.items = items.sort_by("item_id")
        self.k, self.bounds = k, bounds
        self.offsets = queries["offset"].to_numpy()
        self.floors = queries["floor"].to_numpy().copy()
        self.kth_items = np.full(len(queries), len(items))
        self._n_excluded = (
            pc.list_value_length(queries["excluded"]).fill_null(0).to_numpy()
        )
        self._first_excluded = self._n_excluded.cumsum() - self._n_excluded
        self._excluded = (
            self.items["item_id"].to_numpy().searchsorted(flat(queries["excluded"]))
        )

    def exclusions(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the given queries' excluded pairs as indices into ``rows`` and item row indices."""
        counts = self._n_excluded[rows]
        items = self._excluded[expand_ranges(self._first_excluded[rows], counts)]
        return np.repeat(np.arange(len(rows)), counts), items

    def contenders(
        self, rows: np.ndarray, columns: np.ndarray, dots: np.ndarray
    ) -> Matches:
        """Return the finite entries of a dot product matrix that are candidates for the top ``k``."""
        is_candidate = dots > self._lowest_dots(rows, self.floors[rows])
        if np.count_nonzero(is_candidate) > _SORTABLE_PER_RANK * self.k * len(rows):
            kth_scores = (
                np.partition(dots, -self.k, axis=1)[:, -self.k] + self.offsets[rows]
            )
            is_candidate &= dots > self._lowest_dots(
                rows, np.minimum(kth_scores, self.bounds[1])
            )
        flat_indices = np.flatnonzero(is_candidate)
        queries = rows[flat_indices // len(columns)]
        items = columns[flat_indices % len(columns)]
        scores = (dots.ravel()[flat_indices] + self.offsets[queries]).clip(*self.bounds)
        exceeds_threshold = scores.round(SCORE_DECIMALS) > self.floors[queries].round(
            SCORE_DECIMALS
        )
        return Matches(queries, items, scores).pick(
            exceeds_threshold | (items < self.kth_items[queries])
        )

    def keep_best(self, matches: Matches) -> Matches:
        """Return each query's top ``k`` in rank order, raising its threshold if it has ``k`` matches."""
        # Sorting on one composite integer key is several times faster than on three separate keys.
        _, score_ranks = np.unique(
            -matches.scores.round(SCORE_DECIMALS), return_inverse=True
        )
        keys = (matches.queries, score_ranks, matches.items)
        composite_key = np.ravel_multi_index(
            keys, [key.max(initial=0) + 1 for key in keys]
        )
        matches = matches.pick(np.argsort(composite_key))
        ranks = row_number_in_runs(matches.queries)
        kth = matches.pick(ranks == self.k)
        self.floors[kth.queries], self.kth_items[kth.queries] = kth.scores, kth.items
        return matches.pick(ranks <= self.k)

    def _lowest_dots(self, rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return a column vector of the dot products the queries must exceed to reach clipped ``scores``."""
        min_scores = np.where(
            scores - SCORE_SLACK > self.bounds[0], scores - SCORE_SLACK, -np.inf
        )
        return (min_scores - self.offsets[rows])[:, None]


class Packed(NamedTuple):
    """Queries or items serialized into materialized packs, along with their row schema."""

    packs: DataFrame
    schema: StructType

    @staticmethod
    def of(rows: DataFrame, key: str, n_packs: int) -> "Packed":
        """Hash-partition rows into packs by ``key`` and materialize the packs."""
        column_names = rows.columns

        def to_arrays(tile: pa.Table) -> Arrays:
            return {name: tile[name].combine_chunks() for name in column_names}

        tiled = rows.withColumn("tile", pmod(xxhash64(key), lit(n_packs)))
        return Packed(pack_tiles(tiled, n_packs, to_arrays), rows.schema)


@dataclass(frozen=True)
class Scan:
    """A top-k search, defined by its tile scoring function, ``k`` and the pairs to exclude.

    ``vector_bytes`` is the approximate size of a query vector.
    """

    score_tile: Callable[[Tile], Iterable[Matches]]
    k: int
    excluded: DataFrame | None
    bounds: tuple[float, float] = UNBOUNDED
    vector_bytes: float = 0

    def one_block(
        self, queries: DataFrame, n_queries: int, items: DataFrame
    ) -> DataFrame:
        """Return final ranked matches among items that the caller has verified fit in one block.

        If ``queries`` has an ``elsewhere`` column (an upper bound on scores outside this block), the
        output has an ``is_final`` column marking the queries that no other item can improve.
        """
        spark = queries.sparkSession
        n_tiles = number_of_pieces(
            spark, n_queries, MIN_QUERIES_PER_TILE, QUERIES_PER_TILE
        )
        block_items = items.withColumn("block", lit(0))
        probes = queries.withColumns({"block": lit(0), "floor": lit(-math.inf)})
        probes = self._with_exclusions(
            probes,
            lambda pairs: pairs.join(
                broadcast(block_items["item_id", "block"]), "item_id"
            ),
        )
        return self._score(
            probes.withColumn("shares", lit(n_tiles)),
            block_items.withColumn("shares", lit(n_tiles)),
            n_tiles,
        )

    def blocks(
        self,
        probes: DataFrame,
        n_probes: int,
        queries: DataFrame,
        block_items: DataFrame,
    ) -> DataFrame:
        """Return the top matches within each probed block.

        ``probes`` holds materialized ``(query_id, block, floor)`` rows, and ``block_items`` the
        items with their ``block``. Scores below ``floor`` are dropped inside the task. Heavily
        probed blocks are replicated to as many tiles as needed. An optional ``load`` column
        weights each probe.

        Each probe shuffles a copy of its query vector, so large inputs are processed in waves:
        split by block if blocks outnumber the tiles in a wave, and by query otherwise. The join
        with ``queries`` is skipped if the probes already have the query columns.
        """
        spark = queries.sparkSession
        n_tiles = number_of_pieces(
            spark, n_probes, MIN_QUERIES_PER_TILE, QUERIES_PER_TILE
        )
        load = F.sum("load") if "load" in probes.columns else count("*")
        tiles_per_block = ceil(load * n_tiles / n_probes).alias("shares")
        tile_counts, n_blocks = store_with_count(
            probes.groupBy("block").agg(tiles_per_block)
        )
        shuffle_bytes = 2 * n_probes * self.vector_bytes
        n_waves = len(hash_wave_filters(spark, "block", shuffle_bytes))
        wave_key = "block" if n_blocks * n_waves > n_tiles else "query_id"
        wave_filters = hash_wave_filters(spark, wave_key, shuffle_bytes)
        n_tasks = _TASKS_PER_PIECE * math.ceil(n_tiles / len(wave_filters))

        def run_wave(in_wave: Column) -> DataFrame:
            wave_probes = probes.drop("load").filter(in_wave)
            if wave_key == "block" or len(wave_filters) == 1:
                return self._visit(
                    wave_probes,
                    tile_counts,
                    queries,
                    block_items.filter(in_wave),
                    n_tasks,
                )
            scan = replace(
                self, excluded=self.excluded and self.excluded.filter(in_wave)
            )
            wave_tile_counts = tile_counts.withColumn(
                "shares", ceil(col("shares") / len(wave_filters))
            )
            return self.merge_repeated(
                scan._visit(
                    wave_probes,
                    wave_tile_counts,
                    queries.filter(in_wave),
                    block_items,
                    n_tasks,
                )
            )

        return in_waves(spark, wave_filters, run_wave)

    def packs(self, queries: Packed, items: Packed) -> DataFrame:
        """Return the top matches within each item pack, without shuffling any vectors.

        The queries must have ``offset``, ``floor`` and ``excluded`` (a list of item ids) columns.
        """
        match_tile = partial(
            _match_tile, score_tile=self.score_tile, k=self.k, bounds=self.bounds
        )

        def match_pack_pair(*packs: pa.BinaryScalar) -> Iterator[pa.RecordBatch]:
            yield from match_tile(
                *(pa.table(unpack_to_arrow(pack)) for pack in packs)
            ).to_batches()

        schema = _match_schema(queries.schema, items.schema)
        return map_pack_pairs(queries.packs, items.packs, match_pack_pair, schema)

    def merge(self, matches: DataFrame) -> DataFrame:
        """Merge distinct matches from several blocks into the final top ``k`` per query."""
        return top_k(
            matches.drop("rank"), "query_id", ranking_order("score", "item_id"), self.k
        )

    def merge_repeated(self, matches: DataFrame) -> DataFrame:
        """Deduplicate pairs, keeping the highest score, and return the final top ``k`` per query."""
        pair_cols = matches.drop("rank", "score").columns
        return self.merge(
            matches.groupBy(*pair_cols).agg(F.max("score").alias("score"))
        )

    def _visit(
        self,
        probes: DataFrame,
        tile_counts: DataFrame,
        queries: DataFrame,
        block_items: DataFrame,
        n_tasks: int,
    ) -> DataFrame:
        probes = self._with_exclusions(
            lookup(probes, tile_counts, "block"),
            lambda pairs: lookup(pairs, block_items["item_id", "block"], "item_id"),
        )
        if not {*queries.columns} <= {*probes.columns}:
            probes = probes.join(queries, "query_id")
        return self._score(probes, block_items.join(tile_counts, "block"), n_tasks)

    def _with_exclusions(
        self, probes: DataFrame, place: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Attach excluded item ids per query and block, which caps each list at the block size."""
        if self.excluded is None:
            return probes.withColumn("excluded", array().cast("array<bigint>"))
        pairs = place(self.excluded)
        exclusion_lists = pairs.groupBy("query_id", "block").agg(
            collect_set("item_id").alias("excluded")
        )
        return probes.join(exclusion_lists.hint("merge"), ["query_id", "block"], "left")

    def _score(
        self, probes: DataFrame, block_items: DataFrame, n_tasks: int
    ) -> DataFrame:
        stride = lit(_TILE_STRIDE).cast("bigint")
        block = col("block").cast("bigint")
        tiles_per_block = col("shares")
        probes = probes.withColumn(
            "tile", block + pmod(xxhash64("query_id"), tiles_per_block) * stride
        )
        tile_ids = sequence(block, block + (tiles_per_block - 1) * stride, stride)
        block_items = block_items.withColumn("tile", explode(tile_ids))
        schema = _match_schema(probes.schema, block_items.schema)
        match_tile = partial(
            _match_tile, score_tile=self.score_tile, k=self.k, bounds=self.bounds
        )
        return map_tiles(with_offset(probes), block_items, match_tile, schema, n_tasks)


def with_offset(queries: DataFrame) -> DataFrame:
    """Ensure the queries have an ``offset`` column (added to all their scores), defaulting to 0."""
    return (
        queries
        if "offset" in queries.columns
        else queries.withColumn("offset", lit(0.0))
    )


def _match_schema(queries: StructType, items: StructType) -> StructType:
    output_fields = [
        field for field in (*queries, *items) if field.name not in _WORKING_COLUMNS
    ]
    schema = (
        StructType(output_fields)
        .add("score", "double")
        .add("rank", "integer")
        .toNullable()
    )
    return schema.add("is_final", "boolean") if "elsewhere" in queries.names else schema


def _match_tile(
    queries: pa.Table,
    items: pa.Table,
    score_tile: Callable[[Tile], Iterable[Matches]],
    k: int,
    bounds: tuple[float, float],
) -> pa.Table:
    matches, thresholds = Matches(), queries["floor"].to_numpy()
    if len(queries) and len(items):
        tile = Tile(queries, items, k, bounds)
        items, matches = tile.items, Matches.of(score_tile(tile))
        thresholds = tile.floors
    matches = matches.pick(np.argsort(matches.queries, kind="stable"))
    columns = {
        name: table[name].take(rows)
        for table, rows in ((queries, matches.queries), (items, matches.items))
        for name in table.column_names
        if name not in _WORKING_COLUMNS
    }
    columns |= {"score": matches.scores, "rank": row_number_in_runs(matches.queries)}
    if "elsewhere" in queries.column_names:
        is_final = queries["elsewhere"].to_numpy() <= thresholds - SCORE_SLACK
        columns["is_final"] = is_final[matches.queries]
    return pa.table(columns)


def row_number_in_runs(values: np.ndarray) -> np.ndarray:
    """Return the 1-based row number within each run of equal values in a sorted array."""
    index = np.arange(len(values), dtype=np.int32)
    return index + 1 - np.maximum.accumulate(index * (values != np.roll(values, 1)))
