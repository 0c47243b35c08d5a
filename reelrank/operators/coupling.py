"""Partitioned layout for solving rating biases iteratively without reshuffling the ratings.

Ratings are partitioned by user into tiles, and the unknown biases into blocks; both are bucketed
tables. In each iteration, blocks send every tile one value per unknown that it references, and
receive one partial sum back for each.

The unknowns are the biases of the movies and of the few users who are split across tiles. All other
user biases are derived from them locally within a tile.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from reelrank.operators.packs import Arrays, unpack_to_numpy, serialize_pack
from reelrank.operators.tiles import TileStep
from reelrank.operators.user_tiles import UserTiles
from reelrank.runtime import find_bucket_keys, materialize_bucketed

StateUpdate = Callable[[Arrays], Arrays]

_MESSAGE_SCHEMA = "place bigint, sender bigint, letter binary"
_STATE_SCHEMA = (
    "place bigint, state binary, size double, curvature double, largest double"
)

# Fibonacci hashing multiplier, which distributes regularly spaced ids evenly.
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class BiasLinearSystem:
    """The linear system for user and movie biases relative to the global ``mean`` rating.

    For each unknown, a block stores the sum of its mean-centred ratings (``excess``), its damped
    rating count (``weight``) and the system's right-hand side (``wanted``). A state DataFrame holds
    additional solver arrays per block.
    """

    def __init__(
        self, tiles: UserTiles, mean: float, user_damping: float, movie_damping: float
    ):
        self._n_places = tiles.n_tiles
        bucket_keys = lit(
            find_bucket_keys(tiles.rows.sparkSession, tiles.n_tiles)
        ).cast("array<bigint>")
        ratings = tiles.rows.dropna(subset="movie_id").select(
            bucket_keys[col("tile").cast("int")].alias("place"),
            *("user_id", "movie_id", "is_split"),
            coalesce(col("rating") - mean, lit(0.0)).alias("excess"),
        )
        pack_fn = partial(_pack_tile, n_blocks=tiles.n_tiles, damping=user_damping)
        self._tiles = self._pack(
            ratings, pack_fn, "pack binary, users binary, requests array<binary>"
        )
        requests = self._tiles.selectExpr(
            "place AS sender", "posexplode(requests) (block, letter)"
        )
        requests = requests.select(
            bucket_keys[col("block")].alias("place"), "sender", "letter"
        )
        pack_fn = partial(_pack_block, dampings=(user_damping, movie_damping))
        self._blocks = self._pack(requests, pack_fn, "block binary, state binary")
        self.first_state = self._blocks["place", "state"]

    def apply(self, state: DataFrame, move: StateUpdate) -> DataFrame:
        """Update each block's state with ``move`` and multiply its ``shift`` by the system matrix.

        The product is stored in the state as ``effect``. Each row also has the block's contribution
        to the shift's weighted squared norm (``size``) and ``curvature``, and the block's maximum
        absolute shift (``largest``).
        """
        contributions = _apply_with_messages(
            self._tiles["place", "pack"],
            self._send(state, move),
            _compute_tile_contributions,
            _MESSAGE_SCHEMA,
        )
        return _apply_with_messages(
            self._beside_blocks(state),
            contributions,
            partial(_update_block_state, move=move),
            _STATE_SCHEMA,
        )

    def store(self, state: DataFrame) -> DataFrame:
        """Materialize a state as a bucketed table so it joins to the blocks without a shuffle."""
        return materialize_bucketed(state, "place", self._n_places)

    def movies(self, state: DataFrame) -> DataFrame:
        """Return ``(movie_id, n_ratings, bias)`` from a state that contains ``bias``."""
        schema = "movie_id bigint, n_ratings bigint, bias double"
        return self._map_blocks(state, _movie_biases, schema)

    def whole_users(self, state: DataFrame) -> DataFrame:
        """Return the optimal ``(user_id, n_ratings, bias)`` given ``state``, for unsplit users."""
        messages = self._send(state, lambda held: {"shift": held["bias"]})
        schema = "user_id bigint, n_ratings bigint, bias double"
        return _apply_with_messages(
            self._tiles["place", "pack", "users"], messages, _user_biases, schema
        )

    def _pack(
        self, rows: DataFrame, pack_fn: Callable[[pa.Table], dict], schema: str
    ) -> DataFrame:
        def pack_group(group: pa.Table) -> pa.Table:
            return pa.Table.from_pylist(
                [{"place": group["place"][0].as_py(), **pack_fn(group)}]
            )

        grouped = rows.repartition(self._n_places, "place").groupBy("place")
        return self.store(grouped.applyInArrow(pack_group, f"place bigint, {schema}"))

    def _send(self, state: DataFrame, move: StateUpdate) -> DataFrame:
        def build_block_messages(held: pa.RecordBatch) -> pa.Table:
            block = _unpack_block_state(held)
            values = move(block)["shift"][block["routes"]]
            return _build_messages(held, block["tiles"], values, block["bounds"])

        return self._map_blocks(state, build_block_messages, _MESSAGE_SCHEMA)

    def _map_blocks(self, state: DataFrame, step: Callable, schema: str) -> DataFrame:
        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    yield from step(batch.slice(i, 1)).to_batches()

        return self._beside_blocks(state).mapInArrow(map_batches, schema)

    def _beside_blocks(self, state: DataFrame) -> DataFrame:
        return self._blocks["place", "block"].join(
            state["place", "state"].hint("merge"), "place"
        )


def _apply_with_messages(
    stored: DataFrame, letters: DataFrame, step: TileStep, schema: str
) -> DataFrame:
    """Cogroup by ``place`` and call ``step`` on each stored row and its messages, sorted by sender."""

    def apply_step(row: pa.Table, messages: pa.Table) -> pa.Table:
        return step(row, messages.sort_by("sender"))

    # Re-alias the columns, which are ambiguous in a cogroup when both sides share lineage.
    left, right = (df.toDF(*df.columns).groupBy("place") for df in (stored, letters))
    return left.cogroup(right).applyInArrow(apply_step, schema)


def _build_messages(
    row: pa.Table | pa.RecordBatch,
    destinations: np.ndarray,
    values: np.ndarray,
    bounds: np.ndarray,
) -> pa.Table:
    payloads = [part.tobytes() for part in np.split(values, bounds)]
    sender = np.full(len(destinations), row["place"][0].as_py())
    return pa.table({"place": destinations, "sender": sender, "letter": payloads})


def _decode_messages(letters: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(letters["letter"].to_pylist()))


def _unpack_block_state(held: pa.Table | pa.RecordBatch) -> Arrays:
    return unpack_to_numpy(held["block"][0]) | unpack_to_numpy(held["state"][0])


def _pack_tile(rows: pa.Table, n_blocks: int, damping: float) -> dict:
    """Pack a tile, indexing its unknowns in block order, and build one request per block."""
    users, movies = (
        rows[key].combine_chunks().cast(pa.int64()).dictionary_encode("encode")
        for key in ("user_id", "movie_id")
    )
    user_idx = users.indices.to_numpy()
    residuals = rows["excess"].to_numpy()
    user_ids = users.dictionary.fill_null(0).to_numpy()
    counts = np.bincount(user_idx)
    is_split = np.bincount(user_idx, rows["is_split"].to_numpy()) > 0
    split_idx = np.flatnonzero(
        is_split & users.dictionary.is_valid().to_numpy(zero_copy_only=False)
    )
    ids = np.r_[movies.dictionary.to_numpy(), user_ids[split_idx]]
    n_movies = len(movies.dictionary)
    block_ids = (ids.view(np.uint64) * np.uint64(_GOLDEN_RATIO) >> 32).astype(
        np.int64
    ) % n_blocks
    order = np.lexsort([ids, block_ids])
    slots = np.argsort(order).astype(np.int32)
    tile = {
        "user": user_idx,
        "movie": slots[movies.indices.to_numpy()],
        "shares": np.where(is_split, 0, 1 / (counts + damping)),
        "split": split_idx,
        "split_slots": slots[n_movies:],
        "bounds": block_ids[order].searchsorted(np.arange(1, n_blocks)),
    }

    def sum_by_unknown(values: np.ndarray) -> np.ndarray:
        return np.r_[
            np.bincount(movies.indices, values),
            np.bincount(user_idx, values)[split_idx],
        ][order]

    user_residuals = np.bincount(user_idx, residuals)
    unknowns = {
        "ids": ids[order],
        "is_user": order >= n_movies,
        "n_ratings": sum_by_unknown(np.ones(len(user_idx))).astype(np.int32),
        "excess": sum_by_unknown(residuals),
        "wanted": sum_by_unknown(
            residuals - (user_residuals * tile["shares"])[user_idx]
        ),
    }
    requests = zip(*(np.split(values, tile["bounds"]) for values in unknowns.values()))
    return {
        "pack": serialize_pack(tile),
        "users": serialize_pack(
            {"ids": user_ids, "n_ratings": counts, "excess": user_residuals}
        ),
        "requests": [
            serialize_pack(dict(zip(unknowns, request))) for request in requests
        ],
    }


def _pack_block(letters: pa.Table, dampings: tuple[float, float]) -> dict:
    """Aggregate the tiles' requests into a block, with a routing table of each tile's unknowns."""
    letters = letters.sort_by("sender")
    requests = [unpack_to_numpy(payload) for payload in letters["letter"]]
    merged = {
        name: np.concatenate([request[name] for request in requests])
        for name in requests[0]
    }
    keys = 2 * np.unique(merged["ids"], return_inverse=True)[1] + merged["is_user"]
    _, first_idx, routes = np.unique(keys, return_index=True, return_inverse=True)
    sums = {
        name: np.bincount(routes, merged[name])
        for name in ("n_ratings", "excess", "wanted")
    }
    block = sums | {
        "ids": merged["ids"][first_idx],
        "is_user": merged["is_user"][first_idx],
        "weight": sums["n_ratings"] + np.where(merged["is_user"][first_idx], *dampings),
        "tiles": letters["sender"].to_numpy(),
        "routes": routes.astype(np.int32),
        "bounds": np.cumsum([len(request["ids"]) for request in requests])[:-1],
    }
    return {
        "block": serialize_pack(block),
        "state": serialize_pack({"bias": np.zeros(len(first_idx))}),
    }


def _compute_tile_contributions(row: pa.Table, letters: pa.Table) -> pa.Table:
    """Compute this tile's user-movie cross terms of the matrix-vector product for each unknown."""
    tile = unpack_to_numpy(row["pack"][0])
    values = _decode_messages(letters)
    user_sums = np.bincount(tile["user"], values[tile["movie"]])
    user_values = -user_sums * tile["shares"]
    user_values[tile["split"]] = values[tile["split_slots"]]
    contributions = np.bincount(tile["movie"], user_values[tile["user"]], len(values))
    contributions[tile["split_slots"]] = user_sums[tile["split"]]
    return _build_messages(
        row, letters["sender"].to_numpy(), contributions, tile["bounds"]
    )


def _update_block_state(
    held: pa.Table, echoes: pa.Table, move: StateUpdate
) -> pa.Table:
    block = _unpack_block_state(held)
    state = move(block)
    shift = state["shift"]
    matvec = block["weight"] * shift + np.bincount(
        block["routes"], _decode_messages(echoes)
    )
    row = {
        "place": held["place"][0].as_py(),
        "state": serialize_pack(state | {"effect": matvec}),
        "size": float((block["weight"] * shift * shift).sum()),
        "curvature": float((matvec * shift).sum()),
        "largest": float(np.abs(shift).max(initial=0)),
    }
    return pa.Table.from_pylist([row])


def _movie_biases(held: pa.RecordBatch) -> pa.Table:
    block = _unpack_block_state(held)
    columns = [block["ids"], block["n_ratings"].astype(np.int64), block["bias"]]
    return pa.table(columns, names=["movie_id", "n_ratings", "bias"]).filter(
        ~block["is_user"]
    )


def _user_biases(row: pa.Table, letters: pa.Table) -> pa.Table:
    tile = unpack_to_numpy(row["pack"][0])
    users = unpack_to_numpy(row["users"][0])
    residuals = users["excess"] - np.bincount(
        tile["user"], _decode_messages(letters)[tile["movie"]]
    )
    columns = [users["ids"], users["n_ratings"], residuals * tile["shares"]]
    return pa.table(columns, names=["user_id", "n_ratings", "bias"]).filter(
        tile["shares"] > 0
    )
