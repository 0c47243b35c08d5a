"""Solves one small ridge regression per user or movie, the inner step of all factor training.

Observations are packed once into tiles of bounded size, stored one per bucket and never shuffled
again. Each solve sends a tile one copy of every vector it needs, instead of one per observation.
A hot id with too many observations for one tile is split across several, and Spark then sums the
partial normal equations.

Each solution also lists the tiles of the other side that need it, so alternating between the sides
costs one shuffle per step and no join. Ids with few observations are cheapest to solve from
scratch. The rest can warm-start from their previous features, which are routed back to their
``home`` tile.

The replicated vectors are many times larger than the observations, so when there is more than one
tile per core, tiles are solved in waves and only one wave's copies are on disk at a time.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from reelrank.operators.joins import SkewedFacts
from reelrank.operators.solvers import (
    block_coordinate_descent,
    is_descent_cheaper,
    solve_directly,
)
from reelrank.operators.tiles import (
    group_by_tile,
    flat,
    slice_rows,
    to_lists,
    to_matrix,
    to_packed,
)
from reelrank.runtime import (
    find_bucket_keys,
    checkpoint,
    in_waves,
    materialize,
    materialize_bucketed,
    number_of_pieces,
    store_with_metrics,
    tile_wave_filters,
)

ROWS_PER_TILE = 750_000
MIN_ROWS_PER_TILE = 10_000
MAX_ROWS_PER_ID = 100_000

# Hot ids are detected by sampling; an id with MAX_ROWS_PER_ID rows has about this many sampled.
_SAMPLED_ROWS_PER_ID = 500

_OTHER_SIDE = {"user_id": "movie_id", "movie_id": "user_id"}
_NULL_ROUTING_COLUMNS = ("bigint(NULL) AS home", "NULL AS wanted_by")
_ENCODERS = {"array<double>": to_lists, "binary": to_packed}

# Each tile is a single row holding its ids and their observations in the same order. An observation
# references its other-side id by index into the sorted ``needed`` array.
_TILE_SCHEMA = (
    "tile bigint, ids array<bigint>, counts array<bigint>, is_split array<boolean>, "
    "wanted_by array<array<bigint>>, needed array<bigint>, others array<int>, targets array<double>"
)
_SOLUTION_SCHEMA = (
    "id bigint, features {}, gain double, wanted_by array<bigint>, home bigint, "
    "equations array<double>"
)

# Ids solved by coordinate descent are batched into size classes that grow by this factor.
_SIZE_CLASS_GROWTH = 1.2


@dataclass(frozen=True)
class Penalty:
    """L2 penalty ``x' (constant + per_row * n) x`` on the squared error of an id with ``n`` rows.

    Each term is a scalar or one value per feature; ``constant`` may also be a matrix.
    """

    constant: ArrayLike = 0.0
    per_row: ArrayLike = 0.0

    def matrix(self, n_rows: float, width: int) -> np.ndarray:
        """Return the regularization matrix to add to the normal equations."""
        constant = (
            self.constant
            if np.ndim(self.constant) == 2
            else np.eye(width) * self.constant
        )
        return constant + np.eye(width) * self.per_row * n_rows


class Observations:
    """Rows of ``(row_id, user_id, movie_id, target)``, each assigned a user and a movie tile."""

    def __init__(self, rows: DataFrame):
        sum_of_squares = F.sum(col("target") ** 2)
        stored, metrics = store_with_metrics(
            rows, checkpoint, n=count("*"), squares=sum_of_squares
        )
        spark = rows.sparkSession
        self.squared_targets = metrics["squares"] or 0.0
        self._n_tiles = number_of_pieces(
            spark, metrics["n"], MIN_ROWS_PER_TILE, ROWS_PER_TILE
        )
        buckets = lit(find_bucket_keys(spark, self._n_tiles)).cast("array<bigint>")
        self._bucket_of_tile = buckets[col("tile").cast("int")]

        fraction = min(1.0, _SAMPLED_ROWS_PER_ID / MAX_ROWS_PER_ID)
        sampled = stored.sample(fraction, seed=0).unpivot(
            [], list(_OTHER_SIDE), "key", "id"
        )
        n_parts = ceil(count("*") / (fraction * MAX_ROWS_PER_ID)).alias("parts")
        hot_ids = sampled.groupBy("key", "id").agg(n_parts).filter("parts > 1")
        hot_ids, hot_metrics = store_with_metrics(
            hot_ids, checkpoint, keys=collect_set("key")
        )
        self._split_keys = set(hot_metrics["keys"])

        self._rows = stored
        for key in _OTHER_SIDE:
            with_parts = self._rows.withColumn("parts", lit(1))
            if key in self._split_keys:
                parts_by_id = hot_ids.filter(col("key") == key).select(
                    col("id").alias(key), "parts"
                )
                joined = SkewedFacts(self._rows, key, stored).join(
                    materialize(parts_by_id), "left"
                )
                with_parts = joined.fillna(1, ["parts"])
            home_tile = pmod(xxhash64(key), lit(self._n_tiles))
            tile = (home_tile + pmod(xxhash64("row_id"), "parts")) % self._n_tiles
            columns = {f"{key}_tile": tile, f"{key}_is_split": col("parts") > 1}
            self._rows = with_parts.withColumns(columns).drop("parts")

    def regressions(self, key: str) -> "Regressions":
        """Build one regression of ``target`` on the other side's features per value of ``key``."""
        other = _OTHER_SIDE[key]
        rows = self._rows[
            f"{key}_tile", key, f"{key}_is_split", other, f"{other}_tile", "target"
        ]
        rows = rows.toDF("tile", "id", "is_split", "other", "other_tile", "target")
        packed = group_by_tile(rows, self._n_tiles).applyInArrow(
            _pack_tile, _TILE_SCHEMA
        )
        packed = packed.withColumn("bucket", self._bucket_of_tile)
        tiles = materialize_bucketed(packed, "bucket", self._n_tiles)
        return Regressions(
            key, tiles, self._n_tiles, self._bucket_of_tile, key in self._split_keys
        )


@dataclass(frozen=True)
class Regressions:
    """The regression problems of one side (users or movies), packed into tiles."""

    key: str
    tiles: DataFrame
    n_tiles: int
    bucket_of_tile: Column
    has_split_ids: bool

    def solve(
        self, fixed: DataFrame, penalty: Penalty, with_bias: bool = False
    ) -> DataFrame:
        """Return each id's optimal ``features`` and its ``wanted_by``, with the other side fixed.

        ``fixed`` must cover every other-side id in the observations. Features keep their input
        encoding: double arrays or packed single precision. An id's ``gain`` is its sum of squared
        targets minus its squared errors and penalty; the per-row penalty applies to the features of
        both sides. If ``with_bias`` is set, the first feature of each side is an additive bias
        rather than part of the dot product.
        """
        return self._run(self._send_to_tiles(fixed, carry=False), penalty, with_bias)

    def sweep(
        self, other: "Regressions", state: DataFrame, penalty: Penalty
    ) -> DataFrame:
        """Update the other side and then this one, returning the ``state`` for the next sweep.

        In addition to the output of ``solve``, a state has rows with a null ``wanted_by`` that hold
        the other side's warm-start features. They are passed through so that a sweep is one job
        with one stored table. The initial state needs only this side's features. The penalty must
        be diagonal.
        """

        def select_warm_starts(side_filter: str) -> DataFrame:
            warm_starts = (
                state
                if "home" in state.columns
                else state.selectExpr("*", *_NULL_ROUTING_COLUMNS)
            )
            warm_starts = warm_starts.filter(f"home IS NOT NULL AND {side_filter}")
            return warm_starts.selectExpr(
                "home AS tile", self.key, "features", "bigint(NULL)", "true"
            )

        inputs = other._send_to_tiles(state, carry=False).union(
            select_warm_starts("wanted_by IS NULL")
        )
        inputs = self._send_to_tiles(other._run(inputs, penalty), carry=True)
        return self._run(
            inputs.union(select_warm_starts("wanted_by IS NOT NULL")), penalty
        )

    def _run(
        self, vectors: DataFrame, penalty: Penalty, with_bias: bool = False
    ) -> DataFrame:
        kind = vectors.schema["features"].dataType.simpleString()

        def solve_group(tile: pa.Table, tile_vectors: pa.Table) -> pa.Table:
            return _solve_tile(tile, tile_vectors, penalty, with_bias, _ENCODERS[kind])

        def solve_wave(wave_filter: Column) -> DataFrame:
            wave_vectors = (
                vectors.filter(wave_filter)
                .withColumn("bucket", self.bucket_of_tile)
                .drop("tile")
            )
            sides = self.tiles.drop("needed").filter(
                wave_filter
            ), wave_vectors.repartition(self.n_tiles, "bucket")
            # Re-alias the columns: cogroup confuses them when both sides share lineage.
            left, right = (side.toDF(*side.columns).groupBy("bucket") for side in sides)
            return left.cogroup(right).applyInArrow(
                solve_group, _SOLUTION_SCHEMA.format(kind)
            )

        waves = self._waves()
        solved = in_waves(vectors.sparkSession, waves, solve_wave)
        if self.has_split_ids:
            solved = solved if len(waves) > 1 else checkpoint(solved)
            merged = _solve_split_ids(
                solved.filter("equations IS NOT NULL"), penalty, kind
            )
            merged = materialize(merged) if len(waves) > 1 else merged
            solved = solved.filter("equations IS NULL").unionByName(
                merged, allowMissingColumns=True
            )
        return solved.select(
            col("id").alias(self.key), "features", "gain", "wanted_by", "home"
        )

    def _send_to_tiles(self, fixed: DataFrame, carry: bool) -> DataFrame:
        """Replicate features to the tiles that need them: ``(tile, id, features, home, is_start)``.

        A copy with a non-null ``home`` is passed through to the solver's output.
        """
        fixed = fixed.withColumnRenamed(_OTHER_SIDE[self.key], "id")
        if "wanted_by" not in fixed.columns:
            fixed = self._routed(fixed)
        replicated = fixed.select("*", posexplode("wanted_by").alias("copy", "tile"))
        home_expr = "if(copy = 0, home, NULL)" if carry else "bigint(NULL)"
        return replicated.selectExpr(
            "tile", "id", "features", f"{home_expr} AS home", "false AS is_start"
        )

    def _routed(self, fixed: DataFrame) -> DataFrame:
        """Add ``wanted_by`` to the features; materialize if each wave would repeat the shuffle."""
        routes = self.tiles.select("tile", explode("needed").alias("id"))
        by_id = routes.repartition(self.n_tiles, "id").groupBy("id")
        tiles_by_id = by_id.agg(collect_list("tile").alias("wanted_by"))
        features = fixed["id", "features"].repartition(self.n_tiles, "id")
        routed = tiles_by_id.join(features.hint("merge"), "id")
        return materialize(routed) if len(self._waves()) > 1 else routed

    def _waves(self) -> list[Column]:
        return tile_wave_filters(self.tiles.sparkSession, self.n_tiles)


def _pack_tile(rows: pa.Table) -> pa.Table:
    rows = rows.take(np.argsort(rows["id"].to_numpy()))
    ids, starts, counts = np.unique(
        rows["id"].to_numpy(), return_index=True, return_counts=True
    )
    other_ids, other_idx = np.unique(rows["other"].to_numpy(), return_inverse=True)
    other_tiles = (
        rows.group_by("id").aggregate([("other_tile", "distinct")]).sort_by("id")
    )
    arrays = {
        "ids": ids,
        "counts": counts,
        "is_split": rows["is_split"].to_numpy()[starts],
        "wanted_by": other_tiles["other_tile_distinct"].combine_chunks(),
        "needed": other_ids,
        "others": other_idx.astype(np.int32),
        "targets": rows["target"].to_numpy(),
    }
    packed = {
        name: pa.ListArray.from_arrays([0, len(x)], x) for name, x in arrays.items()
    }
    return pa.table({"tile": rows["tile"][:1], **packed})


def _solve_tile(
    tile: pa.Table,
    vectors: pa.Table,
    penalty: Penalty,
    with_bias: bool,
    encode: Callable[[np.ndarray], pa.Array],
) -> pa.Table:
    """Return ``features`` for unsplit ids and ``equations`` [n, gain, A'A, A'b] for split ids."""
    ids, counts, is_split = (flat(tile[name]) for name in ("ids", "counts", "is_split"))
    features, vector_ids = to_matrix(vectors["features"]), vectors["id"].to_numpy()
    is_start = vectors["is_start"].to_numpy()
    other_idx = np.lexsort([vector_ids, is_start])[flat(tile["others"])]
    weighted_squares = (
        chunk**2 * penalty.per_row for chunk in slice_rows(features, features.shape[1])
    )
    fixed_losses = np.concatenate([chunk.sum(axis=1) for chunk in weighted_squares])[
        other_idx
    ]
    targets = flat(tile["targets"])
    if with_bias:
        residuals = targets - features[other_idx, 0]
        targets, fixed_losses = residuals, fixed_losses + residuals**2 - targets**2
        features = np.require(features, requirements="W")
        features[:, 0] = 1
    targets = targets.astype(features.dtype)
    starts = counts.cumsum() - counts
    width = features.shape[1]
    gains = -np.add.reduceat(fixed_losses, starts, dtype=np.float64)

    solutions = np.zeros((len(ids), width), features.dtype)
    has_warm_start = np.zeros(len(ids), bool)
    warm_start_idx = ids.searchsorted(vector_ids[is_start])
    solutions[warm_start_idx], has_warm_start[warm_start_idx] = features[is_start], True
    is_direct = ~is_split & ~has_warm_start
    for n in np.unique(counts[is_direct]):
        penalty_matrix = penalty.matrix(n, width).astype(features.dtype)
        for batch in slice_rows(np.flatnonzero((counts == n) & is_direct), n * width):
            rows = starts[batch, None] + np.arange(n)
            designs = features[other_idx[rows]]
            batch_targets = targets[rows, None]
            solved = solve_directly(designs, batch_targets, penalty_matrix)
            solutions[batch] = solved[..., 0]
            gains[batch] += (designs @ solved * batch_targets).sum(axis=(1, 2))

    size_classes = np.log(counts) // math.log(_SIZE_CLASS_GROWTH)
    for size_class in np.unique(size_classes[has_warm_start]):
        class_idx = np.flatnonzero((size_classes == size_class) & has_warm_start)
        for batch in slice_rows(class_idx, counts[class_idx].max() * width):
            row_mask = np.arange(counts[batch].max()) < counts[batch, None]
            rows = starts[batch, None] + row_mask.cumsum(axis=1) - 1
            designs = features[other_idx[rows]]
            batch_targets = targets[rows, None]
            designs[~row_mask] = batch_targets[~row_mask] = 0
            diagonals = (
                penalty.constant
                + np.ones(width) * penalty.per_row * counts[batch, None]
            )
            penalties = diagonals.astype(features.dtype)[..., None]
            solved = block_coordinate_descent(
                designs, batch_targets, penalties, solutions[batch, :, None]
            )
            solutions[batch] = solved[..., 0]
            explained = batch_targets**2 - (batch_targets - designs @ solved) ** 2
            gains[batch] += explained.sum(axis=(1, 2)) - (penalties * solved**2).sum(
                axis=(1, 2)
            )

    equations = [None] * len(counts)
    for i in np.flatnonzero(is_split):
        rows = slice(starts[i], starts[i] + counts[i])
        design = features[other_idx[rows]]
        partial_sums = (design.T @ design).ravel(), targets[rows] @ design
        equations[i] = np.r_[counts[i], gains[i], *partial_sums]
    needs_warm_start = is_descent_cheaper(counts, width) & ~is_split
    solution_columns = {
        "id": ids,
        "features": encode(solutions),
        "gain": gains,
        "wanted_by": tile["wanted_by"][0].values,
        "home": pa.array(
            np.full(len(ids), tile["tile"][0].as_py()), mask=~needs_warm_start
        ),
        "equations": pa.array(equations, pa.list_(pa.float64())),
    }
    passthrough_idx = np.flatnonzero(vectors["home"].is_valid())
    if not len(passthrough_idx):
        return pa.table(solution_columns)
    passthrough_columns = {
        "id": vector_ids[passthrough_idx],
        "features": encode(features[passthrough_idx]),
    }
    tables = pa.table(solution_columns), pa.table(
        passthrough_columns | {"home": vectors["home"].take(passthrough_idx)}
    )
    return pa.concat_tables(tables, promote_options="default").combine_chunks()


def _solve_split_ids(
    partial_equations: DataFrame, penalty: Penalty, kind: str
) -> DataFrame:
    def solve(equations: np.ndarray) -> np.ndarray:
        (n_rows, gain), width = equations[:2], math.isqrt(len(equations) - 2)
        gram = equations[2:-width].reshape(width, width)
        solved = np.linalg.solve(
            gram + penalty.matrix(n_rows, width), equations[-width:]
        )
        return np.r_[solved, gain + solved @ equations[-width:]]

    @arrow_udf(f"features {kind}, gain double")
    def solve_all(equations: pa.Array) -> pa.Array:
        solved = np.apply_along_axis(solve, 1, to_matrix(equations))
        columns = [_ENCODERS[kind](solved[:, :-1]), solved[:, -1]]
        return pa.StructArray.from_arrays(columns, ["features", "gain"])

    elements = partial_equations.select("id", posexplode("equations"))
    sums = elements.groupBy("id", "pos").agg(F.sum("col").alias("total"))
    ordered_sums = sort_array(collect_list(struct("pos", "total")))["total"]
    summed_equations = sums.groupBy("id").agg(ordered_sums.alias("equations"))
    routes = partial_equations.select("id", explode("wanted_by").alias("tile"))
    tiles_by_id = routes.groupBy("id").agg(collect_set("tile").alias("wanted_by"))
    solved = summed_equations.join(tiles_by_id.hint("merge"), "id").withColumn(
        "best", solve_all("equations")
    )
    return solved.select("id", "best.*", "wanted_by")
