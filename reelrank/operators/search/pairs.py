"""All-pairs similarity for a table of sparse unit vectors ``(id, vector)``."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, pmod, xxhash64

from reelrank.operators.search.products import iter_dot_product_slices
from reelrank.operators.tiles import map_tiles
from reelrank.runtime import checkpoint, store_with_count

VECTORS_PER_STRIPE = 512


def similarity_matrix(vectors: DataFrame) -> DataFrame:
    """Return one row per pair with a non-zero ``score``, where ``id_a <= id_b``.

    Other columns are passed through with the suffixes ``_a`` and ``_b``. The output is the full
    matrix, so it is computed tile by tile and never shuffled.
    """
    vectors, n_vectors = store_with_count(vectors, checkpoint)
    n_stripes = max(1, math.ceil(n_vectors / VECTORS_PER_STRIPE))
    striped = vectors.withColumn("stripe", pmod(xxhash64("id"), lit(n_stripes)))

    def replicate_to_tiles(partners_expr: str, low: str, high: str) -> DataFrame:
        replicated = striped.withColumn("partner", explode(expr(partners_expr)))
        return replicated.withColumn(
            "tile", expr(f"{high} * ({high} + 1) div 2 + {low}")
        )

    passthrough_types = dict(vectors.drop("vector").dtypes)
    fields = [
        f"{name}_{side} {dtype}"
        for name, dtype in passthrough_types.items()
        for side in "ab"
    ]
    return map_tiles(
        replicate_to_tiles(
            f"sequence(stripe, {n_stripes - 1})", low="stripe", high="partner"
        ),
        replicate_to_tiles("sequence(0, stripe)", low="partner", high="stripe"),
        partial(_non_zero_scores, carried=list(passthrough_types)),
        ", ".join([*fields, "score double"]),
        n_stripes * (n_stripes + 1) // 2,
    )


def _non_zero_scores(left: pa.Table, right: pa.Table, carried: list[str]) -> pa.Table:
    combined = pa.concat_tables([left.select(carried), right.select(carried)])
    ids = combined["id"].to_numpy()
    scores = np.zeros((len(left), len(right)))
    if scores.size:
        for rows, dots in iter_dot_product_slices(left["vector"], right["vector"]):
            scores[rows] = dots
        if left["stripe"][0] == right["stripe"][0]:
            scores[ids[: len(left), None] > ids[len(left) :]] = 0
    rows, columns = np.nonzero(scores)
    pair_rows = np.stack([rows, columns + len(left)])
    rows_a, rows_b = np.where(
        ids[pair_rows[0]] <= ids[pair_rows[1]], pair_rows, pair_rows[::-1]
    )
    sides = {"a": combined.take(rows_a), "b": combined.take(rows_b)}
    suffixed_columns = {
        f"{name}_{side}": sides[side][name] for name in carried for side in sides
    }
    return pa.table({**suffixed_columns, "score": scores[rows, columns]})
