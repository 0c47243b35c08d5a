"""Tests for peak memory usage when solving one tile of ridge regressions."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from reelrank.operators import ridge
from reelrank.operators.tiles import to_matrix, to_packed

# Defined at module level because a pool must outlive every buffer allocated from it.
TRACKED_MEMORY_POOL = pa.proxy_memory_pool(pa.default_memory_pool())


@pytest.mark.parametrize("with_bias", [False, True])
def test_solve_tile_allocates_one_working_copy_of_vectors(with_bias):
    other_ids = np.arange(20_000)
    zeros = np.zeros(20_000, np.int64)
    features = np.random.default_rng(0).normal(size=(20_000, 100)).astype(np.float32)
    tile_columns = {
        "tile": zeros,
        "id": other_ids // 10,
        "is_split": zeros > 0,
        "other": other_ids,
    }
    tile = ridge._pack_tile(
        pa.table(tile_columns | {"other_tile": zeros, "target": other_ids % 5 / 2})
    )
    packed = to_packed(features)
    batches = [packed[start : start + 1_000] for start in range(0, 20_000, 1_000)]
    vector_columns = {"id": other_ids, "features": pa.chunked_array(batches)}
    vectors = pa.table(
        vector_columns | {"home": pa.nulls(20_000, pa.int64()), "is_start": zeros > 0}
    )
    assert (to_matrix(vectors["features"]) == features).all()

    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(TRACKED_MEMORY_POOL)
    tracemalloc.start()
    try:
        solutions = ridge._solve_tile(
            tile, vectors, ridge.Penalty(per_row=0.1), with_bias, to_packed
        )
        peak_bytes = (
            tracemalloc.get_traced_memory()[1] + TRACKED_MEMORY_POOL.max_memory()
        )
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(original_pool)
    assert len(solutions) == 2_000 and peak_bytes < 1.8 * features.nbytes
