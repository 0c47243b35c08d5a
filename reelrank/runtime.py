"""Helpers for intermediate storage, size estimates, concurrent actions and literal DataFrames.

Intermediate results are written to the shared directory set by ``spark.checkpoint.dir``, so they
survive executor loss.
"""

import math
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial, reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from reelrank.sources import filesystem

Store = Callable[[DataFrame], DataFrame]

# Work that shuffles more than this per core is split into waves (sequential batches). Each wave
# rereads the inputs, so the number of waves is capped.
WAVE_BYTES_PER_CORE = 2**27
MAX_WAVES = 16

_CANDIDATE_KEYS_PER_BUCKET = 64

_FOLDER_LOCK = threading.Lock()
_SCRATCH_SCOPE = "reelrank.scratchScope"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_WRITERS_LOCK = threading.Lock()
_writers: Counter[SparkSession] = Counter()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors; local mode falls back to a temp directory."""
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="reelrank-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/reelrank-{purpose}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate results to a new directory that is deleted on exit."""
    folder = new_scratch_path(spark, "scratch")
    try:
        with _scratch_scope(spark, folder):
            yield
    finally:
        filesystem.delete_now(spark, folder)


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each write in the block as soon as it finishes.

    They would otherwise remain until a later garbage collection. The setting is restored on exit,
    because a DataFrame that is collected twice needs its shuffle files again.
    """
    with _WRITERS_LOCK:
        manages_setting = (
            spark in _writers or spark.conf.get(_SHUFFLE_CLEANUP).lower() != "true"
        )
        if manages_setting:
            _writers[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        if manages_setting:
            with _WRITERS_LOCK:
                _writers[spark] -= 1
                if not _writers[spark]:
                    del _writers[spark]
                    spark.conf.set(_SHUFFLE_CLEANUP, False)


def materialize(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    The table lasts until the enclosing scratch scope or the application ends. Readers get column
    pruning, and the optimizer gets accurate size statistics.
    """
    with _scratch_table(frame.sparkSession) as path:
        frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_bucketed(frame: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Materialize as a bucketed table, so joins and cogroups on ``key`` avoid shuffling it."""
    spark = frame.sparkSession
    table_name = f"reelrank_scratch_{uuid.uuid4().hex}"
    with _scratch_table(spark) as path:
        writer = frame.write.bucketBy(n_buckets, key)
        writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")
    try:
        return spark.table(table_name)
    finally:
        # The DataFrame has resolved its bucket spec, and dropping an external table keeps its data.
        spark.sql(f"DROP TABLE {table_name}")


def find_bucket_keys(spark: SparkSession, n_buckets: int) -> list[int]:
    """Return sorted bigint keys, one hashing to each bucket, to distribute tiles evenly."""
    candidates = spark.range(_CANDIDATE_KEYS_PER_BUCKET * n_buckets, numPartitions=1)
    min_key_per_bucket = candidates.groupBy(pmod(F.hash("id"), lit(n_buckets))).min(
        "id"
    )
    return sorted(key for _, key in min_key_per_bucket.collect())


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, *(partial(materialize, frame) for frame in frames)
    )


def apply_stages(
    frame: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply stages sequentially, writing each result to Parquet and reading it back for the next.

    Once a result is written, the stage's intermediate tables and the previous result are deleted,
    so the largest stage determines peak disk usage. The original input is never deleted.
    """
    spark, previous_path = frame.sparkSession, None
    for stage in stages:
        path = new_scratch_path(spark, "scratch")
        with scratch_scope(spark):
            result = stage(frame)
            result.write.parquet(path)
        filesystem.delete_on_exit(spark, path)
        if previous_path:
            filesystem.delete_now(spark, previous_path)
        frame = spark.read.schema(result.schema).parquet(path)
        previous_path = path
    return frame


def checkpoint(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a reliable checkpoint, which is cheaper than Parquet for long arrays."""
    if frame.sparkSession.sparkContext.getLocalProperty(_SCRATCH_SCOPE):
        return materialize(frame)
    shared_folder(frame.sparkSession)
    with dropping_shuffles(frame.sparkSession):
        # A DataFrame reads the shuffle cleanup setting at creation, so create a new one.
        return frame.select("*").checkpoint()


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], Any], store: Callable = materialize
) -> Any:
    """Return ``store(build())`` and delete the intermediate results of ``build``."""
    outer_scope = spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE)
    with scratch_scope(spark):
        result = build()
        with _scratch_scope(spark, outer_scope):
            return store(result)


@contextmanager
def iteration(spark: SparkSession, kept: int = 1) -> Iterator[Callable]:
    """Yield a function that runs one step of a loop through ``materialize_with_cleanup``.

    Only the last ``kept`` steps stay on disk. Those are deleted on exit too, so any result needed
    afterwards must be stored before leaving the block.
    """
    folder = new_scratch_path(spark, "scratch")
    step_paths = []

    def run_step(build: Callable[[], Any], store: Callable = materialize) -> Any:
        step_paths.append(f"{folder}/{uuid.uuid4().hex}")
        with _scratch_scope(spark, step_paths[-1]):
            stored = materialize_with_cleanup(spark, build, store)
        if len(step_paths) > kept:
            filesystem.delete_now(spark, step_paths.pop(0))
        return stored

    try:
        yield run_step
    finally:
        filesystem.delete_now(spark, folder)


def in_waves(
    spark: SparkSession, waves: Sequence[Column], build: Callable[[Column], DataFrame]
) -> DataFrame:
    """Materialize ``build`` for each filter in ``waves`` sequentially, and union the results.

    Only one wave's shuffle files and intermediate results are on disk at a time. If there is only
    one wave, it is not materialized.
    """
    if len(waves) == 1:
        return build(lit(True))
    return reduce(
        DataFrame.union,
        [materialize_with_cleanup(spark, partial(build, wave)) for wave in waves],
    )


def estimate_wave_count(spark: SparkSession, shuffled_bytes: float, most: int) -> int:
    """Return the number of waves for an estimated total shuffle size, capped at ``most``."""
    return max(
        1,
        min(
            math.ceil(shuffled_bytes / (WAVE_BYTES_PER_CORE * parallelism(spark))), most
        ),
    )


def hash_wave_filters(
    spark: SparkSession, key: str, shuffled_bytes: float
) -> list[Column]:
    """Return hash filters on ``key`` for ``in_waves``, consistent across integer widths."""
    n_waves = estimate_wave_count(spark, shuffled_bytes, MAX_WAVES)
    wave_index = pmod(xxhash64(lit("wave"), col(key).cast("string")), lit(n_waves))
    return [wave_index == wave for wave in range(n_waves)]


def tile_wave_filters(
    spark: SparkSession, n_tiles: int, per_core: int = 1
) -> list[Column]:
    """Return ``tile`` ranges for ``in_waves``, each with at least ``per_core`` tiles per core."""
    n_waves = max(1, min(n_tiles // (per_core * parallelism(spark)), MAX_WAVES))
    bounds = [n_tiles * wave // n_waves for wave in range(n_waves + 1)]
    return [col("tile").between(low, high - 1) for low, high in zip(bounds, bounds[1:])]


def store_with_metrics(
    frame: DataFrame, store: Store = materialize, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Store a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    stored = store(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )
    )
    return stored, observation.get


def store_with_count(
    frame: DataFrame, store: Store = materialize
) -> tuple[DataFrame, int]:
    """Store a DataFrame and count its rows in the same pass."""
    stored, metrics = store_with_metrics(frame, store, rows=count("*"))
    return stored, metrics["rows"]


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def number_of_pieces(
    spark: SparkSession, work: int, smallest: int, largest: int
) -> int:
    """Return a partition count that keeps each partition within ``largest`` units of ``work``.

    The count is raised towards a multiple of the core count, as long as each partition still gets
    at least ``smallest`` units.
    """
    n_cores = parallelism(spark)
    tasks_per_core = math.ceil(work / (largest * n_cores))
    return max(
        1, math.ceil(work / largest), min(tasks_per_core * n_cores, work // smallest)
    )


def is_broadcastable(frame: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    return (
        _estimate_size_bytes(frame) <= _get_sql_conf(frame).autoBroadcastJoinThreshold()
    )


def spread(frame: DataFrame, *key: str) -> DataFrame:
    """Repartition a small DataFrame across all cores before expensive per-row work.

    Large inputs already have enough partitions and are returned unchanged.
    """
    n_partitions = parallelism(frame.sparkSession)
    if (
        _estimate_size_bytes(frame)
        >= n_partitions * _get_sql_conf(frame).filesOpenCostInBytes()
    ):
        return frame
    return frame.repartition(n_partitions, *key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_concurrently_if_small(df: DataFrame, *actions: Callable[[], Any]) -> list[Any]:
    """Run actions concurrently if ``df`` is small, otherwise sequentially to limit disk usage."""
    if is_broadcastable(df):
        return run_concurrently(df.sparkSession, *actions)
    return [action() for action in actions]


def create_single_row_df(spark: SparkSession, **values: int | float | str) -> DataFrame:
    """Create a single-row DataFrame from the given values."""
    return spark.createDataFrame(pa.Table.from_pylist([values]))


def create_small_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a single-partition DataFrame from driver-side rows; missing values become null."""
    column_names = StructType.fromDDL(schema).names
    table = pa.table({name: [row.get(name) for row in rows] for name in column_names})
    return spark.createDataFrame(table, schema).coalesce(1)


@contextmanager
def _scratch_table(spark: SparkSession) -> Iterator[str]:
    scope = spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE)
    path = (
        f"{scope}/{uuid.uuid4().hex}" if scope else new_scratch_path(spark, "scratch")
    )
    with dropping_shuffles(spark):
        yield path
    if not scope:
        filesystem.delete_on_exit(spark, path)


@contextmanager
def _scratch_scope(spark: SparkSession, folder: str | None) -> Iterator[None]:
    outer_scope = spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE)
    spark.sparkContext.setLocalProperty(_SCRATCH_SCOPE, folder)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_SCRATCH_SCOPE, outer_scope)


def _estimate_size_bytes(frame: DataFrame) -> int:
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_sql_conf(frame: DataFrame):
    return frame.sparkSession._jsparkSession.sessionState().conf()
