"""Groups conversation turns into sorted arrays of bounded length."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    expr,
    monotonically_increasing_id,
    sort_array,
)

from reelrank.operators.joins import lookup
from reelrank.operators.ranking import with_position
from reelrank.runtime import materialize, store_with_metrics

SEGMENT_KEY_COLUMNS = ["key", "segment", "n_segments"]


@dataclass(frozen=True)
class SegmentedTurns:
    """Turns with ``segment`` and ``n_segments`` columns, plus the maximum segments per conversation.

    ``whole`` holds the single-segment conversations. ``long`` holds the multi-segment ones, if any,
    and includes each turn's ``position`` within its conversation.
    """

    whole: DataFrame
    long: DataFrame | None
    max_segments: int


def split_into_segments(turns: DataFrame, segment_size: int) -> SegmentedTurns:
    """Split ``(key, turn)`` rows into segments of ``segment_size`` turns, ordered by ``turn`` struct.

    Only turns of multi-segment conversations are numbered, using a distributed sort.
    """
    if segment_size < 1:
        raise ValueError("a segment must hold at least one turn")
    segment_counts = turns.groupBy("key").agg(
        ceil(count("*") / segment_size).alias("n_segments")
    )
    long_keys, metrics = store_with_metrics(
        segment_counts.filter("n_segments > 1"), most=F.max("n_segments")
    )
    single_segment_exprs = "0L AS segment", "1L AS n_segments"
    if not metrics["most"]:
        return SegmentedTurns(turns.selectExpr("*", *single_segment_exprs), None, 1)
    short_turns = lookup(turns, long_keys.select("key"), "key", "left_anti").selectExpr(
        "*", *single_segment_exprs
    )
    # Materialized row ids break ties, so the sort can spread even identical turns over many tasks.
    row_id = monotonically_increasing_id()
    long_turns = materialize(
        lookup(turns, long_keys, "key").withColumn("serial", row_id)
    )
    numbered, _ = with_position(long_turns, ["key", "turn", "serial"])
    start_positions = materialize(
        numbered.groupBy("key").agg(F.min("position").alias("first"))
    )
    positioned = lookup(numbered, start_positions, "key").withColumn(
        "position", expr("position - first")
    )
    segment_exprs = f"position div {segment_size} AS segment", "n_segments", "position"
    return SegmentedTurns(
        short_turns,
        positioned.selectExpr("key", "turn", *segment_exprs),
        metrics["most"],
    )


def group_by_segment(segmented_turns: DataFrame) -> DataFrame:
    """Return one row per segment, with its ``turns`` collected into a sorted array."""
    return segmented_turns.groupBy(SEGMENT_KEY_COLUMNS).agg(
        sort_array(collect_list("turn")).alias("turns")
    )
