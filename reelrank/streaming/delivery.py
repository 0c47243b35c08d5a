"""Exactly-once results from streams with at-least-once delivery.

Spark's stateful operators deduplicate, aggregate and join. Appended rows go to the Parquet sink,
which skips replayed batches. Updated rows are upserted by key, so replays are idempotent.
"""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_micros
from pyspark.sql.streaming import DataStreamWriter

from reelrank.functions.times import epoch_micros
from reelrank.functions.values import is_valid_event
from reelrank.operators.joins import SkewedFacts
from reelrank.operators.merging import Merge
from reelrank.runtime import scratch_scope, store_with_count
from reelrank.sources.inputs import Inputs
from reelrank.sources.keyed import KeyedTable
from reelrank.sources.outputs import Outputs


class StreamRunner:
    """Runs a job's streaming queries over the available data, or at the trigger interval ``every``."""

    def __init__(
        self, inputs: Inputs, outputs: Outputs, every: str | None, max_delay: str | None
    ):
        self.inputs = inputs
        self.outputs = outputs
        self._max_delay = max_delay
        self._trigger = {"processingTime": every} if every else {"availableNow": True}
        self._side_outputs: dict[str, DataStreamWriter] = {}

    def timed(self, table_name: str, time_col: str) -> DataFrame:
        """Stream a table with ``event_time`` from ``time_col``, watermarked if ``max_delay`` is set."""
        event_time = timestamp_micros(epoch_micros(col(time_col)))
        stream = self.inputs.stream(table_name).withColumn("event_time", event_time)
        return (
            stream.withWatermark("event_time", self._max_delay)
            if self._max_delay
            else stream
        )

    def events(self) -> DataFrame:
        """Return the deduplicated stream of valid rating events, and quarantine the invalid ones."""
        feed = self.timed("rating_feed", "received_at")
        dedup_cols = ["event_id", "event_time"]
        invalid_events = (
            feed.filter(~is_valid_event()).dropDuplicates(dedup_cols).drop("event_time")
        )
        self.append_beside(invalid_events, "event_quarantine")
        return feed.filter(is_valid_event()).dropDuplicates(dedup_cols)

    def events_with(self, movies: DataFrame, how: str) -> DataFrame:
        """Join ``events`` to a movie table, detecting hot keys from a snapshot of the feed."""
        feed_snapshot = self.inputs.table("rating_feed")
        return SkewedFacts(self.events(), "movie_id", keys_like=feed_snapshot).join(
            movies, how
        )

    def append(self, stream: DataFrame, name: str) -> DataFrame:
        """Append a stream to the named Parquet sink and return the sink's contents."""
        self._run(name, self._file_sink(stream, name))
        return self.outputs.spark.read.schema(stream.schema).parquet(
            self.outputs.path(name)
        )

    def append_beside(self, stream: DataFrame, name: str) -> None:
        """Register a side output that appends to the named Parquet sink while the main query runs."""
        self._side_outputs[name] = self._file_sink(stream, name)

    def upsert(
        self, aggregates: DataFrame, table: KeyedTable, merge: Merge
    ) -> DataFrame:
        """Upsert the updated rows of a streaming aggregation into a table and return its contents."""
        if not table.exists():
            table.create(self.nothing_of(aggregates))
        self.each_batch(aggregates, lambda changes, _: table.upsert(changes, merge))
        return table.read()

    def each_batch(
        self, stream: DataFrame, step: Callable[[DataFrame, int], None]
    ) -> None:
        """Materialize each micro-batch and, unless it is empty, pass it to ``step`` with its ID."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.outputs.spark):
                materialized_df, n_rows = store_with_count(batch_df)
                if n_rows:
                    step(materialized_df, batch_id)

        self._run(
            "batches",
            stream.writeStream.outputMode("update").foreachBatch(process_batch),
        )

    def nothing_of(self, stream: DataFrame) -> DataFrame:
        """Return an empty static DataFrame with the stream's schema."""
        return self.outputs.spark.createDataFrame([], stream.schema).limit(0)

    def _file_sink(self, stream: DataFrame, name: str) -> DataStreamWriter:
        return stream.writeStream.format("parquet").option(
            "path", self.outputs.path(name)
        )

    def _run(self, name: str, writer: DataStreamWriter) -> None:
        with ExitStack() as stack:
            queries = []
            for sink_name, sink_writer in {name: writer, **self._side_outputs}.items():
                checkpoint_dir = self.outputs.path(f"_progress/{sink_name}")
                queries.append(
                    sink_writer.trigger(**self._trigger).start(
                        checkpointLocation=checkpoint_dir
                    )
                )
                stack.callback(queries[-1].stop)
            while queries:
                queries = [query for query in queries if not query.awaitTermination(1)]
