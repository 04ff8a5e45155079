"""Shared runtime for streaming jobs: sources, triggers, checkpoints and quarantine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopstream.functions.clock import DAY_MS, MINUTE_MS
from shopstream.operators.deliveries import is_late
from shopstream.operators.relational.joins import union_by_name
from shopstream.operators.validation import accepted, quarantine_invalid_rows
from shopstream.session import AQE_ENABLED_SETTING, leaving_no_steps, temporary_settings
from shopstream.sources.folders import read_file_stream
from shopstream.sources.inputs import InputFolder
from shopstream.sources.topics import Topics
from shopstream.sources.warehouse import Warehouse
from shopstream.streaming.journal import Journal, RecordedBatch

BATCH_INTERVAL_S = 5

# Live jobs run many small batches that look back a few minutes; backlog runs have a few large ones that span days.
_LIVE_JOURNAL_PERIOD_MS = 10 * MINUTE_MS
_BACKLOG_JOURNAL_PERIOD_MS = DAY_MS

Source = str | InputFolder | Topics
BatchHandler = Callable[[DataFrame, int], None]

_HANDLER_SETTINGS = {
    # Stateful streams disable AQE, but their foreachBatch handlers run batch queries that rely on it.
    AQE_ENABLED_SETTING: "true",
    # Batches are cached too briefly to justify the cost of compression.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Later batches use timestamp statistics for data skipping, and the default encoding has none.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Use RocksDB, as one state row per order or device would outgrow the heap. Explicit session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob:
    """Context manager for a job's streaming queries, which should be started inside the `with` block.

    On exit, waits for the queries to finish unless the job is live. If any query fails, the others are stopped.
    """

    def __init__(
        self, spark: SparkSession, name: str, source: Source, output: str, live: bool
    ) -> None:
        self.spark = spark
        self.name = name
        self.live = live
        self.source = InputFolder(spark, source) if isinstance(source, str) else source
        self.warehouse = Warehouse(spark, output)
        self.queries: list[StreamingQuery] = []

    def __enter__(self) -> StreamingJob:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_value is None:
                self.catch_up()
        finally:
            if exc_value is not None or not self.live:
                for query in self.queries:
                    query.stop()

    def accepted(self, feed: str) -> DataFrame:
        """Return a stream of the feed's rows that pass validation."""
        return accepted(self.source.stream(feed), feed)

    def catch_up(self) -> None:
        """Unless the job is live, wait for all started queries so that downstream stages see their full output."""
        if not self.live:
            for query in self.queries:
                query.awaitTermination()

    def start(
        self, stage: str, writer: DataStreamWriter, interval_s: int = BATCH_INTERVAL_S
    ) -> None:
        """Start a query with its own checkpoint and a name that identifies it in logs and metrics."""
        trigger = (
            {"processingTime": f"{interval_s} seconds"}
            if self.live
            else {"availableNow": True}
        )
        checkpoint_path = self.warehouse.location("checkpoints", self.name, stage)
        writer = writer.queryName(f"{self.name}.{stage} at {self.warehouse.root}")
        defaults = {
            name: value
            for name, value in _STATE_SETTINGS.items()
            if self.spark.conf.get(name, None) is None
        }
        with temporary_settings(self.spark, defaults):
            self.queries.append(
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint_path)
                .start()
            )

    def each_batch(
        self,
        stage: str,
        stream_df: DataFrame,
        handler: BatchHandler,
        cache: bool = False,
    ) -> None:
        """Call `handler` on each micro-batch of new or updated rows. It must be idempotent to allow retries.

        Set `cache` if the handler reads its batch more than once. Anything the handler materializes is
        released when the batch ends.
        """

        def run_handler(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_settings(
                batch_df.sparkSession, _HANDLER_SETTINGS
            ), leaving_no_steps(self.spark):
                try:
                    handler(batch_df.persist() if cache else batch_df, batch_id)
                finally:
                    batch_df.unpersist()

        self.start(
            stage, stream_df.writeStream.outputMode("update").foreachBatch(run_handler)
        )

    def journal(self, name: str) -> Journal:
        """Return the job's journal with the given name."""
        period_ms = _LIVE_JOURNAL_PERIOD_MS if self.live else _BACKLOG_JOURNAL_PERIOD_MS
        return Journal(self.warehouse.location("journals", self.name, name), period_ms)

    def each_recorded_batch(
        self, stage: str, stream_df: DataFrame, handler: Callable[[RecordedBatch], None]
    ) -> None:
        """Write each micro-batch to the job's journal and call `handler` unless it is empty. Requires a `ts` column."""
        journal = self.journal("input")

        def record_and_handle(batch_df: DataFrame, batch_id: int) -> None:
            if recorded_batch := journal.record(batch_df, batch_id):
                handler(recorded_batch)

        self.each_batch(stage, stream_df, record_and_handle)

    def gather_late(self, logs_df: DataFrame, interval_s: int | None) -> DataFrame:
        """Return the log stream with late rows buffered and emitted in bulk every `interval_s` seconds.

        A late row forces its batch to read the history around its timestamp, and on a large feed every batch has
        late rows. Buffering amortizes that cost. Whether it is enabled becomes part of the job's checkpoint.
        """
        if not interval_s:
            return logs_df
        path = self.warehouse.location("topics", f"{self.name}_late")
        self.start(
            "gather_late",
            logs_df.filter(is_late())
            .writeStream.format("parquet")
            .option("path", path),
            interval_s,
        )
        self.catch_up()
        return union_by_name(
            logs_df.filter(~is_late()),
            read_file_stream(self.spark, logs_df.schema, path),
        )

    def quarantine(self, rejected_df: DataFrame) -> None:
        """Append a stream of rejected rows to the job's quarantine table, exactly once."""
        table = self.warehouse.quarantine(self.name)
        writer = (
            rejected_df.writeStream.format("parquet")
            .partitionBy(table.partition)
            .option("path", table.path)
        )
        self.start("quarantine", writer)

    def quarantine_rejects(self, *feeds: str) -> None:
        """Quarantine rows from the given feeds that fail validation."""
        self.quarantine(
            union_by_name(
                *(
                    quarantine_invalid_rows(self.source.stream(feed), feed)
                    for feed in feeds
                )
            )
        )
