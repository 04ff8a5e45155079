"""Ingestion jobs that route raw app logs and the change log to topics and measure topic throughput."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.clock import SECOND_MS, arrival_ms, format_date
from shopstream.functions.numbers import floor_to_multiple
from shopstream.operators.changes import parse_entries, route_changes
from shopstream.operators.logs import route_logs, stamp_logs
from shopstream.operators.relational.joins import filter_by_keys, union_by_name
from shopstream.operators.validation import VALIDATED_FEEDS, quarantine_malformed_rows
from shopstream.schemas import DEAD_LETTER_TOPICS
from shopstream.session import materialize
from shopstream.sources.topics import PUBLISHED_TOPICS, Topics
from shopstream.streaming.runtime import BATCH_INTERVAL_S, Source, StreamingJob


def _quarantine_dead_letters(job: StreamingJob, topics: Topics, raw_feed: str) -> None:
    job.quarantine(
        quarantine_malformed_rows(
            topics.subscribe(DEAD_LETTER_TOPICS[raw_feed]), raw_feed, "value"
        )
    )


def log_ingest_job(
    spark: SparkSession,
    source: Source,
    output: str,
    live: bool = False,
    topics: Topics | None = None,
) -> list[StreamingQuery]:
    """Timestamp raw logs, publish them to the startup and event topics, and archive them by day.

    Payloads are parsed once. The archive and the quarantine consume the published messages, so the archive
    matches the topics exactly. `topics` defaults to the warehouse's file-based topics.
    """
    with StreamingJob(spark, "log_ingest", source, output, live) as job:
        topics = topics or job.warehouse.topics
        job.start(
            "publish",
            topics.publisher(
                route_logs(stamp_logs(job.source.stream("raw_logs"))), "raw_logs"
            ),
        )
        job.catch_up()
        job.start(
            "archive",
            job.warehouse.archive.writer(
                topics.subscribe(*PUBLISHED_TOPICS["raw_logs"])
            ),
        )
        _quarantine_dead_letters(job, topics, "raw_logs")
    return job.queries


def changelog_job(
    spark: SparkSession,
    source: Source,
    output: str,
    live: bool = False,
    topics: Topics | None = None,
) -> list[StreamingQuery]:
    """Publish new orders, new order lines and new or updated accounts to their topics, one message per row."""
    with StreamingJob(spark, "changelog", source, output, live) as job:
        topics = topics or job.warehouse.topics
        messages = route_changes(parse_entries(job.source.stream("change_log")))
        job.start("publish", topics.publisher(messages, "change_log"))
        job.catch_up()
        _quarantine_dead_letters(job, topics, "change_log")
    return job.queries


def feed_load_job(
    spark: SparkSession, source: Source, output: str, live: bool = False
) -> list[StreamingQuery]:
    """Maintain message counts per topic and batch interval for capacity planning.

    Each batch adds its counts to the stored totals, so the job is stateless and counts arbitrarily late messages.
    """
    with StreamingJob(spark, "feed_load", source, output, live) as job:
        table = job.warehouse.feed_load
        group_columns = [*table.key, table.partition]

        def update_counts(batch_df: DataFrame, batch_id: int) -> None:
            counts = materialize(
                batch_df.groupBy(*group_columns).agg(F.count("*").alias("messages"))
            )
            days, min_start_ms = counts.agg(
                F.collect_set(table.partition), F.min(F.unix_millis("batch_start"))
            ).first()
            if days:
                stored_counts = filter_by_keys(
                    table.read_before(
                        batch_id, days, F.timestamp_millis(F.lit(min_start_ms))
                    ),
                    counts,
                    *table.key,
                )
                totals = (
                    union_by_name(stored_counts, counts)
                    .groupBy(*group_columns)
                    .agg(F.sum("messages").alias("messages"))
                )
                table.revise(batch_id, totals)

        start_ms = floor_to_multiple(arrival_ms(), BATCH_INTERVAL_S * SECOND_MS)
        interval_columns = F.timestamp_millis(start_ms).alias(
            "batch_start"
        ), format_date(start_ms).alias(table.partition)
        feeds = (
            job.source.stream(feed).select(
                F.lit(feed).alias("source"), *interval_columns
            )
            for feed in VALIDATED_FEEDS
        )
        job.each_batch("add", union_by_name(*feeds), update_counts)
    return job.queries
