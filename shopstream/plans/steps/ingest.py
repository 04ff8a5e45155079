"""Pipeline steps from raw logs and change log entries to topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.clock import arrival_ms, format_date
from shopstream.operators import changes, logs
from shopstream.operators.relational.joins import union_by_name
from shopstream.operators.validation import FEED_ORDER
from shopstream.plans.support import run
from shopstream.schemas import TOPICS
from shopstream.sources.inputs import InputFolder
from shopstream.sources.topics import PUBLISHED_TOPICS, decode_messages
from shopstream.streaming.ingest import changelog_job, feed_load_job, log_ingest_job


def _change_type_columns() -> list[Column]:
    return [F.col("table").alias("table_name"), F.col("type").alias("change_type")]


def stamp_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well-formed log as single-line JSON with `ts` set to the arrival time."""
    timestamped = logs.stamp_logs(InputFolder(spark, data_dir).table("raw_logs"))
    return timestamped.filter(F.isnotnull("ts")).select("seq", "dt", "ts", "message")


def route_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination topic for each raw log."""
    return logs.route_logs(
        logs.stamp_logs(InputFolder(spark, data_dir).table("raw_logs"))
    ).select("seq", "topic")


def archive_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count and the first and last timestamps for each date partition of the log archive."""
    archived = logs.decode_stamped_logs(
        run(log_ingest_job, spark, data_dir).archive.read(), fields=()
    )
    return archived.groupBy("dt").agg(
        F.count("*").alias("messages"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def write_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both ingest jobs and count the messages published to each of the five topics per day."""
    warehouse = run(log_ingest_job, spark, data_dir)
    changelog_job(spark, data_dir, warehouse.root)
    messages = union_by_name(
        *(warehouse.topics.read(*topics) for topics in PUBLISHED_TOPICS.values())
    )
    return messages.groupBy("topic", format_date(arrival_ms()).alias("dt")).agg(
        F.count("*").alias("messages")
    )


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the startup topic's messages as consumers read them: decoded but not yet validated."""
    messages = run(log_ingest_job, spark, data_dir).topics.read(TOPICS["startup_log"])
    return decode_messages(messages, "startup_log")


def read_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well-formed change log entry with its type and row image count."""
    entries = InputFolder(spark, data_dir).change_entries().filter("well_formed")
    return entries.select(
        "seq",
        "entry_type",
        *_change_type_columns(),
        F.zeroifnull(F.array_size("data")).alias("images"),
    )


def filter_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log entries that affect at least one row."""
    entries = changes.filter_row_changes(InputFolder(spark, data_dir).change_entries())
    return entries.select(
        "seq", *_change_type_columns(), F.array_size("data").alias("images")
    )


def flatten_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log position and ID of each changed row across all tables."""
    changed_rows = changes.decode_row_images(
        changes.flatten_changes(InputFolder(spark, data_dir).change_entries()), ["id"]
    )
    return changed_rows.select(
        *FEED_ORDER, *_change_type_columns(), F.col("id").alias("row_id")
    )


def route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination topic for each published row and each malformed entry."""
    return changes.route_changes(InputFolder(spark, data_dir).change_entries()).select(
        *FEED_ORDER, "topic"
    )


def stream_micro_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per topic in each five-second micro-batch."""
    return run(feed_load_job, spark, data_dir).feed_load.read().drop("arrival_date")
