"""Ingestion queries for raw logs, change log entries and rejected messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.batch.quality import MESSAGE_AUDIT, audit_messages, decode_posted_logs
from shopstream.functions.clock import arrival_ms, format_date
from shopstream.operators.logs import extract_actions, extract_launches
from shopstream.plans.support import new_warehouse, run
from shopstream.schemas import DEAD_LETTER_TOPICS
from shopstream.sources.topics import PUBLISHED_TOPICS
from shopstream.streaming import ingest


def log_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the log ingest job and return each log's topic, date, arrival time and timestamped message."""
    published_topics = PUBLISHED_TOPICS["raw_logs"]
    messages = run(ingest.log_ingest_job, spark, data_dir).topics.read(
        *published_topics, DEAD_LETTER_TOPICS["raw_logs"]
    )
    is_published = F.col("topic").isin(*published_topics)
    return messages.select(
        "seq",
        "topic",
        format_date(arrival_ms()).alias("dt"),
        F.when(is_published, arrival_ms()).alias("ts"),
        F.when(is_published, F.col("value")).alias("message"),
    )


def changelog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the change log job and return the messages published to the order, order line and user topics."""
    messages = run(ingest.changelog_job, spark, data_dir).topics.read(
        *PUBLISHED_TOPICS["change_log"]
    )
    row_id = F.from_json("value", "id string")["id"]
    return messages.select(
        "seq",
        "pos",
        "arrival_ts",
        "topic",
        row_id.alias("row_id"),
        F.col("value").alias("message"),
    )


def parse_startups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw launch logs into a typed table with date and hour columns."""
    return extract_launches(
        decode_posted_logs(spark, data_dir, new_warehouse(spark).root)
    )


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw action logs into a typed table, with numeric page and item IDs as strings."""
    return extract_actions(
        decode_posted_logs(spark, data_dir, new_warehouse(spark).root)
    )


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all topic messages that fail validation, with the rejection reason."""
    rejected = run(audit_messages, spark, data_dir).quarantined(MESSAGE_AUDIT)
    return rejected.select("source", "seq", "arrival_ts", "reason")
