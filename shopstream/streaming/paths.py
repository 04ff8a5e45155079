"""End-to-end pipelines from a raw feed through topics to an output table. Each stage resumes independently."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopstream.sources.topics import Topics
from shopstream.sources.warehouse import Warehouse
from shopstream.streaming.alerts import alert_job
from shopstream.streaming.devices import dau_job
from shopstream.streaming.ingest import changelog_job, log_ingest_job
from shopstream.streaming.orders import order_job
from shopstream.streaming.runtime import Source
from shopstream.streaming.sales import sale_job

Job = Callable[..., list[StreamingQuery]]


def _chain_jobs(
    producer: Job,
    consumer: Job,
    spark: SparkSession,
    source: Source,
    output: str,
    live: bool,
    topics: Topics | None,
) -> list[StreamingQuery]:
    topics = topics or Warehouse(spark, output).topics
    return producer(spark, source, output, live, topics) + consumer(
        spark, topics, output, live
    )


def logs_to_dau(
    spark: SparkSession,
    source: Source,
    output: str,
    live: bool = False,
    topics: Topics | None = None,
) -> list[StreamingQuery]:
    """Stream raw logs through the startup topic into the active device table."""
    return _chain_jobs(log_ingest_job, dau_job, spark, source, output, live, topics)


def logs_to_alerts(
    spark: SparkSession,
    source: Source,
    output: str,
    live: bool = False,
    topics: Topics | None = None,
) -> list[StreamingQuery]:
    """Stream raw logs through the event topic into the alert table."""
    return _chain_jobs(log_ingest_job, alert_job, spark, source, output, live, topics)


def changes_to_orders(
    spark: SparkSession,
    source: Source,
    output: str,
    live: bool = False,
    topics: Topics | None = None,
) -> list[StreamingQuery]:
    """Stream the change log through the order topic into the order table."""
    return _chain_jobs(changelog_job, order_job, spark, source, output, live, topics)


def changes_to_sales(
    spark: SparkSession,
    source: Source,
    output: str,
    live: bool = False,
    topics: Topics | None = None,
) -> list[StreamingQuery]:
    """Stream the change log through the order, order line and user topics into the sales table."""
    return _chain_jobs(changelog_job, sale_job, spark, source, output, live, topics)
