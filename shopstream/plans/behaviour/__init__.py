"""Queries on in-app user behaviour and log delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import pages
from shopstream.operators.deliveries import compute_hourly_lateness
from shopstream.plans.support import run
from shopstream.sources.inputs import InputFolder
from shopstream.streaming.behaviour import (
    late_action_job,
    retry_filter_job,
    session_job,
    trending_item_job,
)


def page_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily page transitions with their share of the source page's traffic."""
    return pages.compute_page_flows(InputFolder(spark, data_dir).actions())


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pages by how likely visitors are to reach them by following the observed transitions."""
    return pages.compute_page_importance(InputFolder(spark, data_dir).actions())


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming session job and return device sessions, split on a 30-minute inactivity gap."""
    return run(session_job, spark, data_dir).sessions.read().drop("end_date")


def stream_trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job and return the top five products by clicks per one-hour window, sliding every 15 minutes."""
    return (
        run(trending_item_job, spark, data_dir).trending_items.read().drop("end_date")
    )


def stream_late_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late actions per hour from the streaming job's two output tables."""
    warehouse = run(late_action_job, spark, data_dir)
    return compute_hourly_lateness(
        warehouse.timely_actions.read(), warehouse.late_actions.read()
    )


def stream_retry_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate client retries and return each retained post with its number of dropped retries."""
    return (
        run(retry_filter_job, spark, data_dir)
        .kept_posts.read()
        .select("seq", "arrival_ts", "retries")
    )
