"""Approximate queries that trade a small, bounded error for constant memory usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.batch.devices import sketch_active_devices
from shopstream.operators import estimates
from shopstream.plans.support import format_for_export, run
from shopstream.sources.inputs import InputFolder
from shopstream.streaming.devices import activity_estimate_job


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active devices per area from stored daily sketches."""
    return estimates.estimate_active_devices(
        run(sketch_active_devices, spark, data_dir).device_sketches.read()
    )


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices and users with click, add-to-cart or coupon events for each product."""
    return estimates.estimate_item_reach(InputFolder(spark, data_dir).actions())


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order amounts per day and payment method."""
    return format_for_export(
        estimates.estimate_amount_quantiles(InputFolder(spark, data_dir).orders())
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate message arrival lag per topic and day."""
    inputs = InputFolder(spark, data_dir)
    feeds = {
        feed: inputs.table(feed) for feed in ("startup_log", "event_log", "order_info")
    }
    return estimates.estimate_arrival_lag(feeds)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's heavy hitters: the devices, users and products with the most actions."""
    return estimates.estimate_heavy_hitters(InputFolder(spark, data_dir).actions())


def stream_approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's approximate distinct counts of active devices and users per hour and day."""
    return run(activity_estimate_job, spark, data_dir).activity_estimates.read()
