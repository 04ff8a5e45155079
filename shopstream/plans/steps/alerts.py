"""Pipeline steps from user actions to coupon abuse alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.batch.alerts import backfill_alerts
from shopstream.operators import alerts
from shopstream.plans.support import format_for_export, run
from shopstream.sources.inputs import InputFolder


def sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shop-wide actions, coupons and clicks over a five-minute window that slides every five seconds."""
    return alerts.shop_activity(InputFolder(spark, data_dir).actions())


def filter_coupon_abuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows that trigger the coupon abuse rule, with their account counts."""
    windows = alerts.abusive_windows(InputFolder(spark, data_dir).actions())
    return windows.select("mid", alerts.window_end().alias("window_end"), "accounts")


def with_alert_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coupon abuse window with the ID of the alert it is a candidate for."""
    windows = alerts.with_alert_id(
        alerts.abusive_windows(InputFolder(spark, data_dir).actions())
    )
    return windows.select("alert_id", "mid", alerts.window_end().alias("window_end"))


def throttle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the coupon abuse window that raises the alert for each device and minute."""
    windows = alerts.abusive_windows(InputFolder(spark, data_dir).actions())
    return alerts.throttle_windows(windows).withColumnRenamed("window_ts", "ts")


def write_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the alert table."""
    return format_for_export(
        run(backfill_alerts, spark, data_dir)
        .alerts.read_unmerged()
        .drop("actions", "alert_date")
    )
