"""Pipeline steps from app launches to active device metrics."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.batch.devices import backfill_active_devices
from shopstream.operators import dashboard, devices, logs
from shopstream.operators.devices import ACTIVE_DEVICE_COLUMNS
from shopstream.plans.support import (
    DEFAULT_DAY,
    DEFAULT_LOAD_CUTOFF,
    SHOP_TIMEZONE,
    run,
)
from shopstream.sources.inputs import InputFolder
from shopstream.streaming.devices import bounded_dau_job


def with_log_time(
    spark: SparkSession, data_dir: str, zone: str = SHOP_TIMEZONE
) -> DataFrame:
    """Return each valid launch with its date and hour in the shop's local time zone."""
    launches = logs.with_log_time(InputFolder(spark, data_dir).launches(), zone)
    return launches.select("seq", "mid", "ts", "log_date", "log_hour")


def first_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first launch per device and day from the raw logs."""
    decoded = logs.decode_posts(InputFolder(spark, data_dir).table("raw_logs"))
    return devices.get_first_daily_launches(logs.extract_launches(decoded))


def exclude_seen_devices(
    spark: SparkSession, data_dir: str, border: datetime = DEFAULT_LOAD_CUTOFF
) -> DataFrame:
    """Return launches that arrive at or after `border`, excluding devices already counted for that day."""
    launches = InputFolder(spark, data_dir).launches()
    is_before_cutoff = F.col("arrival_ts") < border
    unseen = devices.exclude_seen_devices(
        launches.filter(~is_before_cutoff),
        devices.get_device_days(launches.filter(is_before_cutoff)),
    )
    return unseen.select("seq", "log_date", "mid", "ts")


def dedup_counts(spark: SparkSession, data_dir: str, batch_s: int = 3600) -> DataFrame:
    """Count input launches, launches from devices not yet seen that day, and devices added per batch (default hourly)."""
    return devices.compute_dedup_counts(
        InputFolder(spark, data_dir).launches(), batch_s
    )


def stream_daily_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active device table, deduplicated using watermarked state that holds only recent days' devices."""
    return (
        run(bounded_dau_job, spark, data_dir)
        .active_devices.read()
        .select(*ACTIVE_DEVICE_COLUMNS)
    )


def write_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the active device table, using UTC dates."""
    return (
        run(backfill_active_devices, spark, data_dir)
        .active_devices.read_unmerged()
        .select(*ACTIVE_DEVICE_COLUMNS)
    )


def scan_day(spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY) -> DataFrame:
    """Read one date partition of the active device table without listing the other partitions."""
    table = run(backfill_active_devices, spark, data_dir).active_devices
    return table.read_unmerged([str(day)]).select(*ACTIVE_DEVICE_COLUMNS)


def dau_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and new devices per day."""
    return dashboard.compute_daily_dau(
        devices.get_device_days(InputFolder(spark, data_dir).launches())
    )


def dau_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's active devices by the hour of their first launch."""
    return dashboard.dau_hourly(
        devices.get_device_days(InputFolder(spark, data_dir).launches())
    )
