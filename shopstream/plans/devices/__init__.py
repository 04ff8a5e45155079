"""Active device queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.batch.devices import (
    backfill_active_devices,
    load_launches,
    replay_archived_day,
)
from shopstream.operators import devices
from shopstream.operators.devices import ACTIVE_DEVICE_COLUMNS
from shopstream.plans.support import (
    DEFAULT_DAY,
    DEFAULT_LOAD_CUTOFF,
    SHOP_TIMEZONE,
    new_warehouse,
    run,
)
from shopstream.sources.inputs import InputFolder
from shopstream.streaming import devices as jobs
from shopstream.streaming.ingest import log_ingest_job
from shopstream.streaming.runtime import BATCH_INTERVAL_S


def dau_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming DAU job and return the active device table: the first launch per device and day."""
    return (
        run(jobs.dau_job, spark, data_dir)
        .active_devices.read()
        .select(*ACTIVE_DEVICE_COLUMNS)
    )


def new_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming device registry job and return each device's first and latest launch."""
    return run(jobs.device_register_job, spark, data_dir).device_register.read()


def dau_local_backfill(
    spark: SparkSession, data_dir: str, zone: str = SHOP_TIMEZONE
) -> DataFrame:
    """Backfill and return the active device table, with dates and hours in the shop's local time zone."""
    warehouse = run(backfill_active_devices, spark, data_dir, zone=zone)
    return warehouse.active_devices.read_unmerged().select(*ACTIVE_DEVICE_COLUMNS)


def dau_incremental_load(
    spark: SparkSession, data_dir: str, border: datetime = DEFAULT_LOAD_CUTOFF
) -> DataFrame:
    """Return active devices after two incremental loads: launches that arrived before `border`, then the rest."""
    launches = InputFolder(spark, data_dir).launches()
    warehouse = new_warehouse(spark)
    load_launches(
        launches.filter(F.col("arrival_ts") < border), warehouse.root, load_no=1
    )
    load_launches(
        launches.filter(F.col("arrival_ts") >= border), warehouse.root, load_no=2
    )
    return warehouse.loaded_devices.read().select(
        "log_date", "mid", "uid", "ts", "log_hour", "load_no"
    )


def archive_day_replay(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Replay one day from the text archive of timestamped logs and return its active devices with launch counts."""
    warehouse = run(log_ingest_job, spark, data_dir)
    launch_counts = replay_archived_day(spark, warehouse.root, day)
    replayed = warehouse.active_devices.read([str(day)]).join(launch_counts, "mid")
    return replayed.select(
        "log_date", "mid", "ts", "log_hour", "launches", "uid", "os", "vs"
    )


def dau_dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input launches, launches from devices not yet seen that day, and devices added per five-second batch."""
    return devices.compute_dedup_counts(
        InputFolder(spark, data_dir).launches(), BATCH_INTERVAL_S
    )


def dau_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active and new devices for every combination of OS, channel and area, with subtotals."""
    return devices.count_devices_by_segment(
        InputFolder(spark, data_dir).active_devices()
    )


def rolling_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active device counts for each day."""
    return devices.rolling_active_devices(
        devices.get_device_days(InputFolder(spark, data_dir).launches())
    )


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each daily cohort of new devices, by install channel."""
    return devices.compute_device_retention(
        InputFolder(spark, data_dir).active_devices()
    )


def device_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's new, retained, reactivated and lapsed devices, and those active three days in a row."""
    return devices.compute_device_lifecycle(
        devices.get_device_days(InputFolder(spark, data_dir).launches())
    )


def version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app version's daily share of active devices and the number of devices that switched to it."""
    return devices.compute_version_adoption(
        InputFolder(spark, data_dir).active_devices()
    )
