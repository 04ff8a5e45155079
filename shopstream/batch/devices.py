"""Batch jobs for app launches and active devices."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.payloads import may_contain_string
from shopstream.operators.devices import exclude_seen_devices, get_first_daily_launches
from shopstream.operators.estimates import build_daily_device_sketches
from shopstream.operators.logs import (
    LAUNCH_TYPE,
    decode_stamped_logs,
    is_launch,
    with_log_time,
)
from shopstream.operators.validation import accepted
from shopstream.schemas import LAUNCH_FIELDS
from shopstream.session import materialize
from shopstream.sources.inputs import InputFolder
from shopstream.sources.tables import collect_distinct_days
from shopstream.sources.warehouse import Warehouse


def backfill_active_devices(
    spark: SparkSession,
    source: str | InputFolder,
    output: str,
    zone: str = "UTC",
    days: Sequence[str] | None = None,
) -> None:
    """Rebuild the active device table, or only the given `days`, with dates and hours in time zone `zone`."""
    launches = with_log_time(InputFolder.of(spark, source).launches(), zone)
    warehouse = Warehouse(spark, output)
    warehouse.active_devices.rebuild(get_first_daily_launches(launches), days)
    rebuild_first_seen_dates(warehouse)


def rebuild_first_seen_dates(warehouse: Warehouse) -> None:
    """Recompute each device's first-seen date from the active device table."""
    first_seen = (
        warehouse.active_devices.read_unmerged()
        .groupBy("mid")
        .agg(F.min("ts"), F.min("log_date"))
    )
    table = warehouse.first_days
    table.replace_partitions(
        first_seen.toDF("mid", "ts", "log_date"), even_if_empty=table.partitions()
    )


def load_launches(launches: DataFrame, output: str, load_no: int) -> None:
    """Append the devices in this load that are not yet stored for their date. Existing rows are never updated."""
    table = Warehouse(launches.sparkSession, output).loaded_devices
    new_devices = exclude_seen_devices(
        get_first_daily_launches(launches),
        table.read(collect_distinct_days(launches, table.partition)),
    )
    table.append(new_devices.withColumn("load_no", F.lit(load_no)))


def replay_archived_day(spark: SparkSession, output: str, day: date) -> DataFrame:
    """Overwrite one day of the active device table from the log archive and return launch counts per device."""
    warehouse = Warehouse(spark, output)
    # The archive has no feed offsets, so use a hash of the line as a deterministic tiebreaker across replays.
    lines = warehouse.archive.read(str(day)).select(
        F.xxhash64("value").alias("seq"), "value"
    )
    logs = decode_stamped_logs(
        lines.filter(may_contain_string("value", LAUNCH_TYPE)), LAUNCH_FIELDS
    )
    launches = materialize(
        with_log_time(accepted(logs.filter(is_launch()), "startup_log"))
    )
    warehouse.active_devices.replace_partitions(
        get_first_daily_launches(launches), even_if_empty=[str(day)]
    )
    rebuild_first_seen_dates(warehouse)
    return launches.groupBy("mid").agg(F.count("*").alias("launches"))


def sketch_active_devices(spark: SparkSession, source: str, output: str) -> None:
    """Write a cardinality sketch of active devices for each date and area in the input."""
    sketches = build_daily_device_sketches(InputFolder(spark, source).launches())
    Warehouse(spark, output).device_sketches.replace_partitions(sketches)
