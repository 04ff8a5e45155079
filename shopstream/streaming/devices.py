"""Streaming jobs that track device activity."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.batch.devices import rebuild_first_seen_dates
from shopstream.operators.devices import (
    device_register,
    exclude_superseded_launches,
    get_first_daily_launches,
)
from shopstream.operators.estimates import estimate_activity
from shopstream.operators.logs import with_log_time
from shopstream.operators.relational.joins import join_dimension, union_by_name
from shopstream.session import materialize_with_metric
from shopstream.sources.sinks import Sink
from shopstream.sources.warehouse import Warehouse
from shopstream.streaming.runtime import Source, StreamingJob

logger = logging.getLogger(__name__)


def _filter_new_first_launches(
    first_launches: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Keep first launches that are new for their device and day, or earlier than the stored launch."""
    table = warehouse.active_devices
    if not table.partitions():
        return first_launches
    first_launches, days = materialize_with_metric(
        first_launches, F.collect_set(table.partition)
    )
    return exclude_superseded_launches(first_launches, table.read_unmerged(days))


def _write_first_launches(
    first_launches: DataFrame, warehouse: Warehouse, batch_id: int, sink: Sink | None
) -> int:
    """Write first launches and return the count. `active_devices` is written last, as replays skip rows already in it."""
    if not warehouse.first_days.partitions() and warehouse.active_devices.partitions():
        rebuild_first_seen_dates(warehouse)
    first_launches, row_count = materialize_with_metric(first_launches, F.count("*"))
    if row_count:
        warehouse.first_days.merge(first_launches, batch_id, keys=first_launches)
        if sink:
            sink.write("dau", first_launches, batch_id)
        warehouse.active_devices.upsert(first_launches)
    return row_count


def dau_job(
    spark: SparkSession,
    source: Source,
    output: str,
    live: bool = False,
    zone: str = "UTC",
    sink: Sink | None = None,
) -> list[StreamingQuery]:
    """Maintain the first launch per device and day in the time zone `zone`.

    The job is stateless. Each batch drops devices already stored for the same day, unless it contains an earlier
    launch, which replaces the stored one regardless of how late it arrives.
    """
    with StreamingJob(spark, "dau", source, output, live) as job:

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            input_metrics = Observation()
            first_launches = get_first_daily_launches(
                batch_df.observe(input_metrics, F.count("*").alias("rows"))
            )
            # Spark optimizes away an empty batch along with its observation.
            if written_count := _write_first_launches(
                _filter_new_first_launches(first_launches, job.warehouse),
                job.warehouse,
                batch_id,
                sink,
            ):
                log_format = (
                    "dau: batch %d had %d launches, of which %d were a device's first"
                )
                logger.info(
                    log_format, batch_id, input_metrics.get["rows"], written_count
                )

        job.each_batch(
            "upsert", with_log_time(job.accepted("startup_log"), zone), upsert_batch
        )
        job.quarantine_rejects("startup_log")
    return job.queries


def bounded_dau_job(
    spark: SparkSession,
    source: Source,
    output: str,
    live: bool = False,
    max_delay: str = "27 hours",
) -> list[StreamingQuery]:
    """Maintain the active device table, keeping recent days in streaming state to avoid reading stored partitions.

    The `max_delay` watermark evicts each day's state. The aggregation emits nothing for launches on an expired
    day, so those are checked against the table instead and none are lost.
    """
    with StreamingJob(spark, "bounded_dau", source, output, live) as job:
        launches = with_log_time(job.accepted("startup_log"))
        daily_aggregates = (
            launches.withColumn("launched", F.timestamp_millis("ts"))
            .withWatermark("launched", max_delay)
            .groupBy(F.window("launched", "1 day"), "mid", "log_date")
            .agg(F.min(F.struct("ts", "seq")).alias("earliest"))
            .drop("window")
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            state_updates = batch_df.filter(F.isnotnull("earliest")).select(
                *daily_aggregates.columns
            )
            first_launches = join_dimension(
                get_first_daily_launches(batch_df.filter(F.isnull("earliest"))),
                state_updates,
                ["mid", "log_date"],
                "left",
            )
            earliest_launches = first_launches.filter(
                F.struct("ts", "seq") == F.col("earliest")
            )
            late_launches = _filter_new_first_launches(
                first_launches.filter(F.isnull("earliest")), job.warehouse
            )
            _write_first_launches(
                union_by_name(earliest_launches, late_launches).drop("earliest"),
                job.warehouse,
                batch_id,
                sink=None,
            )

        job.each_batch(
            "upsert",
            union_by_name(launches, daily_aggregates),
            upsert_batch,
            cache=True,
        )
    return job.queries


def device_register_job(
    spark: SparkSession, source: Source, output: str, live: bool = False
) -> list[StreamingQuery]:
    """Maintain each device's first and latest launch. State holds one small row per device and never expires."""
    with StreamingJob(spark, "device_register", source, output, live) as job:
        table = job.warehouse.device_register
        device_updates = device_register(job.accepted("startup_log"))
        job.each_batch(
            "upsert",
            device_updates,
            lambda batch_df, batch_id: table.revise(batch_id, batch_df),
        )
    return job.queries


def activity_estimate_job(
    spark: SparkSession, source: Source, output: str, live: bool = False
) -> list[StreamingQuery]:
    """Maintain approximate distinct device and account counts. State holds two sketches per hour and per day."""
    with StreamingJob(spark, "activity_estimates", source, output, live) as job:
        table = job.warehouse.activity_estimates
        logs = union_by_name(job.accepted("startup_log"), job.accepted("event_log"))
        job.each_batch(
            "upsert",
            estimate_activity(logs),
            lambda batch_df, batch_id: table.revise(batch_id, batch_df),
        )
    return job.queries
