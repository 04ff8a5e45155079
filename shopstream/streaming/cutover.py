"""Batch-to-streaming cutover: backfill four result tables from historical data, then start the streaming jobs."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.batch.alerts import backfill_alerts
from shopstream.batch.devices import backfill_active_devices
from shopstream.batch.orders import backfill_orders, load_accounts
from shopstream.batch.quality import audit_messages
from shopstream.batch.sales import backfill_sales
from shopstream.operators.relational.joins import union_by_name
from shopstream.operators.sales import SALE_VERSION_COLUMNS
from shopstream.operators.validation import FEED_ORDER
from shopstream.session import leaving_no_steps
from shopstream.sources.folders import ensure_directory, list_partition_values
from shopstream.sources.inputs import InputFolder
from shopstream.sources.sinks import Sink
from shopstream.sources.warehouse import Warehouse
from shopstream.streaming.alerts import alert_job, seed_alert_job
from shopstream.streaming.devices import dau_job
from shopstream.streaming.orders import order_job
from shopstream.streaming.sales import sale_job, seed_sale_job

# Columns that hold lineage metadata rather than business data.
_METADATA_COLUMNS = (*FEED_ORDER, *SALE_VERSION_COLUMNS, "actions")


def cut_over(
    spark: SparkSession,
    source: str | InputFolder,
    output: str,
    live: bool = False,
    *,
    border: datetime,
    sink: Sink | None = None,
) -> list[StreamingQuery]:
    """Backfill devices, orders, alerts and sales from data that arrived before `border`, then stream the rest.

    The backfill also seeds the jobs' journals, so windows, joins and buyer lookups work across the cutover. It
    runs only once: later calls with the same `border` just resume the streams.
    """
    inputs = InputFolder.of(spark, source)
    warehouse = Warehouse(spark, output)
    marker_dir = warehouse.location("checkpoints", "cutover")
    marker = border.astimezone(UTC).strftime("%Y%m%dT%H%M%S.%f")
    existing_markers = list_partition_values(spark, marker_dir, "border")
    if not existing_markers:
        _backfill(replace(inputs, until=border), warehouse)
        ensure_directory(spark, f"{marker_dir}/border={marker}")
    elif existing_markers != [marker]:
        raise ValueError(f"this warehouse was cut over at {existing_markers[0]} UTC")
    jobs = (dau_job, order_job, alert_job, sale_job)
    return [
        query
        for job in jobs
        for query in job(spark, replace(inputs, since=border), output, live, sink=sink)
    ]


def build_cutover_report(warehouse: Warehouse) -> DataFrame:
    """Count `backfilled` and currently `stored` rows per table and day, plus backfilled rows since removed or changed."""
    baseline = warehouse.cutover_baseline.read().withColumnRenamed(
        "digest", "first_digest"
    )
    return (
        baseline.join(
            _compute_row_digests(warehouse), ["table_name", "day", "key"], "full"
        )
        .groupBy("table_name", "day")
        .agg(
            F.count("first_digest").alias("backfilled"),
            F.count("digest").alias("stored"),
            F.count_if(F.isnull("digest")).alias("removed"),
            F.count_if(F.col("digest") != F.col("first_digest")).alias("changed"),
        )
    )


def _backfill(history: InputFolder, warehouse: Warehouse) -> None:
    backfill_jobs = (
        backfill_active_devices,
        backfill_orders,
        backfill_alerts,
        backfill_sales,
    )
    for step in (
        audit_messages,
        *backfill_jobs,
        load_accounts,
        seed_alert_job,
        seed_sale_job,
    ):
        with leaving_no_steps(warehouse.spark):
            step(warehouse.spark, history, warehouse.root)
    warehouse.cutover_baseline.replace_partitions(_compute_row_digests(warehouse))


def _compute_row_digests(warehouse: Warehouse) -> DataFrame:
    """Hash the current rows of the four cutover tables, returning (`table_name`, `day`, `key`, `digest`)."""
    tables = {
        "dau": warehouse.active_devices,
        "orders": warehouse.orders,
        "alerts": warehouse.alerts,
        "sales": warehouse.sales,
    }
    digests = []
    for name, table in tables.items():
        key_columns = (
            F.lit(name).alias("table_name"),
            F.col(table.partition).alias("day"),
            F.col(*table.key).alias("key"),
        )
        digests.append(
            table.read()
            .drop(*_METADATA_COLUMNS)
            .select(*key_columns, F.md5(F.to_json(F.struct("*"))).alias("digest"))
        )
    return union_by_name(*digests)
