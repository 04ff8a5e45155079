"""Queries for the dashboard's tiles, charts and map."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import dashboard, deliveries
from shopstream.operators.dashboard import HOURLY_METRICS
from shopstream.operators.devices import get_device_days
from shopstream.operators.ticks import select_dashboard_metrics
from shopstream.plans.support import DEFAULT_LOAD_CUTOFF, format_for_export, run
from shopstream.sources.inputs import InputFolder
from shopstream.streaming import dashboard as jobs
from shopstream.streaming.cutover import cut_over, build_cutover_report
from shopstream.streaming.orders import order_job
from shopstream.streaming.paths import changes_to_orders, logs_to_dau


def _load_devices_and_orders(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = InputFolder(spark, data_dir)
    return get_device_days(inputs.launches()), inputs.orders()


def daily_totals(
    spark: SparkSession, data_dir: str, report_date: date | None = None
) -> DataFrame:
    """Return active devices, new devices and order revenue for `report_date`, or for every date if omitted."""
    return dashboard.compute_daily_totals(
        *_load_devices_and_orders(spark, data_dir), report_date
    )


def hourly_comparison(
    spark: SparkSession,
    data_dir: str,
    metrics: Sequence[str] = HOURLY_METRICS,
    report_date: date | None = None,
) -> DataFrame:
    """Return a day-over-day comparison of newly active devices and revenue per hour."""
    return dashboard.hourly_comparison(
        *_load_devices_and_orders(spark, data_dir), metrics, report_date
    )


def hourly_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's hourly metrics as the sparse JSON maps that the dashboard fetches."""
    return dashboard.build_hourly_maps(*_load_devices_and_orders(spark, data_dir))


def hourly_activity_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return launches, active devices and accounts, cumulative daily devices and new accounts per hour."""
    inputs = InputFolder(spark, data_dir)
    return dashboard.hourly_activity_tiles(inputs.launches(), inputs.user_messages())


def sales_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by province and day for the sales map."""
    inputs = InputFolder(spark, data_dir)
    return format_for_export(
        dashboard.sales_by_province(inputs.orders(), inputs.table("province_info"))
    )


def logs_to_dau_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute newly active devices per hour via the startup topic and the active device table."""
    return dashboard.dau_hourly(run(logs_to_dau, spark, data_dir).active_devices.read())


def changes_to_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders and revenue per hour via the order topic and the order table."""
    return format_for_export(
        dashboard.compute_hourly_revenue(
            run(changes_to_orders, spark, data_dir).orders.read()
        )
    )


def stream_revenue_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order job and return hourly and cumulative daily revenue, with superseded orders retracted."""
    return format_for_export(
        run(order_job, spark, data_dir, hourly_revenue=True).hourly_revenue.read()
    )


def day_completeness(
    spark: SparkSession, data_dir: str, waits_h: Sequence[int] = (0, 1, 6, 24)
) -> DataFrame:
    """Measure device and order completeness `waits_h` hours after each day ends, to show when its data is final."""
    inputs = InputFolder(spark, data_dir)
    return deliveries.compute_daily_completeness(
        inputs.launches(), inputs.orders(), waits_h
    )


def live_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's three headline metrics as of each five-second refresh."""
    return format_for_export(
        select_dashboard_metrics(
            run(jobs.live_dashboard_job, spark, data_dir).live_figures.read()
        )
    )


def warehouse_cutover(
    spark: SparkSession, data_dir: str, border: datetime = DEFAULT_LOAD_CUTOFF
) -> DataFrame:
    """Report daily row counts per table after backfilling up to `border` and after cutover to the streaming jobs."""
    return build_cutover_report(run(cut_over, spark, data_dir, border=border))
