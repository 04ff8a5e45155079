"""Dashboard queries, served from the warehouse tables that the jobs maintain.

Each query reads only the date partitions it needs. `day` defaults to the current UTC date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators import dashboard
from shopstream.operators.dashboard import resolve_report_date
from shopstream.operators.search import search_sales
from shopstream.operators.ticks import select_dashboard_metrics
from shopstream.sources.warehouse import Warehouse


def daily_totals(
    warehouse: Warehouse, day: date | None = None, as_json: bool = False
) -> DataFrame:
    """Return the active device count, new device count and revenue for a day."""
    day = resolve_report_date(day)
    tables = (warehouse.active_devices, warehouse.first_days, warehouse.orders)
    totals = dashboard.compute_totals_for_day(
        *(table.read([str(day)]) for table in tables), day
    )
    return dashboard.serialize_totals(totals) if as_json else totals


def latest_figures(warehouse: Warehouse, day: date | None = None) -> DataFrame:
    """Return a day's latest metrics from the live dashboard job. The result is empty before the first refresh."""
    return (
        select_dashboard_metrics(
            warehouse.live_figures.read([str(resolve_report_date(day))])
        )
        .orderBy(F.desc("tick"))
        .limit(1)
    )


def hourly_comparison(
    warehouse: Warehouse, metric: str, day: date | None = None, as_json: bool = False
) -> DataFrame:
    """Return the 24 hourly values of 'dau' or 'order_amount' for a day and the previous day."""
    day = resolve_report_date(day)
    days = dashboard.get_comparison_dates(day)
    hourly_df = dashboard.hourly_comparison(
        warehouse.active_devices.read(days), warehouse.orders.read(days), [metric], day
    )
    return dashboard.serialize_comparison(hourly_df) if as_json else hourly_df


def sale_search(
    warehouse: Warehouse,
    day: date | None = None,
    keyword: str | None = None,
    page: int = 1,
    page_size: int = 5,
) -> DataFrame:
    """Search a day's sales by keyword and return the total, one page of results, and age and gender breakdowns."""
    return search_sales(
        warehouse.sales.read([str(resolve_report_date(day))]), keyword, page, page_size
    )
