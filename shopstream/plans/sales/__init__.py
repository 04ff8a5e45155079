"""Queries on the denormalized sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.batch.sales import (
    backfill_sales,
    backfill_sales_from_changes,
    repair_sale_buyers,
)
from shopstream.operators.sales import SALE_COLUMNS
from shopstream.plans.support import format_for_export, run
from shopstream.sources.warehouse import Warehouse
from shopstream.streaming import sales as jobs


def _read_rebuilt_sales(warehouse: Warehouse) -> DataFrame:
    return format_for_export(warehouse.sales.read_unmerged().select(*SALE_COLUMNS))


def sale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming sales job and return the sales table with point-in-time buyer attributes."""
    return format_for_export(
        run(jobs.sale_job, spark, data_dir).sales.read().select(*SALE_COLUMNS)
    )


def sale_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the sales table with the latest buyer attributes."""
    return _read_rebuilt_sales(run(backfill_sales, spark, data_dir, latest_buyers=True))


def changes_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the sales table directly from the change log in a single batch and return it."""
    return _read_rebuilt_sales(run(backfill_sales_from_changes, spark, data_dir))


def sale_buyer_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and return the sales that were written before the buyer's user record arrived."""
    repaired = repair_sale_buyers(
        spark, data_dir, run(backfill_sales, spark, data_dir).root
    )
    return repaired.select(
        "order_detail_id", "user_id", "dt", "user_gender", "user_age", "user_level"
    )


def stream_unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order and order line messages evicted from the join buffer without a match."""
    unmatched = run(
        jobs.unmatched_message_job, spark, data_dir
    ).unmatched_messages.read()
    return unmatched.select("side", "seq", "order_id", "order_detail_id", "arrival_ts")
