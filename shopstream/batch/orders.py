"""Batch jobs for orders, order lines and accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.values import non_empty
from shopstream.operators.dashboard import (
    compute_hourly_revenue,
    with_cumulative_revenue,
)
from shopstream.operators.users import get_latest_users
from shopstream.sources.inputs import InputFolder
from shopstream.sources.warehouse import Warehouse


def backfill_orders(
    spark: SparkSession,
    source: str | InputFolder,
    output: str,
    days: Sequence[str] | None = None,
) -> None:
    """Rebuild the order table, or only the given `days`."""
    warehouse = Warehouse(spark, output)
    warehouse.orders.rebuild(InputFolder.of(spark, source).orders(), days)
    if warehouse.hourly_revenue.partitions():
        rebuild_hourly_revenue(warehouse, warehouse.orders.read())


def rebuild_hourly_revenue(warehouse: Warehouse, orders: DataFrame) -> None:
    """Rebuild the hourly revenue table from `orders`. The order job then updates it incrementally."""
    table = warehouse.hourly_revenue
    table.replace_partitions(
        with_cumulative_revenue(compute_hourly_revenue(orders)),
        even_if_empty=table.partitions(),
    )


def load_accounts(spark: SparkSession, source: str | InputFolder, output: str) -> None:
    """Load exported accounts so streaming jobs can look up buyers who registered before the start of the topic."""
    accounts = InputFolder.of(spark, source).user_messages()
    warehouse = Warehouse(spark, output)
    warehouse.user_history.add(accounts)
    warehouse.users.upsert(get_latest_users(accounts))


def write_line_batch(lines: DataFrame, output: str, batch_no: int) -> None:
    """Upsert a batch of order line messages by id. Later batches take precedence; empty batches are skipped."""
    keyed_lines = lines.filter(non_empty("id")).withColumn("batch_no", F.lit(batch_no))
    if not keyed_lines.isEmpty():
        Warehouse(lines.sparkSession, output).order_lines.upsert(keyed_lines)
