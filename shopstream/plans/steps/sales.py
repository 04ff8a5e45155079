"""Pipeline steps from orders and order lines to the denormalized sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.batch.sales import backfill_sales
from shopstream.operators import sales
from shopstream.operators.relational.joins import join_dimension
from shopstream.operators.sales import BUYER_COLUMNS, SALE_COLUMNS
from shopstream.plans.support import format_for_export, run
from shopstream.sources.inputs import InputFolder
from shopstream.streaming.sales import order_join_job

_MATCH_COLUMNS = tuple(column for column in SALE_COLUMNS if column not in BUYER_COLUMNS)


def project_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join current order lines to current orders, returning the sales an unbounded join buffer would produce."""
    inputs = InputFolder(spark, data_dir)
    joined = join_dimension(
        sales.prepare_lines_for_join(inputs.lines()),
        sales.prepare_orders_for_join(inputs.orders()).drop("at_us"),
        ["order_id"],
    )
    return format_for_export(sales.project_sales(joined).select(*_MATCH_COLUMNS))


def interval_join_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order lines to orders that arrived within ten minutes of them, without buyer enrichment."""
    return format_for_export(
        InputFolder(spark, data_dir).matched_lines().select(*_MATCH_COLUMNS)
    )


def stream_order_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the interval join as a streaming job, matching across micro-batches whichever side arrives first."""
    return format_for_export(
        run(order_join_job, spark, data_dir)
        .matched_lines.read()
        .select(*_MATCH_COLUMNS)
    )


def enrich_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest buyer attributes for each sale."""
    inputs = InputFolder(spark, data_dir)
    enriched = sales.with_latest_buyer(inputs.matched_lines(), inputs.user_messages())
    return enriched.select("order_detail_id", "user_id", *BUYER_COLUMNS)


def enrich_with_users_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyer attributes for each sale as of the time the sale was complete."""
    return (
        InputFolder(spark, data_dir)
        .sales()
        .select("order_detail_id", "user_id", *BUYER_COLUMNS)
    )


def write_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the sales table with point-in-time buyer attributes."""
    return format_for_export(
        run(backfill_sales, spark, data_dir).sales.read_unmerged().select(*SALE_COLUMNS)
    )
