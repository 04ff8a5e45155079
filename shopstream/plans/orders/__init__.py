"""Queries on orders, order lines and users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import orders
from shopstream.operators.order_history import (
    compute_revenue_by_final_status,
    compute_status_transitions,
)
from shopstream.operators.users import build_validity_ranges
from shopstream.plans.support import format_for_export, run
from shopstream.schemas import ORDER_FIELDS, USER_FIELDS
from shopstream.sources.inputs import InputFolder
from shopstream.streaming import orders as jobs


def order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming order job and return orders with derived date and hour and masked phone numbers."""
    stored_orders = run(jobs.order_job, spark, data_dir).orders.read()
    return format_for_export(
        stored_orders.select(*ORDER_FIELDS, "create_date", "create_hour")
    )


def user_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming user job and return the latest record for each user."""
    return (
        run(jobs.user_table_job, spark, data_dir)
        .users.read()
        .select(*USER_FIELDS, "seq")
    )


def order_mirror_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order table replica after applying all change log inserts, updates and deletes."""
    replica = run(jobs.order_mirror_job, spark, data_dir).order_mirror.read()
    fields = (
        "id",
        "user_id",
        "order_status",
        "create_time",
        "operate_time",
        "tracking_no",
        "total_amount",
    )
    return format_for_export(replica.select(*fields, "last_type", "seq"))


def stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log and return new orders that were paid late or never paid."""
    return run(jobs.unpaid_order_job, spark, data_dir).unpaid_orders.read()


def user_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each user with its validity range (SCD Type 2)."""
    return build_validity_ranges(InputFolder(spark, data_dir).user_messages())


def outer_join_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join orders and order lines, keeping unmatched rows and pairs outside the join buffer."""
    inputs = InputFolder(spark, data_dir)
    return format_for_export(orders.outer_join_orders(inputs.orders(), inputs.lines()))


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose total differs from the sum of their order lines."""
    inputs = InputFolder(spark, data_dir)
    return format_for_export(orders.reconcile_orders(inputs.orders(), inputs.lines()))


def order_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each order's root and depth in its parent-child hierarchy, with totals per hierarchy."""
    return format_for_export(
        orders.resolve_order_hierarchy(InputFolder(spark, data_dir).orders())
    )


def order_status_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily order counts and wait times for each status transition."""
    return compute_status_transitions(InputFolder(spark, data_dir).change_entries())


def revenue_by_fate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily dashboard revenue by final order status: paid, cancelled, refunded or deleted."""
    return format_for_export(
        compute_revenue_by_final_status(InputFolder(spark, data_dir).change_entries())
    )


def join_buffer_losses(
    spark: SparkSession,
    data_dir: str,
    buffers_s: Sequence[int] = (60, 300, 600, 1800, 3600),
) -> DataFrame:
    """Compute the daily order lines and revenue that the sales table would lose for each join buffer duration."""
    inputs = InputFolder(spark, data_dir)
    return format_for_export(
        orders.compute_buffer_losses(inputs.orders(), inputs.lines(), buffers_s)
    )
