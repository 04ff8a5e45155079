"""Streaming jobs that maintain the order and user tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.batch.orders import rebuild_hourly_revenue
from shopstream.operators.changes import quarantine_malformed_entries, parse_entries
from shopstream.operators.dashboard import with_cumulative_revenue
from shopstream.operators.order_history import (
    get_latest_order_changes,
    classify_payment_outcomes,
)
from shopstream.operators.orders import clean_orders
from shopstream.operators.relational.joins import union_by_name
from shopstream.operators.users import clean_users, get_latest_users
from shopstream.sources.sinks import Sink
from shopstream.sources.tables import DELETED, collect_distinct_days
from shopstream.sources.warehouse import Warehouse
from shopstream.streaming.runtime import Source, StreamingJob


def _update_hourly_revenue(
    warehouse: Warehouse, changes_df: DataFrame, batch_id: int
) -> None:
    """Add a batch's new orders to the hourly totals and retract the versions they replace."""
    orders_table = warehouse.orders
    revenue_table = warehouse.hourly_revenue
    if not revenue_table.partitions():
        rebuild_hourly_revenue(warehouse, orders_table.measures_before(batch_id))
    signed_measures = {
        "orders": F.col("sign"),
        "order_amount": F.col("sign") * F.col("total_amount"),
    }
    deltas_df = orders_table.differences(changes_df).withColumns(signed_measures)
    stored_df = revenue_table.read_before(
        batch_id, collect_distinct_days(deltas_df, revenue_table.partition)
    )
    grouped_by_hour = union_by_name(stored_df, deltas_df).groupBy(
        "create_date", "create_hour"
    )
    totals_df = grouped_by_hour.agg(
        *(F.sum(name).alias(name) for name in signed_measures)
    ).filter(F.col("orders") > 0)
    revenue_table.revise(batch_id, with_cumulative_revenue(totals_df), stored_df)


def order_job(
    spark: SparkSession,
    source: Source,
    output: str,
    live: bool = False,
    hourly_revenue: bool = False,
    sink: Sink | None = None,
) -> list[StreamingQuery]:
    """Maintain the order table, deriving date and hour columns and masking phone numbers.

    Setting `hourly_revenue` also maintains the hourly revenue table. Once populated, it is updated on every run.
    """
    with StreamingJob(spark, "orders", source, output, live) as job:

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            changes_df = job.warehouse.orders.merge(batch_df, batch_id)
            if sink:
                sink.write("orders", changes_df.drop("replaced"), batch_id)
            if hourly_revenue or job.warehouse.hourly_revenue.partitions():
                _update_hourly_revenue(job.warehouse, changes_df, batch_id)

        job.each_batch(
            "merge", clean_orders(job.source.stream("order_info")), merge_batch
        )
        job.quarantine_rejects("order_info")
    return job.queries


def user_table_job(
    spark: SparkSession, source: Source, output: str, live: bool = False
) -> list[StreamingQuery]:
    """Upsert the latest version of each account, replacing the entire stored row."""
    with StreamingJob(spark, "users", source, output, live) as job:
        table = job.warehouse.users
        users_df = clean_users(job.source.stream("user_info"))
        job.each_batch(
            "upsert",
            users_df,
            lambda batch_df, _: table.upsert(get_latest_users(batch_df)),
        )
        job.quarantine_rejects("user_info")
    return job.queries


def order_mirror_job(
    spark: SparkSession, source: Source, output: str, live: bool = False
) -> list[StreamingQuery]:
    """Replicate the source order table by merging its CDC inserts, updates and deletes.

    A delete is stored as a tombstone with its log position, so an older change that arrives late cannot undo it.
    """
    with StreamingJob(spark, "order_mirror", source, output, live) as job:
        table = job.warehouse.order_mirror

        def merge_batch(batch_df: DataFrame, _: int) -> None:
            changes_df = get_latest_order_changes(parse_entries(batch_df))
            table.upsert(changes_df.withColumn(DELETED, F.col("last_type") == "DELETE"))

        job.each_batch("merge", job.source.stream("change_log"), merge_batch)
        job.quarantine(
            quarantine_malformed_entries(parse_entries(job.source.stream("change_log")))
        )
    return job.queries


def unpaid_order_job(
    spark: SparkSession, source: Source, output: str, live: bool = False
) -> list[StreamingQuery]:
    """Maintain the table of orders not paid by their deadline; an on-time payment deletes the order's row.

    The state is one small row per order. An order is listed as soon as it is created, so live readers should
    apply `filter_overdue_payments` to exclude orders that can still be paid on time.
    """
    with StreamingJob(spark, "unpaid_orders", source, output, live) as job:
        table = job.warehouse.unpaid_orders
        entries_df = parse_entries(job.source.stream("change_log"))
        outcomes_df = classify_payment_outcomes(entries_df).withColumn(
            DELETED, F.isnull("outcome")
        )
        job.each_batch(
            "upsert",
            outcomes_df,
            lambda batch_df, batch_id: table.revise(batch_id, batch_df),
        )
        job.quarantine(quarantine_malformed_entries(entries_df))
    return job.queries
