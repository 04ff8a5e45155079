"""Order lifecycle analysis based on parsed change data capture (CDC) entries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.clock import SECOND_US, arrival_ms, arrival_us, utc_date
from shopstream.functions.values import non_empty, or_unknown, parse_amount, parse_time
from shopstream.operators.changes import extract_table_changes
from shopstream.operators.orders import mask_phones, with_order_time
from shopstream.operators.relational.ranking import (
    with_position_and_neighbours,
    last_per_key,
)
from shopstream.operators.validation import FEED_ORDER, rejection_reason

_UPSERT_TYPES = ("INSERT", "UPDATE")
_CHANGE_TYPES = (*_UPSERT_TYPES, "DELETE")


def get_latest_order_changes(entries: DataFrame) -> DataFrame:
    """Return each order's latest insert, update or delete (`last_type`), with its row image typed and masked."""
    changes = extract_table_changes(entries, "order_info", _CHANGE_TYPES).filter(
        non_empty("id")
    )
    return (
        mask_phones(last_per_key(changes, ["id"], FEED_ORDER))
        .withColumn("total_amount", parse_amount("total_amount"))
        .withColumnRenamed("type", "last_type")
    )


def compute_revenue_by_final_status(entries: DataFrame) -> DataFrame:
    """Compute daily order count and revenue by final status (`fate`): the latest status, or 'deleted'.

    Orders are counted as inserted, as on the dashboard, so each day's rows reconcile with the dashboard revenue.
    """
    changes = extract_table_changes(
        entries,
        "order_info",
        _CHANGE_TYPES,
        ("id", "order_status", "create_time", "total_amount"),
    )
    is_valid_insert = (F.col("type") == "INSERT") & rejection_reason(
        "order_info"
    ).isNull()
    insert_record = F.struct(
        *FEED_ORDER, "create_date", parse_amount("total_amount").alias("amount")
    )
    status = F.when(F.col("type") == "DELETE", "deleted").otherwise(
        or_unknown("order_status")
    )
    return (
        with_order_time(changes)
        .groupBy("id")
        .agg(
            F.max(F.when(is_valid_insert, insert_record)).alias("counted"),
            F.max_by(status, F.struct(*FEED_ORDER)).alias("fate"),
        )
        .filter(F.isnotnull("counted"))
        .groupBy("counted.create_date", "fate")
        .agg(
            F.count("*").alias("orders"), F.sum("counted.amount").alias("order_amount")
        )
    )


def compute_status_transitions(entries: DataFrame) -> DataFrame:
    """Count order status transitions per day, with the mean and maximum time spent in the previous status."""
    changes = (
        extract_table_changes(
            entries, "order_info", _UPSERT_TYPES, ("id", "order_status")
        )
        .filter(non_empty("id") & non_empty("order_status"))
        .drop("type")
        .distinct()
    )
    status_changes = (
        with_position_and_neighbours(changes, ["id"], FEED_ORDER, ["order_status"])
        .filter(~F.col("order_status").eqNullSafe(F.col("previous.order_status")))
        .select(*changes.columns)
    )
    wait_s = (arrival_us() - F.unix_micros("previous.arrival_ts")) / SECOND_US
    return (
        with_position_and_neighbours(
            status_changes, ["id"], FEED_ORDER, ["order_status", "arrival_ts"]
        )
        .filter(F.isnotnull("previous"))
        .groupBy(
            utc_date(arrival_ms()).alias("report_date"),
            F.col("previous.order_status").alias("from_status"),
            F.col("order_status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.avg(wait_s).alias("mean_wait_s"),
            F.max(wait_s).alias("max_wait_s"),
        )
    )


def classify_payment_outcomes(entries: DataFrame) -> DataFrame:
    """Classify each order's payment `outcome` as 'never_paid', 'paid_late', or null if there is nothing to report.

    Only orders created unpaid with a valid expiry time are checked. Also supports streaming input.
    """
    creation_cols = ("order_status", "user_id", "expire_time")
    is_insert = F.col("type") == "INSERT"
    is_payment = (
        ~is_insert
        & (F.col("order_status") == "paid")
        & parse_time("operate_time").isNotNull()
    )
    orders = (
        extract_table_changes(
            entries, "order_info", _UPSERT_TYPES, ("id", *creation_cols, "operate_time")
        )
        .filter(non_empty("id") & (is_insert | is_payment))
        .groupBy("id")
        .agg(
            F.min(F.when(is_insert, F.struct(*FEED_ORDER, *creation_cols))).alias(
                "created"
            ),
            F.min(F.when(is_payment, F.col("operate_time"))).alias("paid_time"),
        )
    )
    is_monitored = (F.col("created.order_status") == "unpaid") & parse_time(
        "created.expire_time"
    ).isNotNull()
    is_paid_late = F.col("paid_time") > F.col("created.expire_time")
    outcome = F.when(is_monitored & F.isnull("paid_time"), "never_paid").when(
        is_monitored & is_paid_late, "paid_late"
    )
    return orders.select(
        "id",
        "created.user_id",
        "created.expire_time",
        "paid_time",
        outcome.alias("outcome"),
    )


def filter_overdue_payments(payment_outcomes: DataFrame, now: datetime) -> DataFrame:
    """Return the payment outcomes whose expiry time is before `now`, a timezone-aware datetime."""
    return payment_outcomes.filter(parse_time("expire_time") < F.lit(now))
