"""Log delivery metrics: late arrivals and duplicate deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_US,
    arrival_ms,
    arrival_us,
    utc_date,
)
from shopstream.functions.numbers import floor_to_multiple, percentage
from shopstream.operators.alerts import is_coupon
from shopstream.operators.relational.joins import union_by_name
from shopstream.operators.relational.runs import with_run_number

MAX_LAG_MS = 10 * MINUTE_MS
RETRY_GAP_S = 10


def arrival_lag_ms() -> Column:
    """Return arrival time minus event time. Clock skew can make the result negative."""
    return arrival_ms() - F.col("ts")


def is_late(max_lag_ms: int = MAX_LAG_MS) -> Column:
    """Check whether a log arrived more than `max_lag_ms` after its event time."""
    return arrival_lag_ms() > max_lag_ms


def compute_hourly_lateness(
    on_time_actions: DataFrame, late_actions: DataFrame
) -> DataFrame:
    """Compute on-time, late and late coupon action counts and the maximum lag per event-time hour."""
    return (
        union_by_name(
            on_time_actions.withColumn("is_late", F.lit(False)),
            late_actions.withColumn("is_late", F.lit(True)),
        )
        .groupBy("log_date", "log_hour")
        .agg(
            F.count_if(~F.col("is_late")).alias("timely"),
            F.count_if("is_late").alias("late"),
            F.count_if(F.col("is_late") & is_coupon()).alias("late_coupons"),
            F.max(arrival_lag_ms()).alias("max_lag_ms"),
        )
    )


def compute_daily_completeness(
    launches: DataFrame, orders: DataFrame, waits_h: Sequence[int]
) -> DataFrame:
    """Count how many of each day's final devices and current orders had arrived `wait_h` hours after the day ended."""
    devices = launches.groupBy("mid", utc_date("ts").alias("report_date")).agg(
        F.min("arrival_ts").alias("arrival_ts")
    )
    orders = orders.select(
        F.col("create_date").cast("date").alias("report_date"), "arrival_ts"
    )
    arrivals = union_by_name(
        devices.withColumn("id", F.lit("dau")), orders.withColumn("id", F.lit("orders"))
    )
    deadline_ms = (F.unix_date("report_date").cast("bigint") + 1) * DAY_MS + F.col(
        "wait_h"
    ).cast("bigint") * HOUR_MS
    return (
        arrivals.withColumn("wait_h", F.explode(F.lit(list(waits_h))))
        .groupBy("report_date", "id", "wait_h")
        .agg(
            F.count_if(arrival_ms() < deadline_ms).alias("arrived"),
            F.count("*").alias("total"),
        )
        .withColumn("share", percentage("arrived", "total"))
    )


def posts_to_bursts(posts: DataFrame) -> DataFrame:
    """Convert each post with a payload to a single-post burst by adding `retries` (0) and `last_arrival_ts`."""
    return posts.filter(F.isnotnull("payload")).select(
        "seq",
        "arrival_ts",
        "payload",
        F.lit(0).cast("bigint").alias("retries"),
        F.col("arrival_ts").alias("last_arrival_ts"),
    )


def merge_bursts(bursts: DataFrame, gap_s: int = RETRY_GAP_S) -> DataFrame:
    """Merge bursts with identical payloads at most `gap_s` apart, counting all but the first post as retries."""
    gap_us = gap_s * SECOND_US
    # Payloads often share a prefix, so leading the key with a hash makes sorting cheaper.
    key_cols = ["digest", "payload"]
    merge_aggs = [
        F.min("first").alias("first"),
        F.max("last_us").alias("last_us"),
        F.sum("posts").alias("posts"),
    ]
    intervals = bursts.select(
        F.xxhash64("payload").alias("digest"),
        "payload",
        F.struct(arrival_us().alias("us"), "seq").alias("first"),
        F.unix_micros("last_arrival_ts").alias("last_us"),
        (F.col("retries") + 1).alias("posts"),
    )
    time_buckets = intervals.groupBy(
        *key_cols, floor_to_multiple("first.us", gap_us).alias("stretch")
    ).agg(*merge_aggs)
    return (
        with_run_number(time_buckets, key_cols, "first.us", "last_us", gap_us)
        .groupBy(*key_cols, "run_no")
        .agg(*merge_aggs)
        .select(
            "first.seq",
            F.timestamp_micros("first.us").alias("arrival_ts"),
            "payload",
            (F.col("posts") - 1).alias("retries"),
            F.timestamp_micros("last_us").alias("last_arrival_ts"),
        )
    )
