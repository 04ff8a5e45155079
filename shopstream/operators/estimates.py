"""Approximate metrics from mergeable sketches, whose size is bounded regardless of row count or cardinality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.clock import (
    DAY_MS,
    HOUR_MS,
    arrival_ms,
    utc_date,
    format_date,
    format_hour,
    time_ms,
)
from shopstream.functions.numbers import floor_to_multiple
from shopstream.functions.values import empty_to_null, non_empty, or_unknown, valid_ts
from shopstream.operators.alerts import ADD_TO_CART, CLICK, COUPON
from shopstream.operators.relational.joins import union_by_name

# A HyperLogLog sketch of 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

# With this many counters, a frequent-items sketch has an error below 0.1% of the total row count.
MAX_TRACKED_TERMS = 4096


def distinct_sketch(id_col: Column | str) -> Column:
    """Aggregate the distinct non-empty IDs into a HyperLogLog sketch."""
    return F.hll_sketch_agg(empty_to_null(id_col), HLL_LG_CONFIG_K)


def _reach_aggregates() -> list[Column]:
    return [
        F.hll_sketch_estimate(distinct_sketch("mid")).alias("devices"),
        F.hll_sketch_estimate(distinct_sketch("uid")).alias("accounts"),
    ]


def _quantile_aggregates(
    value_col: str, quantiles: Mapping[str, float]
) -> list[Column]:
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def build_daily_device_sketches(launches: DataFrame) -> DataFrame:
    """Build one sketch of active devices per day and area."""
    return launches.groupBy("log_date", or_unknown("area").alias("area")).agg(
        distinct_sketch("mid").alias("sketch")
    )


def estimate_active_devices(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Merge daily sketches to estimate active devices per area over the last `span_days`; null means all areas."""
    return (
        sketches.withColumn("area", F.explode(F.array("area", F.lit(None))))
        .groupBy("log_date", "area")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .withColumn("span_days", F.explode(F.lit(list(window_days))))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("span_days") - 1)))
        .groupBy(
            F.date_add(F.col("log_date").cast("date"), F.col("age")).alias(
                "report_date"
            ),
            "area",
            "span_days",
        )
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("devices"),
            F.min("age").alias("idle_days"),
        )
        .filter(F.col("idle_days") == 0)
        .drop("idle_days")
    )


def estimate_activity(logs: DataFrame) -> DataFrame:
    """Estimate distinct devices and accounts per hour and per day (hour 'all'). Also supports streaming input."""
    hour_bucket = F.struct(
        floor_to_multiple("ts", HOUR_MS).alias("start"), F.lit(False).alias("whole_day")
    )
    day_bucket = F.struct(
        floor_to_multiple("ts", DAY_MS).alias("start"), F.lit(True).alias("whole_day")
    )
    return (
        logs.select("mid", "uid", F.inline(F.array(hour_bucket, day_bucket)))
        .groupBy("start", "whole_day")
        .agg(*_reach_aggregates())
        .select(
            format_date("start").alias("log_date"),
            F.when(F.col("whole_day"), "all")
            .otherwise(format_hour("start"))
            .alias("log_hour"),
            "devices",
            "accounts",
        )
    )


def estimate_item_reach(actions: DataFrame) -> DataFrame:
    """Estimate distinct devices and accounts per item and action (click, cart, coupon), with the latest event time."""
    return (
        actions.filter(
            non_empty("itemid") & F.col("evid").isin(CLICK, ADD_TO_CART, COUPON)
        )
        .groupBy("itemid", "evid")
        .agg(*_reach_aggregates(), F.max("ts").alias("last_ts"))
    )


def estimate_amount_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 order amounts per day and payment method."""
    return orders.groupBy(
        "create_date", or_unknown("payment_way").alias("payment_way")
    ).agg(
        F.count("*").alias("orders"),
        *_quantile_aggregates("total_amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
    )


def estimate_arrival_lag(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate arrival lag quantiles per log or order feed and arrival date, to help choose a watermark."""

    def compute_lags(feed: str, df: DataFrame) -> DataFrame:
        event_time_ms = (
            time_ms("create_time")
            if feed == "order_info"
            else F.when(valid_ts("ts"), F.col("ts"))
        )
        lag = arrival_ms() - event_time_ms
        return df.select(
            F.lit(feed).alias("source"),
            utc_date(arrival_ms()).alias("arrival_date"),
            lag.alias("lag"),
        )

    return (
        union_by_name(*(compute_lags(feed, df) for feed, df in feeds.items()))
        .filter(F.isnotnull("lag"))
        .groupBy("source", "arrival_date")
        .agg(
            F.count("*").alias("messages"),
            *_quantile_aggregates(
                "lag", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
            ),
            F.max("lag").alias("max_ms"),
        )
    )


def estimate_heavy_hitters(
    actions: DataFrame,
    fields: Sequence[str] = ("mid", "uid", "itemid"),
    min_share: float = 0.01,
) -> DataFrame:
    """Find values with at least `min_share` of a field's daily actions; values just below it may be included.

    The threshold is set 25% below `min_share` so that sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_share
    k = int(1 / threshold) + 1
    top_k = F.call_function(
        "approx_top_k", F.col("term"), F.lit(k), F.lit(max(MAX_TRACKED_TERMS, 16 * k))
    )
    return (
        actions.select(utc_date("ts").alias("report_date"), *fields)
        .unpivot("report_date", list(fields), "field", "term")
        .filter(non_empty("term"))
        .groupBy("report_date", "field")
        .agg(top_k.alias("top"), F.count("*").alias("total"))
        .select(
            "report_date", "field", F.inline("top").alias("term", "actions"), "total"
        )
        .filter(F.col("actions") >= threshold * F.col("total"))
    )
