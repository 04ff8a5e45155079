"""Sessionize each device's launches and actions using an inactivity gap.

Spark's session window sorts all of a device's rows in one task. This module instead uses time buckets as wide
as the gap. Events in one bucket always belong to the same session, so they are pre-aggregated into one partial
session per device and bucket before sorting, and the bucket is enough to look up an event's session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.clock import MINUTE_MS
from shopstream.functions.numbers import floor_to_multiple
from shopstream.functions.values import non_empty
from shopstream.operators.alerts import is_coupon
from shopstream.operators.relational.joins import join_dimension, union_by_name
from shopstream.operators.relational.runs import with_run_number

SESSION_GAP_MS = 30 * MINUTE_MS

_COUNT_COLUMNS = ("launches", "actions", "coupons")


def build_session_events(launches: DataFrame, actions: DataFrame) -> DataFrame:
    """Union launches and actions into a minimal common schema for sessionization."""
    common_cols = ("seq", "arrival_ts", "mid", "uid", "ts")
    return union_by_name(
        launches.select(*common_cols, F.lit(True).alias("is_launch")),
        actions.select(
            *common_cols,
            F.lit(False).alias("is_launch"),
            is_coupon().alias("is_coupon"),
        ),
    )


def _with_dedup_weight(df: DataFrame) -> DataFrame:
    """Add a `weight` column and correction rows so that the weights of each distinct row sum to 1.

    Unlike `distinct`, this preserves the input partitioning, so map-side aggregation still reduces the next shuffle.
    """
    corrections = (
        df.groupBy(*df.columns)
        .agg((1 - F.count("*")).alias("weight"))
        .filter(F.col("weight") < 0)
    )
    return union_by_name(df.withColumn("weight", F.lit(1)), corrections)


def build_partial_sessions(
    events: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Aggregate the time range and event counts per device and time bucket. Duplicates are counted once."""
    conditions = (F.col("is_launch"), ~F.col("is_launch"), F.col("is_coupon"))
    return (
        _with_dedup_weight(events.select("seq", "mid", "ts", "is_launch", "is_coupon"))
        .groupBy("mid", floor_to_multiple("ts", gap_ms).alias("stretch"))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            *(
                F.sum(F.when(condition, F.col("weight")).otherwise(0)).alias(name)
                for name, condition in zip(_COUNT_COLUMNS, conditions)
            ),
        )
        .drop("stretch")
    )


def merge_sessions(
    partial_sessions: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Merge a device's partial or complete sessions that are at most `gap_ms` apart."""
    return (
        with_run_number(partial_sessions, ["mid"], "start_ts", "end_ts", gap_ms)
        .groupBy("mid", "run_no")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
        .drop("run_no")
    )


def get_session_accounts(
    sessions: DataFrame, events: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Reduce events (`mid`, `uid`, `ts`) to one row per session and account, with a bucket `ts` for later lookups."""
    buckets = F.explode(
        F.sequence(floor_to_multiple("start_ts", gap_ms), "end_ts", F.lit(gap_ms))
    )
    account_buckets = (
        events.filter(non_empty("uid"))
        .select("mid", floor_to_multiple("ts", gap_ms).alias("ts"), "uid")
        .distinct()
    )
    return (
        join_dimension(
            account_buckets,
            sessions.select("mid", "start_ts", buckets.alias("ts")),
            ["mid", "ts"],
        )
        .groupBy("mid", "start_ts", "uid")
        .agg(F.min("ts").alias("ts"))
    )


def with_account_counts(
    sessions: DataFrame, events: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Add each session's number of distinct `accounts`."""
    session_key = ["mid", "start_ts"]
    counts = (
        get_session_accounts(sessions, events, gap_ms)
        .groupBy(*session_key)
        .agg(F.count("*").alias("accounts"))
    )
    return sessions.join(counts, session_key, "left").fillna(0, ["accounts"])
