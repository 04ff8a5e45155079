"""Batch job that backfills coupon alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shopstream.functions.clock import format_date
from shopstream.operators.alerts import DEFAULT_RULE, CouponRule, coupon_alerts
from shopstream.sources.inputs import InputFolder
from shopstream.sources.warehouse import Warehouse


def backfill_alerts(
    spark: SparkSession,
    source: str | InputFolder,
    output: str,
    rule: CouponRule = DEFAULT_RULE,
    days: Sequence[str] | None = None,
) -> None:
    """Rebuild the daily partitions that have alerts, or exactly the given `days`, e.g. after a rule change."""
    actions = InputFolder.of(spark, source).actions()
    table = Warehouse(spark, output).alerts
    if days is not None:
        window_ends_in_days = format_date(F.col("ts") + rule.window_ms).isin(*days)
        actions = actions.filter(F.col("log_date").isin(*days) | window_ends_in_days)
    table.rebuild(
        coupon_alerts(actions, rule).withColumn(table.partition, format_date("ts")),
        days,
    )
