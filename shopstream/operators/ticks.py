"""Compute the dashboard's headline metrics as of each five-second refresh (`tick`).

Each metric is a running sum of deltas: a device or order is added at its arrival tick and retracted at the tick
when it is superseded. Deltas depend only on the rows of one key, so they can be recomputed per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.clock import DAY_MS, SECOND_MS, arrival_ms, format_date
from shopstream.functions.numbers import floor_to_multiple
from shopstream.operators.relational.joins import union_by_name
from shopstream.operators.relational.ranking import last_per_key
from shopstream.operators.validation import FEED_ORDER

TICK_MS = 5 * SECOND_MS

METRIC_COLUMNS = ("dau", "new_mid", "orders", "order_amount")


def arrival_tick() -> Column:
    """Return the tick in which a message arrived, in epoch milliseconds."""
    return floor_to_multiple(arrival_ms(), TICK_MS).alias("tick")


def device_sightings(launches: DataFrame) -> DataFrame:
    """Return the earliest tick per device and day from launches (`mid`, `log_date`, `tick`)."""
    return launches.groupBy("mid", "log_date").agg(F.min("tick").alias("tick"))


def order_sightings(orders: DataFrame) -> DataFrame:
    """Return the latest message per order and tick."""
    messages = orders.select("id", "tick", *FEED_ORDER, "create_date", "total_amount")
    return last_per_key(messages, ["id", "tick"], FEED_ORDER)


def device_steps(sightings: DataFrame) -> DataFrame:
    """Compute `dau` and `new_mid` deltas. A device counts as new until a launch from an earlier day arrives."""
    prior_days_window = (
        Window.partitionBy("mid")
        .orderBy("log_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    device_days = device_sightings(sightings).withColumn(
        "until", F.min("tick").over(prior_days_window)
    )
    return _spans_to_deltas(
        device_days, "log_date", dau=F.greatest("sign", F.lit(0)), new_mid=F.col("sign")
    )


def order_steps(sightings: DataFrame) -> DataFrame:
    """Compute `orders` and `order_amount` deltas. Each order version counts until a later version arrives."""
    latest_first_window = Window.partitionBy("id").orderBy(*map(F.desc, FEED_ORDER))
    superseded_at = F.min("tick").over(
        latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    versions = order_sightings(sightings).withColumn("until", superseded_at)
    return _spans_to_deltas(
        versions,
        "create_date",
        orders=F.col("sign"),
        order_amount=F.col("sign") * F.col("total_amount"),
    )


def _spans_to_deltas(spans: DataFrame, date_col: str, **metrics: Column) -> DataFrame:
    """Emit a delta at `tick` and a retraction at `until`. Clamp early ones to the day's start; drop any past its end."""
    day_start_ms = F.unix_date(F.col(date_col).cast("date")).cast("long") * DAY_MS
    delta_tick = F.when(F.col("sign") > 0, F.col("tick")).otherwise(
        F.greatest("tick", "until")
    )
    return (
        spans.withColumn(
            "sign",
            F.explode(F.when(F.isnull("until"), F.lit([1])).otherwise(F.lit([1, -1]))),
        )
        .filter(delta_tick < day_start_ms + DAY_MS)
        .select(
            F.greatest(delta_tick, day_start_ms).alias("tick"),
            *(value.alias(name) for name, value in metrics.items()),
        )
    )


def compute_net_deltas(
    added: DataFrame, retracted: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Compute each metric's net delta per `report_date` and `tick`, flagging those in `ticks` as `shown`."""
    negated = retracted.withColumns({name: -F.col(name) for name in METRIC_COLUMNS})
    return (
        union_by_name(added, negated, ticks.select("tick", F.lit(True).alias("shown")))
        .groupBy("tick")
        .agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in METRIC_COLUMNS),
            (F.count("shown") > 0).alias("shown"),
        )
        .filter(F.col("shown") | (F.greatest(*map(F.abs, METRIC_COLUMNS)) > 0))
        .withColumn("report_date", format_date("tick"))
    )


def apply_metric_deltas(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply net deltas to stored metrics and return the rows to upsert. A day has 17,280 ticks at any data volume."""
    key_cols = ["report_date", "tick"]
    payload = F.struct(*METRIC_COLUMNS, "shown")
    existing = stored.select(*key_cols, payload.alias("old"))
    updates = deltas.select(*key_cols, payload.alias("step"))
    running_window = Window.partitionBy("report_date").orderBy("tick")
    running_deltas = {
        name: F.zeroifnull(F.sum(f"step.{name}").over(running_window))
        for name in METRIC_COLUMNS
    }
    last_stored = F.last("old", ignorenulls=True).over(running_window)
    return (
        existing.join(updates, key_cols, "full")
        .select(
            *key_cols,
            *(
                (F.zeroifnull(last_stored[name]) + delta).alias(name)
                for name, delta in running_deltas.items()
            ),
            F.greatest("old.shown", "step.shown").alias("shown"),
            (
                F.isnotnull("step")
                | (F.greatest(*map(F.abs, running_deltas.values())) > 0)
            ).alias("changed"),
        )
        .filter("changed")
        .drop("changed")
    )


def select_dashboard_metrics(metrics: DataFrame) -> DataFrame:
    """Select the displayed `tick`, `report_date`, `dau`, `new_mid` and `order_amount` (null if there are no orders)."""
    return metrics.filter("shown").select(
        F.timestamp_millis("tick").alias("tick"),
        F.col("report_date").cast("date"),
        "dau",
        "new_mid",
        F.when(F.col("orders") > 0, F.col("order_amount")).alias("order_amount"),
    )
