"""Streaming job that generates coupon alerts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.clock import DAY_MS, format_date
from shopstream.operators.alerts import (
    DEFAULT_RULE,
    CouponRule,
    select_evidence,
    coupon_alerts,
)
from shopstream.operators.relational.joins import (
    filter_by_keys,
    join_dimension,
    union_by_name,
)
from shopstream.session import materialize
from shopstream.sources.inputs import InputFolder
from shopstream.sources.sinks import Sink
from shopstream.sources.tables import DELETED, BatchVersionedTable
from shopstream.streaming.journal import TimeRanges, RecordedBatch
from shopstream.streaming.runtime import Source, StreamingJob


def _get_nearby_blocks(
    actions: DataFrame, rule: CouponRule, *offsets: int
) -> DataFrame:
    return actions.select("mid", rule.blocks_near("ts", *offsets).alias("block"))


def _filter_to_nearby_blocks(
    df: DataFrame, actions: DataFrame, rule: CouponRule, *offsets: int
) -> DataFrame:
    """Keep rows whose time block is at one of the given offsets from an action on the same device."""
    blocks = _get_nearby_blocks(actions, rule, *offsets)
    return filter_by_keys(
        df.withColumn("block", rule.block("ts")), blocks, "mid", "block"
    ).drop("block")


def _get_overlapping_actions(
    batch: RecordedBatch,
    time_ranges: TimeRanges,
    table: BatchVersionedTable,
    rule: CouponRule,
) -> DataFrame:
    """Return the batch's actions that are early enough to be near a previous action or a stored alert.

    For a multi-day backlog this selects only the beginning, and file statistics let Spark skip the rest.
    """
    stored_days = map(
        date.fromisoformat, set(table.partitions()).intersection(time_ranges.days())
    )
    day_ends_ms = (((day - date(1970, 1, 1)).days + 1) * DAY_MS for day in stored_days)
    return batch.rows.filter(
        F.col("ts")
        < max([batch.earlier_end(time_ranges), *day_ends_ms]) + 2 * rule.window_ms
    )


def _drop_boundary_alerts(
    alerts: DataFrame, context: DataFrame, overlap: DataFrame, rule: CouponRule
) -> DataFrame:
    """Drop alerts in blocks affected only by context rows, because their windows have incomplete input."""
    context_blocks, batch_blocks = (
        _get_nearby_blocks(actions, rule, 0, 1).distinct()
        for actions in (context, overlap)
    )
    boundary_blocks = join_dimension(
        context_blocks, batch_blocks, ["mid", "block"], "left_anti"
    )
    return join_dimension(
        alerts.withColumn("block", rule.block("ts")),
        boundary_blocks,
        ["mid", "block"],
        "left_anti",
    ).drop("block")


def seed_alert_job(spark: SparkSession, source: str | InputFolder, output: str) -> None:
    """Seed the alert job's journal with historical actions so that its first windows are complete."""
    job = StreamingJob(spark, "alerts", source, output, live=False)
    job.journal("input").seed(select_evidence(job.source.actions()))


def alert_job(
    spark: SparkSession,
    source: Source,
    output: str,
    live: bool = False,
    rule: CouponRule = DEFAULT_RULE,
    late_every_s: int | None = None,
    sink: Sink | None = None,
) -> list[StreamingQuery]:
    """Maintain alerts for windows that violate the coupon rule, with at most one alert per device and minute.

    An action affects the windows in its own time block and the next, and those windows look back one more block.
    Each batch re-evaluates the affected windows, including open ones. An alert is therefore emitted as soon as
    the triggering coupon arrives, and a click or a late row can update or retract it.
    """
    with StreamingJob(spark, "alerts", source, output, live) as job:
        table = job.warehouse.alerts

        def update_alerts(batch: RecordedBatch) -> None:
            time_ranges = batch.reach.widened(2 * rule.window_ms)
            overlap = _get_overlapping_actions(batch, time_ranges, table, rule)
            if batch.has_past:
                context = materialize(
                    _filter_to_nearby_blocks(
                        batch.earlier(time_ranges), overlap, rule, -1, 0, 1
                    )
                )
                new_alerts = _drop_boundary_alerts(
                    coupon_alerts(union_by_name(batch.rows, context), rule),
                    context,
                    overlap,
                    rule,
                )
            else:
                new_alerts = coupon_alerts(batch.rows, rule)
            new_alerts = new_alerts.withColumn(table.partition, format_date("ts"))
            stale_alerts = _filter_to_nearby_blocks(
                table.read_before(batch.id, time_ranges.days()), overlap, rule, 0, 1
            )
            if sink:
                new_alerts = materialize(new_alerts)
                retractions = stale_alerts.join(
                    new_alerts, "alert_id", "left_anti"
                ).withColumn(DELETED, F.lit(True))
                sink.write(
                    "alerts",
                    union_by_name(
                        new_alerts.withColumn(DELETED, F.lit(False)), retractions
                    ),
                    batch.id,
                )
            table.revise(batch.id, new_alerts, stale_alerts)

        actions = job.gather_late(job.accepted("event_log"), late_every_s)
        job.each_recorded_batch("decide", select_evidence(actions), update_alerts)
        job.quarantine_rejects("event_log")
    return job.queries
