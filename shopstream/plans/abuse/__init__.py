"""Coupon abuse detection queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import abuse, alerts
from shopstream.operators.orders import get_latest_orders, cast_orders
from shopstream.plans.support import format_for_export, run
from shopstream.session import materialize
from shopstream.sources.inputs import InputFolder
from shopstream.streaming import alerts as jobs
from shopstream.streaming import paths

_EVIDENCE_COLUMNS = ("uids", "item_ids", "events")


def alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming alert job and return the stored coupon alerts with their evidence."""
    return format_for_export(
        run(jobs.alert_job, spark, data_dir)
        .alerts.read()
        .select("alert_id", "mid", "ts", *_EVIDENCE_COLUMNS)
    )


def logs_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest posted logs through the event topic and return the resulting coupon alerts."""
    stored_alerts = run(paths.logs_to_alerts, spark, data_dir).alerts.read()
    return format_for_export(
        stored_alerts.select("alert_id", "mid", "ts", "uids", "actions")
    )


def coupon_abuse_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sliding window that violates the coupon rule, with its evidence."""
    actions = InputFolder(spark, data_dir).actions()
    windows = alerts.with_evidence(
        materialize(alerts.abusive_windows(actions)), actions
    )
    return format_for_export(
        windows.select(
            "mid", alerts.window_end().alias("window_end"), *_EVIDENCE_COLUMNS
        )
    )


def device_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize device activity in five-minute windows sliding every minute, whether or not an alert fired."""
    return alerts.device_activity(InputFolder(spark, data_dir).actions())


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each device's alerts from consecutive minutes into one episode."""
    return abuse.alert_episodes(
        alerts.coupon_alerts(InputFolder(spark, data_dir).actions(), events=False)
    )


def alert_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the coupon rule against analyst labels using different window lengths and thresholds."""
    inputs = InputFolder(spark, data_dir)
    return abuse.backtest_rule(inputs.actions(), inputs.table("device_reviews"))


def alerted_account_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders placed within a day after their buyer appeared in a coupon alert."""
    inputs = InputFolder(spark, data_dir)
    coupon_alerts = alerts.coupon_alerts(inputs.actions(), events=False)
    return format_for_export(
        abuse.alerted_account_orders(coupon_alerts, inputs.orders())
    )


def shared_phone_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery phone numbers shared by three or more accounts, masked in the output."""
    unmasked_orders = get_latest_orders(
        cast_orders(InputFolder(spark, data_dir).table("order_info"))
    )
    return format_for_export(abuse.shared_phones(unmasked_orders))


def device_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of devices and accounts connected by coupon claims."""
    return abuse.device_account_rings(InputFolder(spark, data_dir).actions())


def alert_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices reachable from alerted devices via shared accounts, with their distance and nearest source."""
    return abuse.propagate_alert_risk(InputFolder(spark, data_dir).actions())
