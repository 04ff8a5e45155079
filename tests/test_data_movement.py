"""Tests for job read and shuffle volumes, measured with Spark task metrics."""

import uuid
from collections import Counter
from pathlib import Path

import pytest

from shopstream.batch.alerts import backfill_alerts
from shopstream.batch.quality import audit_messages
from shopstream.operators.alerts import CouponRule, device_activity
from shopstream.session import materialize
from shopstream.streaming.alerts import alert_job, seed_alert_job
from shopstream.streaming.behaviour import late_action_job
from tests.rows import action, append_input_files, values

NUM_ROWS = 5_000


def get_row_metrics(spark, *job_groups):
    """Return the total input (`read`) and shuffle write (`shuffled`) row counts for the given job groups."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    job_ids = [
        job_id
        for job_group in job_groups
        for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    totals = Counter()
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        stage = context.statusStore().lastStageAttempt(stage_id)
        totals.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
    return totals


@pytest.fixture
def measure(spark):
    """Provide a function that runs a batch workload and returns its `get_row_metrics` counts."""

    def run_with_metrics(workload):
        job_group = uuid.uuid4().hex
        spark.sparkContext.setJobGroup(job_group, "measured")
        workload()
        return get_row_metrics(spark, job_group)

    yield run_with_metrics
    spark.sparkContext._jsc.clearJobGroup()


def make_visits_with_coupon_burst():
    """Build twelve days of normal actions, plus a burst from one device that violates the coupon rule."""
    event_types = ("coupon", "clickItem", "addCart")
    visits = [
        action(f"d{i % 10}", i * 200, event_types[i % 3], "u") for i in range(NUM_ROWS)
    ]
    return [*visits, *(action("shared", 6000, "coupon", uid) for uid in "abc")]


def test_audit_scans_feed_once(spark, given, warehouse, measure):
    inputs = given(
        event_log=[*make_visits_with_coupon_burst(), action(None, 0, "coupon")]
    )
    assert (
        NUM_ROWS
        < measure(lambda: audit_messages(spark, inputs, warehouse.root))["read"]
        < 1.1 * NUM_ROWS
    )


def test_alert_backfill_scans_actions_at_most_twice(spark, given, warehouse, measure):
    inputs = given(event_log=make_visits_with_coupon_burst())
    assert (
        NUM_ROWS
        < measure(lambda: backfill_alerts(spark, inputs, warehouse.root))["read"]
        < 2.1 * NUM_ROWS
    )
    assert values(warehouse.alerts.read(), "mid") == ["shared"] * 5


def test_alert_job_rescans_only_backlog_days_near_history(
    spark, given, warehouse, tmp_path
):
    seed_alert_job(
        spark,
        append_input_files(
            tmp_path / "history", event_log=[action("d0", 0, "coupon", "a")]
        ),
        warehouse.root,
    )
    alert_query, _ = alert_job(
        spark, given(event_log=make_visits_with_coupon_burst()), warehouse.root
    )
    # One scan stores the batch and two evaluate the rule. Two more read only the files for two of the twelve days.
    assert NUM_ROWS < get_row_metrics(spark, alert_query.runId)["read"] < 3.4 * NUM_ROWS
    assert values(warehouse.alerts.read(), "mid") == ["shared"] * 5


def test_bulk_lookup_collects_keys_and_key_range_in_one_scan(spark, warehouse, measure):
    history = warehouse.user_history
    history.add(
        spark.range(2 * NUM_ROWS).selectExpr("string(id) AS id").to(history.schema)
    )
    keys_df = materialize(
        spark.range(NUM_ROWS).selectExpr("string(nullif(id div 2, 0)) AS id")
    )
    assert measure(lambda: history.of_keys(keys_df, 1))["read"] == NUM_ROWS
    assert values(history.of_keys(keys_df, 1), "id") == sorted(
        map(str, range(1, NUM_ROWS // 2))
    )
    assert history.of_keys(keys_df.filter("id = 'none'"), 1).isEmpty()


def test_late_action_job_shuffles_once_and_limits_file_count(
    spark, given, warehouse, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = make_visits_with_coupon_burst()
    table = warehouse.timely_actions
    (query,) = late_action_job(spark, given(event_log=rows), warehouse.root)
    assert (
        get_row_metrics(spark, query.runId)["shuffled"]
        == len(rows)
        == table.read().count()
    )
    num_tasks = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        len(list(Path(table.path).rglob("*.parquet")))
        < len(table.partitions()) + num_tasks
    )


def test_activity_shuffle_volume_is_nearly_independent_of_window_size(given, measure):
    actions_df = given(event_log=make_visits_with_coupon_burst()).actions()
    short_window_metrics, long_window_metrics = (
        measure(device_activity(actions_df, CouponRule(window_s, 60)).collect)
        for window_s in (60, 300)
    )
    # Only rows from the last few minutes of each day are shuffled twice.
    assert (
        0
        < long_window_metrics["shuffled"]
        < 1.01 * short_window_metrics["shuffled"]
        < 5 * NUM_ROWS
    )
