"""Tests that streaming jobs update stored results incrementally, both while running and across runs."""

import logging
import time
from datetime import timedelta

import pytest

from shopstream.batch.alerts import backfill_alerts
from shopstream.cli import STREAMING_JOBS
from shopstream.operators.alerts import coupon_alerts
from shopstream.operators.order_history import filter_overdue_payments
from shopstream.schemas import TOPICS
from shopstream.streaming.alerts import alert_job
from shopstream.streaming.behaviour import (
    late_action_job,
    retry_filter_job,
    session_job,
    trending_item_job,
)
from shopstream.streaming.devices import bounded_dau_job, dau_job
from shopstream.streaming.monitoring import ProgressLogger
from shopstream.streaming.orders import order_job, order_mirror_job, unpaid_order_job
from shopstream.streaming.paths import changes_to_sales
from shopstream.streaming.sales import sale_job
from tests.rows import (
    action,
    change,
    launch,
    line,
    to_epoch_millis,
    to_utc_datetime,
    order,
    post,
    values,
)


@pytest.mark.parametrize(
    "name", [name for name in STREAMING_JOBS if name != "feed-load"]
)
def test_job_handles_batch_with_only_rejected_rows(spark, given, warehouse, name):
    inputs = given(**{feed: [post(0, None)] for feed in TOPICS})
    options = {
        "keyword-watch": {"keywords": inputs.table("search_requests")},
        "cutover": {"border": to_utc_datetime(0)},
    }
    STREAMING_JOBS[name](spark, inputs, warehouse.root, **options.get(name, {}))
    assert not any(table.partitions() for table in warehouse.tables().values())


def test_late_arriving_earlier_launch_replaces_stored_launch(spark, given, warehouse):
    dau_job(
        spark,
        given(startup_log=[launch("a", "2024-01-15 09:10", uid="late")]),
        warehouse.root,
    )
    second_batch = [launch("a", "2024-01-15 08:59"), launch("a", "2024-01-15 10:00")]
    dau_job(spark, given(startup_log=second_batch), warehouse.root)
    assert values(warehouse.active_devices.read(), "mid", "log_hour", "uid") == [
        ("a", "08", None)
    ]


def test_order_moves_to_new_partition_and_back_when_date_changes(
    spark, given, warehouse
):
    def ingest_and_get_revenue(*orders):
        order_job(spark, given(order_info=orders), warehouse.root, hourly_revenue=True)
        return values(warehouse.hourly_revenue.read(), "create_date", "order_amount")

    assert ingest_and_get_revenue(order("o", "2024-01-14 10:00")) == [
        ("2024-01-14", 10)
    ]
    assert ingest_and_get_revenue(order("o", "2024-01-15 10:00", total_amount="7")) == [
        ("2024-01-15", 7)
    ]
    assert warehouse.orders.read(["2024-01-14"]).isEmpty()

    warehouse.orders.compact()
    warehouse.hourly_revenue.compact()
    assert ingest_and_get_revenue(order("o", "2024-01-14 11:00", total_amount="5")) == [
        ("2024-01-14", 5)
    ]
    assert warehouse.orders.read(["2024-01-15"]).isEmpty()


def test_order_job_masks_phone_numbers_in_table_and_quarantine(spark, given, warehouse):
    orders = [
        order(order_id, 0, consignee_tel="10012345678") for order_id in ("o", None)
    ]
    order_job(spark, given(order_info=orders), warehouse.root)
    stored = str(
        values(warehouse.orders.stored.read()) + values(warehouse.quarantined("orders"))
    )
    assert stored.count("100****5678") == 2 and "10012345678" not in stored


def test_sale_appears_only_in_new_partition_after_date_change(spark, given, warehouse):
    for day in ("2024-01-14", "2024-01-20"):
        sale_job(
            spark,
            given(order_info=[order("o", day)], order_detail=[line("l", "o", day)]),
            warehouse.root,
        )
    assert warehouse.sales.read(["2024-01-14"]).isEmpty()
    assert values(warehouse.sales.read(), "dt") == ["2024-01-20"]


def test_late_click_retracts_alerts(spark, given, warehouse):
    coupons = [
        action("d", second, "coupon", uid)
        for second, uid in zip((6000, 6010, 6020), "abc")
    ]
    click_after = action("d", 6030, "clickItem")
    click_between = action("d", 6015, "clickItem")
    for batch, expected_count in (
        (coupons, 5),
        ([click_after], 1),
        ([click_between], 0),
    ):
        alert_job(spark, given(event_log=batch), warehouse.root)
        assert warehouse.alerts.read().count() == expected_count


def test_late_event_merges_two_sessions_across_midnight(spark, given, warehouse):
    launches = [
        launch("d", "2024-01-14 23:30", uid="a"),
        launch("d", "2024-01-15 00:30", uid="a"),
    ]
    session_job(spark, given(startup_log=launches), warehouse.root)
    assert warehouse.sessions.read().count() == 2
    session_job(
        spark,
        given(event_log=[action("d", "2024-01-15 00:00", "coupon", "b")]),
        warehouse.root,
    )
    merged_session = (
        "d",
        to_epoch_millis("2024-01-14 23:30"),
        to_epoch_millis("2024-01-15 00:30"),
        2,
        1,
        1,
        2,
        "2024-01-15",
    )
    assert values(warehouse.sessions.read()) == [merged_session]


def test_long_session_keeps_exact_counts_across_batches(spark, given, warehouse):
    def make_actions(start_hour, end_hour, *uids):
        """Build an anonymous action every half hour, plus a coupon per account at the midpoint, far from other batches."""
        filler = [
            action("d", second, None)
            for second in range(start_hour * 3600, end_hour * 3600, 1800)
        ]
        return filler + [
            action("d", (start_hour + end_hour) * 1800, "coupon", uid) for uid in uids
        ]

    first_morning = make_actions(0, 8, "a", "b")
    second_morning = make_actions(24, 32, "b", "c")
    for batch in (
        first_morning,
        second_morning + make_actions(8, 16, "a", "d"),
        make_actions(16, 24, "e") + first_morning,
    ):
        session_job(spark, given(event_log=batch), warehouse.root)
    assert values(
        warehouse.sessions.read(), "start_ts", "actions", "coupons", "accounts"
    ) == [(0, 71, 7, 5)]
    assert values(warehouse.long_session_accounts.read(), "uid") == [
        "a",
        "b",
        "b",
        "c",
        "d",
        "e",
    ]


def test_batch_with_only_duplicate_clicks_leaves_ranking_unchanged(
    spark, given, warehouse
):
    clicks = [action("d", 0, "clickItem", itemid="1")]
    for _ in range(2):
        trending_item_job(spark, given(event_log=clicks), warehouse.root)
    assert values(warehouse.trending_items.read(), "clicks") == [1] * 4


def test_late_post_reclassifies_stored_post_as_retry(spark, given, warehouse):
    first = post(0, "x")
    middle = post(10, "x")
    last = post(20, "x")
    retry_filter_job(spark, given(raw_logs=[first, last]), warehouse.root)
    assert values(warehouse.kept_posts.read(), "retries") == [0, 0]
    retry_filter_job(spark, given(raw_logs=[middle]), warehouse.root)
    assert values(warehouse.kept_posts.read(), "seq", "payload", "retries") == [
        (first["seq"], "x", 2)
    ]


def test_alert_windows_span_end_of_last_recorded_day(spark, given, warehouse):
    def make_coupons(mid, offset_s, uids="abc"):
        return [action(mid, 86400 + offset_s, "coupon", uid) for uid in uids]

    # The second batch's lookback covers the coupons of device `browses`, but not the click that suppresses its alerts.
    first_batch = [
        action("browses", 86400 - 301, "clickItem"),
        *make_coupons("browses", -300),
        *make_coupons("completes", -1, "ab"),
    ]
    second_batch = [
        action("browses", 86400 + 299, None),
        *make_coupons("completes", 290, "c"),
        *make_coupons("new", 200_000),
    ]
    for rows in (first_batch, second_batch):
        alert_job(spark, inputs := given(event_log=rows), warehouse.root)
    expected = coupon_alerts(inputs.actions())
    assert set(values(expected, "mid")) >= {"completes", "new"}
    assert values(warehouse.alerts.read(), *expected.columns) == values(expected)


def test_click_retracts_backfilled_alert_without_journal_history(
    spark, given, warehouse
):
    backfill_alerts(
        spark,
        given(event_log=[action("d", 200_000, "coupon", uid) for uid in "abc"]),
        warehouse.root,
    )
    assert not warehouse.alerts.read().isEmpty()
    alert_job(
        spark,
        given(event_log=[action("e", 0, None), action("d", 200_000, "clickItem")]),
        warehouse.root,
    )
    assert warehouse.alerts.read().isEmpty()


def test_actions_are_deduplicated_across_batches(spark, given, warehouse):
    on_time = action("d", 0, "coupon", arrival_ts=to_utc_datetime(600))
    late = action("d", 0, "coupon", arrival_ts=to_utc_datetime(600.001))
    for _ in range(2):
        late_action_job(spark, given(event_log=[on_time, late, late]), warehouse.root)
    assert values(warehouse.timely_actions.read(), "seq") == [on_time["seq"]]
    assert values(warehouse.late_actions.read(), "seq") == [late["seq"]]


def test_only_identical_actions_are_deduplicated_within_batch(spark, given, warehouse):
    base_action = action("d", 3600, None)
    next_day_action = action("d", 86400, "", "")
    rows = [
        base_action,
        base_action,
        base_action | {"uid": "u"},
        next_day_action,
        action(None, 0, "coupon"),
        action("d", 0, "coupon", ts=None),
    ]
    expected = [
        (base_action["seq"], None, "1970-01-01", "01"),
        (base_action["seq"], "u", "1970-01-01", "01"),
        (next_day_action["seq"], "", "1970-01-02", "00"),
    ]
    for batch in (rows, [], [base_action | {"uid": "v"}]):
        late_action_job(spark, given(event_log=batch), warehouse.root)
        assert (
            values(
                warehouse.timely_actions.read(), "seq", "uid", "log_date", "log_hour"
            )
            == expected
        )
    warehouse.timely_actions.compact()
    assert (
        values(warehouse.timely_actions.read(), "seq", "uid", "log_date", "log_hour")
        == expected
    )
    assert not warehouse.late_actions.partitions()


def test_out_of_order_change_does_not_restore_deleted_order(spark, given, warehouse):
    insert, delete = (
        change(0, "order_info", operation, order("o", 0))
        for operation in ("INSERT", "DELETE")
    )
    order_mirror_job(spark, given(change_log=[delete]), warehouse.root)
    warehouse.order_mirror.compact()
    order_mirror_job(spark, given(change_log=[insert]), warehouse.root)
    assert warehouse.order_mirror.read().isEmpty()


def test_unpaid_order_is_overdue_after_deadline_until_on_time_payment_arrives(
    spark, given, warehouse
):
    deadline = "2024-01-15 10:15:00"
    created = change(
        0,
        "order_info",
        "INSERT",
        order("o", 0, order_status="unpaid", expire_time=deadline),
    )
    unpaid_order_job(spark, given(change_log=[created]), warehouse.root)
    unpaid_orders = warehouse.unpaid_orders.read()
    assert filter_overdue_payments(unpaid_orders, to_utc_datetime(deadline)).isEmpty()
    assert values(
        filter_overdue_payments(
            unpaid_orders, to_utc_datetime(deadline) + timedelta(seconds=1)
        ),
        "outcome",
    ) == ["never_paid"]

    paid = change(
        1,
        "order_info",
        "UPDATE",
        order("o", 0, order_status="paid", operate_time=deadline),
    )
    unpaid_order_job(spark, given(change_log=[paid]), warehouse.root)
    assert warehouse.unpaid_orders.read().isEmpty()


def test_live_pipeline_processes_rows_that_arrive_while_running(
    spark, given, warehouse
):
    inputs = given(change_log=[change(0, "order_info", "INSERT", order("o", 0))])
    queries = changes_to_sales(spark, inputs, warehouse.root, live=True)
    try:
        given(change_log=[change(5, "order_detail", "INSERT", line("l", "o", 5))])
        for query in queries:
            query.processAllAvailable()
        assert all(query.isActive for query in queries)
        assert values(warehouse.sales.read(), "order_detail_id") == ["l"]
    finally:
        for query in queries:
            query.stop()


def test_watermarked_dedup_evicts_old_state_without_dropping_late_launches(
    spark, given, warehouse
):
    for day_and_time in (
        "10 09:00",
        "10 08:00",
        "10 10:00",
        "15 09:00",
        "10 07:00",
        "10 11:00",
    ):
        inputs = given(startup_log=[launch("a", f"2024-01-{day_and_time}")])
        (query,) = bounded_dau_job(spark, inputs, warehouse.root, max_delay="1 hour")
    stored = values(warehouse.active_devices.read(), "log_date", "log_hour")
    assert stored == [("2024-01-10", "07"), ("2024-01-15", "09")]
    assert values(warehouse.active_devices.stored.read(), "log_hour") == [
        "07",
        "08",
        "09",
        "09",
    ]
    (state,) = query.lastProgress.stateOperators
    assert state.numRowsTotal == 1 and "rocksdbGetCount" in state.customMetrics


def test_logs_batch_counts_and_warns_on_slow_batches(spark, given, warehouse, caplog):
    caplog.set_level(logging.INFO, "shopstream")
    listener = ProgressLogger(slow_s=0)
    spark.streams.addListener(listener)
    try:
        dau_job(
            spark, given(startup_log=[launch(mid, 0) for mid in "aab"]), warehouse.root
        )
        deadline = time.monotonic() + 30
        while "batch 0 read 3 rows" not in caplog.text and time.monotonic() < deadline:
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(listener)
    assert "batch 0 had 3 launches, of which 2 were a device's first" in caplog.text
    assert {
        record.levelname
        for record in caplog.records
        if "read 3 rows" in record.getMessage()
    } == {"WARNING"}
