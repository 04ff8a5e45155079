"""Tests for the coupon rule, checked against hand-computed cases and Spark's built-in sliding window."""

import pytest
from pyspark.sql import functions as F

from shopstream.operators.alerts import (
    CouponRule,
    abusive_windows,
    coupon_alerts,
    device_activity,
)
from shopstream.sources.inputs import InputFolder
from tests.rows import action, values


def make_coupon_actions(mid="d", seconds=(6000, 6010, 6020), uids="abc"):
    return [action(mid, second, "coupon", uid) for second, uid in zip(seconds, uids)]


def test_single_burst_flags_56_windows_and_raises_5_alerts(given):
    actions_df = given(event_log=make_coupon_actions()).actions()
    assert values(abusive_windows(actions_df), "window_ts") == [
        end * 1000 - 1 for end in range(6025, 6301, 5)
    ]
    expected_alerts = [
        (f"d_{minute}", (minute + 1) * 60000 - 1) for minute in range(100, 105)
    ]
    assert values(coupon_alerts(actions_df), "alert_id", "ts") == expected_alerts


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param(
            [*make_coupon_actions(), action("d", 6015, "clickItem")],
            id="a guest clicks in between",
        ),
        pytest.param(make_coupon_actions(uids="aab"), id="two accounts"),
        pytest.param(
            make_coupon_actions(seconds=(6000,) * 4, uids=("a", "b", "", None)),
            id="guests are no accounts",
        ),
        pytest.param(
            make_coupon_actions(seconds=(6000, 6100, 6300)),
            id="the end of a window is exclusive",
        ),
        pytest.param(
            [*make_coupon_actions(uids="ab"), action("d", 6020, "Coupon", "c")],
            id="case matters",
        ),
        pytest.param(
            [*make_coupon_actions(uids="ab"), action("e", 6020, "coupon", "c")],
            id="two devices",
        ),
    ],
)
def test_no_alert(given, rows):
    assert coupon_alerts(given(event_log=rows).actions()).isEmpty()


def test_alert_evidence_comes_from_last_window_before_click(given):
    duplicate_row = action("d", 6001, "addCart", "z", itemid="1")
    rows = [
        action("d", 6020, "coupon", "9", itemid="9"),
        action("d", 6001, "coupon", "10", itemid="10"),
        action("d", 6000, "coupon", "a", itemid=""),
        duplicate_row,
        duplicate_row,
        action("d", 6029.999, None),
        action("d", 6030, "clickItem"),
    ]
    # The duplicate row was built first, so its lower `seq` sorts it before the coupon with the same timestamp.
    expected_events = ["coupon", "addCart", "addCart", "coupon", "coupon"]
    expected_alert = (
        "d_100",
        "d",
        6029999,
        ["10", "9", "a"],
        ["10", "9"],
        expected_events,
        6,
    )
    assert values(coupon_alerts(given(event_log=rows).actions())) == [expected_alert]


def test_alerts_handle_skewed_device_with_no_clicks(spark):
    row_id, is_bot = F.col("id"), F.col("id") % 3 == 0
    actions_df = spark.range(360_000).select(
        F.when(is_bot, "bot").otherwise(row_id.cast("string")).alias("mid"),
        row_id.alias("ts"),
        row_id.alias("seq"),
        F.lit("coupon").alias("evid"),
        (row_id % 7).cast("string").alias("uid"),
        F.lit("1").alias("itemid"),
    )
    event_counts = [20_000 * minutes for minutes in (1, 2, 3, 4, 5, 5, 4, 3, 2, 1)]
    alerts_df = coupon_alerts(actions_df).select(
        "ts", F.size("uids").alias("accounts"), F.size("events").alias("events")
    )
    minute_end_alerts = [
        (60_000 * minute - 1, 7, count) for minute, count in enumerate(event_counts, 1)
    ]
    assert values(alerts_df) == [*minute_end_alerts, (654_999, 7, 1666)]


@pytest.mark.parametrize(
    "rule", [CouponRule(), CouponRule(60, 20, 2), CouponRule(420, 1, 5)], ids=str
)
def test_abusive_windows_match_spark_sliding_window(spark, awkward_dir, rule):
    actions_df = InputFolder(spark, awkward_dir).actions()
    window = F.window(
        F.timestamp_millis("ts"), f"{rule.window_s} seconds", f"{rule.slide_s} seconds"
    )
    reference_df = (
        actions_df.groupBy("mid", window)
        .agg(
            F.expr(
                "count(DISTINCT uid) FILTER (WHERE evid = 'coupon' AND uid != '') AS accounts"
            ),
            F.expr("count_if(evid = 'clickItem') AS clicks"),
        )
        .filter(f"accounts >= {rule.min_accounts} AND clicks = 0")
        .selectExpr("mid", "unix_millis(window.end) - 1 AS window_ts", "accounts")
    )
    expected = values(reference_df)
    assert expected and values(abusive_windows(actions_df, rule)) == expected


@pytest.mark.parametrize(
    "rule", [CouponRule(300, 60), CouponRule(60, 60), CouponRule(420, 20)], ids=str
)
def test_device_activity_matches_spark_sliding_window(given, awkward_tables, rule):
    gaps = (
        0,
        rule.window_s - rule.slide_s,
        rule.window_s,
        rule.window_s + rule.slide_s,
    )
    # Repeat the same account and item at fixed intervals across midnight.
    recurring_rows = [
        action(str(gap), 86400 + n * gap, "coupon", "1", itemid="1")
        for gap in gaps
        for n in range(-3, 3)
    ]
    edge_case_rows = [
        action("odd", 0, None),
        action("odd", 0, "coupon"),
        action("odd", 1, "coupon", "", itemid=""),
    ]
    invalid_rows = [
        action(None, 0, "coupon", "a"),
        action("odd", 0, "coupon", "a", ts=None),
    ]
    actions_df = given(
        event_log=[
            *awkward_tables["event_log"],
            *recurring_rows,
            *edge_case_rows,
            *edge_case_rows,
            *invalid_rows,
        ]
    ).actions()
    window = F.window(
        F.timestamp_millis("ts"), f"{rule.window_s} seconds", f"{rule.slide_s} seconds"
    )
    reference_df = actions_df.groupBy("mid", window["end"].alias("window_end")).agg(
        F.expr("count(*) AS actions"),
        F.expr("count_if(evid = 'coupon') AS coupons"),
        F.expr(
            "count(DISTINCT uid) FILTER (WHERE evid = 'coupon' AND uid != '') AS coupon_accounts"
        ),
        F.expr(
            "count(DISTINCT itemid) FILTER (WHERE evid = 'coupon' AND itemid != '') AS coupon_items"
        ),
        F.expr("count_if(evid = 'clickItem') > 0 AS clicked"),
    )
    activity_df = device_activity(actions_df, rule)
    assert activity_df.dtypes == reference_df.dtypes and values(activity_df) == values(
        reference_df
    )
    assert device_activity(actions_df.filter("mid = 'absent'"), rule).isEmpty()


@pytest.mark.parametrize(
    "settings", [{"window_s": 90}, {"window_s": 0}, {"slide_s": 7}, {"min_accounts": 1}]
)
def test_coupon_rule_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        CouponRule(**settings)
