"""Coupon alert investigation: episodes, linked devices, affected orders and rule backtesting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, time_ms
from shopstream.functions.numbers import integer_divide
from shopstream.functions.text import mask_phone
from shopstream.functions.values import full_match, non_empty
from shopstream.operators.alerts import (
    DEFAULT_RULE,
    CouponRule,
    abusive_spans,
    is_coupon,
    filter_shared_device_actions,
)
from shopstream.operators.relational.graphs import (
    connected_components,
    find_nearest_sources,
)
from shopstream.operators.relational.joins import (
    filter_by_keys,
    join_dimension,
    union_by_name,
)
from shopstream.operators.relational.ranking import last_per_key
from shopstream.operators.relational.runs import with_run_number
from shopstream.operators.relational.temporal import as_of_join
from shopstream.session import materialize

# Devices that hide their id all report the same placeholder. An id with more accounts than this is treated as
# a placeholder, which is no evidence that its accounts are related.
PLACEHOLDER_ACCOUNT_THRESHOLD = 100


def device_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest review with a verdict for each device."""
    return last_per_key(
        reviews.filter(F.isnotnull("is_abuse")), ["mid"], ["reviewed_at", "review_id"]
    )


def alert_episodes(alerts: DataFrame) -> DataFrame:
    """Merge a device's alerts in consecutive minutes into one episode, counting its distinct accounts and items."""
    by_minute = alerts.select(
        "mid", "ts", "uids", "item_ids", integer_divide("ts", MINUTE_MS).alias("minute")
    )
    return (
        with_run_number(by_minute, ["mid"], "minute", "minute", max_gap=1)
        .unpivot(["mid", "run_no", "ts"], ["uids", "item_ids"], "kind", "members")
        .withColumn("member", F.explode("members"))
        .groupBy("mid", "run_no", "kind", "member")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .groupBy("mid", F.col("run_no").cast("int").alias("episode_no"))
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            (
                integer_divide(F.max("last_ts"), MINUTE_MS)
                - integer_divide(F.min("first_ts"), MINUTE_MS)
                + 1
            ).alias("alerts"),
            F.count_if(F.col("kind") == "uids").alias("accounts"),
            F.count_if(F.col("kind") == "item_ids").alias("items"),
        )
    )


def backtest_rule(
    actions: DataFrame,
    reviews: DataFrame,
    windows_s: Sequence[int] = (60, 300, 900),
    thresholds: Sequence[int] = (2, 3, 5),
) -> DataFrame:
    """Count flagged, analyst-confirmed, analyst-cleared and missed devices per window length and threshold.

    Each window length is replayed once at the lowest threshold; the others use each device's peak account count.
    """
    actions = materialize(filter_shared_device_actions(actions))
    replays = [
        abusive_spans(
            actions, CouponRule(window_s, min_accounts=min(thresholds))
        ).select("mid", F.col("accounts").alias(f"peak_{window_s}"))
        for window_s in windows_s
    ]
    findings = union_by_name(
        *replays, device_verdicts(reviews).select("mid", "is_abuse")
    )
    devices = findings.groupBy("mid").agg(
        *(F.max(name).alias(name) for name in findings.columns if name != "mid")
    )

    def score_rule(window_s: int, threshold: int) -> Column:
        is_flagged = F.zeroifnull(f"peak_{window_s}") >= threshold
        is_abuse = F.col("is_abuse")
        return F.struct(
            F.lit(window_s).alias("window_s"),
            F.lit(threshold).alias("min_accounts"),
            F.count_if(is_flagged).alias("flagged"),
            F.count_if(is_flagged & is_abuse).alias("confirmed"),
            F.count_if(is_flagged & ~is_abuse).alias("cleared"),
            F.count_if(~is_flagged & is_abuse).alias("missed"),
        )

    scores = F.array(
        *(
            score_rule(window_s, threshold)
            for window_s in windows_s
            for threshold in thresholds
        )
    )
    return devices.agg(scores.alias("scores")).select(F.inline("scores"))


def _suspicion_change_points(
    alerts: DataFrame, before_ms: int, after_ms: int
) -> DataFrame:
    """Return each `ts` at which an account's active alerts change, with the `suspicion` effective from then on."""
    account_alerts = alerts.select(
        F.explode("uids").alias("user_id"), "mid", "ts", "alert_id"
    )
    device_window = Window.partitionBy("user_id", "mid").orderBy("ts")
    duration_ms = before_ms + after_ms
    is_first_on_device = F.coalesce(
        F.col("ts") - F.lag("ts").over(device_window) > duration_ms, F.lit(True)
    )
    is_last_on_device = F.coalesce(
        F.lead("ts").over(device_window) - F.col("ts") > duration_ms, F.lit(True)
    )
    is_start = F.col("change") > 0
    changes = (
        account_alerts.withColumns(
            {"first": is_first_on_device, "last": is_last_on_device}
        )
        .withColumn("change", F.explode(F.lit([1, -1])))
        .groupBy(
            "user_id",
            (F.col("ts") + F.when(is_start, -before_ms).otherwise(after_ms + 1)).alias(
                "at"
            ),
        )
        .agg(
            F.sum("change").alias("alerts"),
            (
                F.count_if(is_start & F.col("first"))
                - F.count_if(~is_start & F.col("last"))
            ).alias("devices"),
            F.min(F.when(~is_start, F.struct("ts", "mid", "alert_id"))).alias("ending"),
        )
    )
    cumulative_window = Window.partitionBy("user_id").orderBy("at")
    lookahead_window = (
        Window.partitionBy("user_id")
        .orderBy(F.desc("at"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    suspicion = F.struct(
        F.sum("alerts").over(cumulative_window).alias("alerts"),
        F.sum("devices").over(cumulative_window).alias("devices"),
        # All alerts have the same duration, so the oldest active alert is the next to expire.
        F.min("ending").over(lookahead_window)["alert_id"].alias("first_alert_id"),
    )
    return changes.select(
        "user_id", F.col("at").alias("ts"), suspicion.alias("suspicion")
    )


def alerted_account_orders(
    alerts: DataFrame,
    orders: DataFrame,
    before_ms: int = DEFAULT_RULE.window_ms,
    after_ms: int = DAY_MS,
) -> DataFrame:
    """Return orders placed from `before_ms` before to `after_ms` after an alert on the buyer's account.

    Alerts are reduced to change points per account, so an as-of join matches each order to one row, not every alert.
    """
    orders = orders.select(
        F.col("id").alias("order_id"), "user_id", "create_time", "total_amount"
    )
    change_points = materialize(_suspicion_change_points(alerts, before_ms, after_ms))
    suspect_orders = filter_by_keys(orders, change_points, "user_id")
    return (
        as_of_join(
            suspect_orders.withColumn("ts", time_ms("create_time")),
            change_points,
            "user_id",
            "ts",
            "suspicion",
            HOUR_MS,
        )
        .filter(F.col("suspicion.alerts") > 0)
        .select(*orders.columns, "suspicion.*")
    )


def shared_phones(unmasked_orders: DataFrame, min_accounts: int = 3) -> DataFrame:
    """Find delivery phones shared by several accounts. Grouping needs the unmasked number; the output is masked."""
    return (
        unmasked_orders.filter(
            non_empty("user_id") & full_match("consignee_tel", "[0-9]{11}")
        )
        .groupBy("consignee_tel")
        .agg(
            F.min(F.struct("create_time", "id"))["id"].alias("first_order_id"),
            mask_phone("consignee_tel").alias("masked_tel"),
            F.count_distinct("user_id").alias("accounts"),
            F.count("*").alias("orders"),
            F.sum("total_amount").alias("order_amount"),
        )
        .filter(F.col("accounts") >= min_accounts)
        .drop("consignee_tel")
    )


def device_account_links(
    actions: DataFrame, placeholder_threshold: int = PLACEHOLDER_ACCOUNT_THRESHOLD
) -> DataFrame:
    """Return the distinct (`mid`, `uid`) pairs, excluding placeholder devices."""
    links = actions.filter(non_empty("uid")).select("mid", "uid").distinct()
    placeholders = (
        links.groupBy("mid").count().filter(F.col("count") > placeholder_threshold)
    )
    return materialize(join_dimension(links, placeholders, ["mid"], "left_anti"))


def device_account_rings(actions: DataFrame, min_accounts: int = 3) -> DataFrame:
    """Group devices linked by coupon-claiming accounts into rings, each identified by its smallest device id."""
    links = device_account_links(actions.filter(is_coupon()))
    # Link each account's devices to one anchor device to connect them without generating all pairs.
    anchors = links.groupBy("uid").agg(F.min("mid").alias("other"))
    edges = materialize(
        join_dimension(links, anchors, ["uid"]).select(
            F.col("mid").alias("node"), "other"
        )
    )
    devices = materialize(connected_components(edges))
    account_counts = edges.groupBy("node").agg(
        F.count_if(F.col("node") == F.col("other")).alias("accounts")
    )
    rings = (
        devices.join(account_counts, "node")
        .groupBy("component")
        .agg(
            F.min("node").alias("ring_id"),
            F.count("*").alias("ring_devices"),
            F.sum("accounts").alias("ring_accounts"),
        )
        .filter(F.col("ring_accounts") >= min_accounts)
    )
    return (
        join_dimension(devices, rings, ["component"])
        .drop("component")
        .withColumnRenamed("node", "mid")
    )


def propagate_alert_risk(
    actions: DataFrame, rule: CouponRule = DEFAULT_RULE
) -> DataFrame:
    """Return devices reachable from an alerted device via shared accounts, with hop count and nearest source."""
    memberships = device_account_links(actions).select(
        F.col("mid").alias("node"), F.col("uid").alias("group")
    )
    alerted_devices = (
        abusive_spans(actions, rule).select(F.col("mid").alias("node")).distinct()
    )
    sources = alerted_devices.join(memberships, "node", "left_semi")
    return find_nearest_sources(memberships, sources).toDF("mid", "hops", "source_mid")
