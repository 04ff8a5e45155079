"""Coupon abuse detection: several accounts claim coupons on one device within minutes, with no item clicks.

A five-minute window that slides by five seconds would duplicate every action sixty times. Instead, time is bucketed
into blocks of one window length, so each window overlaps at most two blocks. One aggregation per device
and block filters out nearly all traffic. In the remaining blocks, a running sum tracks accounts as they
enter and leave the window, and evidence is collected only for the reported windows.

A window is identified by `window_ts`, its last millisecond, and belongs to the block containing that timestamp.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.clock import DAY_MS, MINUTE_MS, SECOND_MS
from shopstream.functions.numbers import floor_to_multiple, integer_divide
from shopstream.functions.values import empty_to_null, non_empty
from shopstream.operators.relational.joins import join_dimension, union_by_name
from shopstream.session import materialize

COUPON = "coupon"
CLICK = "clickItem"
ADD_TO_CART = "addCart"


@dataclass(frozen=True)
class CouponRule:
    """Sliding-window rule that flags windows with at least `min_accounts` coupon claimants and no item clicks."""

    window_s: int = 300
    slide_s: int = 5
    min_accounts: int = 3

    def __post_init__(self) -> None:
        if self.window_s <= 0 or self.window_s % 60:
            raise ValueError("window_s must be a positive number of whole minutes")
        if self.slide_s <= 0 or 60 % self.slide_s:
            raise ValueError("slide_s must divide a minute")
        if self.min_accounts < 2:
            raise ValueError("min_accounts must be at least 2")

    @property
    def window_ms(self) -> int:
        return self.window_s * SECOND_MS

    @property
    def slide_ms(self) -> int:
        return self.slide_s * SECOND_MS

    def block(self, ts: Column | str) -> Column:
        """Return the start of the block containing `ts`."""
        return floor_to_multiple(ts, self.window_ms)

    def blocks_near(self, ts: Column | str, *offsets: int) -> Column:
        """Explode into the blocks at the given block offsets from the one containing `ts`."""
        return F.explode(
            F.array(*(self.block(ts) + offset * self.window_ms for offset in offsets))
        )

    def first_window(self, ts: Column | str) -> Column:
        """Return the first window containing `ts`. The window ending `window_ms` later no longer contains it."""
        return floor_to_multiple(ts, self.slide_ms) + (self.slide_ms - 1)

    def windows(self, ts: Column | str) -> Column:
        """Explode into all windows containing `ts`."""
        first = self.first_window(ts)
        return F.explode(
            F.sequence(
                first, first + (self.window_ms - self.slide_ms), F.lit(self.slide_ms)
            )
        )


DEFAULT_RULE = CouponRule()
MINUTE_SLIDE_RULE = CouponRule(slide_s=60)


def is_coupon() -> Column:
    """Return whether an action is a coupon event."""
    return F.col("evid") == COUPON


def is_click() -> Column:
    """Return whether an action is an item click."""
    return F.col("evid") == CLICK


def _is_coupon_claim() -> Column:
    return is_coupon() & non_empty("uid")


def _has_multiple_claimants() -> Column:
    """Return an aggregate that checks for more than one coupon claimant without a distinct count."""
    claimant_hash = F.when(_is_coupon_claim(), F.xxhash64("uid"))
    return F.min(claimant_hash) < F.max(claimant_hash)


def filter_shared_device_actions(actions: DataFrame) -> DataFrame:
    """Keep clicks and coupon claims on devices with multiple claimants, the only devices any rule can flag."""
    devices = (
        actions.filter(_is_coupon_claim())
        .groupBy("mid")
        .agg(_has_multiple_claimants().alias("shared"))
    )
    clicks_and_claims = actions.filter(is_click() | _is_coupon_claim()).select(
        "mid", "ts", "evid", "uid"
    )
    return join_dimension(
        clicks_and_claims, materialize(devices.filter("shared")), ["mid"], "left_semi"
    )


def _empty_window_range(condition: Column, rule: CouponRule) -> tuple[Column, Column]:
    """Aggregate a block and its predecessor into the [from, until) range of its windows with no `condition` match."""
    in_block = F.col("ts") >= F.col("block")
    block_first_window = rule.first_window("block")
    last_exit = (
        rule.first_window(F.max(F.when(condition & ~in_block, F.col("ts"))))
        + rule.window_ms
    )
    first_entry = rule.first_window(F.min(F.when(condition & in_block, F.col("ts"))))
    return F.coalesce(last_exit, block_first_window), F.coalesce(
        first_entry, block_first_window + rule.window_ms
    )


def _candidate_blocks(actions: DataFrame, rule: CouponRule) -> DataFrame:
    """Return blocks with enough coupon claims from multiple accounts, with their range of click-free windows."""
    click_free_from, click_free_until = _empty_window_range(is_click(), rule)
    return (
        actions.filter(is_click() | _is_coupon_claim())
        .withColumn("block", rule.blocks_near("ts", 0, 1))
        .groupBy("mid", "block")
        .agg(
            (
                (F.count_if(is_coupon()) >= rule.min_accounts)
                & _has_multiple_claimants()
            ).alias("shared"),
            click_free_from.alias("calm_from"),
            click_free_until.alias("calm_until"),
        )
        .filter(F.col("shared") & (F.col("calm_from") < F.col("calm_until")))
        .drop("shared")
    )


def _join_block_actions(
    blocks: DataFrame, actions: DataFrame, rule: CouponRule, how: str = "inner"
) -> DataFrame:
    """Join each device block to the device's actions in that block and the previous one."""
    return join_dimension(
        actions.withColumn("action_block", rule.block("ts")),
        blocks.withColumn("action_block", rule.blocks_near("block", -1, 0)),
        ["mid", "action_block"],
        how,
    )


def abusive_spans(
    actions: DataFrame,
    rule: CouponRule = DEFAULT_RULE,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Return spans of violating windows per `mid`, from `first_window` to `last_window`, with constant `accounts`.

    Precomputed candidate blocks can be passed as `candidates`, with the actions from those and the preceding blocks.
    """
    if candidates is None:
        candidates = _candidate_blocks(actions, rule)
    absent_from, absent_until = _empty_window_range(F.lit(True), rule)
    block_keys = ["mid", "block", "calm_from", "calm_until"]

    def build_delta(window: Column | str, change: int) -> Column:
        clamped_window = F.least(F.greatest(window, "calm_from"), "calm_until")
        return F.struct(
            clamped_window.alias("first_window"), F.lit(change).alias("change")
        )

    # Count an account from the first click-free window on, except for the one range in which it has no claims.
    deltas = F.array(
        build_delta("calm_from", 1),
        build_delta("away_from", -1),
        build_delta(F.greatest("away_from", "away_until"), 1),
    )
    window_spec = Window.partitionBy("mid", "block").orderBy("first_window")
    next_change = F.coalesce(F.lead("first_window").over(window_spec), "calm_until")
    return (
        _join_block_actions(candidates, actions.filter(_is_coupon_claim()), rule)
        .groupBy(*block_keys, "uid")
        .agg(absent_from.alias("away_from"), absent_until.alias("away_until"))
        .select(*block_keys, F.inline(deltas))
        .groupBy(*block_keys, "first_window")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "last_window": next_change - rule.slide_ms,
                "accounts": F.sum("change").over(window_spec),
            }
        )
        .filter(
            (F.col("accounts") >= rule.min_accounts)
            & (F.col("first_window") <= F.col("last_window"))
        )
        .select("mid", "first_window", "last_window", "accounts")
    )


def abusive_windows(
    actions: DataFrame,
    rule: CouponRule = DEFAULT_RULE,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Return every window that violates the rule: `mid`, `window_ts` and the exact count of claiming `accounts`."""
    windows = F.explode(F.sequence("first_window", "last_window", F.lit(rule.slide_ms)))
    return abusive_spans(actions, rule, candidates).select(
        "mid", windows.alias("window_ts"), "accounts"
    )


def with_alert_id(windows: DataFrame) -> DataFrame:
    """Add `alert_id`, built from the device id and the window's clock minute."""
    return windows.withColumn(
        "alert_id",
        F.concat_ws("_", "mid", integer_divide("window_ts", MINUTE_MS).cast("string")),
    )


def throttle_windows(windows: DataFrame) -> DataFrame:
    """Keep the latest window per device and clock minute."""
    return (
        with_alert_id(windows)
        .groupBy("alert_id", "mid")
        .agg(F.max("window_ts").alias("window_ts"))
    )


def select_evidence(actions: DataFrame) -> DataFrame:
    """Select the columns needed for alert evidence, keeping `uid` and `itemid` for coupon events only."""
    coupon_columns = [
        F.when(is_coupon(), empty_to_null(name)).alias(name)
        for name in ("uid", "itemid")
    ]
    return actions.select("mid", "ts", "seq", "evid", *coupon_columns)


def with_evidence(
    windows: DataFrame,
    actions: DataFrame,
    rule: CouponRule = DEFAULT_RULE,
    events: bool = True,
) -> DataFrame:
    """Add each window's sorted coupon `uids` and `item_ids`, its `actions` count and optionally its ordered `events`.

    Actions are pre-aggregated per device and slide, which spreads a skewed device across tasks, and then
    merged per window. When `events` is false, no list of actions is collected.
    """
    blocks = windows.groupBy("mid", rule.block("window_ts").alias("block")).agg(
        (F.min("window_ts") - rule.window_ms + 1).alias("first_ts"),
        F.max("window_ts").alias("last_ts"),
    )
    slide_aggs = {"uids": F.collect_set("uid"), "item_ids": F.collect_set("itemid")}
    window_aggs = {
        name: F.sort_array(F.array_distinct(F.flatten(F.collect_set(name))))
        for name in slide_aggs
    }
    if events:
        slide_aggs["events"] = F.array_compact(
            F.sort_array(F.collect_list(F.struct("ts", "seq", "evid")))["evid"]
        )
        window_aggs["events"] = F.flatten(
            F.sort_array(F.collect_list(F.struct("slide", "events")))["events"]
        )

    slides = (
        _join_block_actions(blocks, select_evidence(actions), rule)
        .filter(F.col("ts").between(F.col("first_ts"), F.col("last_ts")))
        .groupBy("mid", "block", floor_to_multiple("ts", rule.slide_ms).alias("slide"))
        .agg(
            *(expr.alias(name) for name, expr in slide_aggs.items()),
            F.count("*").alias("actions"),
        )
    )
    return (
        join_dimension(
            slides,
            windows.withColumn("block", rule.block("window_ts")),
            ["mid", "block"],
        )
        .filter((F.col("window_ts") - F.col("slide")).between(0, rule.window_ms - 1))
        .groupBy(*windows.columns)
        .agg(
            *(expr.alias(name) for name, expr in window_aggs.items()),
            F.sum("actions").alias("actions"),
        )
    )


def coupon_alerts(
    actions: DataFrame, rule: CouponRule = DEFAULT_RULE, events: bool = True
) -> DataFrame:
    """Return at most one alert per device and minute, with evidence; `ts` is the window's last millisecond.

    Candidate blocks are materialized first so Spark knows how few there are and can select their actions
    without shuffling the rest. Both the windows and their evidence are computed from those actions only.
    """
    candidates = materialize(_candidate_blocks(actions, rule))
    candidate_actions = materialize(
        _join_block_actions(candidates, select_evidence(actions), rule, "left_semi")
    )
    windows = materialize(
        throttle_windows(abusive_windows(candidate_actions, rule, candidates))
    )
    return with_evidence(windows, candidate_actions, rule, events).withColumnRenamed(
        "window_ts", "ts"
    )


def window_end() -> Column:
    """Return the exclusive end of a window as a timestamp."""
    return F.timestamp_millis(F.col("window_ts") + 1)


def _slide_counts(actions: DataFrame, rule: CouponRule) -> DataFrame:
    """Count actions, coupons, clicks, and entering and leaving coupon accounts and items per `mid` and `slide`.

    An account or item enters the window with a slide unless it was seen up to one window length earlier, and
    leaves with that slide unless it recurs up to one window length later. A slide is replicated to each `day` on
    which one of its windows falls, so that days can be processed independently.
    """
    slide = F.col("slide")
    days = F.sequence(
        integer_divide(slide, DAY_MS),
        integer_divide(slide + (rule.window_ms - 1), DAY_MS),
    )
    slides = actions.withColumn(
        "slide", floor_to_multiple("ts", rule.slide_ms)
    ).withColumn("day", F.explode(days))
    window_spec = Window.partitionBy("mid", "day", "field", "value").orderBy(slide)
    gaps = {
        "in": slide - F.lag(slide).over(window_spec),
        "out": F.lead(slide).over(window_spec) - slide,
    }
    coupon_transitions = (
        slides.filter(is_coupon())
        .unpivot(["mid", "day", "slide"], ["uid", "itemid"], "field", "value")
        .filter(non_empty("value"))
        .distinct()
        .withColumns(
            {
                direction: F.coalesce(gap > rule.window_ms, F.lit(True))
                for direction, gap in gaps.items()
            }
        )
    )
    action_flags = slides.select(
        "mid", "day", "slide", is_coupon().alias("coupon"), is_click().alias("click")
    )
    return (
        union_by_name(action_flags, coupon_transitions)
        .groupBy("mid", "day", "slide")
        .agg(
            F.count_if(F.isnull("field")).alias("actions"),
            F.count_if("coupon").alias("coupons"),
            F.count_if("click").alias("clicks"),
            *(
                F.count_if((F.col("field") == "uid") & F.col(direction)).alias(
                    f"accounts_{direction}"
                )
                for direction in gaps
            ),
            *(
                F.count_if((F.col("field") == "itemid") & F.col(direction)).alias(
                    f"items_{direction}"
                )
                for direction in gaps
            ),
        )
    )


def device_activity(
    actions: DataFrame, rule: CouponRule = MINUTE_SLIDE_RULE
) -> DataFrame:
    """Compute the rule's input metrics for every device and window, whether or not it raised an alert.

    A running sum adds each slide's counts and subtracts them a window later, so rows are exploded into windows
    only after the last shuffle. It runs per device and day over one row per slide, regardless of device traffic.
    """
    totals = ("actions", "coupons", "clicks", "coupon_accounts", "coupon_items")

    def build_delta(since: Column, sign: int, direction: str) -> Column:
        counts = (
            "actions",
            "coupons",
            "clicks",
            f"accounts_{direction}",
            f"items_{direction}",
        )
        changes = (
            (sign * F.col(count)).alias(total) for count, total in zip(counts, totals)
        )
        return F.struct(since.alias("since"), *changes)

    deltas = F.array(
        build_delta(F.col("slide"), 1, "in"),
        build_delta(F.col("slide") + rule.window_ms, -1, "out"),
    )
    window_spec = Window.partitionBy("mid", "day").orderBy("since")
    cumulative_window = window_spec.rowsBetween(Window.unboundedPreceding, 0)
    # Rows are exploded after this shuffle, so set the partition count explicitly to prevent AQE coalescing.
    num_partitions = int(actions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        _slide_counts(actions, rule)
        .repartition(num_partitions, "mid", "day")
        .select("mid", "day", F.inline(deltas))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in totals}
            | {"until": F.lead("since").over(window_spec)}
        )
        .filter(F.col("actions") > 0)
        .withColumn("window_ts", rule.windows("since"))
        .filter(
            (F.col("window_ts") < F.col("until"))
            & (integer_divide("window_ts", DAY_MS) == F.col("day"))
        )
        .withColumns({"window_end": window_end(), "clicked": F.col("clicks") > 0})
        .select(
            "mid",
            "window_end",
            "actions",
            "coupons",
            "coupon_accounts",
            "coupon_items",
            "clicked",
        )
    )


def shop_activity(actions: DataFrame, rule: CouponRule = DEFAULT_RULE) -> DataFrame:
    """Count shop-wide actions, coupons and clicks per window, as a baseline for interpreting alerts.

    Actions are pre-aggregated per slide, so only the counts are replicated across overlapping windows.
    """
    counts = {
        "actions": F.count("*"),
        "coupons": F.count_if(is_coupon()),
        "clicks": F.count_if(is_click()),
    }
    return (
        actions.groupBy(floor_to_multiple("ts", rule.slide_ms).alias("slide"))
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumn("window_ts", rule.windows("slide"))
        .groupBy(window_end().alias("window_end"))
        .agg(*(F.sum(name).alias(name) for name in counts))
    )
