"""Reports on what was bought, by whom, and what led up to it.

"Ordered lines" are the result of `orders.ordered_lines`: current lines with their current order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.clock import DAY_MS, HOUR_MS, SECOND_MS, utc_date, time_ms
from shopstream.functions.numbers import floor_to_multiple, percentage
from shopstream.functions.values import UNKNOWN, empty_to_null, non_empty, or_unknown
from shopstream.operators.alerts import ADD_TO_CART, CLICK, COUPON
from shopstream.operators.orders import line_amount
from shopstream.operators.relational.joins import join_dimension, union_by_name
from shopstream.operators.relational.ranking import top_n_per_key
from shopstream.operators.relational.temporal import as_of_join
from shopstream.operators.users import get_latest_users
from shopstream.schemas import CATEGORY_FIELDS

_ACCOUNT_ITEM_DAY_KEY = ("report_date", "itemid", "uid")


def _filter_valid_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(non_empty("sku_id") & F.isnotnull("units"))


def aggregate_buyer_product_daily(
    ordered_lines: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Units, orders and amount per day, buyer and product, with what is known of the last two."""
    bought = (
        _filter_valid_lines(ordered_lines)
        .filter(non_empty("user_id"))
        .groupBy("dt", "user_id", "sku_id")
        .agg(
            F.sum("units").alias("sku_num"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum(line_amount()).alias("order_amount"),
        )
    )
    buyers = get_latest_users(users).select(
        F.col("id").alias("user_id"), F.col("gender").alias("user_gender"), "user_level"
    )
    catalogue = products.select("sku_id", "spu_id", "tm_id", *CATEGORY_FIELDS)
    return join_dimension(
        join_dimension(bought, buyers, ["user_id"], "left"),
        catalogue,
        ["sku_id"],
        "left",
    )


def category_revenue(ordered_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each day's units, amount, orders and buyers at every `depth` of the category tree, 0 being the top.

    Two distinct counts at four levels would copy every line twelve times. Instead the few categories of each order
    and buyer are sorted, and each counts from the depth at which it departs from the one before. That adds up.
    """
    sums = [F.sum(name).alias(name) for name in ("units", "amount")]
    in_order = Window.partitionBy("member", "kind", "dt").orderBy(*CATEGORY_FIELDS)
    departures = [
        F.when(F.col(name) != F.lag(name).over(in_order), n)
        for n, name in enumerate(CATEGORY_FIELDS, 1)
    ]
    leaves = (
        join_dimension(
            ordered_lines,
            products.select("sku_id", *CATEGORY_FIELDS),
            ["sku_id"],
            "left",
        )
        .filter(F.isnotnull("units"))
        .fillna(UNKNOWN, list(CATEGORY_FIELDS))
        .withColumn("amount", line_amount())
        .unpivot(
            ["dt", *CATEGORY_FIELDS, "units", "amount"],
            ["order_id", "user_id"],
            "kind",
            "member",
        )
        .filter(non_empty("member"))
        .groupBy("dt", "kind", "member", *CATEGORY_FIELDS)
        .agg(*sums)
        .withColumn("counts_from", F.coalesce(*departures, F.lit(0)))
        .groupBy("dt", "kind", "counts_from", *CATEGORY_FIELDS)
        .agg(*sums, F.count("*").alias("members"))
    )

    def total(kind: str, measure: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("kind") == kind, measure)))

    path = [
        F.when(F.col("depth") >= n, F.col(name)).alias(name)
        for n, name in enumerate(CATEGORY_FIELDS, 1)
    ]
    members = F.when(F.col("counts_from") <= F.col("depth"), F.col("members"))
    return (
        leaves.withColumn(
            "depth", F.explode(F.sequence(F.lit(0), F.lit(len(CATEGORY_FIELDS))))
        )
        .groupBy("dt", "depth", *path)
        .agg(
            total("order_id", F.col("units")).alias("units"),
            total("order_id", F.col("amount")).alias("amount"),
            total("order_id", members).alias("orders"),
            total("user_id", members).alias("buyers"),
        )
    )


def get_top_products_by_province(
    ordered_lines: DataFrame, provinces: DataFrame, size: int = 3
) -> DataFrame:
    """The products with the highest revenue in each known province and day."""
    sold = (
        _filter_valid_lines(ordered_lines)
        .groupBy("dt", "province_id", "sku_id")
        .agg(F.sum("units").alias("units"), F.sum(line_amount()).alias("amount"))
    )
    return (
        top_n_per_key(sold, ["dt", "province_id"], [F.desc("amount"), "sku_id"], size)
        .join(provinces, "province_id")
        .select(
            "dt", "province_id", "place", "province_name", "sku_id", "units", "amount"
        )
    )


def compute_brand_repurchases(
    ordered_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Per month and brand: its buyers, and those of them who ordered it on at least two and at least three days."""
    brands = products.filter(non_empty("tm_id")).select("sku_id", "tm_id")
    # The days of a month fit in the bits of one number, which counts them without a distinct aggregate.
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.substring("dt", 9, 2).cast("int")
    )
    return (
        join_dimension(ordered_lines.filter(non_empty("user_id")), brands, ["sku_id"])
        .groupBy(F.substring("dt", 1, 7).alias("month"), "tm_id", "user_id")
        .agg(F.bit_count(F.bit_or(day_bit)).alias("days"))
        .groupBy("month", "tm_id")
        .agg(
            F.count("*").alias("buyers"),
            F.count_if(F.col("days") >= 2).alias("repeat_buyers"),
            F.count_if(F.col("days") >= 3).alias("loyal_buyers"),
        )
        .withColumn("repeat_share", percentage("repeat_buyers", "buyers"))
    )


def _select_item_actions(actions: DataFrame, evid: str) -> DataFrame:
    named = actions.filter(
        (F.col("evid") == evid) & non_empty("uid") & non_empty("itemid")
    )
    # Joins add this filter by themselves. Stating it lets a join and an aggregate share one scan and shuffle.
    return named.select(
        utc_date("ts").alias("report_date"), "itemid", "uid", "ts"
    ).filter(F.isnotnull("report_date"))


def _select_item_orders(ordered_lines: DataFrame) -> DataFrame:
    return ordered_lines.select(
        F.col("dt").cast("date").alias("report_date"),
        F.col("sku_id").alias("itemid"),
        F.col("user_id").alias("uid"),
        time_ms("create_time").alias("ordered_at"),
    )


def _truncate_to_second(ts: Column | str) -> Column:
    """Orders are timed to the second, so one in the same second as an action counts as following it."""
    return floor_to_multiple(ts, SECOND_MS)


def item_funnel(actions: DataFrame, ordered_lines: DataFrame) -> DataFrame:
    """Per day and item: accounts that clicked it, of those the ones that then carted it, and then ordered it."""
    clicks = (
        _select_item_actions(actions, CLICK)
        .groupBy(*_ACCOUNT_ITEM_DAY_KEY)
        .agg(F.min("ts").alias("clicked_at"))
    )
    carts = join_dimension(
        _select_item_actions(actions, ADD_TO_CART), clicks, _ACCOUNT_ITEM_DAY_KEY
    )
    later_steps = (
        union_by_name(
            carts.filter(F.col("ts") >= F.col("clicked_at")),
            _select_item_orders(ordered_lines),
        )
        .groupBy(*_ACCOUNT_ITEM_DAY_KEY)
        .agg(F.min("ts").alias("carted_at"), F.max("ordered_at").alias("ordered_at"))
        .filter(F.isnotnull("carted_at"))
    )
    return (
        union_by_name(clicks, later_steps)
        .groupBy("report_date", "itemid")
        .agg(
            F.count("clicked_at").alias("clicked"),
            F.count("carted_at").alias("carted"),
            F.count_if(F.col("ordered_at") >= _truncate_to_second("carted_at")).alias(
                "ordered"
            ),
        )
    )


def coupon_conversion(actions: DataFrame, ordered_lines: DataFrame) -> DataFrame:
    """Per day and item: accounts that took a coupon for it, and those that ordered it within 24 hours.

    Those hours cover the rest of the claim's day and the start of the next. So it is enough to know the
    account's last order of the item on the one and its first on the other, and no claim meets single orders.
    """
    orders = (
        _select_item_orders(ordered_lines)
        .withColumn("days_after", F.explode(F.lit([0, 1])))
        .withColumn("report_date", F.date_sub("report_date", F.col("days_after")))
    )
    claimed_at = F.col("claimed_at")
    converts = (F.col("last_that_day") >= claimed_at) | (
        F.col("first_next_day") <= claimed_at + DAY_MS
    )
    return (
        union_by_name(_select_item_actions(actions, COUPON), orders)
        .groupBy(*_ACCOUNT_ITEM_DAY_KEY)
        .agg(
            _truncate_to_second(F.min("ts")).alias("claimed_at"),
            F.max(F.when(F.col("days_after") == 0, F.col("ordered_at"))).alias(
                "last_that_day"
            ),
            F.min(F.when(F.col("days_after") == 1, F.col("ordered_at"))).alias(
                "first_next_day"
            ),
        )
        .filter(claimed_at.isNotNull())
        .groupBy("report_date", "itemid")
        .agg(F.count("*").alias("claims"), F.count_if(converts).alias("converted"))
        .withColumn("rate", F.col("converted") / F.col("claims"))
    )


def channel_revenue(
    launches: DataFrame, orders: DataFrame, lookback_ms: int = DAY_MS
) -> DataFrame:
    """Orders, buyers and revenue per day by the channel of the buyer's latest launch; 'none' without one."""
    launch = F.struct("ts", "seq", or_unknown("ch").alias("ch")).alias("launch")
    signed_in = launches.filter(non_empty("uid")).select(
        F.col("uid").alias("user_id"), "ts", launch
    )
    orders = orders.select(
        "user_id", "create_date", "total_amount", time_ms("create_time").alias("ts")
    )
    channel = F.when(
        F.col("launch.ts") >= F.col("ts") - lookback_ms, F.col("launch.ch")
    ).otherwise("none")
    return (
        as_of_join(orders, signed_in, "user_id", "ts", "launch", HOUR_MS)
        .groupBy("create_date", channel.alias("channel"))
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct(empty_to_null("user_id")).alias("buyers"),
            F.sum("total_amount").alias("order_amount"),
        )
    )
