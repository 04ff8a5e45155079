"""Orders and order lines: cleaning, current versions, and how the two fit together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.clock import SECOND_US, arrival_us
from shopstream.functions.numbers import integer_divide
from shopstream.functions.text import mask_phone
from shopstream.functions.values import parse_units
from shopstream.operators.relational.graphs import find_tree_roots
from shopstream.operators.relational.joins import join_dimension, union_by_name
from shopstream.operators.relational.ranking import last_per_key
from shopstream.operators.validation import FEED_ORDER, accepted, with_default_pos
from shopstream.schemas import MONEY_TYPE
from shopstream.session import materialize

# How long an order and a line wait for each other.
JOIN_BUFFER_S = 600


def with_order_time(orders: DataFrame) -> DataFrame:
    """Add `create_date` and `create_hour` as they are written in a valid `create_time`."""
    return orders.withColumns(
        {
            "create_date": F.substring("create_time", 1, 10),
            "create_hour": F.substring("create_time", 12, 2),
        }
    )


def mask_phones(orders: DataFrame) -> DataFrame:
    """Hide the middle of the delivery phone."""
    return orders.withColumn("consignee_tel", mask_phone("consignee_tel"))


def cast_orders(order_info: DataFrame) -> DataFrame:
    """Every accepted order message with its amount as a number, its date and its hour. Phones are unmasked."""
    orders = with_order_time(with_default_pos(accepted(order_info, "order_info")))
    return orders.withColumn("total_amount", F.col("total_amount").try_cast(MONEY_TYPE))


def clean_orders(order_info: DataFrame) -> DataFrame:
    """Every accepted order message, typed and with its phone masked: the form in which orders are stored."""
    return mask_phones(cast_orders(order_info))


def clean_lines(order_detail: DataFrame) -> DataFrame:
    """Every accepted line message, with `sku_price` and `units` (null if not valid) as numbers."""
    return with_default_pos(accepted(order_detail, "order_detail")).select(
        *FEED_ORDER,
        "arrival_ts",
        F.col("id").alias("order_detail_id"),
        "order_id",
        "sku_id",
        "sku_name",
        "img_url",
        F.col("order_price").try_cast(MONEY_TYPE).alias("sku_price"),
        parse_units("sku_num").alias("units"),
    )


def get_latest_orders(orders: DataFrame) -> DataFrame:
    """The last accepted message of each order."""
    return last_per_key(orders, ["id"], FEED_ORDER)


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """The last accepted message of each line."""
    return last_per_key(lines, ["order_detail_id"], FEED_ORDER)


def line_amount() -> Column:
    """Price times units, exact to the cent; null without valid units."""
    return F.col("sku_price") * F.col("units").cast("decimal(6,0)")


def ordered_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Current lines with the buyer, province, time and date `dt` of their current order, whenever it came."""
    heads = orders.select(
        F.col("id").alias("order_id"),
        "user_id",
        "province_id",
        "create_time",
        F.col("create_date").alias("dt"),
    )
    return join_dimension(lines, heads, ["order_id"])


def outer_join_orders(
    orders: DataFrame, lines: DataFrame, buffer_s: int = JOIN_BUFFER_S
) -> DataFrame:
    """Every current line with its order, plus the orders without lines, each with a `status`.

    The status is 'no_line', 'no_order', 'matched', or 'too_far' if the two missed each other's buffer. A full
    outer join cannot be split on a hot order, so this is a left join plus the orders that no line names.
    """
    heads = orders.select(
        F.col("id").alias("order_id"), "total_amount", arrival_us().alias("order_us")
    )
    items = lines.select(
        "order_id", "order_detail_id", "sku_price", arrival_us().alias("line_us")
    )
    without_lines = heads.join(
        items.select("order_id").distinct(), "order_id", "left_anti"
    )
    gap_us = F.col("line_us") - F.col("order_us")
    status = (
        F.when(F.isnull("line_us"), "no_line")
        .when(F.isnull("order_us"), "no_order")
        .when(F.abs(gap_us) <= buffer_s * SECOND_US, "matched")
        .otherwise("too_far")
    )
    return union_by_name(
        join_dimension(items, heads, ["order_id"], "left"), without_lines
    ).select(
        "order_id",
        "order_detail_id",
        "total_amount",
        "sku_price",
        integer_divide(gap_us, 1000).alias("gap_ms"),
        status.alias("status"),
    )


def compute_buffer_losses(
    orders: DataFrame, lines: DataFrame, buffers_s: Sequence[int]
) -> DataFrame:
    """For each length of the join buffer, the current lines, and their amount, that would miss their current order."""
    heads = orders.select(
        F.col("id").alias("order_id"), "create_date", arrival_us().alias("order_us")
    )
    misses = (
        F.abs(arrival_us() - F.col("order_us"))
        > F.col("buffer_s").cast("bigint") * SECOND_US
    )
    return (
        join_dimension(lines, heads, ["order_id"])
        .withColumn("buffer_s", F.explode(F.lit(list(buffers_s))))
        .groupBy("create_date", "buffer_s")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(misses).alias("lost_lines"),
            F.zeroifnull(F.sum(F.when(misses, line_amount()))).alias("lost_amount"),
        )
    )


def reconcile_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The current orders whose total is not what their lines add up to, each with a `finding`."""
    sums = lines.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.sum(line_amount()).alias("line_amount"),
        F.bool_or(F.isnull("units")).alias("bad_units"),
    )
    finding = (
        F.when(F.col("lines") == 0, "no_lines")
        .when(F.col("bad_units"), "bad_units")
        .when(F.col("difference") < 0, "under")
        .when(F.col("difference") > 0, "over")
    )
    return (
        orders.select(F.col("id").alias("order_id"), "create_date", "total_amount")
        .join(sums, "order_id", "left")
        .withColumns(
            {"lines": F.zeroifnull("lines"), "line_amount": F.zeroifnull("line_amount")}
        )
        .withColumn("difference", F.col("total_amount") - F.col("line_amount"))
        .withColumn("finding", finding)
        .filter(F.isnotnull("finding"))
        .drop("bad_units")
    )


def resolve_order_hierarchy(orders: DataFrame) -> DataFrame:
    """Each current order's root along `parent_order_id`, its depth, and the size and amount of its family.

    An order whose parent is missing is a root. Orders on or behind a loop have no root and get nulls.
    """
    orders = materialize(
        orders.select("id", F.col("parent_order_id").alias("parent"), "total_amount")
    )
    known_parents = orders.select(F.col("id").alias("parent"))
    links = join_dimension(
        orders.filter(F.col("parent") != ""), known_parents, ["parent"], "left_semi"
    )
    descendants = find_tree_roots(links.select(F.col("id").alias("node"), "parent"))

    is_root = F.isnull("node")
    members = orders.join(descendants, F.col("id") == F.col("node"), "left").select(
        "id",
        F.when(is_root, F.col("id")).otherwise(F.col("root")).alias("root_id"),
        F.when(is_root, 0).otherwise(F.col("depth")).cast("int").alias("depth"),
        "total_amount",
    )
    families = members.groupBy("root_id").agg(
        F.count("*").alias("family_orders"),
        F.sum("total_amount").alias("family_amount"),
    )
    return join_dimension(members, families, ["root_id"], "left").select(
        "id", "root_id", "depth", "family_orders", "family_amount"
    )
