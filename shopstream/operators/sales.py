"""Build the denormalized sales table by joining order lines with their orders and buyers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.clock import MINUTE_US, SECOND_US, age_in_years, arrival_us
from shopstream.functions.values import parse_date
from shopstream.operators.orders import JOIN_BUFFER_S
from shopstream.operators.relational.joins import join_dimension, union_by_name
from shopstream.operators.relational.ranking import last_per_key
from shopstream.operators.relational.temporal import (
    as_of_join,
    interval_join,
    anti_join_within_tolerance,
)
from shopstream.operators.users import get_earliest_users, get_latest_users
from shopstream.operators.validation import FEED_ORDER

BUYER_COLUMNS = ("user_gender", "user_age", "user_level")
SALE_COLUMNS = (
    "order_detail_id",
    "order_id",
    "order_status",
    "create_time",
    "user_id",
    "sku_id",
    *BUYER_COLUMNS,
    "sku_price",
    "sku_name",
    "dt",
)

# Version columns identify the source messages of a sale. When two rows share an order line, the higher
# version is the more up to date. `buyer_version` is null if no buyer was matched.
SALE_VERSION_COLUMNS = ("line_version", "order_version", "buyer_version")

# Fields copied into a sale from the cleaned order and order line messages.
SALE_ORDER_FIELDS = ("order_status", "create_time", "user_id")
SALE_LINE_FIELDS = ("order_detail_id", "sku_id", "sku_name", "sku_price")


def prepare_orders_for_join(orders: DataFrame) -> DataFrame:
    """Project cleaned order messages to the join key `order_id`, arrival time `at_us` and an `order` struct."""
    order = F.struct(*FEED_ORDER, arrival_us().alias("at_us"), *SALE_ORDER_FIELDS)
    return orders.select(
        F.col("id").alias("order_id"), arrival_us().alias("at_us"), order.alias("order")
    )


def prepare_lines_for_join(lines: DataFrame) -> DataFrame:
    """Project cleaned order line messages to the columns the join needs, including arrival time `at_us`."""
    return lines.select(
        "order_id", arrival_us().alias("at_us"), *FEED_ORDER, *SALE_LINE_FIELDS
    )


def project_sales(joined: DataFrame) -> DataFrame:
    """Convert lines joined with an `order` to sale versions. `at_us` becomes the later of the two arrival times."""
    return joined.select(
        "order_id",
        *SALE_LINE_FIELDS,
        *(f"order.{name}" for name in SALE_ORDER_FIELDS),
        F.substring("order.create_time", 1, 10).alias("dt"),
        F.greatest("at_us", "order.at_us").alias("at_us"),
        F.struct(*FEED_ORDER).alias("line_version"),
        F.struct(*(f"order.{name}" for name in FEED_ORDER)).alias("order_version"),
    )


def get_latest_sales(versions: DataFrame) -> DataFrame:
    """Return the latest sale for each order line, ordered by line version and then order version."""
    return last_per_key(
        versions, ["order_detail_id"], ["line_version", "order_version"]
    )


def build_sale_versions(
    orders: DataFrame, lines: DataFrame, buffer_s: int = JOIN_BUFFER_S
) -> DataFrame:
    """Build sale versions by joining each cleaned line message to the latest order message within `buffer_s`."""
    joined = interval_join(
        prepare_lines_for_join(lines),
        prepare_orders_for_join(orders),
        "order_id",
        "at_us",
        "order",
        buffer_s * SECOND_US,
    )
    return project_sales(joined)


def interval_join_orders(
    orders: DataFrame, lines: DataFrame, buffer_s: int = JOIN_BUFFER_S
) -> DataFrame:
    """Return one sale per cleaned order line whose order arrived within `buffer_s`, without buyer details."""
    return get_latest_sales(build_sale_versions(orders, lines, buffer_s))


def _select_buyers(users: DataFrame, *extra_cols: Column) -> DataFrame:
    buyer = F.struct(
        F.struct("arrival_ts", *FEED_ORDER).alias("version"),
        "gender",
        "user_level",
        "birthday",
    )
    parsed_users = users.withColumn("birthday", parse_date("birthday"))
    return parsed_users.select(
        F.col("id").alias("user_id"), buyer.alias("buyer"), *extra_cols
    )


def _with_buyer_details(sales: DataFrame, unknown_age: int | None) -> DataFrame:
    age = age_in_years("buyer.birthday", F.col("dt").cast("date"))
    buyer_cols = {
        "user_gender": F.col("buyer.gender"),
        "user_age": F.coalesce(age, F.lit(unknown_age)),
        "user_level": F.col("buyer.user_level"),
        "buyer_version": F.col("buyer.version"),
    }
    return sales.withColumns(buyer_cols).select(*SALE_COLUMNS, *SALE_VERSION_COLUMNS)


def with_buyer_at_sale(
    matches: DataFrame, users: DataFrame, unknown_age: int | None = 0
) -> DataFrame:
    """Enrich each sale with buyer details as of the time both its order and line had arrived.

    Sales with an unknown buyer or birthday are kept, with the age set to `unknown_age`.
    """
    buyer_versions = _select_buyers(users, arrival_us().alias("at_us"))
    return _with_buyer_details(
        as_of_join(matches, buyer_versions, "user_id", "at_us", "buyer", MINUTE_US),
        unknown_age,
    )


def with_latest_buyer(
    matches: DataFrame, users: DataFrame, unknown_age: int | None = 0
) -> DataFrame:
    """Enrich each sale with the buyer's latest account version, even if it arrived after the sale."""
    return _with_buyer_details(
        join_dimension(
            matches, _select_buyers(get_latest_users(users)), ["user_id"], "left"
        ),
        unknown_age,
    )


def with_null_buyer(matches: DataFrame) -> DataFrame:
    """Select the available sale columns, for consumers that do not need buyer details."""
    return matches.select(
        *(
            name
            for name in (*SALE_COLUMNS, *SALE_VERSION_COLUMNS)
            if name in matches.columns
        )
    )


def backfill_missing_buyers(sales: DataFrame, users: DataFrame) -> DataFrame:
    """Return the sales whose missing buyer has since arrived, enriched with the earliest account version."""
    unmatched_sales = sales.filter(F.isnull("buyer_version"))
    return _with_buyer_details(
        join_dimension(
            unmatched_sales, _select_buyers(get_earliest_users(users)), ["user_id"]
        ),
        unknown_age=0,
    )


def union_order_and_line_messages(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Union cleaned order and line messages into a minimal common schema, tagged by `side`."""
    metadata_cols = [*FEED_ORDER, "arrival_ts"]
    return union_by_name(
        orders.select(
            F.lit("order").alias("side"), *metadata_cols, F.col("id").alias("order_id")
        ),
        lines.select(
            F.lit("line").alias("side"), *metadata_cols, "order_id", "order_detail_id"
        ),
    )


def find_unmatched_messages(
    messages: DataFrame, candidates: DataFrame, buffer_s: int = JOIN_BUFFER_S
) -> DataFrame:
    """Return the buffered `messages` with no opposite-side match in `candidates` within `buffer_s`."""
    is_order = F.col("side") == "order"

    def with_join_key(df: DataFrame, needs_line: Column) -> DataFrame:
        join_key = F.struct("order_id", needs_line.alias("wants_line"))
        return df.withColumns({"pairing": join_key, "at_us": arrival_us()})

    unmatched = anti_join_within_tolerance(
        with_join_key(messages, is_order),
        with_join_key(candidates, ~is_order),
        "pairing",
        "at_us",
        buffer_s * SECOND_US,
    )
    return unmatched.select(*messages.columns).distinct()
