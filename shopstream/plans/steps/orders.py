"""Pipeline steps from order, order line and user messages to revenue metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.batch.orders import backfill_orders
from shopstream.functions.clock import age_in_years
from shopstream.functions.values import parse_amount, parse_date
from shopstream.operators import dashboard, orders, users
from shopstream.operators.devices import get_device_days
from shopstream.operators.relational.joins import union_by_name
from shopstream.operators.validation import FEED_ORDER
from shopstream.plans.support import DEFAULT_DAY, format_for_export, run
from shopstream.schemas import ORDER_FIELDS
from shopstream.sources.inputs import InputFolder


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate new orders from the change log, deriving date and hour and masking phone numbers."""
    cleaned = orders.clean_orders(
        InputFolder(spark, data_dir).changed_rows("order_info")
    )
    return format_for_export(
        cleaned.select(*FEED_ORDER, *ORDER_FIELDS, "create_date", "create_hour")
    )


def parse_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate new order lines from the change log, casting price and quantity to numeric types."""
    return format_for_export(
        orders.clean_lines(
            InputFolder(spark, data_dir).changed_rows("order_detail")
        ).drop("arrival_ts")
    )


def parse_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate user inserts and updates from the change log."""
    return users.clean_users(
        InputFolder(spark, data_dir).changed_rows("user_info")
    ).drop("arrival_ts")


def latest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each user in the change log."""
    return users.get_latest_users(parse_users(spark, data_dir))


def with_user_age(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return each user's age on `day`, computed as in the sales table; null if the birthday is missing or invalid."""
    current_users = users.get_latest_users(InputFolder(spark, data_dir).user_messages())
    return current_users.select(
        "id",
        "birthday",
        age_in_years(parse_date("birthday"), F.lit(day)).alias("user_age"),
    )


def with_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid order message with its reporting date and hour."""
    messages = InputFolder(spark, data_dir).order_messages()
    return messages.select("seq", "id", "create_time", "create_date", "create_hour")


def mask_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask phone numbers in all order messages, including rejected ones, so they can be shared downstream."""
    return orders.mask_phones(InputFolder(spark, data_dir).table("order_info"))


def with_sku_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed price of each order line message. Invalid amounts parse to null."""
    order_lines = InputFolder(spark, data_dir).table("order_detail")
    return format_for_export(
        order_lines.select(
            "seq", "id", "order_price", parse_amount("order_price").alias("sku_price")
        )
    )


def write_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the order table."""
    stored_orders = run(backfill_orders, spark, data_dir).orders.read_unmerged()
    return format_for_export(
        stored_orders.select(*ORDER_FIELDS, "create_date", "create_hour")
    )


def revenue_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily order revenue."""
    return format_for_export(
        dashboard.compute_daily_revenue(InputFolder(spark, data_dir).orders())
    )


def revenue_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly order counts and revenue, omitting hours with no orders."""
    return format_for_export(
        dashboard.compute_hourly_revenue(InputFolder(spark, data_dir).orders())
    )


def fill_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and revenue for all 24 hours of each day that has orders."""
    hourly = dashboard.compute_hourly_revenue(InputFolder(spark, data_dir).orders())
    hourly = hourly.withColumnRenamed("create_hour", "report_hour")
    return format_for_export(
        dashboard.fill_missing_hours(
            hourly, ["create_date"], ["orders", "order_amount"]
        )
    )


def report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order date and its revenue alongside the previous date and its revenue."""
    daily = dashboard.compute_daily_revenue(InputFolder(spark, data_dir).orders())
    return format_for_export(dashboard.with_previous_day(daily, "order_amount"))


def with_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily order count and percentage share for each payment method."""
    return dashboard.compute_payment_shares(InputFolder(spark, data_dir).orders())


def encode_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each day's dashboard responses to JSON: the 'totals' and each metric's hourly series."""
    inputs = InputFolder(spark, data_dir)
    tables = get_device_days(inputs.launches()), inputs.orders()
    totals = dashboard.serialize_totals(
        dashboard.compute_daily_totals(*tables)
    ).withColumn("id", F.lit("totals"))
    return union_by_name(
        dashboard.serialize_comparison(dashboard.hourly_comparison(*tables)), totals
    )
