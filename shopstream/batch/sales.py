"""Batch jobs for the sales table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.changes import TABLE_FIELDS, decode_row_images, route_changes
from shopstream.operators.orders import clean_lines, clean_orders
from shopstream.operators.purchases import aggregate_buyer_product_daily
from shopstream.operators.relational.joins import union_by_name
from shopstream.operators.sales import (
    interval_join_orders,
    backfill_missing_buyers,
    with_buyer_at_sale,
    with_latest_buyer,
)
from shopstream.operators.users import clean_users
from shopstream.operators.validation import (
    FEED_ORDER,
    quarantine_malformed_rows,
    quarantine_invalid_rows,
)
from shopstream.schemas import DEAD_LETTER_TOPICS, TOPICS
from shopstream.session import materialize
from shopstream.sources.inputs import InputFolder
from shopstream.sources.warehouse import Warehouse

SALE_BACKFILL = "sale_backfill"


def _rebuild_sales(
    warehouse: Warehouse,
    feeds: Mapping[str, DataFrame],
    with_buyer: Callable[[DataFrame, DataFrame], DataFrame],
    days: Sequence[str] | None,
    *malformed: DataFrame,
) -> None:
    rejected = union_by_name(
        *(quarantine_invalid_rows(df, feed) for feed, df in feeds.items()), *malformed
    )
    warehouse.quarantine(SALE_BACKFILL).replace_partitions(rejected)
    joined = interval_join_orders(
        clean_orders(feeds["order_info"]), clean_lines(feeds["order_detail"])
    )
    warehouse.sales.rebuild(with_buyer(joined, clean_users(feeds["user_info"])), days)


def backfill_sales(
    spark: SparkSession,
    source: str | InputFolder,
    output: str,
    latest_buyers: bool = False,
    days: Sequence[str] | None = None,
) -> None:
    """Rebuild the sales table, or only the given `days`, from the order, order line and user tables.

    Buyer attributes are as of the sale, matching the streaming job. Set `latest_buyers` to use current values.
    """
    inputs = InputFolder.of(spark, source)
    feeds = {feed: inputs.table(feed) for feed in TABLE_FIELDS}
    _rebuild_sales(
        Warehouse(spark, output),
        feeds,
        with_latest_buyer if latest_buyers else with_buyer_at_sale,
        days,
    )


def backfill_sales_from_changes(
    spark: SparkSession, source: str, output: str, days: Sequence[str] | None = None
) -> None:
    """Rebuild the sales table, or only the given `days`, from the exported change log. Entries are parsed once."""
    is_dead_letter = F.col("topic") == DEAD_LETTER_TOPICS["change_log"]
    messages = route_changes(InputFolder(spark, source).change_entries())
    decoded = materialize(
        decode_row_images(
            messages.withColumn("payload", F.when(is_dead_letter, F.col("value")))
        )
    )
    feeds = {
        feed: decoded.filter(F.col("topic") == TOPICS[feed]).select(
            *FEED_ORDER, "arrival_ts", *fields
        )
        for feed, fields in TABLE_FIELDS.items()
    }
    malformed = quarantine_malformed_rows(
        decoded.filter(is_dead_letter), "change_log", "payload"
    )
    _rebuild_sales(Warehouse(spark, output), feeds, with_buyer_at_sale, days, malformed)


def repair_sale_buyers(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Backfill missing buyer attributes in the sales table and return the updated rows as stored."""
    sales = Warehouse(spark, output).sales
    candidate_keys = materialize(
        sales.read_unmerged().filter(F.isnull("buyer_version")).select(*sales.key)
    )
    updates = materialize(
        backfill_missing_buyers(
            sales.read_keys(candidate_keys), InputFolder(spark, source).user_messages()
        )
    )
    sales.upsert(updates)
    return sales.read_keys(updates)


def build_buyer_products(spark: SparkSession, source: str, output: str) -> None:
    """Rebuild the buyer-product table's partitions for the dates in the input."""
    inputs = InputFolder(spark, source)
    buyer_products = aggregate_buyer_product_daily(
        inputs.ordered_lines(), inputs.user_messages(), inputs.table("sku_info")
    )
    Warehouse(spark, output).buyer_products.replace_partitions(buyer_products)
