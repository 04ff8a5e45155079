"""Queries on products, buyers and purchase conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.batch.sales import build_buyer_products
from shopstream.operators import purchases
from shopstream.operators.baskets import frequently_bought_together
from shopstream.operators.buyers import buyer_summaries, with_rfm_scores
from shopstream.plans.support import format_for_export, run
from shopstream.sources.inputs import InputFolder


def buyer_product_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, orders and amount per buyer, product and day, with buyer and product attributes."""
    return format_for_export(
        run(build_buyer_products, spark, data_dir).buyer_products.read()
    )


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily units, revenue, orders and buyers at every level of the category hierarchy."""
    inputs = InputFolder(spark, data_dir)
    return format_for_export(
        purchases.category_revenue(inputs.ordered_lines(), inputs.table("sku_info"))
    )


def top_products_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue per province and day."""
    inputs = InputFolder(spark, data_dir)
    return format_for_export(
        purchases.get_top_products_by_province(
            inputs.ordered_lines(), inputs.table("province_info")
        )
    )


def buyer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return format_for_export(
        with_rfm_scores(buyer_summaries(InputFolder(spark, data_dir).orders()))
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in orders, with confidence and lift."""
    return frequently_bought_together(InputFolder(spark, data_dir).lines())


def item_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each funnel stage (click, cart, order) per product and day."""
    inputs = InputFolder(spark, data_dir)
    return purchases.item_funnel(inputs.actions(), inputs.ordered_lines())


def coupon_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who order a product within 24 hours of claiming its coupon, per product and day."""
    inputs = InputFolder(spark, data_dir)
    return purchases.coupon_conversion(inputs.actions(), inputs.ordered_lines())


def channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute daily revenue to the install channel of each buyer's latest launch."""
    inputs = InputFolder(spark, data_dir)
    return format_for_export(
        purchases.channel_revenue(inputs.launches(), inputs.orders())
    )


def brand_repurchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each brand's buyers who repurchase it on a different day of the same month."""
    inputs = InputFolder(spark, data_dir)
    return purchases.compute_brand_repurchases(
        inputs.ordered_lines(), inputs.table("sku_info")
    )
