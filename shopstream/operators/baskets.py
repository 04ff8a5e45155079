"""Market basket analysis: find products bought together without enumerating every pair in every order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.numbers import integer_divide
from shopstream.functions.values import non_empty
from shopstream.operators.relational.joins import filter_by_keys, join_dimension
from shopstream.session import materialize

# Approximate number of products per self-join tile. Tiling spreads a large basket across many tasks.
_TILE_SIZE = 128


def _count_pairs(items: DataFrame) -> DataFrame:
    """Count the baskets containing each pair `sku_id` < `other_sku_id`, given (`order_id`, `sku_id`, `size`) rows."""
    num_tiles = integer_divide("size", _TILE_SIZE) + 1
    left = items.select(
        "order_id",
        "sku_id",
        F.pmod(F.xxhash64("sku_id"), num_tiles).alias("tile"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("other_tile"),
    )
    right = left.toDF("order_id", "other_sku_id", "other_tile", "tile")
    return (
        left.join(right, ["order_id", "tile", "other_tile"])
        .filter(F.col("sku_id") < F.col("other_sku_id"))
        .groupBy("sku_id", "other_sku_id")
        .count()
    )


def frequently_bought_together(lines: DataFrame) -> DataFrame:
    """Return both directions of every product pair that shares at least two orders, with confidence and lift.

    Uses prefix filtering. The smaller of two shared baskets is neither product's largest basket, so excluding
    each product from its largest basket still finds every such pair. The largest basket overall therefore
    generates no pairs. At most one shared basket per pair is missed, and a single lookup adds it back.
    """
    items = lines.filter(non_empty("sku_id")).select("order_id", "sku_id").distinct()
    basket_sizes = items.groupBy("order_id").agg(F.count("*").alias("size"))
    basket_items = materialize(join_dimension(items, basket_sizes, ["order_id"]))
    products = materialize(
        basket_items.groupBy("sku_id").agg(
            F.count("*").alias("baskets"),
            F.max(F.struct("size", "order_id")).alias("largest"),
        )
    )
    candidate_items = join_dimension(
        basket_items.filter(F.col("size") > 1), products, ["sku_id"]
    )
    pairs = _count_pairs(
        candidate_items.filter(F.col("order_id") != F.col("largest.order_id"))
    )
    other_products = products.toDF("other_sku_id", "other_baskets", "other_largest")
    pairs = join_dimension(
        join_dimension(pairs, products, ["sku_id"]), other_products, ["other_sku_id"]
    )

    # The smaller of the two largest baskets contains its own product; count it if it also contains the other.
    lookup_keys = {
        "order_id": F.least("largest", "other_largest")["order_id"],
        "partner": F.when(
            F.col("largest") < F.col("other_largest"), F.col("other_sku_id")
        ).otherwise(F.col("sku_id")),
    }
    largest_basket_items = filter_by_keys(
        basket_items, products.select("largest.order_id"), "order_id"
    )
    basket_lookup = largest_basket_items.select(
        "order_id", F.col("sku_id").alias("partner"), F.lit(1).alias("held")
    )
    frequent_pairs = (
        join_dimension(
            pairs.withColumns(lookup_keys), basket_lookup, list(lookup_keys), "left"
        )
        .withColumn("together", F.col("count") + F.zeroifnull("held"))
        .filter(F.col("together") >= 2)
    )

    def build_rule(antecedent_col: str, consequent_col: str, count_col: str) -> Column:
        confidence = (F.col("together") / F.col(count_col)).alias("confidence")
        return F.struct(
            F.col(antecedent_col).alias("sku_id"),
            F.col(consequent_col).alias("other_sku_id"),
            "together",
            confidence,
        )

    basket_count = (
        basket_items.groupBy("size")
        .count()
        .select(F.sum(integer_divide("count", F.col("size"))))
        .scalar()
    )
    lift = F.col("together") / F.col("baskets") * basket_count / F.col("other_baskets")
    rules = F.array(
        build_rule("sku_id", "other_sku_id", "baskets"),
        build_rule("other_sku_id", "sku_id", "other_baskets"),
    )
    return frequent_pairs.withColumn("lift", lift).select(F.inline(rules), "lift")
