"""Recommend products based on purchase history.

Most purchase histories are too sparse to model product-level preferences, but are enough to estimate category
affinity. A product's score is the probability that the buyer's next purchase is in its category, times the
product's share of that category's buyers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.values import non_empty
from shopstream.operators.relational.joins import (
    filter_by_keys,
    join_dimension,
    union_by_name,
)
from shopstream.operators.relational.ranking import (
    with_position_and_neighbours,
    top_n_per_key,
)
from shopstream.schemas import CATEGORY_FIELDS
from shopstream.session import materialize

# Weight of the global popularity prior for each buyer, as a pseudo-count of purchases.
_PRIOR_PURCHASES = 6.0

# Each product is ranked in two groups (the `shelf` column): its category and this group of all products.
_GLOBAL_GROUP = "*"


def first_purchases(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the first order date (`dt`) for each buyer and catalogue product."""
    valid_lines = join_dimension(
        order_lines.filter(non_empty("user_id")), products, ["sku_id"], "left_semi"
    )
    return valid_lines.groupBy("user_id", "sku_id").agg(
        F.min(F.col("dt").cast("date")).alias("dt")
    )


def rank_products_by_group(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's `rank` and `share` in its category and global groups, plus its overall `popularity`."""
    buyer_counts = purchases.groupBy("sku_id").count()
    category = F.concat_ws("/", F.lit(""), *CATEGORY_FIELDS)
    product_groups = materialize(
        products.join(buyer_counts, "sku_id", "left").select(
            "sku_id",
            F.explode(F.array(category, F.lit(_GLOBAL_GROUP))).alias("shelf"),
            (F.zeroifnull("count") + 0.5).alias("appeal"),
        )
    )
    ranked = with_position_and_neighbours(
        product_groups.withColumn("shortfall", -F.col("appeal")),
        ["shelf"],
        ["shortfall", "sku_id"],
    )
    group_totals = product_groups.groupBy("shelf").agg(F.sum("appeal").alias("total"))
    global_total = (
        product_groups.filter(F.col("shelf") == _GLOBAL_GROUP)
        .select(F.sum("appeal"))
        .scalar()
    )
    return join_dimension(ranked, group_totals, ["shelf"]).select(
        "shelf",
        "sku_id",
        (F.col("rows_before") + 1).alias("rank"),
        (F.col("appeal") / F.col("total")).alias("share"),
        (F.col("appeal") / global_total).alias("popularity"),
    )


def recommend(purchases: DataFrame, rankings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each buyer's `top_n` unpurchased products, ranked by `place` starting at 1.

    Scores follow rank order within a group, so the only candidates are the first `top_n` unpurchased products in
    each of the buyer's groups. A buyer's distinct purchases are bounded by the catalogue size, so purchases are
    repartitioned by buyer once. Candidates are never shuffled as long as `rankings` is small enough to broadcast.
    """
    purchase_count = F.count("*")
    unpurchased_ranks = F.slice(
        F.array_except(
            F.sequence(F.lit(1), purchase_count + top_n), F.collect_list("rank")
        ),
        1,
        top_n,
    )
    candidate_ranks = (
        join_dimension(purchases.repartition("user_id"), rankings, ["sku_id"])
        .groupBy("user_id", "shelf")
        .agg(purchase_count.alias("owned"), unpurchased_ranks.alias("ranks"))
        .withColumn("rank", F.explode("ranks"))
    )
    affinity = F.when(F.col("shelf") == _GLOBAL_GROUP, 0.0).otherwise(
        F.col("owned") * F.col("share")
    )
    candidates = (
        join_dimension(candidate_ranks, rankings, ["shelf", "rank"])
        .groupBy("user_id", "sku_id")
        .agg(F.max(affinity + _PRIOR_PURCHASES * F.col("popularity")).alias("score"))
    )
    top_candidates = top_n_per_key(
        candidates, ["user_id"], [F.desc("score"), "sku_id"], top_n
    )
    return top_candidates.select("user_id", "place", "sku_id", "score")


def hit_rates(
    recommendations: DataFrame,
    purchases: DataFrame,
    rankings: DataFrame,
    holdout_purchases: DataFrame,
) -> DataFrame:
    """Compute the share of returning `buyers` whose recommendations include a new product they later bought.

    The hit rate is compared with a popularity baseline that recommends each buyer's unpurchased best sellers.
    """
    recommendations, purchases = (
        filter_by_keys(df, holdout_purchases, "user_id")
        for df in (recommendations, purchases)
    )
    popularity_baseline = recommend(
        purchases, rankings.filter(F.col("shelf") == _GLOBAL_GROUP)
    )
    recs_by_metric = {
        "hit_rate": recommendations,
        "most_bought_hit_rate": popularity_baseline,
    }
    flag_sources = {**recs_by_metric, "bought": holdout_purchases}
    return (
        union_by_name(
            *(
                df.select("user_id", "sku_id", F.lit(True).alias(name))
                for name, df in flag_sources.items()
            )
        )
        .groupBy("user_id", "sku_id")
        .agg(*((F.count(name) > 0).alias(name) for name in flag_sources))
        .groupBy("user_id")
        .agg(
            (F.bool_or("bought") & F.bool_or("hit_rate")).alias("returned"),
            *(
                F.bool_or(F.col(name) & F.col("bought")).alias(name)
                for name in recs_by_metric
            ),
        )
        .filter("returned")
        .agg(
            F.count("*").alias("buyers"),
            *(F.avg(F.col(name).cast("int")).alias(name) for name in recs_by_metric),
        )
    )
