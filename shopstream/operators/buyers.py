"""Recency, frequency and monetary (RFM) scoring of buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.numbers import integer_divide
from shopstream.functions.values import non_empty
from shopstream.operators.relational.joins import join_dimension
from shopstream.operators.relational.ranking import with_position_and_neighbours
from shopstream.session import materialize


def buyer_summaries(orders: DataFrame) -> DataFrame:
    """Return each buyer's recency (days from their last order to the shop's last order), order count and spend."""
    totals = materialize(
        orders.groupBy("user_id").agg(
            F.max(F.col("create_date").cast("date")).alias("last_date"),
            F.count("*").alias("orders"),
            F.sum("total_amount").alias("amount"),
        )
    )
    recency = F.datediff(F.lit(totals.agg(F.max("last_date")).first()[0]), "last_date")
    return totals.filter(non_empty("user_id")).select(
        "user_id", recency.alias("recency_days"), "orders", "amount"
    )


def with_rfm_scores(buyers: DataFrame, max_score: int = 5) -> DataFrame:
    """Add `r_score`, `f_score` and `m_score`, from 1 to `max_score`, by the share of buyers ranked strictly lower.

    Buyers are counted per value and the counts are summed by range, so no single task ranks all buyers.
    """
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("orders"),
        "m_score": F.col("amount"),
    }
    scored = buyers.withColumns(
        {name: metric.cast("decimal(36,2)") for name, metric in metrics.items()}
    )
    counts = (
        scored.unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    score = 1 + integer_divide(F.col("rows_before") * max_score, max(buyers.count(), 1))
    ranked = with_position_and_neighbours(
        counts, ["measure"], ["merit"], weight="count"
    )
    score_lookup = materialize(
        ranked.select("measure", "merit", score.cast("int").alias("grade"))
    )
    for name in metrics:
        metric_scores = score_lookup.filter(F.col("measure") == name).select(
            F.col("merit").alias(name), "grade"
        )
        scored = (
            join_dimension(scored, metric_scores, [name])
            .drop(name)
            .withColumnRenamed("grade", name)
        )
    return scored.select(*buyers.columns, *metrics)
