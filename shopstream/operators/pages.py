"""Page navigation analytics: transitions between the app's pages and page importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.clock import utc_date
from shopstream.functions.values import non_empty
from shopstream.operators.relational.graphs import page_rank


def _get_page_transitions(actions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the deduplicated actions that have both a source page and a next page."""
    transitions = actions.filter(non_empty("pgid") & non_empty("npgid")).withColumn(
        "report_date", utc_date("ts")
    )
    return transitions.select("seq", "pgid", "npgid", *extra_columns).distinct()


def compute_page_flows(actions: DataFrame) -> DataFrame:
    """Count daily transitions and distinct devices per page pair, with its share of the source page's transitions."""
    outgoing_total = F.sum("moves").over(Window.partitionBy("report_date", "pgid"))
    return (
        _get_page_transitions(actions, "report_date", "mid")
        .groupBy("report_date", "pgid", "npgid")
        .agg(F.count("*").alias("moves"), F.count_distinct("mid").alias("devices"))
        .withColumn("fraction", F.col("moves") / outgoing_total)
    )


def compute_page_importance(
    actions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each page's PageRank over the observed transitions, with its incoming and outgoing counts."""
    edges = (
        _get_page_transitions(actions)
        .groupBy("pgid", "npgid")
        .count()
        .toDF("node", "target", "weight")
    )
    return page_rank(edges, iterations, damping).toDF(
        "page_id", "score", "moves_in", "moves_out"
    )
