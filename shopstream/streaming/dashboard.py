"""Streaming job that maintains the live dashboard metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators import ticks
from shopstream.operators.logs import with_log_time
from shopstream.operators.orders import clean_orders
from shopstream.operators.relational.joins import union_by_name
from shopstream.operators.validation import FEED_ORDER
from shopstream.session import materialize
from shopstream.sources.tables import collect_distinct_days
from shopstream.streaming.runtime import Source, StreamingJob


def live_dashboard_job(
    spark: SparkSession, source: Source, output: str, live: bool = False
) -> list[StreamingQuery]:
    """Maintain snapshots of active devices, new devices and revenue for every five-second refresh.

    Each batch looks up the stored history of its devices and orders, then applies the net deltas to the
    metrics. An out-of-order row also corrects all subsequent ticks.
    """
    with StreamingJob(spark, "live_dashboard", source, output, live) as job:
        metrics_table = job.warehouse.live_figures
        metric_sources = (
            (
                job.warehouse.device_sightings,
                ticks.device_sightings,
                ticks.device_steps,
            ),
            (job.warehouse.order_sightings, ticks.order_sightings, ticks.order_steps),
        )

        def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
            batch_df = materialize(batch_df)
            additions = []
            retractions = []
            for history_table, build_history, compute_deltas in metric_sources:
                incoming = batch_df.filter(F.isnotnull(history_table.key))
                previous = history_table.of_keys(incoming, batch_id)
                current = build_history(union_by_name(previous, incoming))
                history_table.add(
                    current.join(previous, previous.columns, "left_anti"), batch_id
                )
                additions.append(compute_deltas(current))
                retractions.append(compute_deltas(previous))
            deltas = materialize(
                ticks.compute_net_deltas(
                    union_by_name(*additions), union_by_name(*retractions), batch_df
                )
            )
            stored_metrics = metrics_table.read_before(
                batch_id, collect_distinct_days(deltas, metrics_table.partition)
            )
            metrics_table.revise(
                batch_id, ticks.apply_metric_deltas(stored_metrics, deltas)
            )

        launches = with_log_time(job.accepted("startup_log")).select(
            ticks.arrival_tick(), "mid", "log_date"
        )
        orders = clean_orders(job.source.stream("order_info"))
        orders = orders.select(
            ticks.arrival_tick(), "id", *FEED_ORDER, "create_date", "total_amount"
        )
        job.each_batch("refresh", union_by_name(launches, orders), update_metrics)
        job.quarantine_rejects("startup_log", "order_info")
    return job.queries
