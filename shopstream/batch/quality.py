"""Data quality and maintenance batch jobs: quarantine invalid input, and compact and export tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.logs import decode_posts, quarantine_rejected_posts
from shopstream.operators.relational.joins import union_by_name
from shopstream.operators.validation import (
    VALIDATED_FEEDS,
    compute_validation_counts,
    deduplicate_messages,
    quarantine_invalid_rows,
)
from shopstream.session import materialize, passing_steps
from shopstream.sources.inputs import InputFolder
from shopstream.sources.warehouse import Warehouse

MESSAGE_AUDIT = "message_audit"
POST_DECODING = "post_decoding"


def audit_messages(spark: SparkSession, source: str | InputFolder, output: str) -> None:
    """Quarantine each distinct topic message that fails validation, and report counts per feed.

    Each feed is scanned once: valid messages are counted in the same pass that extracts the rejected ones.
    """
    inputs = InputFolder.of(spark, source)
    warehouse = Warehouse(spark, output)
    feeds = {feed: inputs.table(feed) for feed in VALIDATED_FEEDS}
    observation = Observation()
    is_valid = F.isnull("refused")
    source_col = F.col("source")
    # Observe the counts after the last shuffle, where Spark does not double-count retried tasks.
    valid_counts = [
        F.count_if(is_valid & (source_col == feed)).alias(feed) for feed in feeds
    ]
    with passing_steps(spark) as checkpoint:
        rejected = checkpoint(
            deduplicate_messages(feeds)
            .observe(observation, *valid_counts)
            .filter(~is_valid)
            .select(source_col, "refused.*")
        )
        quarantine_dfs = [
            quarantine_invalid_rows(
                rejected.filter(source_col == feed).select(*df.columns), feed
            )
            for feed, df in feeds.items()
        ]
        warehouse.quarantine(MESSAGE_AUDIT).replace_partitions(
            union_by_name(*quarantine_dfs).distinct()
        )
        warehouse.reports.publish(
            MESSAGE_AUDIT, compute_validation_counts(observation.get, rejected)
        )


def decode_posted_logs(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse each post once, quarantine those that are malformed or lack a device id, and return all decoded posts."""
    decoded = materialize(decode_posts(InputFolder(spark, source).table("raw_logs")))
    Warehouse(spark, output).quarantine(POST_DECODING).replace_partitions(
        quarantine_rejected_posts(decoded)
    )
    return decoded


def compact_table(
    spark: SparkSession, output: str, table: str, days: Sequence[str] | None = None
) -> None:
    """Compact a table, or only the given `days`, dropping superseded rows. Stop the job that writes to it first."""
    Warehouse(spark, output).table(table).compact(days)


def export_table(
    warehouse: Warehouse, table: str, days: Sequence[str] | None = None
) -> DataFrame:
    """Return a table's current rows, optionally limited to `days`, for tools that cannot deduplicate by key."""
    return warehouse.table(table).read(days)
