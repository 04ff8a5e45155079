"""Batch and streaming readers for a directory of input tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.changes import parse_entries, extract_table_changes
from shopstream.operators.devices import get_first_daily_launches
from shopstream.operators.logs import with_log_time
from shopstream.operators.orders import (
    clean_lines,
    clean_orders,
    get_latest_lines,
    get_latest_orders,
    ordered_lines,
)
from shopstream.operators.sales import interval_join_orders, with_buyer_at_sale
from shopstream.operators.users import clean_users
from shopstream.operators.validation import accepted
from shopstream.schemas import INPUT_SCHEMAS
from shopstream.sources.folders import read_file_stream, is_file


@dataclass(frozen=True)
class InputFolder:
    """A directory with a `<name>.parquet` for each table in `INPUT_SCHEMAS`: a single file or a growing directory.

    Message tables are filtered by arrival time, from `since` (inclusive) to `until` (exclusive).
    """

    spark: SparkSession
    path: str
    max_files_per_batch: int | None = None
    since: datetime | None = None
    until: datetime | None = None

    @classmethod
    def of(cls, spark: SparkSession, source: str | InputFolder) -> InputFolder:
        """Create an `InputFolder` from a path, or return an existing instance unchanged."""
        return cls(spark, source) if isinstance(source, str) else source

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return self._in_period(
            self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
                f"{self.path}/{name}.parquet"
            )
        )

    def stream(self, feed: str) -> DataFrame:
        """Stream the existing and new files of an input table."""
        location = f"{self.path}/{feed}.parquet"
        if is_file(self.spark, location):
            # File streams require a directory or a glob, so use a glob that matches only this file.
            location = f"{self.path}/{{{feed}.parquet}}"
        return self._in_period(
            read_file_stream(
                self.spark, INPUT_SCHEMAS[feed], location, self.max_files_per_batch
            )
        )

    def _in_period(self, df: DataFrame) -> DataFrame:
        if self.since and "arrival_ts" in df.columns:
            df = df.filter(F.col("arrival_ts") >= self.since)
        if self.until and "arrival_ts" in df.columns:
            df = df.filter(F.col("arrival_ts") < self.until)
        return df

    def launches(self, feed: str = "startup_log") -> DataFrame:
        """Return valid launches with their UTC date and hour, without deduplication."""
        return with_log_time(accepted(self.table(feed), "startup_log"))

    def active_devices(self) -> DataFrame:
        """Return the first launch per device and UTC day."""
        return get_first_daily_launches(self.launches())

    def actions(self) -> DataFrame:
        """Return valid actions with their UTC date and hour, without deduplication."""
        return with_log_time(accepted(self.table("event_log"), "event_log"))

    def order_messages(self) -> DataFrame:
        """Return all valid order messages, cleaned."""
        return clean_orders(self.table("order_info"))

    def line_messages(self) -> DataFrame:
        """Return all valid order line messages, cleaned."""
        return clean_lines(self.table("order_detail"))

    def user_messages(self) -> DataFrame:
        """Return all valid user account versions."""
        return clean_users(self.table("user_info"))

    def orders(self) -> DataFrame:
        """Return the latest version of each order."""
        return get_latest_orders(self.order_messages())

    def lines(self, feed: str = "order_detail") -> DataFrame:
        """Return the latest version of each order line."""
        return get_latest_lines(clean_lines(self.table(feed)))

    def ordered_lines(self) -> DataFrame:
        """Return the latest lines that have a matching order, enriched with its buyer, province and time."""
        return ordered_lines(self.orders(), self.lines())

    def matched_lines(self) -> DataFrame:
        """Join each line to the order that arrived within the join window, producing sales without buyer details."""
        return interval_join_orders(self.order_messages(), self.line_messages())

    def sales(self) -> DataFrame:
        """Return the sales table as the streaming job builds it."""
        return with_buyer_at_sale(self.matched_lines(), self.user_messages())

    def change_entries(self) -> DataFrame:
        """Return the parsed change log entries."""
        return parse_entries(self.table("change_log"))

    def changed_rows(self, table: str) -> DataFrame:
        """Return the change log rows routed to the given table's topic."""
        return extract_table_changes(self.change_entries(), table)
