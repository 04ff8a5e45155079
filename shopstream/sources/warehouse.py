"""Warehouse layout: the schema, key and partitioning of every table that the jobs maintain."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators.sales import SALE_VERSION_COLUMNS
from shopstream.operators.validation import FEED_ORDER, QUARANTINE_SCHEMA
from shopstream.schemas import (
    ACTION_FIELDS,
    CATEGORY_FIELDS,
    ENVELOPE_SCHEMA,
    LINE_FIELDS,
    MONEY_TYPE,
    ORDER_FIELDS,
    USER_FIELDS,
    string_columns_ddl,
)
from shopstream.sources.archive import LogArchive
from shopstream.sources.histories import (
    HISTORY_COLUMNS,
    HistoryTable,
    CrossPartitionKeyedTable,
)
from shopstream.sources.reports import ReportStore
from shopstream.sources.tables import (
    BATCH_ID,
    UNDATED_PARTITION_COLUMN,
    KeyedTable,
    LogTable,
    PartitionedTable,
    BatchVersionedTable,
)
from shopstream.sources.topics import FolderTopics

_MONEY_SUM_TYPE = "decimal(36,2)"
_FEED_POSITION_SCHEMA = "seq bigint, pos int"
_ORDER_SCHEMA = ", ".join(
    f"{name} {MONEY_TYPE if name == 'total_amount' else 'string'}"
    for name in ORDER_FIELDS
)
_USER_SCHEMA = (
    f"{string_columns_ddl(USER_FIELDS)}, {_FEED_POSITION_SCHEMA}, arrival_ts timestamp"
)
_ACTION_SCHEMA = f"{ENVELOPE_SCHEMA}, {string_columns_ddl(ACTION_FIELDS)}, ts bigint, log_hour string, log_date string"
_ACTIVE_DEVICE_SCHEMA = (
    "log_date string, mid string, uid string, appid string, area string, os string, ch string, "
    "log_type string, vs string, log_hour string, ts bigint, seq bigint"
)
_SALE_SCHEMA = (
    "order_detail_id string, order_id string, order_status string, create_time string, user_id string, "
    f"sku_id string, user_gender string, user_age int, user_level string, sku_price {MONEY_TYPE}, sku_name string, "
    f"dt string, line_version struct<{_FEED_POSITION_SCHEMA}>, order_version struct<{_FEED_POSITION_SCHEMA}>, "
    f"buyer_version struct<arrival_ts timestamp, {_FEED_POSITION_SCHEMA}>"
)


@dataclass(frozen=True)
class Warehouse:
    """An output location. Tables are stored under `tables/`, alongside topics, quarantines, models and checkpoints."""

    spark: SparkSession
    root: str

    def location(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join((self.root.rstrip("/"), *parts))

    def tables(self) -> dict[str, KeyedTable | PartitionedTable]:
        """Return all result tables by name, including those not yet written."""
        members = {
            name: getattr(self, name)
            for name, attr in vars(Warehouse).items()
            if isinstance(attr, property)
        }
        return {
            name: member
            for name, member in members.items()
            if isinstance(member, KeyedTable | PartitionedTable)
        }

    def table(self, name: str) -> KeyedTable | PartitionedTable:
        """Look up a result table by name."""
        tables = self.tables()
        if name not in tables:
            raise ValueError(
                f"the warehouse has no table {name!r}; choose from {', '.join(tables)}"
            )
        return tables[name]

    def create_views(self) -> None:
        """Register the current rows of each non-empty table as a Spark SQL temporary view of the same name."""
        for name, table in self.tables().items():
            if table.partitions():
                table.read().createOrReplaceTempView(name)

    def _plain(self, name: str, schema: str, partition: str) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.location("tables", name), schema, partition
        )

    def _logs(self, name: str, schema: str) -> LogTable:
        return LogTable(self.spark, self.location("tables", name), schema)

    def _keyed(self, name: str, schema: str, **options) -> KeyedTable:
        return KeyedTable(self.spark, self.location("tables", name), schema, **options)

    def _moving(
        self, name: str, schema: str, key: str, **options
    ) -> CrossPartitionKeyedTable:
        return CrossPartitionKeyedTable(
            self.spark, self.location("tables", name), schema, (key,), **options
        )

    def _sold_lines(self, name: str, *measures: str) -> CrossPartitionKeyedTable:
        return self._moving(
            name,
            _SALE_SCHEMA,
            "order_detail_id",
            version=SALE_VERSION_COLUMNS,
            partition="dt",
            measures=measures,
        )

    def _history(self, name: str, schema: str, key: str) -> HistoryTable:
        return HistoryTable(
            self.spark,
            self.location("tables", name),
            f"{schema}, {HISTORY_COLUMNS}",
            key=key,
        )

    def _revised(
        self,
        name: str,
        schema: str,
        key: tuple[str, ...],
        partition: str = UNDATED_PARTITION_COLUMN,
        clock: str | None = None,
    ) -> BatchVersionedTable:
        path = self.location("tables", name)
        return BatchVersionedTable(
            self.spark,
            path,
            f"{schema}, {BATCH_ID} bigint",
            key,
            partition=partition,
            clock=clock,
        )

    @property
    def topics(self) -> FolderTopics:
        """File-based topics for deployments without a message broker."""
        return FolderTopics(self.spark, self.location("topics"))

    @property
    def archive(self) -> LogArchive:
        """Text archive of all timestamped logs."""
        return LogArchive(self.spark, self.location("archive"))

    @property
    def reports(self) -> ReportStore:
        """Reports that batch jobs write alongside their results."""
        return ReportStore(self.spark, self.location("reports"))

    def quarantine(self, job_name: str) -> PartitionedTable:
        """Return the table for a job's rejected rows, partitioned by source feed."""
        return PartitionedTable(
            self.spark,
            self.location("quarantine", job_name),
            QUARANTINE_SCHEMA,
            "source",
        )

    def quarantined(self, job_name: str) -> DataFrame:
        """Read a job's rejected rows. Reading from the table root lets Spark use a streaming sink's metadata log."""
        table = self.quarantine(job_name)
        return (
            self.spark.read.schema(table.schema).parquet(table.path)
            if table.partitions()
            else table.read()
        )

    @property
    def feed_load(self) -> BatchVersionedTable:
        """Message counts per topic and batch interval."""
        schema = (
            "source string, batch_start timestamp, messages bigint, arrival_date string"
        )
        return self._revised(
            "feed_load",
            schema,
            ("source", "batch_start"),
            "arrival_date",
            clock="batch_start",
        )

    @property
    def active_devices(self) -> KeyedTable:
        """The first launch per device and day."""
        keep_earliest = {"version": ("ts", "seq"), "lowest_wins": True}
        return self._keyed(
            "active_devices",
            _ACTIVE_DEVICE_SCHEMA,
            key=("mid",),
            partition="log_date",
            **keep_earliest,
        )

    @property
    def first_days(self) -> CrossPartitionKeyedTable:
        """One row per device, partitioned by its first active date."""
        keep_earliest = {"version": ("ts",), "lowest_wins": True}
        schema = "mid string, ts bigint, log_date string"
        return self._moving(
            "first_days", schema, "mid", partition="log_date", **keep_earliest
        )

    @property
    def live_figures(self) -> BatchVersionedTable:
        """Dashboard metrics for each tick at which they were displayed or changed."""
        schema = (
            f"tick bigint, dau bigint, new_mid bigint, orders bigint, order_amount {_MONEY_SUM_TYPE}, shown boolean, "
            "report_date string"
        )
        return self._revised("live_figures", schema, ("tick",), "report_date")

    @property
    def device_sightings(self) -> HistoryTable:
        """The first-seen tick per device and active date."""
        return self._history(
            "device_sightings", "mid string, log_date string, tick bigint", "mid"
        )

    @property
    def order_sightings(self) -> HistoryTable:
        """The date and amount of each order for every tick at which it was received."""
        schema = f"id string, tick bigint, {_FEED_POSITION_SCHEMA}, create_date string, total_amount {MONEY_TYPE}"
        return self._history("order_sightings", schema, "id")

    @property
    def cutover_baseline(self) -> PartitionedTable:
        """A digest of every row written by the pre-cutover backfill."""
        return self._plain(
            "cutover_baseline",
            "day string, key string, digest string, table_name string",
            "table_name",
        )

    @property
    def loaded_devices(self) -> PartitionedTable:
        """Daily active devices from numbered batch loads. The earliest load takes precedence."""
        return self._plain(
            "loaded_devices", f"{_ACTIVE_DEVICE_SCHEMA}, load_no int", "log_date"
        )

    @property
    def device_register(self) -> BatchVersionedTable:
        """The first and latest launch per device."""
        schema = (
            "mid string, first_date date, first_ts bigint, first_ch string, first_area string, "
            "last_ts bigint, last_vs string"
        )
        return self._revised("device_register", schema, ("mid",))

    @property
    def device_sketches(self) -> PartitionedTable:
        """One distinct-count sketch of active devices per day and area."""
        return self._plain(
            "device_sketches", "area string, sketch binary, log_date string", "log_date"
        )

    @property
    def activity_estimates(self) -> BatchVersionedTable:
        """Approximate distinct device and account counts per hour and per day."""
        schema = "log_date string, log_hour string, devices bigint, accounts bigint"
        return self._revised("activity_estimates", schema, ("log_hour",), "log_date")

    @property
    def orders(self) -> CrossPartitionKeyedTable:
        """The latest version of every order, with the phone number masked."""
        schema = f"{_ORDER_SCHEMA}, create_date string, create_hour string, {_FEED_POSITION_SCHEMA}"
        options = {
            "version": FEED_ORDER,
            "partition": "create_date",
            "measures": ("create_hour", "total_amount"),
        }
        return self._moving("orders", schema, "id", **options)

    @property
    def order_lines(self) -> KeyedTable:
        """Order lines with string-typed fields, bulk-loaded in numbered batches."""
        schema = f"id string, batch_no int, seq bigint, {string_columns_ddl(name for name in LINE_FIELDS if name != 'id')}"
        return self._keyed(
            "order_lines", schema, key=("id",), version=("batch_no", "seq")
        )

    @property
    def order_mirror(self) -> KeyedTable:
        """A CDC replica of the source order table, with updates and deletes applied."""
        schema = f"{_ORDER_SCHEMA}, last_type string, {_FEED_POSITION_SCHEMA}"
        return self._keyed("order_mirror", schema, key=("id",), version=FEED_ORDER)

    @property
    def hourly_revenue(self) -> BatchVersionedTable:
        """Order count and revenue per hour, with a daily running total."""
        schema = (
            f"create_date string, create_hour string, orders bigint, order_amount {_MONEY_SUM_TYPE}, "
            f"running_amount {_MONEY_SUM_TYPE}"
        )
        return self._revised("hourly_revenue", schema, ("create_hour",), "create_date")

    @property
    def unpaid_orders(self) -> BatchVersionedTable:
        """Orders with no known payment by their expiry time."""
        schema = "id string, user_id string, expire_time string, paid_time string, outcome string"
        return self._revised("unpaid_orders", schema, ("id",))

    @property
    def unmatched_messages(self) -> BatchVersionedTable:
        """Order and order line messages with no known match within the join buffer."""
        schema = (
            f"side string, {_FEED_POSITION_SCHEMA}, order_id string, order_detail_id string, arrival_ts timestamp, "
            "arrival_date string"
        )
        return self._revised(
            "unmatched_messages",
            schema,
            (*FEED_ORDER, "side"),
            "arrival_date",
            clock="arrival_ts",
        )

    @property
    def users(self) -> KeyedTable:
        """The latest version of every account."""
        return self._keyed("users", _USER_SCHEMA, key=("id",), version=FEED_ORDER)

    @property
    def user_history(self) -> HistoryTable:
        """The version history of every account, used to enrich sales with buyer attributes."""
        return self._history("user_history", _USER_SCHEMA, "id")

    @property
    def sales(self) -> CrossPartitionKeyedTable:
        """The denormalized sales table, with one row per order line."""
        return self._sold_lines("sales")

    @property
    def buyer_products(self) -> PartitionedTable:
        """Daily order totals per buyer and product."""
        dimensions = (
            "dt",
            "user_id",
            "sku_id",
            "user_gender",
            "user_level",
            "spu_id",
            "tm_id",
            *CATEGORY_FIELDS,
        )
        schema = f"{string_columns_ddl(dimensions)}, sku_num bigint, order_count bigint, order_amount {_MONEY_SUM_TYPE}"
        return self._plain("buyer_products", schema, "dt")

    @property
    def recommendations(self) -> PartitionedTable:
        """Ranked product recommendations per buyer, partitioned by effective date."""
        schema = (
            "user_id string, place int, sku_id string, score double, valid_from string"
        )
        return self._plain("recommendations", schema, "valid_from")

    @property
    def matched_lines(self) -> CrossPartitionKeyedTable:
        """Sales without buyer attributes, for consumers that do not need to wait for account data."""
        return self._sold_lines("matched_lines")

    @property
    def watched_sales(self) -> CrossPartitionKeyedTable:
        """Sales without buyer attributes, used to count matches for watched keywords."""
        return self._sold_lines("watched_sales", "create_time", "sku_name", "sku_price")

    @property
    def keyword_hits(self) -> BatchVersionedTable:
        """Hourly totals of the sales that match each watched keyword."""
        schema = f"keyword string, dt string, create_hour string, hits bigint, price_sum {_MONEY_SUM_TYPE}"
        return self._revised("keyword_hits", schema, ("keyword", "create_hour"), "dt")

    @property
    def alerts(self) -> BatchVersionedTable:
        """Coupon alerts with their evidence."""
        schema = (
            "alert_id string, mid string, ts bigint, uids array<string>, item_ids array<string>, "
            "events array<string>, actions bigint, alert_date string"
        )
        return self._revised("alerts", schema, ("alert_id",), "alert_date")

    @property
    def sessions(self) -> BatchVersionedTable:
        """Sessions per device, partitioned by end date so that open sessions are in the latest partitions."""
        schema = (
            "mid string, start_ts bigint, end_ts bigint, launches bigint, actions bigint, coupons bigint, "
            "accounts bigint, end_date string"
        )
        return self._revised(
            "sessions", schema, ("mid", "start_ts"), "end_date", clock="end_ts"
        )

    @property
    def long_session_accounts(self) -> PartitionedTable:
        """One row per account and session, for sessions too long to rescan their events."""
        return self._plain(
            "long_session_accounts",
            "mid string, uid string, ts bigint, seen_on string",
            "seen_on",
        )

    @property
    def trending_items(self) -> BatchVersionedTable:
        """The most clicked products per one-hour sliding window."""
        schema = "window_end timestamp, place int, itemid string, clicks bigint, end_date string"
        return self._revised(
            "trending_items", schema, ("window_end", "place"), "end_date"
        )

    @property
    def timely_actions(self) -> LogTable:
        """Deduplicated on-time actions."""
        return self._logs("timely_actions", _ACTION_SCHEMA)

    @property
    def late_actions(self) -> LogTable:
        """Deduplicated late-arriving actions."""
        return self._logs("late_actions", _ACTION_SCHEMA)

    @property
    def kept_posts(self) -> BatchVersionedTable:
        """Posts excluding retries, partitioned by last retry date so that open bursts are in the latest partitions."""
        schema = f"{ENVELOPE_SCHEMA}, payload string, retries bigint, last_arrival_ts timestamp, end_date string"
        return self._revised(
            "kept_posts", schema, ("seq",), "end_date", clock="last_arrival_ts"
        )
