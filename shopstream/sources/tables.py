"""Output tables stored as plain partitioned Parquet. Each table supports one writer at a time."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopstream.functions.clock import utc_date
from shopstream.operators.logs import with_log_time
from shopstream.operators.relational.joins import filter_by_keys, union_by_name
from shopstream.operators.relational.ranking import first_per_key
from shopstream.session import AQE_ENABLED_SETTING
from shopstream.sources.folders import list_partition_values, read_partitions

DELETED = "deleted"
BATCH_ID = "batch_id"

# Batch ID for rows written by a batch job. Rows from any micro-batch take precedence over them.
REBUILD_BATCH_ID = -1

# Tables without a date use this single-valued partition column, so they can be handled like any other table.
UNDATED_PARTITION_COLUMN = "part"


def collect_distinct_days(df: DataFrame, column: str) -> list[str]:
    """Collect the sorted distinct dates in `column`. The result size is bounded by the date range, not the data volume."""
    return sorted(df.agg(F.collect_set(column)).first()[0])


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table with the DDL schema `columns`, partitioned by one column, usually a date."""

    spark: SparkSession
    path: str
    columns: str
    partition: str

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def partitions(self) -> list[str]:
        """List the existing partition values in ascending order."""
        return list_partition_values(self.spark, self.path, self.partition)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read all rows, optionally limited to `partitions`. A table that was never written reads as empty."""
        values = (
            self.partitions()
            if partitions is None
            else sorted(set(partitions).intersection(self.partitions()))
        )
        return read_partitions(
            self.spark,
            self.path,
            self.schema,
            [f"{self.partition}={value}" for value in values],
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._writer(self._arranged(df)).parquet(self.path, mode="append")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df` and leave the others untouched."""
        writer = self._writer(self._arranged(df)).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite")

    def compact(self, partitions: Iterable[str] | None = None) -> None:
        """Compact partitions into fewer files. The job that writes the table must be stopped during compaction."""
        self.replace_partitions(self.read(partitions))

    def blanks(self, partitions: list[str]) -> DataFrame:
        """Return null placeholder rows that force an overwrite of `partitions` even when they have no new data."""
        return (
            self.spark.range(1)
            .select(F.explode(F.lit(partitions)).alias(self.partition))
            .to(self.schema)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.partitionBy(self.partition)

    def _arranged(self, df: DataFrame) -> DataFrame:
        df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        # AQE coalesces small date partitions into one task and splits large ones across many. Without it,
        # the same shuffle would send a whole date partition to a single task.
        if df.sparkSession.conf.get(AQE_ENABLED_SETTING) == "true":
            df = (
                df.hint("rebalance")
                if self.partition == UNDATED_PARTITION_COLUMN
                else df.hint("rebalance", self.partition)
            )
        return df


@dataclass(frozen=True)
class LogTable(PartitionedTable):
    """Logs partitioned by UTC date and sorted by `seq`. Each write deduplicates its rows and derives `log_date` and `log_hour`."""

    partition: str = "log_date"

    def _arranged(self, df: DataFrame) -> DataFrame:
        fields = [
            field for field in self.schema if field.name not in ("log_date", "log_hour")
        ]
        dated_df = df.select(
            utc_date("ts").alias("day"),
            *(F.col(field.name).cast(field.dataType) for field in fields),
        )
        # A single range shuffle co-locates duplicates, coalesces small date partitions and splits large ones.
        deduplicated_df = first_per_key(
            dated_df.repartitionByRange("day", "seq"), dated_df.columns, ["seq"]
        )
        # A date gives the same directory name as its string form. Rows are already sorted by it, so the write skips a sort.
        return (
            with_log_time(deduplicated_df)
            .withColumn(self.partition, F.col("day"))
            .select(*self.schema.names)
        )


def _drop_tombstones_and_metadata(stored_df: DataFrame) -> DataFrame:
    return stored_df.filter(~F.col(DELETED)).drop(
        DELETED, UNDATED_PARTITION_COLUMN, BATCH_ID
    )


@dataclass(frozen=True)
class KeyedTable:
    """A partitioned merge-on-read table that exposes the row with the highest `version` for each `key`.

    Writes are append-only, so the cost of a micro-batch is independent of the table size, and replayed or
    out-of-order writes do not affect the result. A tombstone (a row marked `deleted`) hides lower versions of its
    key. Versions are resolved per partition, so that a single date can be read on its own; keys that change
    partition need a `CrossPartitionKeyedTable`. With `lowest_wins`, the lowest version takes precedence instead.
    """

    spark: SparkSession
    path: str
    columns: str
    key: tuple[str, ...]
    version: tuple[str, ...]
    partition: str = UNDATED_PARTITION_COLUMN
    lowest_wins: bool = False

    @cached_property
    def stored(self) -> PartitionedTable:
        """The underlying physical table, including superseded rows and tombstones."""
        partition_ddl = (
            f", {UNDATED_PARTITION_COLUMN} string"
            if self.partition == UNDATED_PARTITION_COLUMN
            else ""
        )
        return PartitionedTable(
            self.spark,
            self.path,
            f"{self.columns}, {DELETED} boolean{partition_ddl}",
            self.partition,
        )

    def partitions(self) -> list[str]:
        """List the existing partition values in ascending order."""
        return self.stored.partitions()

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to `partitions`."""
        return self._current(self.stored.read(partitions))

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the current rows for `keys`. If the key set is small, only matching rows are shuffled."""
        return self._current(filter_by_keys(self.stored.read(), keys, *self.key))

    def read_unmerged(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read both current and superseded rows without a shuffle. A rebuild or compaction removes superseded rows."""
        return _drop_tombstones_and_metadata(self.stored.read(partitions))

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. Rows with `deleted` set to true delete their key instead."""
        self.stored.append(self._as_stored(df))

    def rebuild(self, df: DataFrame, partitions: Sequence[str] | None = None) -> None:
        """Overwrite exactly the given `partitions`, or by default those present in `df`."""
        if partitions is None:
            self.replace_partitions(df)
        else:
            self.replace_partitions(
                df.filter(F.col(self.partition).isin(*partitions)),
                even_if_empty=partitions,
            )

    def replace_partitions(
        self, df: DataFrame, even_if_empty: Iterable[str] = ()
    ) -> None:
        """Overwrite the partitions present in `df`, plus those listed in `even_if_empty`."""
        df = self._as_stored(df)
        if forced_partitions := list(even_if_empty):
            df = union_by_name(
                df,
                self.stored.blanks(forced_partitions).withColumn(DELETED, F.lit(True)),
            )
        self.stored.replace_partitions(df)

    def compact(self, partitions: Iterable[str] | None = None) -> None:
        """Compact partitions and drop superseded rows. The job that writes the table must be stopped during compaction.

        Tombstones are retained, since an older version of their key may still arrive.
        """
        self.stored.replace_partitions(self._winners(self.stored.read(partitions)))

    def _as_stored(self, df: DataFrame) -> DataFrame:
        if DELETED not in df.columns:
            df = df.withColumn(DELETED, F.lit(False))
        if self.partition == UNDATED_PARTITION_COLUMN:
            df = df.withColumn(UNDATED_PARTITION_COLUMN, F.lit("all"))
        return df

    def _current(self, stored_df: DataFrame) -> DataFrame:
        return _drop_tombstones_and_metadata(self._winners(stored_df))

    def _winners(self, stored_df: DataFrame) -> DataFrame:
        sort_order = F.asc if self.lowest_wins else F.desc
        dedup_keys = list(dict.fromkeys((*self.key, self.partition)))
        return first_per_key(
            stored_df, dedup_keys, [*map(sort_order, self.version), DELETED]
        )


@dataclass(frozen=True)
class BatchVersionedTable(KeyedTable):
    """A keyed table for results recomputed by micro-batches. `columns` must include the version column `batch_id`.

    Batch IDs are specific to a checkpoint, so the table and its checkpoint must be kept together.
    `clock` names a time column used to find recent rows; it must never decrease across versions of a row.
    """

    version: tuple[str, ...] = (BATCH_ID,)
    clock: str | None = None

    def read_before(
        self,
        batch_id: int,
        partitions: Iterable[str] | None = None,
        since: Column | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table before a batch, ignoring any writes from failed attempts at that batch.

        With `since`, only rows whose `clock` is at or after that value are read, using file statistics for data skipping.
        """
        prior_df = self.stored.read(partitions).filter(F.col(BATCH_ID) < batch_id)
        return self._current(
            prior_df if since is None else prior_df.filter(F.col(self.clock) >= since)
        )

    def revise(
        self, batch_id: int, updates_df: DataFrame, stale: DataFrame | None = None
    ) -> None:
        """Upsert `updates_df` and delete any keys in `stale` that it does not contain."""
        df = self._as_stored(updates_df)
        if stale is not None:
            tombstone_columns = [
                name
                for name in stale.columns
                if name in (*self.key, self.partition, self.clock)
            ]
            df = union_by_name(
                df, stale.select(*tombstone_columns, F.lit(True).alias(DELETED))
            )
        self.upsert(df.withColumn(BATCH_ID, F.lit(batch_id)))

    def replace_partitions(
        self, df: DataFrame, even_if_empty: Iterable[str] = ()
    ) -> None:
        """Overwrite partitions with rows versioned below every micro-batch, so that the streaming job can still update them."""
        super().replace_partitions(
            df.withColumn(BATCH_ID, F.lit(REBUILD_BATCH_ID)), even_if_empty
        )

    def compact(self, partitions: Iterable[str] | None = None) -> None:
        """Merge all batches except the latest, which may still be retried and would then need the preceding state."""
        stored_df = self.stored.read(partitions)
        is_latest_batch = F.col(BATCH_ID) == stored_df.agg(F.max(BATCH_ID)).first()[0]
        compacted_df = self._winners(stored_df.filter(~is_latest_batch)).filter(
            ~F.col(DELETED)
        )
        self.stored.replace_partitions(
            union_by_name(
                compacted_df, self._winners(stored_df.filter(is_latest_batch))
            )
        )
