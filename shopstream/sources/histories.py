"""Tables for key lookups: append-only history tables, and keyed tables whose keys can move between partitions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopstream.operators.relational.joins import (
    filter_by_keys,
    join_dimension,
    union_by_name,
)
from shopstream.operators.relational.ranking import first_per_key
from shopstream.session import leaving_no_steps, materialize, run_concurrently
from shopstream.sources.tables import (
    BATCH_ID,
    DELETED,
    REBUILD_BATCH_ID,
    UNDATED_PARTITION_COLUMN,
    KeyedTable,
    PartitionedTable,
)

# Maximum number of keys pushed down to the Parquet reader as an IN filter. Larger sets push down only their min/max range.
MAX_PUSHED_KEYS = 500
SETTLE_EVERY_BATCHES = 100

HISTORY_COLUMNS = f"{BATCH_ID} bigint, {UNDATED_PARTITION_COLUMN} string"

_ROWS_PER_PAGE = 256
_RECENT, _SETTLED = "recent", "settled"


@dataclass(frozen=True)
class HistoryTable(PartitionedTable):
    """An append-only table sorted by `key` in small Parquet pages, so that lookups can skip unrelated pages.

    `columns` must end with `HISTORY_COLUMNS`.
    """

    partition: str = UNDATED_PARTITION_COLUMN
    key: str = "id"

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read all rows with a non-null key, optionally limited to `partitions`."""
        return super().read(partitions).filter(F.isnotnull(self.key))

    def before(self, batch_id: int) -> DataFrame:
        """Read all rows except those written by a failed attempt at this batch."""
        return (
            self.read()
            .filter(F.col(BATCH_ID) != batch_id)
            .drop(BATCH_ID, UNDATED_PARTITION_COLUMN)
        )

    def of_keys(self, keys: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows of `before(batch_id)` whose key is in `keys`, which should be cheap to read."""
        history_df = self.before(batch_id)
        key = F.col(self.key)
        if not self.partitions():
            return history_df
        # Collecting the lowest keys scans them all, so observe their min and max in the same pass.
        key_range = Observation()
        sorted_keys = (
            keys.select(key)
            .observe(key_range, F.min(key), F.max(key))
            .distinct()
            .orderBy(key)
        )
        key_values = [value for (value,) in sorted_keys.take(MAX_PUSHED_KEYS + 1)]
        if len(key_values) <= MAX_PUSHED_KEYS:
            return history_df.filter(key.isin(key_values))
        return filter_by_keys(
            history_df.filter(key.between(*key_range.get.values())), keys, self.key
        )

    def add(self, df: DataFrame, batch_id: int = REBUILD_BATCH_ID) -> None:
        """Append rows, periodically compacting recent batches. A crash during compaction leaves duplicates."""
        if batch_id > 0 and batch_id % SETTLE_EVERY_BATCHES == 0 and self.partitions():
            self.append(
                self.read([_RECENT]).withColumn(
                    UNDATED_PARTITION_COLUMN, F.lit(_SETTLED)
                )
            )
            self.replace_partitions(self.blanks([_RECENT]))
        target_partition = _SETTLED if batch_id <= 0 else _RECENT
        self.append(
            df.withColumns(
                {
                    BATCH_ID: F.lit(batch_id),
                    UNDATED_PARTITION_COLUMN: F.lit(target_partition),
                }
            )
        )

    def reset(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        settled_df = df.withColumns(
            {
                BATCH_ID: F.lit(REBUILD_BATCH_ID),
                UNDATED_PARTITION_COLUMN: F.lit(_SETTLED),
            }
        )
        self.replace_partitions(
            union_by_name(settled_df, self.blanks([_RECENT, _SETTLED]))
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        sorted_df = df.sortWithinPartitions(UNDATED_PARTITION_COLUMN, self.key)
        return (
            super()
            ._writer(sorted_df)
            .option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
        )


@dataclass(frozen=True)
class CrossPartitionKeyedTable(KeyedTable):
    """A keyed table whose keys stay unique across date partitions, even when a new version changes partition.

    The `places` history table is a key index of each key's partition, version and `measures`. Streaming jobs and
    rebuilds both maintain it, so either can locate and tombstone a row written by the other. The key is a single column.
    """

    measures: tuple[str, ...] = ()

    @cached_property
    def places(self) -> HistoryTable:
        fields = (self.stored.schema[name] for name in (*self.key, *self._noted))
        columns = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in fields
        )
        return HistoryTable(
            self.spark,
            f"{self.path}_places",
            f"{columns}, {HISTORY_COLUMNS}",
            key=self.key[0],
        )

    def merge(
        self, df: DataFrame, batch_id: int, keys: DataFrame | None = None
    ) -> DataFrame:
        """Upsert rows that are new or supersede the stored version, and return them with the old values in `replaced`.

        Passing `keys`, a materialized DataFrame containing at least the keys of `df`, avoids one materialization.
        """
        has_index = bool(self.places.partitions())
        if not has_index and self.partitions():
            self.places.reset(self.read())
            has_index = True
        incoming_df = self._best(
            df.to(
                StructType(
                    [field for field in self.stored.schema if field.name != DELETED]
                )
            )
        )
        if keys is None:
            keys = incoming_df = materialize(incoming_df) if has_index else incoming_df
        existing_df = self._best(self.places.of_keys(keys, batch_id))
        replaced_df = existing_df.select(
            *self.key, F.struct(*self._noted).alias("replaced")
        )
        should_upsert = F.isnull("replaced") | self._beats(
            F.struct(*self.version), "replaced"
        )
        changes_df = materialize(
            join_dimension(incoming_df, replaced_df, self.key, "left").filter(
                should_upsert
            )
        )

        old_partition = F.col("replaced")[self.partition]
        moved_df = changes_df.filter(old_partition != F.col(self.partition))
        upserts_df = union_by_name(
            self._as_stored(changes_df),
            self._deletions(moved_df, self.version, old_partition),
        )
        if has_index:
            run_concurrently(
                self.spark,
                lambda: self.places.add(changes_df, batch_id),
                lambda: self.upsert(upserts_df),
            )
        else:
            # Write the index first: after a crash, rows without an index would be mistaken for rebuilt rows.
            self.places.add(changes_df, batch_id)
            self.upsert(upserts_df)
        return changes_df

    def differences(self, changes_df: DataFrame) -> DataFrame:
        """Convert `merge` output to deltas: the date and measures with `sign` 1 for new rows and -1 for replaced rows."""
        retractions_df = changes_df.filter(F.isnotnull("replaced")).select(
            "replaced.*", F.lit(-1).alias("sign")
        )
        return union_by_name(
            changes_df.select(*self._noted, F.lit(1).alias("sign")), retractions_df
        )

    def measures_before(self, batch_id: int) -> DataFrame:
        """Return each key's date and measures as they were before the given batch was merged."""
        return self._best(self.places.before(batch_id))

    def rebuild(self, df: DataFrame, partitions: Sequence[str] | None = None) -> None:
        """Rebuild from `df`. Keys that move out of `partitions` are upserted into their new partition to avoid data loss."""
        with leaving_no_steps(self.spark):
            if partitions is not None and self.partitions():
                df = materialize(df)
                self.upsert(
                    filter_by_keys(
                        df.filter(~F.col(self.partition).isin(*partitions)),
                        self.read(partitions),
                        *self.key,
                    )
                )
            super().rebuild(df, partitions)

    def replace_partitions(
        self, df: DataFrame, even_if_empty: Iterable[str] = ()
    ) -> None:
        """Overwrite partitions, then deduplicate keys across partitions by tombstoning all but the top-ranked version."""
        was_empty = not self.partitions()
        super().replace_partitions(df, even_if_empty)
        if not was_empty:
            current_df = self.read().select(*self.key, *self._noted)
            joined_df = join_dimension(
                current_df,
                self._best(current_df).select(
                    *self.key, F.struct(*self._noted).alias("best")
                ),
                self.key,
            )
            superseded_df = joined_df.filter(
                F.col("best")[self.partition] != F.col(self.partition)
            )
            self.upsert(
                self._deletions(
                    superseded_df,
                    [f"best.{name}" for name in self.version],
                    F.col(self.partition),
                )
            )
        if self.places.partitions():
            self.places.reset(self.read())

    def compact(self, partitions: Iterable[str] | None = None) -> None:
        """Compact the table and its key index."""
        super().compact(partitions)
        self.places.compact()

    @property
    def _noted(self) -> list[str]:
        return list(dict.fromkeys((*self.version, self.partition, *self.measures)))

    def _best(self, df: DataFrame) -> DataFrame:
        return first_per_key(
            df, self.key, list(map(F.asc if self.lowest_wins else F.desc, self.version))
        )

    def _beats(self, version: Column, other_column: str) -> Column:
        other_version = F.struct(
            *(F.col(other_column)[name].alias(name) for name in self.version)
        )
        return version < other_version if self.lowest_wins else version > other_version

    def _deletions(
        self, df: DataFrame, version: Sequence[str], day: Column
    ) -> DataFrame:
        tombstones_df = df.select(
            *self.key, *version, day.alias(self.partition), F.lit(True).alias(DELETED)
        )
        return tombstones_df.to(self.stored.schema)
