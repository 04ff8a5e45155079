"""Time-partitioned input history that lets a micro-batch read earlier rows from nearby time ranges.

A watermark bounds state by dropping late rows. Jobs that must count late rows persist their history to disk
instead, and each batch recomputes only the affected results, reading only the relevant partitions.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shopstream.functions.clock import DAY_MS, MINUTE_MS
from shopstream.functions.numbers import floor_to_multiple
from shopstream.operators.relational.joins import join_dimension
from shopstream.sources.folders import (
    exists,
    ensure_directory,
    list_partition_values,
    read_partitions,
)
from shopstream.sources.tables import BATCH_ID, REBUILD_BATCH_ID

_PERIOD_COLUMN = "period"
_SEEDED = "_seeded"

# Granularity at which a batch's time ranges are tracked. Period lengths are multiples of this.
_SLOT_MS = 10 * MINUTE_MS


def _bounds(period: str) -> tuple[int, int]:
    start, end = period.split("_")
    return int(start), int(end)


@dataclass(frozen=True)
class TimeRanges:
    """Sorted time ranges, stored as inclusive (first, last) pairs of epoch milliseconds."""

    spans: tuple[tuple[int, int], ...]

    @classmethod
    def between(cls, first: int, last: int) -> TimeRanges:
        """Create a single range from `first` to `last`, inclusive."""
        return cls(((first, last),))

    @property
    def first(self) -> int:
        return self.spans[0][0]

    @property
    def last(self) -> int:
        return self.spans[-1][1]

    def and_all_from(self, first: int) -> TimeRanges:
        """Return the union of these ranges and an open-ended range starting at `first`."""
        return TimeRanges(
            (*(span for span in self.spans if span[0] < first), (first, sys.maxsize))
        )

    def widened(self, margin_ms: int) -> TimeRanges:
        """Return these ranges extended by `margin_ms` on both sides."""
        return TimeRanges(
            tuple((first - margin_ms, last + margin_ms) for first, last in self.spans)
        )

    def overlaps(self, start: int, end: int) -> bool:
        """Return whether any range overlaps [start, end)."""
        return any(first < end and start <= last for first, last in self.spans)

    def days(self) -> list[str]:
        """Return the sorted UTC dates that the ranges overlap."""
        epoch_days = {
            day
            for first, last in self.spans
            for day in range(first // DAY_MS, last // DAY_MS + 1)
        }
        return [
            str(date(1970, 1, 1) + timedelta(days=day)) for day in sorted(epoch_days)
        ]


@dataclass(frozen=True)
class Journal:
    """Stores rows by their `ts` column in `period=<start>_<end>/batch_id=<n>` partitions.

    A retried batch overwrites its own partitions. Partition names include their bounds, so runs with
    different `period_ms` can share a journal. Periods may be expired once no late row can need them.
    """

    path: str
    period_ms: int

    def record(self, df: DataFrame, batch_id: int) -> RecordedBatch | None:
        """Write a batch and return the stored copy, or None if the batch is empty.

        Feeds arrive roughly in time order, so each task writes few files without a shuffle. The write also
        collects the batch's distinct time slots, a set bounded by the time span rather than the row count.
        """
        start = floor_to_multiple("ts", self.period_ms)
        period = F.concat_ws(
            "_", start.cast("string"), (start + self.period_ms).cast("string")
        )
        observation = Observation()
        (
            df.observe(
                observation,
                F.collect_set(floor_to_multiple("ts", _SLOT_MS)).alias("slots"),
                F.min("ts"),
                F.max("ts"),
            )
            .withColumns({_PERIOD_COLUMN: period, BATCH_ID: F.lit(batch_id)})
            .write.partitionBy(_PERIOD_COLUMN, BATCH_ID)
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, mode="overwrite")
        )
        slots, min_ts, max_ts = observation.get.values()
        if not (slots := set(slots)):
            return None
        range_starts = sorted(slot for slot in slots if slot - _SLOT_MS not in slots)
        range_ends = sorted(
            slot + _SLOT_MS for slot in slots if slot + _SLOT_MS not in slots
        )
        reach = TimeRanges(
            tuple(
                (max(start, min_ts), min(end - 1, max_ts))
                for start, end in zip(range_starts, range_ends)
            )
        )
        periods = [
            (start, start + self.period_ms)
            for start in {slot - slot % self.period_ms for slot in slots}
        ]
        stored_df = self._read(
            df,
            [
                f"{_PERIOD_COLUMN}={start}_{end}/{BATCH_ID}={batch_id}"
                for start, end in periods
            ],
        )
        return RecordedBatch(batch_id, stored_df.select(*df.columns), reach, self)

    def seed(self, df: DataFrame) -> None:
        """Backfill the journal with rows that predate the stream, before the job's first run."""
        self.record(df, REBUILD_BATCH_ID)
        ensure_directory(df.sparkSession, f"{self.path}/{_SEEDED}")

    def has_past(self, spark: SparkSession, batch_id: int) -> bool:
        """Return whether any rows may have been recorded before `batch_id`."""
        return batch_id > 0 or exists(spark, f"{self.path}/{_SEEDED}")

    def before(
        self, batch_id: int, reach: TimeRanges, template_df: DataFrame
    ) -> DataFrame:
        """The rows of earlier batches within `reach`, and maybe some between its stretches."""
        periods = list_partition_values(
            template_df.sparkSession, self.path, _PERIOD_COLUMN
        )
        df = self._read(
            template_df,
            [
                f"{_PERIOD_COLUMN}={period}"
                for period in periods
                if reach.overlaps(*_bounds(period))
            ],
        )
        predicate = (F.col(BATCH_ID) < batch_id) & F.col("ts").between(
            reach.first, reach.last
        )
        # The literal tells the optimizer that a first batch has no history, so it can eliminate joins against it.
        return df.filter(
            F.lit(self.has_past(template_df.sparkSession, batch_id)) & predicate
        ).select(*template_df.columns)

    def end_before(self, spark: SparkSession, batch_id: int, reach: TimeRanges) -> int:
        """Return an exclusive upper bound on `ts` for the rows of `before`, using only partition names."""
        periods = map(
            _bounds,
            (
                list_partition_values(spark, self.path, _PERIOD_COLUMN)
                if self.has_past(spark, batch_id)
                else []
            ),
        )
        for start, end in sorted(periods, key=lambda bounds: bounds[1], reverse=True):
            if reach.overlaps(start, end):
                stored_batch_ids = list_partition_values(
                    spark, f"{self.path}/{_PERIOD_COLUMN}={start}_{end}", BATCH_ID
                )
                if any(int(stored_id) < batch_id for stored_id in stored_batch_ids):
                    return end
        return reach.first

    def _read(self, template_df: DataFrame, partition_paths: list[str]) -> DataFrame:
        schema = StructType(
            [
                *template_df.schema,
                StructField(_PERIOD_COLUMN, StringType()),
                StructField(BATCH_ID, LongType()),
            ]
        )
        return read_partitions(
            template_df.sparkSession, self.path, schema, partition_paths
        )


@dataclass(frozen=True)
class RecordedBatch:
    """A micro-batch backed by its journal files, so it is cheap to reread and its size is known."""

    id: int
    rows: DataFrame
    reach: TimeRanges
    journal: Journal

    @property
    def has_past(self) -> bool:
        return self.journal.has_past(self.rows.sparkSession, self.id)

    def earlier(self, reach: TimeRanges) -> DataFrame:
        """The rows that earlier batches recorded for some stretches of time."""
        return self.journal.before(self.id, reach, self.rows)

    def earlier_end(self, reach: TimeRanges) -> int:
        """Return an exclusive upper bound on `ts` for the rows of `earlier(reach)`."""
        return self.journal.end_before(self.rows.sparkSession, self.id, reach)

    def unseen(self, *key_columns: str) -> DataFrame:
        """The rows of which no earlier batch had a copy. Copies share their time, so only that is searched."""
        return join_dimension(
            self.rows,
            self.earlier(self.reach).select(*key_columns).distinct(),
            key_columns,
            "left_anti",
        )
