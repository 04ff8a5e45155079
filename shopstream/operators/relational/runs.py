"""Sessionization (gaps and islands): split each key's activity into runs separated by inactivity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_run_number(
    intervals: DataFrame, key: Sequence[str], start: str, end: str, max_gap: int
) -> DataFrame:
    """Add a 1-based `run_no` per key, incremented when an interval starts over `max_gap` after all earlier ones end.

    All intervals of a key are processed in one task. Callers should pre-aggregate to one interval per key and time
    bucket of width `max_gap`, which cannot span two runs, so task size is bounded by time range, not event volume.
    """
    window = Window.partitionBy(*key).orderBy(start)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_run_start = F.coalesce(F.col(start) - prev_max_end > max_gap, F.lit(True))
    return (
        intervals.withColumn("_opens_run", is_run_start)
        .withColumn(
            "run_no",
            F.count_if("_opens_run").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .drop("_opens_run")
    )
