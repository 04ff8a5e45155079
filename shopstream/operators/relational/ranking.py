"""Top-N selection, deduplication and row numbering per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.session import materialize


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first `n` rows for each key, numbered from 1 in `rank_column`.

    Spark applies the limit in every map task before the shuffle, so even a hot key shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given sort order, keeping all columns."""
    return top_n_per_key(df, key, order_by, 1, "_place").drop("_place")


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key, keeping all columns."""
    return first_per_key(df, key, [F.desc(name) for name in order_by])


def with_position_and_neighbours(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    neighbour_columns: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add each row's position and lag/lead values within its key, without shuffling a whole key to one task.

    Adds `rows_before` (the count of preceding rows, or their sum of `weight` if given) and the structs `previous`
    and `next`, which hold the `order_by` and `neighbour_columns` of the adjacent rows. Keys must not be null, and
    `order_by` must be unique within a key.

    The rows are range-partitioned into roughly equal sizes, so a hot key spans many partitions. Windows run within
    a partition; one summary row per key and partition carries counts and neighbours across the boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(*key, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    neighbour = F.struct(*order_by, *neighbour_columns)
    row_weight = F.col(weight) if weight else F.lit(1)

    summary_window = Window.partitionBy(*key).orderBy("_range")
    boundaries = (
        partitioned.groupBy(*key, "_range")
        .agg(
            F.sum(row_weight).alias("size"),
            F.min(neighbour).alias("head"),
            F.max(neighbour).alias("tail"),
        )
        .select(
            *key,
            "_range",
            (F.sum("size").over(summary_window) - F.col("size")).alias("rows_before"),
            F.lag("tail").over(summary_window).alias("previous"),
            F.lead("head").over(summary_window).alias("next"),
        )
    )
    local_window = Window.partitionBy(*key, "_range").orderBy(*order_by)
    position_columns = {
        "rows_before": F.col("rows_before")
        + F.sum(row_weight).over(local_window)
        - row_weight,
        "previous": F.coalesce(F.lag(neighbour).over(local_window), "previous"),
        "next": F.coalesce(F.lead(neighbour).over(local_window), "next"),
    }
    return (
        partitioned.join(boundaries, [*key, "_range"])
        .withColumns(position_columns)
        .drop("_range")
    )
