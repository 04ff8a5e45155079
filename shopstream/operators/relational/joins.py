"""Unions, dimension joins and hot key detection."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.session import materialize

HOT_KEY_COLUMN = "_crowded"
MAX_LISTED_KEYS = 200


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a dimension with few rows per key, so that adaptive execution can split skewed partitions.

    Spark splits a skewed join only if both sides come straight from a shuffle and nothing downstream relies
    on the join's partitioning. A dimension that was just grouped by the same key would prevent that, so the
    join uses its own partitioning: the join key plus its hash. Small sides are still broadcast based on size.
    """
    key_hash = F.hash(*key)
    if any(
        facts.schema[name].dataType != dimension.schema[name].dataType for name in key
    ):
        # Equal values of different types hash differently, so cast both sides to the type a union coerces them to.
        common_schema = facts.select(*key).union(dimension.select(*key)).schema
        key_hash = F.hash(
            *(F.col(field.name).cast(field.dataType) for field in common_schema)
        )
    joined = facts.withColumn("_route", key_hash).join(
        dimension.withColumn("_route", key_hash), [*key, "_route"], how
    )
    return joined.drop("_route")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, *key: str) -> DataFrame:
    """Return the rows whose key appears at least once in `keys_df` (left semi join)."""
    return join_dimension(df, keys_df.select(*key).distinct(), key, "left_semi")


def build_hot_key_marker(
    source_df: DataFrame, key: str, most: int
) -> Callable[[DataFrame], DataFrame] | None:
    """Return a function that adds the `HOT_KEY_COLUMN` flag to a DataFrame, or None if there are no hot keys.

    A key is hot if it has more than `most` rows in `source_df`. A short list of hot keys becomes a predicate
    that can be pushed down to scans. A long list is materialized and joined.
    """
    hot_keys = source_df.groupBy(key).count().filter(F.col("count") > most).select(key)
    collected_keys = [row[key] for row in hot_keys.take(MAX_LISTED_KEYS + 1)]
    if not collected_keys:
        return None
    if len(collected_keys) <= MAX_LISTED_KEYS:
        return lambda df: df.withColumn(
            HOT_KEY_COLUMN, F.isnotnull(key) & F.col(key).isin(collected_keys)
        )
    hot_key_flags = materialize(hot_keys).withColumn(HOT_KEY_COLUMN, F.lit(True))
    return lambda df: join_dimension(df, hot_key_flags, [key], "left").fillna(
        False, [HOT_KEY_COLUMN]
    )
