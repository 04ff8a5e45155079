"""Temporal joins whose cost stays linear regardless of key skew.

Both sides have a `key` and an integer `time`. Most keys have only a few rows on the lookup side, so a fact is
simply compared with each of them. For hot keys that would be quadratic, so the value for each distinct fact
timestamp is resolved first, by sorting within time buckets, and facts are then joined to the value for their
own timestamp. Hot and regular keys share one join, so the wide fact rows are shuffled at most once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.numbers import floor_to_multiple
from shopstream.operators.relational.joins import (
    HOT_KEY_COLUMN,
    build_hot_key_marker,
    union_by_name,
)
from shopstream.session import materialize

# Hot key thresholds, in lookup rows per key. They affect only the query plan, never the result.
MAX_COMPARED_VERSIONS = 128
MAX_JOINED_PARTNERS = 32


def _temporal_join(
    facts: DataFrame,
    lookup: DataFrame,
    *,
    most: int,
    reaches_of: Callable[[DataFrame], DataFrame],
    answer: Callable[[DataFrame, DataFrame], DataFrame],
    how: str,
) -> DataFrame:
    """Join facts to the values in `lookup`, whose three columns are the key, the time and the value.

    `reaches_of` adds each lookup row's inclusive validity interval (`_from`, `_to`); a null `_to` is open-ended.
    For keys with more than `most` lookup rows, `answer` resolves one value per distinct fact timestamp.
    """
    key, time, value = lookup.columns
    mark_hot_keys = build_hot_key_marker(lookup, key, most)
    # As in `join_dimension`, the hash column lets Spark split skewed partitions. For hot keys it includes the time,
    # which matches each fact to its resolved value.
    if mark_hot_keys is None:
        hashed_facts = facts.withColumn("_route", F.hash(key))
        intervals = reaches_of(lookup).withColumn("_reach_route", F.hash(key))
    else:
        lookup = mark_hot_keys(lookup)
        is_hot = F.col(HOT_KEY_COLUMN)
        hashed_facts = mark_hot_keys(facts).withColumn(
            "_route", F.when(is_hot, F.hash(key, time)).otherwise(F.hash(key))
        )
        fact_times = hashed_facts.filter(is_hot).select(key, time).distinct()
        resolved = materialize(answer(fact_times, lookup.filter(is_hot).distinct()))
        intervals = union_by_name(
            reaches_of(lookup.filter(~is_hot)).withColumn("_reach_route", F.hash(key)),
            resolved.withColumns(
                {
                    "_from": F.col(time),
                    "_to": F.col(time),
                    "_reach_route": F.hash(key, time),
                }
            ),
        )
    join_condition = (
        (F.col(key) == F.col("_key"))
        & (F.col("_route") == F.col("_reach_route"))
        & F.col(time).between(F.col("_from"), F.coalesce("_to", time))
    )
    intervals = intervals.select(
        F.col(key).alias("_key"), "_reach_route", "_from", "_to", value
    )
    return hashed_facts.join(intervals, join_condition, how).select(
        *facts.columns, value
    )


def _resolve_asof_values(
    fact_times: DataFrame,
    versions: DataFrame,
    key: str,
    time: str,
    value: str,
    period: int,
) -> DataFrame:
    """Resolve as-of values for distinct `fact_times` by sorting within periods and carrying their summaries forward."""
    versions = versions.select(key, time, F.struct(time, value).alias("_version"))
    timeline = union_by_name(fact_times, versions).withColumn(
        "_period", floor_to_multiple(time, period)
    )
    earlier_periods = (
        Window.partitionBy(key)
        .orderBy("_period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = (
        timeline.groupBy(key, "_period")
        .agg(F.max("_version").alias("_closing"))
        .select(
            key, "_period", F.max("_closing").over(earlier_periods).alias("_version")
        )
        .filter(F.isnotnull("_version"))
        .withColumn(time, F.col("_version")[time])
    )
    is_fact = F.isnull("_version")
    window = (
        Window.partitionBy(key, "_period")
        .orderBy(time, is_fact)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    resolved = union_by_name(timeline, carried_forward).withColumn(
        value, F.max("_version").over(window)[value]
    )
    return resolved.filter(is_fact).select(key, time, value)


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    time: str,
    value: str,
    period: int,
    most: int = MAX_COMPARED_VERSIONS,
) -> DataFrame:
    """Join each fact to the `value` of its key's latest version at or before its `time`, or null if there is none.

    Ties on time are resolved by the greatest `value`, so a struct should have its tie-breaker as the first field.
    No task sorts more than one `period` of a hot key's rows.
    """
    next_version_time = F.lead(time).over(Window.partitionBy(key).orderBy(time, value))
    return _temporal_join(
        facts,
        versions.filter(F.isnotnull(key)).select(key, time, value),
        most=most,
        reaches_of=lambda df: df.withColumns(
            {"_from": F.col(time), "_to": next_version_time - 1}
        ),
        answer=lambda fact_times, df: _resolve_asof_values(
            fact_times, df, key, time, value, period
        ),
        how="left",
    )


def _compute_dominant_ranges(
    partners: DataFrame, key: str, time: str, value: str, tolerance: int
) -> DataFrame:
    """Compute the time range in which each row has the maximum value within `tolerance`, for keys with few rows.

    All tolerance intervals have the same length, so a greater row can only trim another's at either end.
    """
    current = F.col("_own")
    current_time = F.col("_own")[time]
    prev_greater_time = F.array_max(
        F.filter("_all", lambda x: (x > current) & (x[time] <= current_time))[time]
    )
    next_greater_time = F.array_min(
        F.filter("_all", lambda x: (x > current) & (x[time] >= current_time))[time]
    )
    return (
        partners.groupBy(key)
        .agg(F.collect_list(F.struct(value, time)).alias("_all"))
        .withColumn("_own", F.explode(F.array_distinct("_all")))
        .select(
            key,
            current[value].alias(value),
            F.greatest(
                current_time - tolerance, prev_greater_time + tolerance + 1
            ).alias("_from"),
            F.least(current_time + tolerance, next_greater_time - tolerance - 1).alias(
                "_to"
            ),
        )
    )


def interval_join(
    facts: DataFrame,
    partners: DataFrame,
    key: str,
    time: str,
    value: str,
    tolerance: int,
    most: int = MAX_JOINED_PARTNERS,
) -> DataFrame:
    """Join each fact to the maximum `value` among `partners` with the same key within `tolerance` of its `time`.

    Unmatched facts are dropped. Equivalent to `join_max_within_tolerance`, for fact rows that are too wide to sort.
    """
    return _temporal_join(
        facts,
        partners.filter(F.isnotnull(key)).select(key, time, value),
        most=most,
        reaches_of=lambda df: _compute_dominant_ranges(df, key, time, value, tolerance),
        answer=lambda fact_times, df: join_max_within_tolerance(
            fact_times, df, key, time, value, tolerance
        ),
        how="inner",
    )


def join_max_within_tolerance(
    facts: DataFrame,
    candidates: DataFrame,
    key: str,
    time: str,
    value: str,
    tolerance: int,
) -> DataFrame:
    """Join each fact to the maximum `value` among `candidates` with the same key within `tolerance` of its `time`.

    Unmatched facts are dropped. To avoid generating pairs, time is split into buckets as wide as a candidate's
    tolerance interval. Each interval then covers the end of one bucket and the start of the next, so two running
    maxima per bucket resolve every fact in it.
    """
    width = 2 * tolerance + 1
    interval_start = F.col(time) - tolerance
    interval_end = F.col(time) + tolerance
    bucket = floor_to_multiple(interval_start, width)
    candidates = candidates.filter(F.isnotnull(key)).select(key, time, value)
    # At equal times, interval starts sort before facts and interval ends after, which makes both bounds inclusive.
    start_tag = F.lit(0)
    fact_tag = F.lit(1)
    end_tag = F.lit(2)
    timeline = union_by_name(
        candidates.withColumns(
            {"_block": bucket, time: interval_start, "_turn": start_tag}
        ),
        facts.withColumns(
            {"_block": floor_to_multiple(time, width), "_turn": fact_tag}
        ),
        candidates.withColumns(
            {"_block": bucket + width, time: interval_end, "_turn": end_tag}
        ),
    )
    window = Window.partitionBy(key, "_block").rowsBetween(Window.unboundedPreceding, 0)
    tag = F.col("_turn")
    forward_max = F.max(F.when(tag == start_tag, F.col(value))).over(
        window.orderBy(time, tag)
    )
    backward_max = F.max(F.when(tag == end_tag, F.col(value))).over(
        window.orderBy(F.desc(time), tag.desc())
    )
    return (
        timeline.withColumn(value, F.greatest(forward_max, backward_max))
        .filter((tag == fact_tag) & F.col(value).isNotNull())
        .select(*facts.columns, value)
    )


def anti_join_within_tolerance(
    facts: DataFrame, lookup: DataFrame, key: str, time: str, tolerance: int
) -> DataFrame:
    """Return the facts that have no `lookup` row with the same key within `tolerance` of their `time`.

    The lookup side is aggregated to its min and max time per bucket. Buckets are narrow enough that the tolerance
    intervals of those two times leave no gap, so each fact is compared with at most three summary rows.
    """
    width = 2 * tolerance + 1
    intervals = (
        lookup.groupBy(key, floor_to_multiple(time, width))
        .agg(
            (F.min(time) - tolerance).alias("_from"),
            (F.max(time) + tolerance).alias("_to"),
        )
        .select(
            F.col(key).alias("_key"),
            "_from",
            "_to",
            F.explode(
                F.sequence(floor_to_multiple("_from", width), "_to", F.lit(width))
            ).alias("_block"),
        )
    )
    join_condition = (
        (F.col(key) == F.col("_key"))
        & (floor_to_multiple(time, width) == F.col("_block"))
        & F.col(time).between(F.col("_from"), F.col("_to"))
    )
    return facts.join(intervals, join_condition, "left_anti")
