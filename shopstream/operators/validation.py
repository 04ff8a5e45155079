"""Validation rules that determine whether a topic message is accepted or quarantined."""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.text import mask_phone
from shopstream.functions.values import non_empty, parse_time, valid_amount, valid_ts
from shopstream.operators.relational.joins import union_by_name

VALIDATED_FEEDS = (
    "startup_log",
    "event_log",
    "order_info",
    "order_detail",
    "user_info",
)
QUARANTINE_SCHEMA = "seq bigint, pos int, arrival_ts timestamp, reason string, record string, source string"
MALFORMED_REASON = "malformed"

# Rows from the same CDC entry share a `seq`; `pos` identifies and orders them within the entry.
FEED_ORDER = ("seq", "pos")


def _get_validation_rules(feed: str) -> dict[str, Column]:
    """Return a feed's validation predicates, keyed by rejection reason, in order of precedence."""
    match feed:
        case "startup_log" | "event_log":
            return {"bad_key": non_empty("mid"), "bad_time": valid_ts("ts")}
        case "order_info":
            return {
                "bad_key": non_empty("id"),
                "bad_time": parse_time("create_time").isNotNull(),
                "bad_amount": valid_amount("total_amount"),
            }
        case "order_detail":
            return {
                "bad_key": non_empty("id") & non_empty("order_id"),
                "bad_amount": valid_amount("order_price"),
            }
        case "user_info":
            return {"bad_key": non_empty("id")}
    raise ValueError(
        f"no checks are defined for {feed!r}; choose one of {', '.join(VALIDATED_FEEDS)}"
    )


def rejection_reason(feed: str) -> Column:
    """Return the reason for the first rule a row fails, or null if the row is valid."""
    return F.coalesce(
        *(
            F.when(~is_valid, reason)
            for reason, is_valid in _get_validation_rules(feed).items()
        )
    )


def with_default_pos(df: DataFrame) -> DataFrame:
    """Default a missing `pos` column to 0, for feeds with one row per `seq`."""
    return df if "pos" in df.columns else df.withColumn("pos", F.lit(0))


def accepted(df: DataFrame, feed: str) -> DataFrame:
    """Return the rows that pass all of the feed's validation rules."""
    return df.filter(
        functools.reduce(operator.and_, _get_validation_rules(feed).values())
    )


def to_quarantine_rows(
    df: DataFrame, feed: str, reason: Column, record: Column
) -> DataFrame:
    """Project rows to `QUARANTINE_SCHEMA`."""
    return with_default_pos(df).select(
        *FEED_ORDER,
        "arrival_ts",
        reason.alias("reason"),
        record.alias("record"),
        F.lit(feed).alias("source"),
    )


def quarantine_malformed_rows(df: DataFrame, feed: str, payload_col: str) -> DataFrame:
    """Build quarantine rows for unparseable messages, preserving the raw payload."""
    return to_quarantine_rows(df, feed, F.lit(MALFORMED_REASON), F.col(payload_col))


def quarantine_invalid_rows(df: DataFrame, feed: str) -> DataFrame:
    """Return invalid rows with their rejection reason and fields as JSON. Phone numbers are masked here too."""
    fields = [
        mask_phone(name).alias(name) if name == "consignee_tel" else name
        for name in df.columns
        if name not in (*FEED_ORDER, "arrival_ts")
    ]
    candidates = to_quarantine_rows(
        df, feed, rejection_reason(feed), F.to_json(F.struct(*fields))
    )
    return candidates.filter(F.col("reason").isNotNull())


def deduplicate_messages(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per distinct message, with its `source`. Only invalid ones keep the full record, in `refused`."""
    messages = []
    for feed, df in feeds.items():
        rejected_record = F.when(
            rejection_reason(feed).isNotNull(), F.struct("*")
        ).alias("refused")
        messages.append(
            with_default_pos(df)
            .select(*FEED_ORDER, rejected_record)
            .distinct()
            .withColumn("source", F.lit(feed))
        )
    return union_by_name(*messages)


def compute_validation_counts(
    accepted_counts: Mapping[str, int], rejected: DataFrame
) -> DataFrame:
    """Return each feed's accepted count and its number of distinct messages in `rejected`."""
    counts = [
        F.struct(
            F.lit(feed).alias("source"),
            F.lit(accepted_count).cast("bigint").alias("accepted"),
            F.count_if(F.col("source") == feed).alias("rejected"),
        )
        for feed, accepted_count in accepted_counts.items()
    ]
    return (
        rejected.select("source", *FEED_ORDER)
        .distinct()
        .select(F.inline(F.array(*counts)))
    )
