"""Timestamp, route and parse the app logs posted to the collector into typed launches and actions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.clock import (
    arrival_ms,
    format_date,
    format_hour,
    wall_clock_ms,
)
from shopstream.functions.payloads import parse_object, with_number_member
from shopstream.operators.validation import (
    MALFORMED_REASON,
    to_quarantine_rows,
    rejection_reason,
)
from shopstream.schemas import (
    ACTION_FIELDS,
    DEAD_LETTER_TOPICS,
    LAUNCH_FIELDS,
    TOPICS,
    string_columns_ddl,
)

LAUNCH_TYPE = "startup"

_DEVICE_COLUMNS = ("mid", "uid", "appid", "area", "os", "ch", "log_type")
_TIME_COLUMNS = ("log_date", "log_hour", "ts")
LAUNCH_COLUMNS = ("seq", *_DEVICE_COLUMNS, "vs", *_TIME_COLUMNS)
ACTION_COLUMNS = (
    "seq",
    *_DEVICE_COLUMNS,
    "evid",
    "pgid",
    "npgid",
    "itemid",
    *_TIME_COLUMNS,
)

_ALL_FIELDS = tuple(dict.fromkeys(LAUNCH_FIELDS + ACTION_FIELDS))


def _json_key(field: str) -> str:
    return "type" if field == "log_type" else field


def _field_columns(fields: Sequence[str]) -> list[Column]:
    return [F.col("log")[_json_key(field)].alias(field) for field in fields]


def is_launch() -> Column:
    """Check whether the log type is exactly 'startup'. Any other type, including null, is an action."""
    return F.col("log_type").eqNullSafe(LAUNCH_TYPE)


def with_log_time(logs: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add `log_date` and `log_hour`, derived from `ts` in the given time zone."""
    local_time_ms = wall_clock_ms("ts", time_zone)
    return logs.withColumns(
        {"log_date": format_date(local_time_ms), "log_hour": format_hour(local_time_ms)}
    )


def stamp_logs(posts: DataFrame) -> DataFrame:
    """Add `message`, the single-line payload with `ts` set to the arrival time, since client clocks are unreliable.

    Also adds `log_type`, `ts` and the arrival date `dt`. If the payload is not a JSON object, only `dt` is populated.
    """
    is_well_formed = F.col("log").isNotNull()
    return posts.withColumn("log", parse_object("payload", "type string")).select(
        *posts.columns,
        *_field_columns(["log_type"]),
        format_date(arrival_ms()).alias("dt"),
        F.when(is_well_formed, arrival_ms()).alias("ts"),
        F.when(is_well_formed, with_number_member("payload", "ts", arrival_ms())).alias(
            "message"
        ),
    )


def route_logs(stamped_logs: DataFrame) -> DataFrame:
    """Build topic messages from timestamped logs. Malformed payloads go to the dead-letter topic unchanged."""
    topic = (
        F.when(F.col("ts").isNull(), DEAD_LETTER_TOPICS["raw_logs"])
        .when(is_launch(), TOPICS["startup_log"])
        .otherwise(TOPICS["event_log"])
    )
    value = F.coalesce("message", "payload")
    return stamped_logs.select(
        "seq",
        F.lit(0).alias("pos"),
        "arrival_ts",
        value.alias("value"),
        topic.alias("topic"),
    )


def decode_stamped_logs(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace the `value` of timestamped log messages with the given string fields and `ts`."""
    schema = string_columns_ddl([*map(_json_key, fields), "ts"])
    envelope_cols = [name for name in messages.columns if name != "value"]
    return messages.withColumn("log", parse_object("value", schema)).select(
        *envelope_cols,
        *_field_columns(fields),
        F.col("log.ts").try_cast("bigint").alias("ts"),
    )


def decode_posts(posts: DataFrame) -> DataFrame:
    """Parse all launch and action fields as strings and set `ts` to the arrival time.

    Posts that are malformed or lack a device ID get a rejection `reason`. Only rejected posts keep their `payload`.
    """
    schema = string_columns_ddl(map(_json_key, _ALL_FIELDS))
    reason = F.when(F.isnull("log"), MALFORMED_REASON).otherwise(
        rejection_reason("event_log")
    )
    return (
        posts.withColumn("log", parse_object("payload", schema))
        .select("*", *_field_columns(_ALL_FIELDS), arrival_ms().alias("ts"))
        .withColumn("reason", reason)
        .withColumn("payload", F.when(F.isnotnull("reason"), F.col("payload")))
        .drop("log")
    )


def extract_launches(decoded_posts: DataFrame) -> DataFrame:
    """Extract valid launches from decoded posts."""
    return with_log_time(decoded_posts.filter(F.isnull("reason") & is_launch())).select(
        *LAUNCH_COLUMNS
    )


def extract_actions(decoded_posts: DataFrame) -> DataFrame:
    """Extract valid actions from decoded posts."""
    return with_log_time(
        decoded_posts.filter(F.isnull("reason") & ~is_launch())
    ).select(*ACTION_COLUMNS)


def quarantine_rejected_posts(decoded_posts: DataFrame) -> DataFrame:
    """Build quarantine rows for rejected posts, preserving their original payloads."""
    return to_quarantine_rows(
        decoded_posts.filter(F.isnotnull("reason")),
        "raw_logs",
        F.col("reason"),
        F.col("payload"),
    )
