"""Date and time helpers for epoch milliseconds, independent of the system and session time zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstream.functions.numbers import floor_to_multiple, integer_divide
from shopstream.functions.values import as_column, parse_time

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
SECOND_US = 1000 * SECOND_MS
MINUTE_US = 1000 * MINUTE_MS

HOURS = tuple(f"{hour:02d}" for hour in range(24))


def arrival_ms() -> Column:
    """Return the message arrival time in epoch milliseconds, rounded down."""
    return F.unix_millis("arrival_ts")


def arrival_us() -> Column:
    """Return the message arrival time at full precision, in epoch microseconds."""
    return F.unix_micros("arrival_ts")


def time_ms(text: Column | str) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` UTC string to epoch milliseconds, or null if invalid."""
    return F.unix_millis(parse_time(text))


def wall_clock_ms(epoch_ms: Column | str, zone: str) -> Column:
    """Shift a timestamp so its UTC date and hour match the local time in `zone` (a name or an offset)."""
    if zone == "UTC":
        return as_column(epoch_ms)
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(epoch_ms), zone))


def utc_date(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(
        integer_divide(floor_to_multiple(epoch_ms, DAY_MS), DAY_MS).try_cast("int")
    )


def format_date(epoch_ms: Column | str) -> Column:
    """Format the UTC date as `yyyy-MM-dd`."""
    return utc_date(epoch_ms).cast("string")


def format_hour(epoch_ms: Column | str) -> Column:
    """Format the UTC hour as `00` to `23`."""
    return F.lpad(
        integer_divide(F.pmod(epoch_ms, F.lit(DAY_MS)), HOUR_MS).cast("string"), 2, "0"
    )


def age_in_years(birthday: Column | str, as_of_date: Column | str) -> Column:
    """Return the age on `as_of_date` in whole 365-day years. Leap days can make this exceed calendar age."""
    return integer_divide(F.datediff(as_of_date, birthday), 365).cast("int")
