"""Field validation and parsing. Parsers return null for invalid input instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstream.schemas import MONEY_TYPE

MAX_VALID_TS = 4_102_444_799_999  # The last millisecond of 2099.
UNKNOWN = "unknown"

_AMOUNT = r"-?[0-9]{1,14}(\.[0-9]{1,2})?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = _DATE + r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_UNITS = r"[0-9]{1,6}"


def as_column(value: Column | str) -> Column:
    """Return a Column given either a Column or a column name, as Spark's built-in functions accept."""
    return F.col(value) if isinstance(value, str) else value


def full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`. Unlike `$`, this rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def non_empty(text: Column | str) -> Column:
    """Check that a string is neither null nor empty. This predicate can be pushed down to Parquet scans."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null so that aggregates skip them."""
    return F.when(as_column(text) != "", as_column(text))


def or_unknown(text: Column | str) -> Column:
    """Replace null or empty strings with 'unknown'."""
    return F.coalesce(empty_to_null(text), F.lit(UNKNOWN))


def valid_ts(ts: Column | str) -> Column:
    """Check that an epoch millisecond timestamp falls in the years 1970 through 2099."""
    ts = as_column(ts)
    return ts.isNotNull() & ts.between(0, MAX_VALID_TS)


def valid_amount(text: Column | str) -> Column:
    """Check that a string is a plain number with at most two decimal places."""
    return as_column(text).isNotNull() & full_match(text, _AMOUNT)


def parse_amount(text: Column | str) -> Column:
    """Parse a monetary amount as an exact decimal, so that sums do not depend on row order."""
    return F.when(valid_amount(text), as_column(text).try_cast(MONEY_TYPE))


def parse_time(text: Column | str) -> Column:
    """Parse a strict `yyyy-MM-dd HH:mm:ss` string as a UTC timestamp, regardless of the session time zone."""
    return F.when(
        full_match(text, _TIME), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def parse_date(text: Column | str) -> Column:
    """Parse a strict `yyyy-MM-dd` string as a date."""
    return F.when(full_match(text, _DATE), as_column(text).try_cast("date"))


def parse_units(text: Column | str) -> Column:
    """Parse a quantity as a positive integer of at most six digits."""
    units = as_column(text).try_cast("int")
    return F.when(full_match(text, _UNITS) & (units > 0), units)
