"""User account versions and their validity ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators.relational.ranking import (
    first_per_key,
    with_position_and_neighbours,
    last_per_key,
)
from shopstream.operators.validation import FEED_ORDER, accepted, with_default_pos
from shopstream.schemas import USER_FIELDS


def clean_users(user_info: DataFrame) -> DataFrame:
    """Return all account versions with a non-empty id. Other fields are not validated."""
    return with_default_pos(accepted(user_info, "user_info")).select(
        *USER_FIELDS, *FEED_ORDER, "arrival_ts"
    )


def get_latest_users(users: DataFrame) -> DataFrame:
    """Return the latest version of each account by feed order."""
    return last_per_key(users, ["id"], FEED_ORDER)


def get_earliest_users(users: DataFrame) -> DataFrame:
    """Return the earliest version of each account by arrival time."""
    return first_per_key(users, ["id"], ["arrival_ts", *FEED_ORDER])


def build_validity_ranges(users: DataFrame) -> DataFrame:
    """Build numbered SCD Type 2 versions valid over [`valid_from`, `valid_to`). `valid_to` is null for the latest.

    If several versions share an arrival time, only the last in feed order is kept.
    """
    versions = last_per_key(users, ["id", "arrival_ts"], FEED_ORDER).drop(*FEED_ORDER)
    return with_position_and_neighbours(versions, ["id"], ["arrival_ts"]).select(
        "id",
        (F.col("rows_before") + 1).cast("int").alias("version"),
        F.col("arrival_ts").alias("valid_from"),
        F.col("next.arrival_ts").alias("valid_to"),
        *(name for name in USER_FIELDS if name != "id"),
    )
