"""Parse the shop database's change data capture (CDC) entries into one row per changed record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.payloads import (
    is_object_of_strings,
    may_contain_string,
    parse_object,
)
from shopstream.operators.validation import quarantine_malformed_rows
from shopstream.schemas import (
    DEAD_LETTER_TOPICS,
    LINE_FIELDS,
    ORDER_FIELDS,
    TOPICS,
    USER_FIELDS,
    string_columns_ddl,
)

TABLE_FIELDS = {
    "order_info": ORDER_FIELDS,
    "order_detail": LINE_FIELDS,
    "user_info": USER_FIELDS,
}
_ALL_TABLE_FIELDS = tuple(dict.fromkeys(ORDER_FIELDS + LINE_FIELDS + USER_FIELDS))

# Change types published to each table's topic.
PUBLISHED_CHANGES = {
    "order_info": ("INSERT",),
    "order_detail": ("INSERT",),
    "user_info": ("INSERT", "UPDATE"),
}

# Row images stay JSON strings, so that only those of a requested table are parsed into fields.
_ENTRY_SCHEMA = "entry_type string, table string, type string, data array<string>"
_HEADER_FIELDS = ("entry_type", "table", "type")


def _has_expected_types() -> Column:
    """Check that the non-null headers of a parsed `entry` were JSON strings and its non-null images were objects.

    Parsing as text makes a number indistinguishable from a string, and a JSON-encoded string from the object it
    encodes. The few payloads that may be ambiguous are parsed again with their types preserved.
    """
    is_ambiguous = F.col("payload").contains('"{') | F.col("payload").contains("\\u007")
    is_ambiguous |= F.concat_ws(
        " ", F.lit(""), *(f"entry.{name}" for name in _HEADER_FIELDS)
    ).rlike(r" ([-\d{\[]|true|false)")

    def matches_schema(typed_entry: Column) -> Column:
        header_types = F.array_compact(
            F.array(
                *(F.schema_of_variant(typed_entry[name]) for name in _HEADER_FIELDS)
            )
        )
        return typed_entry.unreadable.isNull() & F.forall(
            header_types, lambda dtype: dtype.isin("STRING", "VOID")
        )

    header_ddl = ", ".join(f"{name} variant" for name in _HEADER_FIELDS)
    schema = f"{header_ddl}, data array<struct<id: string>>, unreadable string"
    typed_entry = F.from_json(
        "payload", schema, {"columnNameOfCorruptRecord": "unreadable"}
    )
    return F.when(
        is_ambiguous, F.forall(F.array(typed_entry), matches_schema)
    ).otherwise(True)


def parse_entries(change_log: DataFrame) -> DataFrame:
    """Add `entry_type`, `table`, `type`, `data` (row images as JSON strings) and `well_formed`.

    An entry is well formed if it is a single JSON object whose headers are strings and whose images are objects
    of strings. Any of these values may be null.
    """
    has_flat_images = F.forall("entry.data", is_object_of_strings)
    well_formed = (
        F.col("entry").isNotNull()
        & F.coalesce(has_flat_images, F.lit(True))
        & _has_expected_types()
    )
    return change_log.withColumn(
        "entry", parse_object("payload", _ENTRY_SCHEMA)
    ).select(*change_log.columns, "entry.*", well_formed.alias("well_formed"))


def quarantine_malformed_entries(entries: DataFrame) -> DataFrame:
    """Return quarantine rows for malformed entries, preserving their raw payloads."""
    return quarantine_malformed_rows(
        entries.filter(~F.col("well_formed")), "change_log", "payload"
    )


def _is_row_change() -> Column:
    return (F.col("entry_type") == "ROWDATA") & (F.array_size("data") > 0)


def _is_table_change(table: str, change_types: Sequence[str]) -> Column:
    return (F.col("table") == table) & F.col("type").isin(*change_types)


def filter_row_changes(entries: DataFrame) -> DataFrame:
    """Keep well-formed entries that change at least one row, dropping transaction markers, heartbeats and DDL."""
    return entries.filter(_is_row_change() & F.col("well_formed"))


def flatten_changes(entries: DataFrame) -> DataFrame:
    """Explode entries to one row per changed record: `seq`, `arrival_ts`, `table`, `type`, `pos` and JSON `value`."""
    return filter_row_changes(entries).select(
        "seq", "arrival_ts", "table", "type", F.posexplode("data").alias("pos", "value")
    )


def route_changes(entries: DataFrame) -> DataFrame:
    """Build one topic message per row of a published change and one dead-letter message per malformed entry."""
    table_topic = F.coalesce(
        *(
            F.when(_is_table_change(table, change_types), TOPICS[table])
            for table, change_types in PUBLISHED_CHANGES.items()
        )
    )
    dead_letter_topic = DEAD_LETTER_TOPICS["change_log"]
    topic = F.when(~F.col("well_formed"), dead_letter_topic).when(
        _is_row_change(), table_topic
    )
    values = F.when(F.col("topic") == dead_letter_topic, F.array("payload")).when(
        F.isnotnull("topic"), F.col("data")
    )
    return entries.withColumn("topic", topic).select(
        "seq", F.posexplode(values).alias("pos", "value"), "arrival_ts", "topic"
    )


def decode_row_images(
    messages: DataFrame, fields: Sequence[str] = _ALL_TABLE_FIELDS
) -> DataFrame:
    """Replace each message's JSON `value` with the given fields as string columns; missing fields are null."""
    envelope_columns = [name for name in messages.columns if name != "value"]
    return messages.withColumn(
        "image", parse_object("value", string_columns_ddl(fields))
    ).select(*envelope_columns, "image.*")


def extract_table_changes(
    entries: DataFrame,
    table: str,
    change_types: Sequence[str] | None = None,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Return the changed rows of one table, with `seq`, `pos`, `arrival_ts` and the change `type`.

    Defaults to the change types published to the table's topic and all of the table's fields.
    """
    table_entries = entries.filter(
        may_contain_string("payload", table)
        & _is_table_change(table, change_types or PUBLISHED_CHANGES[table])
    )
    return decode_row_images(
        flatten_changes(table_entries).drop("table"), fields or TABLE_FIELDS[table]
    )
