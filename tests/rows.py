"""Input row builders. All names, phone numbers and addresses in the tests are synthetic."""

from __future__ import annotations

import itertools
import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from shopstream.schemas import INPUT_SCHEMAS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_next_seq = itertools.count(1)

TimestampLike = str | float | datetime


def to_utc_datetime(timestamp: TimestampLike) -> datetime:
    """Convert an ISO string or epoch seconds to a UTC datetime. Datetimes are returned unchanged."""
    if isinstance(timestamp, str):
        return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)
    return (
        timestamp
        if isinstance(timestamp, datetime)
        else EPOCH + timedelta(seconds=timestamp)
    )


def to_epoch_millis(timestamp: TimestampLike) -> int:
    return (to_utc_datetime(timestamp) - EPOCH) // timedelta(milliseconds=1)


def time_text(timestamp: TimestampLike) -> str:
    return to_utc_datetime(timestamp).strftime("%Y-%m-%d %H:%M:%S")


def _make_message(timestamp: TimestampLike, **fields) -> dict:
    """Build a message row with a monotonically increasing `seq`."""
    return {"seq": next(_next_seq), "arrival_ts": to_utc_datetime(timestamp)} | fields


def launch(mid: str | None, timestamp: TimestampLike, **fields) -> dict:
    return (
        _make_message(
            timestamp, log_type="startup", mid=mid, ts=to_epoch_millis(timestamp)
        )
        | fields
    )


def action(
    mid: str | None,
    timestamp: TimestampLike,
    evid: str | None,
    uid: str | None = None,
    **fields,
) -> dict:
    return (
        _make_message(
            timestamp,
            log_type="event",
            mid=mid,
            ts=to_epoch_millis(timestamp),
            evid=evid,
            uid=uid,
        )
        | fields
    )


def order(order_id: str | None, timestamp: TimestampLike, **fields) -> dict:
    return (
        _make_message(
            timestamp,
            id=order_id,
            user_id="u",
            total_amount="10.00",
            create_time=time_text(timestamp),
        )
        | fields
    )


def line(
    line_id: str | None, order_id: str | None, timestamp: TimestampLike, **fields
) -> dict:
    return (
        _make_message(
            timestamp,
            id=line_id,
            order_id=order_id,
            order_price="10.00",
            sku_id="s",
            sku_num="1",
        )
        | fields
    )


def user(user_id: str | None, timestamp: TimestampLike, **fields) -> dict:
    return _make_message(timestamp, id=user_id) | fields


def post(timestamp: TimestampLike, payload: str | None) -> dict:
    return _make_message(timestamp, payload=payload)


def change(
    timestamp: TimestampLike, table: str, change_type: str, *row_images: Mapping
) -> dict:
    """Build a CDC entry from the given row images, dropping their `seq` and `arrival_ts` envelope fields."""
    data = [
        {
            name: value
            for name, value in image.items()
            if name not in ("seq", "arrival_ts")
        }
        for image in row_images
    ]
    return post(
        timestamp,
        json.dumps(
            {"entry_type": "ROWDATA", "table": table, "type": change_type, "data": data}
        ),
    )


def append_input_files(input_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each given input table, and initialize other missing tables with an empty file."""
    for table_name, schema_ddl in INPUT_SCHEMAS.items():
        table_dir = input_dir / f"{table_name}.parquet"
        if table_name in tables or not table_dir.exists():
            schema = pa.schema(
                (field, _ARROW_TYPES[dtype])
                for field, dtype in map(str.split, schema_ddl.split(","))
            )
            table_dir.mkdir(parents=True, exist_ok=True)
            # Write to a hidden file and then rename it, since a streaming job may be watching the directory.
            temp_path = table_dir / f".{uuid.uuid4().hex}.parquet"
            pq.write_table(
                pa.Table.from_pylist(list(tables.get(table_name, ())), schema),
                temp_path,
            )
            temp_path.rename(table_dir / temp_path.name[1:])
    return str(input_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (all by default) as sorted tuples, or as scalars if exactly one is given."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows
