"""The `warc` data source: reads and writes web archives with one row per record.

The schema determines what is read. `payload`, `http_head` and `file` are reserved columns. Every other column is a
string or integer header field, mapped through `STANDARD_FIELDS` or by replacing underscores with hyphens.
Pushed-down filters are evaluated on each record's header, and the content block is read only if the record matches
and the schema requires it. Payloads are returned as captured, without decoding any HTTP encoding.
"""

from __future__ import annotations

import heapq
import io
import math
import operator
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from shopstream.llm.tasks import ship_package
from shopstream.llm.warc_format import END_OF_HEAD, encode_record, scan_records
from shopstream.session import qualify_path

# Maps column names to WARC header fields.
STANDARD_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
DEFAULT_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in (*STANDARD_FIELDS, "file", "http_head")),
        "content_length long",
        "payload binary",
    ]
)

_BLOCK_COLUMNS = ("http_head", "payload")
_SUFFIXES = (".warc", ".warc.gz")
_DEFAULT_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1024

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def register_warc(spark: SparkSession) -> None:
    """Register the `warc` format with the session and enable filter pushdown for Python data sources."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    # Spark resolves Python data sources through the calling thread's active session, which is unset in new threads.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)


def read_warc(
    spark: SparkSession,
    location: str,
    schema: str = DEFAULT_SCHEMA,
    predicate: Column | str = "true",
) -> DataFrame:
    """Read a WARC file, or all WARC files under a directory. Missing header fields are null.

    Conditions on header fields in `predicate` are pushed down to the reader. Downstream filters run in Spark.
    """
    register_warc(spark)
    options = {
        "pushFilters": "true",
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    records = (
        spark.read.format("warc")
        .schema(schema)
        .options(**options)
        .load(qualify_path(spark, location))
    )
    # The generator blocks further pushdown, so every scan of this DataFrame pushes the same filters.
    return records.where(predicate).select(F.inline(F.array(F.struct("*"))))


def write_warc(records: DataFrame, location: str) -> None:
    """Append gzipped WARC files to a directory, one record per row. Files are visible only after all tasks succeed."""
    register_warc(records.sparkSession)
    records.write.format("warc").mode("append").save(
        qualify_path(records.sparkSession, location)
    )


class WarcDataSource(ds.DataSource):
    """Python data source for WARC files.

    Read options: `maxPartitionBytes`, `minPartitions`, `pushFilters`. Write options: `maxFileBytes`, `level`.

    In Spark 4.1, all scans of a loaded Python source share the most recently pushed filters, which drops rows if
    a DataFrame is filtered in two ways. `pushFilters` is therefore off by default; `read_warc` enables it safely.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return DEFAULT_SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        partition_bytes = int(self.options.get("maxPartitionBytes", _DEFAULT_BYTES))
        min_partitions = int(self.options.get("minPartitions", 1))
        push_filters = self.options.get("pushFilters") == "true"
        return WarcReader(
            self.options["path"], schema, partition_bytes, min_partitions, push_filters
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are only added to; write to a new folder instead"
            )
        max_file_bytes = int(self.options.get("maxFileBytes", _DEFAULT_BYTES))
        return WarcWriter(
            self.options["path"], max_file_bytes, int(self.options.get("level", 3))
        )


def _field_name(column: str) -> str:
    return STANDARD_FIELDS.get(column) or column.replace("_", "-").title()


def _unwrap_not(predicate: ds.Filter) -> ds.Filter:
    return _unwrap_not(predicate.child) if isinstance(predicate, ds.Not) else predicate


def _evaluate_filter(predicate: ds.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, returning None for unknown."""
    if isinstance(predicate, ds.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(predicate, ds.IsNull)
    if isinstance(predicate, ds.EqualNullSafe):
        return value == predicate.value
    return (
        None
        if value is None or predicate.value is None
        else _COMPARISONS[type(predicate)](value, predicate.value)
    )


class WarcReader(ds.DataSourceReader):
    """Bin-packs whole files into balanced partitions and reads records whose headers match the pushed filters."""

    def __init__(
        self,
        location: str,
        schema: StructType,
        partition_bytes: int = _DEFAULT_BYTES,
        min_partitions: int = 1,
        push_filters: bool = True,
    ) -> None:
        self._location = location
        self._schema = to_arrow_schema(schema)
        self._push_filters = push_filters
        self._partition_bytes = partition_bytes
        self._min_partitions = min_partitions
        self._fields = {
            name: _field_name(name).lower()
            for name in schema.names
            if name not in _BLOCK_COLUMNS
        }
        self._numbers = [
            field.name for field in schema if isinstance(field.dataType, IntegralType)
        ]
        self._filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterator[ds.Filter]:
        for predicate in filters:
            leaf = _unwrap_not(predicate)
            is_supported = isinstance(
                leaf, (*_COMPARISONS, ds.IsNull, ds.IsNotNull, ds.EqualNullSafe)
            )
            if (
                self._push_filters
                and is_supported
                and leaf.attribute[0] in self._fields
            ):
                self._filters.append(predicate)
            else:
                yield predicate

    def partitions(self) -> list[ds.InputPartition]:
        files = sorted(self._list_files(), reverse=True)
        target_partitions = max(
            self._min_partitions,
            math.ceil(sum(size for size, _ in files) / self._partition_bytes),
        )
        bins: list[tuple[int, list[str]]] = [
            (0, []) for _ in range(max(min(target_partitions, len(files)), 1))
        ]
        for size, path in files:
            bin_bytes, paths = bins[0]
            paths.append(path)
            heapq.heapreplace(bins, (bin_bytes + size, paths))
        return [ds.InputPartition(paths) for _, paths in bins]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for path in partition.value:
            for row in self._read_file(path):
                rows.append(row)
                batch_bytes += _ROW_BYTES + len(row.get("payload", b""))
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self._schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _list_files(self) -> Iterator[tuple[int, str]]:
        file_system, root = FileSystem.from_uri(self._location)
        if (entry := file_system.get_file_info(root)).type == FileType.File:
            yield entry.size, entry.path
            return
        for entry in file_system.get_file_info(FileSelector(root, recursive=True)):
            if (
                entry.is_file
                and entry.path.endswith(_SUFFIXES)
                and not entry.base_name.startswith(("_", "."))
            ):
                yield entry.size, entry.path

    def _read_file(self, path: str) -> Iterator[dict]:
        file_system, _ = FileSystem.from_uri(self._location)
        needs_block = len(self._fields) < len(self._schema)
        try:
            with file_system.open_input_file(path) as file:
                for fields, read_block in scan_records(
                    io.BufferedReader(file, 1 << 16), file.size()
                ):
                    row = {
                        column: fields.get(name)
                        for column, name in self._fields.items()
                    } | {"file": path}
                    for column in self._numbers:
                        row[column] = (
                            int(row[column])
                            if (row[column] or "").removeprefix("-").isdecimal()
                            else None
                        )
                    if all(
                        _evaluate_filter(predicate, row) for predicate in self._filters
                    ):
                        yield (
                            row | _split_block(fields, read_block())
                            if needs_block
                            else row
                        )
        except (ValueError, EOFError, zlib.error) as error:
            raise ValueError(f"{path} is not a sound web archive: {error}") from error


def _split_block(fields: dict[str, str], block: bytes) -> dict:
    if not fields.get("content-type", "").startswith("application/http"):
        return {"payload": block}
    http_header, _, payload = block.partition(END_OF_HEAD)
    return {"http_head": http_header.decode("latin-1"), "payload": payload}


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes hidden staging files, then renames those from successful task attempts on commit."""

    def __init__(self, location: str, max_file_bytes: int, level: int) -> None:
        self._location = location
        self._file_bytes = max_file_bytes
        self._level = level

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        file_system, root = FileSystem.from_uri(self._location)
        file_system.create_dir(root)
        records, names = self._encode(iterator), []
        for first_record in records:
            names.append(f"{uuid.uuid4().hex}.warc.gz")
            with file_system.open_output_stream(
                f"{root}/_{names[-1]}", compression=None, buffer_size=1 << 20
            ) as file:
                file.write(first_record)
                while file.tell() < self._file_bytes and (
                    record := next(records, None)
                ):
                    file.write(record)
        return _WarcCommitMessage(names)

    def commit(self, messages: Sequence[_WarcCommitMessage | None]) -> None:
        file_system, root = FileSystem.from_uri(self._location)
        file_system.create_dir(root)
        for message in filter(None, messages):
            for name in message.names:
                file_system.move(f"{root}/_{name}", f"{root}/{name}")

    def _encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            field_names = {column: _field_name(column) for column in batch.schema.names}
            for values in zip(*batch.columns):
                row = {
                    column: value.as_py() for column, value in zip(field_names, values)
                }
                http_header = row.pop("http_head", None)
                block = row.pop("payload", None) or b""
                if http_header is not None:
                    block = http_header.encode("latin-1") + END_OF_HEAD + block
                fields = {
                    field_names[column]: value
                    for column, value in row.items()
                    if column != "file"
                }
                yield encode_record(fields, block, self._level)
