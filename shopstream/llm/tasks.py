"""Utilities for Python worker tasks: package distribution, Arrow batch processing and shared file system access."""

from __future__ import annotations

import functools
import io
import posixpath
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import shopstream
from shopstream.session import qualify_path, new_scratch_path

SLICE_BYTES = 1 << 20

_MAX_TASKS = 200_000

# Task output: one sequence of values per column, in schema order.
Columns = Iterable[Iterable]


@functools.cache
def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the session's Python workers so they can import it without installing it."""
    package_dir = Path(shopstream.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    location = qualify_path(spark, new_scratch_path(spark, package_dir.name) + ".zip")
    with create_file(location) as file:
        file.write(buffer.getvalue())
    spark.sparkContext.addPyFile(location)


def create_file(uri: str) -> BinaryIO:
    """Open a file for writing, creating its parent directory if needed."""
    file_system, path = FileSystem.from_uri(uri)
    file_system.create_dir(posixpath.dirname(path))
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a text column into slices of about `target_bytes` bytes to keep intermediate arrays small."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 64
    _, starts = np.unique((np.cumsum(sizes) - sizes) // target_bytes, return_index=True)
    return map(slice, starts, [*starts[1:], len(texts)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into smaller batches with about `target_bytes` bytes of `text` each."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], target_bytes)
    )


def _make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            (
                values.cast(field.type)
                if isinstance(values, pa.Array)
                else pa.array(values, field.type)
            )
            for values, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    return to_batch


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition."""
    ship_package(df.sparkSession)
    to_batch = _make_batch_builder(schema)
    return df.mapInArrow(lambda batches: map(to_batch, func(batches)), schema)


def map_work_items(
    work_items: DataFrame,
    n_tasks: int,
    func: Callable[[Iterator[dict]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Distribute small rows that reference large inputs, such as manifest entries, across about `n_tasks` tasks.

    Spark estimates the output to be as small as `work_items`. The merge hint prevents a broadcast join based on
    that underestimate.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        return func(row for batch in batches for row in batch.to_pylist())

    return map_partitions(
        work_items.repartition(min(max(n_tasks, 1), _MAX_TASKS)),
        process_partition,
        schema,
    ).hint("merge")


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Group by `key` and apply `func` to each group as one batch. The caller must ensure group sizes are bounded."""
    ship_package(df.sparkSession)
    to_batch = _make_batch_builder(schema)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(to_batch(func(pa.concat_batches(group.to_batches())))),
        schema,
    )


def make_text_udf(
    spark: SparkSession, func: Callable[..., Columns], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct per row. `func` receives slices of the input columns, text first."""
    ship_package(spark)
    to_batch = _make_batch_builder(schema)

    def evaluate(*columns: pa.Array) -> pa.Array:
        batches = [
            to_batch(func(*(values[row_slice] for values in columns)))
            for row_slice in iter_slices(columns[0])
        ]
        return pa.concat_batches(batches).to_struct_array()

    return F.arrow_udf(evaluate, schema)
