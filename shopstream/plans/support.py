"""Shared query helpers: scratch warehouses, export formatting and default parameters."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType

from shopstream.session import new_scratch_path
from shopstream.sources.inputs import InputFolder
from shopstream.sources.warehouse import Warehouse

# Defaults for single-day and keyword search queries.
DEFAULT_DAY = date(2024, 1, 15)
DEFAULT_KEYWORD = "手机"

SHOP_TIMEZONE = "+08:00"

# Arrival time cutoff for the first load in incremental load queries.
DEFAULT_LOAD_CUTOFF = datetime(2024, 1, 15, 12, tzinfo=UTC)


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse under the shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def run(
    job: Callable[..., object],
    spark: SparkSession,
    source: str | InputFolder,
    **options,
) -> Warehouse:
    """Run a job over its full input, writing to a new warehouse, and return that warehouse."""
    warehouse = new_warehouse(spark)
    job(spark, source, warehouse.root, **options)
    return warehouse


def format_for_export(df: DataFrame) -> DataFrame:
    """Convert decimal columns to doubles and arrays to comma-separated strings so any client can display them."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
        | {name: F.array_join(name, ",") for name in array_columns}
    )
