"""Directory listing and read utilities for any file system that Spark supports."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaClass
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Streams process a file backlog in micro-batches of this size, each committed separately.
BACKLOG_STEP_BYTES = 256 * 1024**3


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    """Resolve a Java class in one Py4J call; chained attribute access costs a failed lookup per package."""
    return getattr(spark._jvm, name)


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = _java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a single file."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def ensure_directory(spark: SparkSession, location: str) -> None:
    """Create a directory if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def list_partition_values(spark: SparkSession, location: str, column: str) -> list[str]:
    """Return the sorted values of the `column=value` partitions directly under a location, without listing their files."""
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return []
    # Fetch the paths as one `{path,path}` string, since a Py4J call per entry takes longer than the listing itself.
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(path)
    )
    listing = _java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return sorted(re.findall(rf"/{column}=([^/,}}]+)[,}}]", listing))


def read_partitions(
    spark: SparkSession, location: str, schema: StructType, folders: list[str]
) -> DataFrame:
    """Read the given partition directories, which must exist. No other partition is listed or opened."""
    if not folders:
        return create_empty_df(spark, schema)
    paths = [f"{location}/{folder}" for folder in folders]
    return (
        spark.read.schema(schema)
        .option("basePath", location)
        .parquet(*paths)
        .select(*schema.names)
    )


def read_file_stream(
    spark: SparkSession,
    schema: StructType | str,
    location: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files from a location, limiting each micro-batch by size or file count."""
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        return reader.option("maxFilesPerTrigger", max_files_per_batch).parquet(
            location
        )
    return reader.option("maxBytesPerTrigger", BACKLOG_STEP_BYTES).parquet(location)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that joins with it are optimized away."""
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )
