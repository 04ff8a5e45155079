"""Text archive of timestamped logs, with one message per line, partitioned by arrival date."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shopstream.functions.clock import arrival_ms, format_date
from shopstream.sources.folders import create_empty_df, list_partition_values


@dataclass(frozen=True)
class LogArchive:
    """A JSON Lines archive partitioned as `<path>/dt=<day>`."""

    spark: SparkSession
    path: str

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends topic messages to the archive."""
        lines = messages.select("value", format_date(arrival_ms()).alias("dt"))
        return (
            lines.writeStream.format("text").partitionBy("dt").option("path", self.path)
        )

    def read(self, day: str | None = None) -> DataFrame:
        """Read the archived lines (`value`, `dt`). If `day` is given, all other partitions are pruned.

        Files are listed from the file sink's metadata log, which excludes output from failed attempts.
        """
        schema = StructType.fromDDL("value string, dt string")
        if not list_partition_values(self.spark, self.path, "dt"):
            return create_empty_df(self.spark, schema)
        lines = self.spark.read.schema(schema).text(self.path)
        return lines if day is None else lines.filter(F.col("dt") == day)
