"""A configurable secondary sink that receives the rows each batch writes to the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from shopstream.sources.tables import BATCH_ID

_FILE_FORMATS = ("parquet", "orc", "json", "csv", "avro")
_FLAT_FORMATS = ("csv", "jdbc")


@dataclass(frozen=True)
class Sink:
    """A sink for any Spark data source. `{table}` in the location or an option value is replaced with the table name.

    File formats write to `<location>/<table>/batch_id=<n>`, which a retried batch overwrites. Other formats append,
    so the target may receive a batch twice after a restart and should upsert by the table's key.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def write(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Write a batch's inserted and updated rows. For each key, the row from the latest batch takes precedence."""
        if self.format in _FLAT_FORMATS:
            nested_columns = [
                column.name
                for column in df.schema
                if not isinstance(column.dataType, AtomicType)
            ]
            df = df.withColumns({name: F.to_json(name) for name in nested_columns})
        options = {
            name: value.replace("{table}", table)
            for name, value in self.options.items()
        }
        writer = (
            df.withColumn(BATCH_ID, F.lit(batch_id))
            .write.format(self.format)
            .options(**options)
        )
        location = self.location.replace("{table}", table)
        if self.format in _FILE_FORMATS:
            partitioned_writer = writer.partitionBy(BATCH_ID).option(
                "partitionOverwriteMode", "dynamic"
            )
            partitioned_writer.save(f"{location}/{table}", mode="overwrite")
        else:
            writer.save(location, mode="append")
