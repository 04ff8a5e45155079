"""Auxiliary reports from batch jobs, such as rejected row counts or model quality metrics."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.payloads import KEEP_NULLS
from shopstream.sources.tables import PartitionedTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportStore:
    """Stores the latest version of each named report in a single table, with each row serialized as a JSON object."""

    spark: SparkSession
    path: str

    @property
    def _table(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.path, "record string, report string", "report"
        )

    def publish(self, name: str, df: DataFrame) -> None:
        """Write a report, overwriting its previous version."""
        records_df = df.select(F.to_json(F.struct("*"), KEEP_NULLS).alias("record"))
        # A null placeholder record ensures that an empty report still overwrites the previous version.
        placeholder_df = self.spark.range(1).select(F.lit(None).alias("record"))
        self._table.replace_partitions(
            records_df.union(placeholder_df).withColumn("report", F.lit(name))
        )
        logger.info("Published report %s under %s", name, self.path)

    def read(self, name: str) -> DataFrame:
        """Read a report's rows as JSON strings in the `record` column."""
        return self._table.read([name]).select("record").dropna()
