"""A small table that a stream keeps from one micro-batch to the next.

Batches write it by turns to two folders, so a batch that is repeated after a failure starts from what the batch
before it left, and no restart loses or doubles anything.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from velomart.sinks.snapshot import replace_parquet


@dataclass(frozen=True)
class KeptTable:
    """``root`` must belong to one stream and live and die with its checkpoint."""

    root: str
    schema: str

    def _path(self, batch_id: int) -> str:
        return f"{self.root}/{'even' if batch_id % 2 == 0 else 'odd'}"

    def after(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The table as this batch left it; empty before the first one."""
        return spark.read.schema(self.schema).parquet(self._path(batch_id)) if batch_id >= 0 else spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write the table of this batch and return it as read back."""
        replace_parquet(rows, self._path(batch_id))
        return self.after(rows.sparkSession, batch_id)
