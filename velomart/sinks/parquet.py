"""Parquet outputs: quarantine lists, histories and metric tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from velomart.session import path_exists, run_folder


def append_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Append the rows as new Parquet files, partitioned by the given columns."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_new_parquet(df: DataFrame, path: str, keys: Sequence[str]) -> str:
    """Append the rows whose ``keys`` (never NULL) the table does not hold yet, so that a rerun adds nothing twice."""
    if path_exists(df.sparkSession, path):
        df = df.join(df.sparkSession.read.schema(df.schema).parquet(path).select(*keys), list(keys), "left_anti")
    return append_parquet(df, path)


def materialized(df: DataFrame, job: str) -> DataFrame:
    """The rows written to the shared work folder and read back, so that later steps start from a table of known size
    that outlives lost executors."""
    path = f"{run_folder(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
