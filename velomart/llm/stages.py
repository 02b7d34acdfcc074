"""Cutting a job into stages at tables in the shared work folder, and rows into batches for Python."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velomart.session import run_folder

# Spark counts rows by default. An executor holds a batch several times over for each task, so long texts took
# hundreds of megabytes outside its heap.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Let this session pass rows to Python functions in batches of about ``BATCH_BYTES`` at most, however long their
    texts are. A limit that the session already has is kept."""
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, str(BATCH_BYTES))


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared checkpoint folder and read it back.

    Later stages then depend on files that every executor reaches and not on shuffle data of an
    executor that may be lost, are computed once, and are planned with a known size. Without
    ``compression`` the session's codec is used.
    """
    bound_batches(df.sparkSession)
    path = f"{run_folder(df.sparkSession, name)}/rows"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
