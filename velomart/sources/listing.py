"""Listing output folders: one row per data file, without reading file contents.

Spark's ``binaryFile`` source lists files recursively and skips hidden files (names
starting with '_' or '.', such as ``_SUCCESS`` markers and checksum files); selecting
only the path, modification time and length means no file is opened.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.session import path_exists


def list_data_files(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """``dataset`` (the file's folder), ``path``, ``modification_time`` and ``size`` of every
    data file under the existing ``roots``."""
    present = [r for r in roots if path_exists(spark, r)]
    schema = "dataset string, path string, modification_time timestamp, size long"
    if not present:
        return spark.createDataFrame([], schema)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(present)
    path = F.regexp_replace(F.col("path"), r"^file:(//)?", "")
    return files.select(
        F.regexp_replace(path, r"/[^/]*$", "").alias("dataset"),
        path.alias("path"),
        F.col("modificationTime").alias("modification_time"),
        F.col("length").alias("size"),
    )
