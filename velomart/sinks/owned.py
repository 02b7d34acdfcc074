"""Replacing an output folder only when this library wrote it.

Snapshots and stream state outputs are replaced on every run or micro-batch. Before
replacing a folder, the sink checks that the folder is absent, holds no data files
(only markers or leftovers of an interrupted write), or carries the marker file this
library leaves in every folder it writes; anything else is refused,
so a wrong path never deletes someone else's data. The marker's name starts with '_',
so readers and the data-file rule ignore it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

MARKER = "_VELOMART_OUTPUT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


class ForeignOutputError(FileExistsError):
    """The output folder holds data this library did not write."""


def may_replace(spark: SparkSession, path: str) -> bool:
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return True
    if fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, MARKER)):
        return True
    if not fs.getFileStatus(hpath).isDirectory():
        return False
    # Empty, or only markers and leftovers of an interrupted write (_temporary, .crc files).
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return all(n.startswith("_") or n.startswith(".") for n in names)


def mark(spark: SparkSession, path: str) -> None:
    fs, hpath, jvm = _fs(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(hpath, MARKER), True).close()


def replace_output(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Run ``write(path)`` (an overwrite) if the folder is ours or empty, then mark it."""
    if not may_replace(spark, path):
        raise ForeignOutputError(f"{path} holds data not written by this library; refusing to replace it")
    write(path)
    mark(spark, path)
    return path
