"""The CSV snapshot: the whole result as CSV with a header, replacing what was there.

Text is written exactly: outer spaces are kept (Spark's CSV writer trims them by
default), quotes are doubled as in RFC 4180, and a field with a comma is quoted. On
reading back, an empty string and NULL both come back as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.schemas import STATUS_COLUMNS
from velomart.sinks.owned import replace_output

# Options for writing and reading snapshot files, so that text survives the round trip.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def write_snapshot(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Replace the snapshot at ``path`` with the result. ``single_file`` funnels the rows
    through one task, so ask for it only for results known to be small. A folder holding
    data this library did not write is refused (see ``sinks.owned``)."""
    out = df.coalesce(1) if single_file else df
    return replace_output(df.sparkSession, path, lambda p: out.write.mode("overwrite").options(**CSV_OPTIONS).csv(p))


def write_snapshots(df: DataFrame, root: str, reads: bool = False) -> str:
    """Write the snapshots of all marts of ``df`` (``mart`` and the status columns) in one job, each to its own folder
    ``root/mart=<mart>``; with ``reads``, every read of a mart to ``read_at=<epoch micros>`` inside it."""
    folders = ["mart", "read_at"] if reads else ["mart"]
    rows = df.withColumn("read_at", F.unix_micros("read_at")) if reads else df
    out = rows.select(*folders, *STATUS_COLUMNS).hint("rebalance", *folders)
    return replace_output(df.sparkSession, root, lambda p: out.write.mode("overwrite").options(**CSV_OPTIONS).partitionBy(*folders).csv(p))


def replace_parquet(df: DataFrame, path: str) -> str:
    """Replace the Parquet output at ``path`` (ours or empty only) with the result."""
    return replace_output(df.sparkSession, path, lambda p: df.write.mode("overwrite").parquet(p))
