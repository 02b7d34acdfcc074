"""Content checks of a published snapshot: non-empty, no duplicated station ids,
coordinates as plain decimal text.

The report is one scan: rows are grouped by station id with conditional counts, then
the groups are folded into one row per snapshot. NULL ids never count as duplicates,
and a missing column is an error rather than a failed check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.functions.text import DECIMAL_TEXT_PATTERN, is_plain_decimal

REQUIRED_COLUMNS = ("station_id", "latitude", "longitude")


class MissingColumnError(ValueError):
    """The snapshot lacks a column the content check needs."""


def require_columns(df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"snapshot lacks column(s): {', '.join(missing)}")


def duplicate_ids(df: DataFrame, keys: Sequence[str] = (), key: str = "station_id", threshold: int = 1) -> DataFrame:
    """Non-NULL ids on more than ``threshold`` rows, with their row count (``total``)."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(*keys, key)
        .agg(F.count(F.lit(1)).alias("total"))
        .where(F.col("total") > threshold)
    )


def invalid_count(df: DataFrame, column: str, keys: Sequence[str] = (), pattern: str = DECIMAL_TEXT_PATTERN) -> DataFrame:
    """Rows whose ``column`` is not plain decimal text, NULL included."""
    return df.groupBy(*keys).agg(F.count_if(~is_plain_decimal(column, pattern)).alias("invalid"))


def is_empty(df: DataFrame) -> DataFrame:
    """One row: whether the dataset has no rows (reads at most one row)."""
    return df.limit(1).agg((F.count(F.lit(1)) == 0).alias("is_empty"))


def content_report(df: DataFrame, keys: Sequence[str] = (), pattern: str = DECIMAL_TEXT_PATTERN) -> DataFrame:
    """Per snapshot (``keys``): row_count, duplicate_ids, invalid_latitudes, invalid_longitudes, is_valid."""
    require_columns(df)
    per_id = df.groupBy(*keys, "station_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(~is_plain_decimal("latitude", pattern)).alias("_bad_lat"),
        F.count_if(~is_plain_decimal("longitude", pattern)).alias("_bad_lon"),
    )
    zero = F.lit(0).cast("long")
    report = per_id.groupBy(*keys).agg(
        F.coalesce(F.sum("_n"), zero).cast("long").alias("row_count"),
        F.count_if(F.col("station_id").isNotNull() & (F.col("_n") > 1)).alias("duplicate_ids"),
        F.coalesce(F.sum("_bad_lat"), zero).cast("long").alias("invalid_latitudes"),
        F.coalesce(F.sum("_bad_lon"), zero).cast("long").alias("invalid_longitudes"),
    )
    valid = (
        (F.col("row_count") > 0)
        & (F.col("duplicate_ids") == 0)
        & (F.col("invalid_latitudes") == 0)
        & (F.col("invalid_longitudes") == 0)
    )
    return report.withColumn("is_valid", valid)
