"""Jobs over published snapshots as they were read back (``snapshot_rows``): content
checks, the served typed table and its dashboard queries, and the progress canary.

A mart's *current* content is its rows at its latest ``read_at``. The latest read per
mart comes from an aggregate with one row per mart, which is broadcast after its rows are
counted, so the snapshots themselves are not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.operators.checks import content_report as content_report_op
from velomart.operators.checks import duplicate_ids, invalid_count
from velomart.operators.joins import broadcast_if_small
from velomart.sources.snapshots import TYPED_COLUMNS, typed_snapshot, typed_value
from velomart.sources.tables import read_table


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "snapshot_rows")


def current_content(snapshots: DataFrame) -> DataFrame:
    """Each mart's rows at its latest read, repeated rows kept."""
    latest = snapshots.groupBy("mart").agg(F.max("read_at").alias("read_at"))
    return snapshots.join(broadcast_if_small(latest), ["mart", "read_at"], "left_semi")


def _expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "expected_outputs").select("dataset").distinct()


def serve_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed served rows of every mart's current snapshot, mart first."""
    return typed_snapshot(current_content(_snapshots(spark, tables_dir)))


def availability(typed: DataFrame) -> DataFrame:
    """Docks summed per mart, location, name, bikes count and second, over typed snapshot rows
    (``serve_rows`` or the catalog table's typed view). Bikes are a grouping key, not a sum."""
    return typed.groupBy(
        "mart",
        "latitude",
        "longitude",
        "name",
        "bikes_available",
        F.col("last_updated").alias("second"),  # the typed table holds whole seconds
    ).agg(F.sum("docks_available").cast("long").alias("docks"))


def measures(typed: DataFrame, by: Sequence[Column | str] | None = None) -> DataFrame:
    """Record count, summed bikes and docks and mean coordinates of typed snapshot rows, per
    the given dimensions (by default mart and year of the last update)."""
    dims = by if by is not None else ("mart", F.year("last_updated").alias("year"))
    return typed.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("bikes_available").cast("long").alias("bikes"),
        F.sum("docks_available").cast("long").alias("docks"),
        F.avg("latitude").alias("avg_latitude"),
        F.avg("longitude").alias("avg_longitude"),
    )


def availability_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The map dashboard's query over every mart's current snapshot."""
    return availability(serve_rows(spark, tables_dir))


def mart_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record count, summed bikes and docks and mean coordinates per mart and year of update."""
    return measures(serve_rows(spark, tables_dir))


def snapshot_typed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-NULL value of a current snapshot that the typed table shows as NULL."""
    content = current_content(_snapshots(spark, tables_dir))
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(c).alias("text"),
                (F.col(c).isNotNull() & typed_value(c, F.col(c)).isNull()).alias("rejected"),
            )
            for c in TYPED_COLUMNS
        ]
    )
    exploded = content.select("mart", "station_id", F.explode(cells).alias("cell"))
    return exploded.where("cell.rejected").select("mart", "station_id", "cell.column", "cell.text")


def duplicate_station_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot read, non-NULL station ids on more than one row, with their row count."""
    return duplicate_ids(_snapshots(spark, tables_dir), ("mart", "read_at"))


def _invalid(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    return invalid_count(_snapshots(spark, tables_dir), column, ("mart", "read_at"))


def invalid_latitudes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot read, rows whose latitude is not plain decimal text (NULL included)."""
    return _invalid(spark, tables_dir, "latitude")


def invalid_longitudes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot read, rows whose longitude is not plain decimal text (NULL included)."""
    return _invalid(spark, tables_dir, "longitude")


def is_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each expected mart, whether its current snapshot has no rows."""
    marts = _snapshots(spark, tables_dir).select(F.col("mart").alias("dataset")).distinct().withColumn("_has", F.lit(True))
    joined = _expected(spark, tables_dir).join(marts, "dataset", "left")
    return joined.select("dataset", F.col("_has").isNull().alias("is_empty"))


def content_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content check of each expected mart's current snapshot."""
    content = current_content(_snapshots(spark, tables_dir)).withColumnRenamed("mart", "dataset")
    report = content_report_op(content, ("dataset",))
    joined = _expected(spark, tables_dir).join(report, "dataset", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "dataset",
        F.coalesce("row_count", zero).alias("row_count"),
        F.coalesce("duplicate_ids", zero).alias("duplicate_ids"),
        F.coalesce("invalid_latitudes", zero).alias("invalid_latitudes"),
        F.coalesce("invalid_longitudes", zero).alias("invalid_longitudes"),
        F.coalesce("is_valid", F.lit(False)).alias("is_valid"),
    )


def snapshot_progress(spark: SparkSession, tables_dir: str, name_contains: str | None = None) -> DataFrame:
    """Compare each mart's two latest reads: per location of the earlier read, whether its time
    advanced, stalled, or the location is missing from the later read. ``name_contains``
    restricts the check to rows whose station name contains that text (a canary station).

    The reads are ranked in a small table (one row per read); the rows of the two reads
    are then folded per location in one aggregation, instead of joining the two reads.
    """
    snapshots = _snapshots(spark, tables_dir)
    reads = snapshots.select("mart", "read_at").distinct()
    latest = reads.groupBy("mart").agg(F.max("read_at").alias("_after"))
    previous = reads.join(latest, "mart").where(F.col("read_at") < F.col("_after")).groupBy("mart").agg(
        F.max("read_at").alias("_before")
    )
    pairs = broadcast_if_small(latest.join(previous, "mart"))
    if name_contains is not None:  # after the reads are chosen: a station may be gone from the latest one
        snapshots = snapshots.where(F.col("name").contains(name_contains))
    tagged = snapshots.join(pairs, "mart").where((F.col("read_at") == F.col("_before")) | (F.col("read_at") == F.col("_after")))
    is_before = F.col("read_at") == F.col("_before")
    folded = tagged.groupBy("mart", "latitude", "longitude").agg(
        F.count_if(is_before).alias("_in_before"),
        F.count_if(~is_before).alias("_in_after"),
        F.max(F.when(is_before, F.col("last_updated"))).alias("before_time"),
        F.max(F.when(~is_before, F.col("last_updated"))).alias("after_time"),
    )
    status = (
        F.when(F.col("_in_after") == 0, "missing")
        .when(F.col("after_time") > F.col("before_time"), "advanced")
        .otherwise("stalled")
    )
    return folded.where(F.col("_in_before") > 0).select(
        "mart", "latitude", "longitude", "before_time", "after_time", status.alias("status")
    )
