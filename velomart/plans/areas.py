"""Station history laid out by area, so that a search of a small area reads few files.

Observations are written in the order of a curve that visits nearby places one after the other: the bits of latitude
and longitude take turns in its key. Every file then covers a small area, and Parquet's column statistics let a filter on
coordinates skip all others. Very busy places are cut by time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.session import run_folder
from velomart.sources.tables import read_table

# Cells per axis as a power of two: about 300 m from north to south.
CURVE_BITS = 16
ROWS_PER_FILE = 1_000_000


def curve_key(latitude: Column, longitude: Column, bits: int = CURVE_BITS) -> Column:
    """Place along the curve. Coordinates off the globe count as the nearest edge of it, NULL as its start."""

    def cell(degrees: Column, reach: int) -> Column:
        share = (F.coalesce(degrees, F.lit(-reach)) + reach) / (2 * reach)
        return F.greatest(F.lit(0), F.least(F.floor(share * 2**bits).cast("long"), F.lit(2**bits - 1)))

    key = F.lit(0).cast("long")
    for axis, cells in enumerate((cell(longitude, 180), cell(latitude, 90))):
        for i in range(bits):
            key = key.bitwiseOR(F.shiftleft(F.shiftright(cells, i).bitwiseAND(F.lit(1)), 2 * i + axis))
    return key


def write_by_area(history: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write observations (``latitude``, ``longitude``, ``last_updated`` and any other columns) in the order of the curve,
    about ``rows_per_file`` to a file."""
    files = max(1, -(-history.count() // rows_per_file))
    placed = history.withColumn("_key", curve_key(F.col("latitude"), F.col("longitude")))
    placed = placed.repartitionByRange(files, "_key", "last_updated").sortWithinPartitions("_key", "last_updated")
    placed.drop("_key").write.mode("errorifexists").parquet(path)


def area_layout(spark: SparkSession, path: str) -> DataFrame:
    """Per square degree (``latitude``, ``longitude``: its south-west corner) the ``rows`` of a history and the ``files`` that
    hold them."""
    south, west = F.floor("latitude").cast("int").alias("latitude"), F.floor("longitude").cast("int").alias("longitude")
    found = spark.read.parquet(path).groupBy(south, west, F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("n"))
    return found.groupBy("latitude", "longitude").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("files"))


def history_by_area(spark: SparkSession, tables_dir: str, target: str | None = None, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Lay all observations out by area and report how many files a search of each square degree has to read."""
    path = target or f"{run_folder(spark, 'history_by_area')}/history"
    write_by_area(read_table(spark, tables_dir, "status_rows"), path, rows_per_file)
    return area_layout(spark, path)
