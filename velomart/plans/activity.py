"""Active locations of each network, from stored summaries that merge.

Every feed and day has a sketch of the locations seen. Sketches of any days, and of batches that arrived later, merge
into one without the observations, and counting a location again changes nothing. So a run reads only new
observations, and a run that is repeated does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.functions.timestamps import instant_date
from velomart.session import run_folder
from velomart.sinks.parquet import append_parquet
from velomart.sources.tables import read_table

# Sketches of 2**14 registers have a standard error of 0.8 %.
SKETCH_BITS = 14
WEEK_DAYS = 7


def add_activity(status: DataFrame, path: str) -> None:
    """Append a summary of these observations per feed and day to the summaries at ``path``."""
    location = F.concat_ws(",", (F.col("latitude") + 0.0).cast("string"), (F.col("longitude") + 0.0).cast("string"))
    seen = status.withColumn("day", instant_date("last_updated")).where("day is not null")
    append_parquet(seen.groupBy("feed", "day").agg(F.hll_sketch_agg(location, SKETCH_BITS).alias("seen")), path)


def active_locations(spark: SparkSession, path: str, days: int = WEEK_DAYS) -> DataFrame:
    """(``feed``, ``day``, ``locations``) for every day with observations: distinct locations of that day and the
    ``days - 1`` before it, exact while few and estimated beyond."""
    stored = spark.read.schema("feed string, day date, seen binary").parquet(path)
    reach = stored.select("feed", F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "seen", F.col("day").alias("own"))
    windows = reach.groupBy("feed", "day").agg(F.hll_sketch_estimate(F.hll_union_agg("seen")).alias("locations"), F.max("own").alias("last"))
    return windows.where("last = day").select("feed", "day", "locations")


def weekly_active_locations(spark: SparkSession, tables_dir: str, summaries: str | None = None) -> DataFrame:
    """Add the observations of ``status_rows`` to the summaries and count each feed's active locations per week."""
    path = summaries or f"{run_folder(spark, 'weekly_active_locations')}/summaries"
    add_activity(read_table(spark, tables_dir, "status_rows"), path)
    return active_locations(spark, path)
