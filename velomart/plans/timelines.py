"""What stations and locations went through over time: versions of a station's name and
position, and periods without bikes or without free docks.

Both jobs order observations by instant within a station or location. The comparison runs
over day ranges (see ``operators.ordered``), so a busy location is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.functions.timestamps import instant_micros
from velomart.operators.ordered import next_in_order, previous_in_order, running_max_before
from velomart.sources.tables import read_table

DAY_MICROS = 86_400_000_000


def observations(status: DataFrame, key: Column, *values: Column) -> DataFrame:
    """One row per ``key`` and valid instant with ``values``; at the same instant the row with the
    greatest source position counts. Columns: _key, _instant, then the values."""
    timed = status.select(key.alias("_key"), instant_micros("last_updated").alias("_instant"), F.struct(*values).alias("_v"),
                          F.struct("source_offset", "source_pos").alias("_position")).where(F.col("_instant").isNotNull())
    return timed.groupBy("_key", "_instant").agg(F.max_by("_v", "_position").alias("_v")).select("_key", "_instant", "_v.*")


def station_versions(spark: SparkSession, tables_dir: str, range_micros: int = DAY_MICROS) -> DataFrame:
    """Every name and position a station id has had, and from when to when it held.

    A version starts at the id's first observation and wherever name, latitude or longitude
    differs from the observation before. Values that come back later start a new version; the
    last version has no ``valid_to``.
    """
    status = read_table(spark, tables_dir, "status_rows").where(F.col("station_id").isNotNull())
    state = F.struct("name", (F.col("latitude") + 0.0).alias("latitude"), (F.col("longitude") + 0.0).alias("longitude"))
    seen = observations(status, F.col("station_id"), state.alias("_state"))
    compared = previous_in_order(seen, ("_key",), "_instant", "_state", "_before", range_micros)
    starts = compared.where(~F.col("_before").eqNullSafe(F.col("_state"))).select("_key", "_instant", "_state")
    spans = next_in_order(starts, ("_key",), "_instant", "_until", range_micros)
    return spans.select(
        F.col("_key").alias("station_id"),
        "_state.*",
        F.timestamp_micros("_instant").alias("valid_from"),
        F.timestamp_micros("_until").alias("valid_to"),
    )


def exact_location() -> Column:
    """A station's exact coordinates, with -0.0 as 0.0."""
    return F.struct((F.col("latitude") + 0.0).alias("latitude"), (F.col("longitude") + 0.0).alias("longitude"))


def stockouts(seen: DataFrame, range_micros: int = DAY_MICROS) -> DataFrame:
    """(``_key``, ``kind``, ``_start``, ``_end``, ``observations``) of each unbroken run of observations without bikes
    ('empty') or without free docks ('full'). ``seen`` comes from ``observations`` with bikes and docks as values.

    All observations of a run share the last earlier instant at which the location was
    neither, so a run is a plain group and is added up partially before its shuffle.
    """
    followed = next_in_order(seen, ("_key",), "_instant", "_next", range_micros)
    kinds = F.create_map(F.lit("empty"), F.coalesce(F.col("bikes_available") == 0, F.lit(False)),
                         F.lit("full"), F.coalesce(F.col("docks_available") == 0, F.lit(False)))
    by_kind = followed.select("_key", "_instant", "_next", F.explode(kinds).alias("kind", "_out"))
    by_kind = by_kind.withColumn("_stocked", F.when(~F.col("_out"), F.col("_instant")))
    runs = running_max_before(by_kind, ("_key", "kind"), "_instant", "_stocked", "_run", range_micros).where("_out")
    return runs.groupBy("_key", "kind", "_run").agg(
        F.min("_instant").alias("_start"),
        F.max(F.struct("_instant", "_next"))["_next"].alias("_end"),
        F.count(F.lit(1)).alias("observations"),
    ).drop("_run")


def stockout_periods(spark: SparkSession, tables_dir: str, range_micros: int = DAY_MICROS) -> DataFrame:
    """Per exact location, each unbroken run of observations without bikes ('empty') or without
    free docks ('full'), until the location's next observation after the run."""
    seen = observations(read_table(spark, tables_dir, "status_rows"), exact_location(), F.col("bikes_available"), F.col("docks_available"))
    return stockouts(seen, range_micros).select(
        "_key.*",
        "kind",
        F.timestamp_micros("_start").alias("started_at"),
        F.timestamp_micros("_end").alias("ended_at"),
        "observations",
    )
