"""Jobs over flattened station status rows (``status_rows``): the latest state per location
or per station id, time formatting, and reports on locations, hours and feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.functions.timestamps import instant_hour, instant_micros
from velomart.operators.latest import LOCATION, drop_bad_timestamps as drop_bad_op
from velomart.operators.latest import latest_per_key, rejected_timestamps as rejected_op, with_normalized_time
from velomart.operators.ordered import previous_in_order
from velomart.schemas import STATUS_COLUMNS
from velomart.session import run_folder
from velomart.sinks.snapshot import write_snapshot
from velomart.sources.snapshots import scan_snapshot
from velomart.sources.tables import read_table

# Ties between rows of one key at the same instant go to the later source position.
STATUS_TIEBREAK = ("source_offset", "source_pos")


def _status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "status_rows")


def _location(c: str) -> F.Column:
    """A coordinate as a grouping value with -0.0 folded into 0.0."""
    return F.col(c) + F.lit(0.0)


def latest_rows(status: DataFrame) -> DataFrame:
    """The newest row of every exact location, all columns of the winner."""
    return latest_per_key(status, LOCATION, "last_updated", STATUS_TIEBREAK)


def latest_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole newest row for each exact (latitude, longitude)."""
    return latest_rows(_status(spark, tables_dir))


def latest_per_station_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole newest row for each non-NULL station id, so a moved dock shows once."""
    status = _status(spark, tables_dir).where(F.col("station_id").isNotNull())
    return latest_per_key(status, ("station_id",), "last_updated", STATUS_TIEBREAK)


def normalize_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with its time as second-precision text, or '' when it has no six-digit form."""
    return with_normalized_time(_status(spark, tables_dir))


def drop_bad_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose time formats to the second."""
    return drop_bad_op(with_normalized_time(_status(spark, tables_dir)))


def rejected_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations lost from the mart because their newest time cannot be formatted."""
    return rejected_op(latest_per_location(spark, tables_dir))


def moved_station_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ids seen at more than one exact location, with how many and on how many rows."""
    status = _status(spark, tables_dir).where(F.col("station_id").isNotNull())
    per_location = status.groupBy("station_id", _location("latitude").alias("lat"), _location("longitude").alias("lon")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_id = per_location.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("locations"), F.sum("n").cast("long").alias("rows")
    )
    return per_id.where(F.col("locations") > 1)


def shared_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact locations reported under more than one station id."""
    status = _status(spark, tables_dir)
    per_id = status.groupBy(_location("latitude").alias("latitude"), _location("longitude").alias("longitude"), "station_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_location = per_id.groupBy("latitude", "longitude").agg(
        F.count("station_id").alias("station_ids"), F.sum("n").cast("long").alias("rows")
    )
    return per_location.where(F.col("station_ids") > 1)


def hourly_location_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes per location and UTC hour: observations, minimum, maximum and mean.

    Exact repeats (same source position) count once. Both steps aggregate partially
    before their shuffle, so a busy location never lands whole on one task.
    """
    status = _status(spark, tables_dir).where(instant_micros("last_updated").isNotNull())
    keyed = status.select(
        _location("latitude").alias("latitude"),
        _location("longitude").alias("longitude"),
        instant_hour("last_updated").alias("hour"),
        "source_offset",
        "source_pos",
        "bikes_available",
    )
    once = keyed.groupBy("latitude", "longitude", "hour", "source_offset", "source_pos").agg(
        F.first("bikes_available").alias("bikes_available")
    )
    return once.groupBy("latitude", "longitude", "hour").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("bikes_available").alias("min_bikes"),
        F.max("bikes_available").alias("max_bikes"),
        F.avg("bikes_available").alias("avg_bikes"),
    )


def approx_distinct_locations(spark: SparkSession, tables_dir: str, lg_config_k: int = 12) -> DataFrame:
    """Rows and an estimate of distinct exact locations per feed, from a mergeable HLL sketch.

    The sketch is fixed-size per feed, so the cost does not grow with the history; in
    its exact (coupon list) mode small counts come out exactly.
    """
    status = _status(spark, tables_dir)
    location = F.concat_ws(",", _location("latitude").cast("string"), _location("longitude").cast("string"))
    return status.groupBy("feed").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(location, lg_config_k)).alias("locations"),
    )


def approx_bikes_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of bikes per feed; rank error at most rows/accuracy."""
    status = _status(spark, tables_dir)
    q = F.percentile_approx("bikes_available", [0.5, 0.9], accuracy)
    agg = status.groupBy("feed").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select("feed", "rows", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


def feed_availability_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bikes and docks per feed over the newest row of each location."""
    latest = latest_per_location(spark, tables_dir)
    return latest.groupBy("feed").agg(
        F.count(F.lit(1)).alias("locations"),
        F.sum("bikes_available").cast("long").alias("bikes"),
        F.sum("docks_available").cast("long").alias("docks"),
        F.count_if(F.col("is_renting")).alias("renting"),
    )


def snapshot_sink(spark: SparkSession, tables_dir: str, path: str | None = None, single_file: bool = False) -> DataFrame:
    """Publish the newest row per location as a CSV snapshot and read it back as text."""
    target = path or f"{run_folder(spark, 'snapshot_sink')}/snapshot"
    write_snapshot(latest_per_location(spark, tables_dir).select(*STATUS_COLUMNS), target, single_file)
    return scan_snapshot(spark, target)


# Ranges of one UTC day cut a location's history for the ordered comparison.
_DAY_MICROS = 86_400_000_000


def location_change_log(spark: SparkSession, tables_dir: str, bucket_micros: int = _DAY_MICROS) -> DataFrame:
    """Per exact location, every observation whose availability (bikes, docks, renting,
    returning) differs from the location's previous observation, with the earlier counts.

    Rows with a valid time are ordered by (instant, source position); exact repeats count
    once and the first observation of a location is always a change. The comparison runs
    over day ranges of one location at a time, stitched at the range edges, so a busy
    location is never processed by a single task.
    """
    status = _status(spark, tables_dir).where(instant_micros("last_updated").isNotNull())
    rows = status.select(
        _location("latitude").alias("latitude"),
        _location("longitude").alias("longitude"),
        instant_micros("last_updated").alias("_instant"),
        "source_offset",
        "source_pos",
        "station_id",
        "bikes_available",
        "docks_available",
        "is_renting",
        "is_returning",
        F.struct("bikes_available", "docks_available", "is_renting", "is_returning").alias("_state"),
    )
    order = ("_instant", "source_offset", "source_pos")
    with_prev = previous_in_order(rows, ("latitude", "longitude"), order, "_state", "_prev", bucket_micros)
    changed = with_prev.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("_state")))
    return changed.select(
        "latitude",
        "longitude",
        F.timestamp_micros("_instant").alias("changed_at"),
        "station_id",
        "bikes_available",
        "docks_available",
        "is_renting",
        "is_returning",
        F.col("_prev.bikes_available").alias("previous_bikes"),
        F.col("_prev.docks_available").alias("previous_docks"),
    )
