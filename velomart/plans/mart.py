"""The station mart: from topic records to the newest well-timed status of every location.

Steps: decode each record's value, classify it (bad records are set aside with a reason,
never fatal), flatten the stations of good records, map both flag dialects to the status
record, keep the newest row per exact location, then format its time to the second and
drop the location if that is impossible.

Plan at scale: one Parquet scan reading only ``value``, ``topic``, ``partition`` and
``offset`` (and ``timestamp`` when a cutoff applies, pushed into the scan); the feed
registry joins by broadcast after a row-count check; one JSON parse per record; one
shuffle, by location, behind a partial aggregate that collapses every location on
every map task. Bad records ride through the same shuffle under their own key, so the
mart and the quarantine list come out of one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.functions.timestamps import instant_rank, normalize_timestamp, utc_instant
from velomart.operators.decode import decode_payload
from velomart.operators.joins import broadcast_if_small, spread_for_cpu
from velomart.operators.latest import LOCATION, latest_per_key, publish_latest
from velomart.operators.marks import past_marks
from velomart.operators.nearest import nearest_points
from velomart.operators.normalize import normalize_by_dialect
from velomart.operators.parse import classify_records, flatten_stations
from velomart.schemas import SOURCE_COLUMNS, STATION_SCHEMA, STATUS_COLUMNS
from velomart.sinks.parquet import append_new_parquet, materialized
from velomart.sinks.snapshot import write_snapshot
from velomart.session import run_folder
from velomart.sources.tables import read_table

# Ties between rows of one location at the same instant go to the later record.
MART_TIEBREAK = ("partition", "offset", "pos", "topic")


def topic_registry(feeds: DataFrame) -> DataFrame:
    """``topic -> dialect, feed, producer_id`` for every registered topic."""
    return feeds.where(F.col("topic").isNotNull()).select("topic", "dialect", "feed", "producer_id").dropDuplicates(
        ["topic"]
    )


def with_dialect(records: DataFrame, feeds: DataFrame) -> DataFrame:
    """Attach each record's flag dialect from the registry (NULL for an unknown topic)."""
    topics = feeds.where(F.col("topic").isNotNull()).select("topic", "dialect").dropDuplicates(["topic"])
    registry = broadcast_if_small(topics)
    return records.join(registry, "topic", "left")


def classified_records(messages: DataFrame, feeds: DataFrame, keep: tuple[str, ...] = (), spread: bool = True) -> DataFrame:
    """Every record with its dialect, ``reason`` (NULL when good) and typed ``stations``,
    plus the ``keep`` columns of the record. ``spread=False`` is for messages that are already spread over all cores:
    counting their partitions would shuffle them once more."""
    decoded = decode_payload(messages, ("topic", "partition", "offset", *keep))
    return classify_records(with_dialect(spread_for_cpu(decoded) if spread else decoded, feeds))


def status_rows(messages: DataFrame, feeds: DataFrame) -> DataFrame:
    """All status rows of all good records, both dialects pooled, duplicates kept.

    Columns: the nine status columns, then topic, partition, offset, pos.
    """
    flat = flatten_stations(classified_records(messages, feeds))
    return normalize_by_dialect(flat)


def _items(classified: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per station of a good record, and one marker row per bad record."""
    marker = F.array(F.lit(None).cast(STATION_SCHEMA))
    items = F.when(F.col("reason").isNull(), F.col("stations")).otherwise(marker)
    exploded = classified.select(
        "topic", "partition", "offset", *extra, "dialect", "reason", F.posexplode(items).alias("pos", "s")
    )
    return exploded.select(
        "topic",
        "partition",
        "offset",
        *extra,
        "dialect",
        "reason",
        F.col("pos").cast("int").alias("pos"),
        F.col("s.id").alias("station_id"),
        F.col("s.name").alias("name"),
        F.col("s.timestamp").alias("last_updated"),
        F.col("s.latitude").alias("latitude"),
        F.col("s.longitude").alias("longitude"),
        F.col("s.free_bikes").alias("free_bikes"),
        F.col("s.empty_slots").alias("empty_slots"),
        F.col("s.extra").alias("extra"),
    )


def mart_with_quarantine(
    classified: DataFrame,
    tiebreak: tuple[str, ...] = MART_TIEBREAK,
    record_key: tuple[str, ...] = ("topic", "partition", "offset"),
) -> DataFrame:
    """Newest row per location and every bad record, from one pass and one shuffle.

    Good stations group by location; each bad record is its own group, keyed by
    ``record_key`` (its position in the log). ``reason`` is NULL on location rows.
    """
    extra = tuple(c for c in record_key if c not in ("topic", "partition", "offset"))
    items = _items(classified, extra)
    good = F.col("reason").isNull()
    # Marker rows carry no station; give them a dialect so normalisation keeps them.
    normalized = normalize_by_dialect(
        items.withColumn("dialect", F.when(good, F.col("dialect")).otherwise(F.lit("numeric"))),
        keep=("reason", *extra),
    )
    order = F.struct(instant_rank("last_updated").alias("_rank"), *[F.col(c) for c in tiebreak])
    row = F.struct(*[F.col(c) for c in (*STATUS_COLUMNS, *SOURCE_COLUMNS, *extra, "reason")])
    keys = [
        F.when(good, F.col("latitude")).alias("_lat"),
        F.when(good, F.col("longitude")).alias("_lon"),
        *[F.when(~good, F.col(c)).alias(f"_q_{c}") for c in record_key],
    ]
    reduced = normalized.groupBy(*keys).agg(F.max_by(row, order).alias("_w"))
    return reduced.select("_w.*")


def split_mart(
    combined: DataFrame, record_key: tuple[str, ...] = ("topic", "partition", "offset")
) -> tuple[DataFrame, DataFrame]:
    """(mart, quarantine) from ``mart_with_quarantine``."""
    winners = combined.where(F.col("reason").isNull())
    bad = combined.where(F.col("reason").isNotNull()).select(*record_key, "reason")
    return publish_latest(winners), bad


def build_mart(messages: DataFrame, feeds: DataFrame, tiebreak: tuple[str, ...] = MART_TIEBREAK) -> DataFrame:
    """The published mart (nine status columns), as a lazy DataFrame."""
    winners = latest_per_key(status_rows(messages, feeds), LOCATION, "last_updated", tiebreak)
    return publish_latest(winners)


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_messages").select("value", "topic", "partition", "offset", "timestamp")


def station_mart(
    spark: SparkSession,
    tables_dir: str,
    snapshot_path: str | None = None,
    quarantine_path: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Batch job: build the mart from every feed topic, publish it as a CSV snapshot and
    add the bad records that the quarantine table does not list yet. Returns the mart.

    The combined result (one row per location plus one per bad record) is checkpointed
    once, so the snapshot, the quarantine table and the returned rows come from a single
    computation.
    """
    folder = run_folder(spark, "station_mart")
    combined = mart_with_quarantine(classified_records(_messages(spark, tables_dir), read_table(spark, tables_dir, "feeds")))
    combined = combined.checkpoint(eager=True)
    mart, bad = split_mart(combined)
    write_snapshot(mart, snapshot_path or f"{folder}/snapshot", single_file=single_file)
    append_new_parquet(bad, quarantine_path or f"{folder}/quarantine", ("topic", "partition", "offset"))
    return mart


def mart_as_of(spark: SparkSession, tables_dir: str, cutoff: str = "2024-06-10T00:00:00Z") -> DataFrame:
    """The mart as it stood at ``cutoff``: built from records produced before it."""
    messages = _messages(spark, tables_dir).where(F.col("timestamp") < utc_instant(cutoff))
    return build_mart(messages, read_table(spark, tables_dir, "feeds"))


def station_mart_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart as a lazy DataFrame, without publishing it."""
    return build_mart(_messages(spark, tables_dir), read_table(spark, tables_dir, "feeds"))


def empty_full_status() -> Column:
    """'both' when neither a bike can be taken nor returned, 'empty' for no bikes, 'full' for no docks."""
    bikes0 = F.col("bikes_available") == 0
    docks0 = F.col("docks_available") == 0
    return F.when(bikes0 & docks0, "both").when(bikes0, "empty").when(docks0, "full")


def empty_full_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart locations where no bike can be taken (empty), none returned (full), or both."""
    mart = station_mart_rows(spark, tables_dir)
    return mart.where((F.col("bikes_available") == 0) | (F.col("docks_available") == 0)).select(
        "latitude", "longitude", "station_id", "name", "last_updated", empty_full_status().alias("status")
    )


def nearest_available_bikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every mart location without bikes, the nearest location of any feed where one can be taken.

    Locations whose coordinates are no place on earth take no part. Without any bikes the distance and the columns
    of the near location are NULL.
    """
    on_earth = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    mart = materialized(station_mart_rows(spark, tables_dir).where(on_earth), "nearest_available_bikes")
    empty = mart.where("bikes_available = 0")
    near = nearest_points(empty, mart.where("bikes_available > 0").select("latitude", "longitude", "bikes_available"))
    return empty.join(near, ["latitude", "longitude"], "left").select(
        "latitude", "longitude", "station_id", "name", "distance_m",
        F.col("near.latitude").alias("near_latitude"), F.col("near.longitude").alias("near_longitude"), F.col("near.bikes_available").alias("near_bikes"),
    )


def mart_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed topic: locations whose newest row came from it, how many of them the mart
    publishes, and how many it loses because that newest time cannot be formatted."""
    messages = _messages(spark, tables_dir)
    winners = latest_per_key(status_rows(messages, read_table(spark, tables_dir, "feeds")), LOCATION, "last_updated", MART_TIEBREAK)
    published = normalize_timestamp(F.col("last_updated")) != F.lit("")
    return winners.groupBy("topic").agg(
        F.count(F.lit(1)).alias("locations"),
        F.count_if(published).alias("published"),
        F.count_if(~published).alias("rejected"),
    )


def _reduce_state(rows: DataFrame, tiebreak: tuple[str, ...] = MART_TIEBREAK) -> DataFrame:
    """Fold rows of combined mart states (as ``mart_with_quarantine`` returns them) into one:
    the newest row per location and one row per bad record. The order is total, so folding
    is associative and an earlier state can be folded with newer records in any grouping."""
    good = F.col("reason").isNull()
    order = F.struct(instant_rank("last_updated").alias("_rank"), *[F.col(c) for c in tiebreak])
    row = F.struct(*[F.col(c) for c in rows.columns])
    keys = [
        F.when(good, F.col("latitude")).alias("_lat"),
        F.when(good, F.col("longitude")).alias("_lon"),
        *[F.when(~good, F.col(c)).alias(f"_q_{c}") for c in ("topic", "partition", "offset")],
    ]
    return rows.groupBy(*keys).agg(F.max_by(row, order).alias("_w")).select("_w.*")


def station_mart_update(
    spark: SparkSession,
    tables_dir: str,
    state_out: str,
    previous_state: str | None = None,
    snapshot_path: str | None = None,
) -> DataFrame:
    """Incremental batch mart: fold the records that arrived since the previous run into the
    previous run's state, write the new state to ``state_out`` and publish the snapshot.

    The state holds the newest row of every location and every bad record
    (``state_out/rows``) and, per topic partition, the highest offset already folded in
    (``state_out/marks``). A run reads only records past those marks, so its cost follows
    the new data, not the whole history. Each run writes a new state folder; the previous
    one is left as it is.
    """
    messages = _messages(spark, tables_dir)
    previous_rows = None
    if previous_state:
        marks = spark.read.parquet(f"{previous_state}/marks")
        messages = past_marks(messages, marks)
        previous_rows = spark.read.parquet(f"{previous_state}/rows")
    fresh = mart_with_quarantine(classified_records(messages, read_table(spark, tables_dir, "feeds")))
    rows = fresh if previous_rows is None else _reduce_state(previous_rows.unionByName(fresh))
    new_marks = messages.groupBy("topic", "partition").agg(F.max("offset").alias("_done"))
    if previous_state:
        new_marks = new_marks.unionByName(spark.read.parquet(f"{previous_state}/marks")).groupBy("topic", "partition").agg(
            F.max("_done").alias("_done")
        )
    rows.write.mode("errorifexists").parquet(f"{state_out}/rows")
    new_marks.write.mode("errorifexists").parquet(f"{state_out}/marks")
    mart, _ = split_mart(spark.read.parquet(f"{state_out}/rows"))
    folder = run_folder(spark, "station_mart_update")
    write_snapshot(mart, snapshot_path or f"{folder}/snapshot")
    return mart
