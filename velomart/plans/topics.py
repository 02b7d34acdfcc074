"""Batch jobs over the topic log (``feed_messages``): record-level views, the quarantine
list, flattened stations, the station history, and delivery diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.functions.timestamps import epoch_to_iso as epoch_to_iso_col
from velomart.functions.timestamps import instant_date, instant_micros, utc_date, utc_instant
from velomart.operators.decode import decode_payload as decode_payload_op
from velomart.operators.decode import envelope_metadata as envelope_metadata_op
from velomart.operators.decode import ingest_date as ingest_date_op
from velomart.operators.normalize import normalize_boolean_flags as normalize_boolean_op
from velomart.operators.normalize import normalize_by_dialect
from velomart.operators.normalize import normalize_numeric_flags as normalize_numeric_op
from velomart.operators.marks import past_marks
from velomart.operators.ordered import running_max_before
from velomart.operators.parse import flatten_stations as flatten_op
from velomart.operators.parse import evaluate_once, is_complete_json, quarantined
from velomart.plans.mart import classified_records
from velomart.schemas import BOOLEAN, NUMERIC, SOURCE_COLUMNS, STATUS_COLUMNS
from velomart.session import path_exists, run_folder
from velomart.sinks.parquet import append_parquet
from velomart.sources.tables import read_table


def _messages(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_messages").select(*columns)


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = _messages(spark, tables_dir, "value", "topic", "partition", "offset")
    return classified_records(messages, read_table(spark, tables_dir, "feeds"))


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's position in the log and its value as text (``raw_payload``)."""
    return decode_payload_op(_messages(spark, tables_dir, "topic", "partition", "offset", "value"))


# The processing instant the archive view is specified for; pass now=None for the current clock.
ARCHIVE_NOW = "2024-06-17T00:00:00Z"


def ingest_date(spark: SparkSession, tables_dir: str, now: str | None = ARCHIVE_NOW) -> DataFrame:
    """Every record as archived: position, payload text and the processing date of ``now``
    (the current time when ``now`` is None)."""
    clock = utc_instant(now) if now else None
    return ingest_date_op(decode_payload(spark, tables_dir), clock)


def envelope_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer id, declared size, message id and ingestion time of every record."""
    return envelope_metadata_op(_messages(spark, tables_dir, "topic", "partition", "offset", "value"))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Append every bad record, with its reason, to a quarantine table and return the rows appended."""
    path = quarantine_path or f"{run_folder(spark, 'quarantine')}/bad_records"
    bad = quarantined(_classified(spark, tables_dir)).checkpoint()
    append_parquet(bad, path)
    return bad


def flatten_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per station of every good record, with the station's raw fields."""
    flat = flatten_op(_classified(spark, tables_dir), keep=())
    return flat.drop("extra")


def _flat_with_dialect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_op(_classified(spark, tables_dir), keep=("dialect",))


def normalize_numeric_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status rows of the numeric-flag feeds."""
    return normalize_numeric_op(_flat_with_dialect(spark, tables_dir).where(F.col("dialect") == NUMERIC))


def normalize_boolean_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status rows of the boolean-flag feeds."""
    return normalize_boolean_op(_flat_with_dialect(spark, tables_dir).where(F.col("dialect") == BOOLEAN))


def union_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status rows of all feeds pooled, duplicates kept; both dialects in one pass."""
    return normalize_by_dialect(_flat_with_dialect(spark, tables_dir))


def epoch_to_iso(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epoch-second station times of numeric feeds (``extra.last_updated``) as UTC ISO text."""
    flat = _flat_with_dialect(spark, tables_dir).where(F.col("dialect") == NUMERIC)
    seconds = F.col("extra.last_updated").try_cast("long")
    return flat.select(*SOURCE_COLUMNS, seconds.alias("epoch_seconds"), epoch_to_iso_col(seconds).alias("iso"))


def history_rows(status: DataFrame) -> DataFrame:
    """Status rows with ``event_date``: the UTC date of a valid time, NULL otherwise."""
    return status.select(*STATUS_COLUMNS, *SOURCE_COLUMNS, instant_date("last_updated").alias("event_date"))


def station_history(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """Append every station observation not yet in the history table, partitioned by event date.

    Runs are incremental: per topic partition, only records after the highest offset
    already in the history are appended, so a re-run adds nothing twice. The high-water
    marks (one row per topic partition) are read from the history itself, so they can
    never disagree with it, and filter the scan of the log.
    """
    path = history_path or f"{run_folder(spark, 'station_history')}/history"
    messages = _messages(spark, tables_dir, "value", "topic", "partition", "offset")
    if path_exists(spark, path):
        done = spark.read.parquet(path).groupBy("topic", "partition").agg(F.max("offset").alias("_done"))
        messages = past_marks(messages, done)
    status = normalize_by_dialect(flatten_op(classified_records(messages, read_table(spark, tables_dir, "feeds"))))
    append_parquet(history_rows(status), path, ("event_date",))
    return spark.read.parquet(path).select(*STATUS_COLUMNS, *SOURCE_COLUMNS, "event_date")


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than once in a topic partition: how often, where, and whether
    every copy carries the same bytes.

    Copies are compared by SHA-256 digest, so the shuffle carries 64 characters per
    record instead of the payload.
    """
    records = _messages(spark, tables_dir, "topic", "partition", "offset", "key", "value").where(F.col("key").isNotNull())
    digest = F.sha2(F.col("value"), 256)
    grouped = records.groupBy("topic", "partition", F.col("key").cast("string").alias("message_id")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        (F.min(digest) == F.max(digest)).alias("same_value"),
    )
    return grouped.where(F.col("deliveries") > 1)


def late_records(spark: SparkSession, tables_dir: str, bucket_size: int = 1 << 20) -> DataFrame:
    """Records whose producer time is earlier than that of a record delivered before them in
    the same topic partition, with how late they are in milliseconds."""
    records = _messages(spark, tables_dir, "topic", "partition", "offset", "timestamp")
    records = records.withColumn("_ts", F.unix_micros("timestamp"))
    prior = running_max_before(records, ("topic", "partition"), "offset", "_ts", "_prior", bucket_size)
    late = prior.where(F.col("_ts") < F.col("_prior"))
    return late.select(
        "topic", "partition", "offset", "timestamp", F.floor((F.col("_prior") - F.col("_ts")) / 1000).cast("long").alias("lateness_ms")
    )


def feed_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, distinct message ids and bytes per topic and UTC day of the producer time."""
    records = _messages(spark, tables_dir, "topic", "timestamp", "key", "value")
    return records.groupBy("topic", utc_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("key").alias("message_ids"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("bytes"),
    )



LAG_LIMIT_MS = 3_600_000


def payload_lag(spark: SparkSession, tables_dir: str, limit_ms: int = LAG_LIMIT_MS) -> DataFrame:
    """How far behind the producer's clock each feed's own station times are.

    Per good record with at least one valid station time: lag = producer timestamp minus
    the newest station instant in the payload. Per topic: records, records lagging more
    than ``limit_ms``, and the largest lag in milliseconds. Both aggregations are partial
    before their shuffle.
    """
    messages = _messages(spark, tables_dir, "value", "topic", "partition", "offset", "timestamp")
    classified = classified_records(messages, read_table(spark, tables_dir, "feeds"), keep=("timestamp",))
    status = normalize_by_dialect(flatten_op(classified, keep=("dialect", "timestamp")), keep=("timestamp",))
    per_record = status.groupBy("topic", "partition", "offset", "timestamp").agg(
        F.max(instant_micros("last_updated")).alias("_newest")
    )
    lag = F.expr("(unix_micros(timestamp) - _newest) div 1000")
    return (
        per_record.where(F.col("_newest").isNotNull())
        .withColumn("_lag", lag)
        .groupBy("topic")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("_lag") > limit_ms).alias("lagging_records"),
            F.max("_lag").alias("max_lag_ms"),
        )
    )


def feed_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields, of which JSON types, each topic's stations carry, on how many stations and since when.

    Covers every record that is one complete JSON object with a station array, also those
    set aside for another reason. Fields of a station's ``extra`` object are named ``extra.<key>``.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    records = _messages(spark, tables_dir, "topic", "timestamp", "value").withColumn("_raw", F.col("value").cast("string"))
    document = F.when(is_complete_json(F.col("_raw")), F.try_parse_json("_raw"))
    listed = evaluate_once(records.select("topic", "timestamp", "_raw"), F.try_variant_get(document, "$.payload.network.stations", "array<variant>"), "_stations")
    stations = listed.select("topic", "timestamp", F.explode("_stations").alias("_station"))
    fields = evaluate_once(stations, F.try_variant_get("_station", "$", "map<string,variant>"), "_fields")
    extra = F.transform_keys(F.try_variant_get(F.col("_fields")["extra"], "$", "map<string,variant>"), lambda k, _: F.concat(F.lit("extra."), k))
    entries = F.concat(F.map_entries("_fields"), F.coalesce(F.map_entries(extra), F.array()))
    found = fields.select("topic", "timestamp", F.explode(entries).alias("_entry"))
    kind = F.regexp_extract(F.schema_of_variant("_entry.value"), "^[A-Z]+", 0)
    named = (
        F.when(F.col("_entry.value").isNull() | (kind == "VOID"), "null")
        .when(kind.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(kind))
        .otherwise("number")
    )
    return found.groupBy("topic", F.col("_entry.key").alias("field"), named.alias("type")).agg(
        F.count(F.lit(1)).alias("stations"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
