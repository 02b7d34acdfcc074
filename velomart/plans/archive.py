"""Jobs over the raw archive: rebuilding the mart for recovery or backfill, compaction, and an
audit against the topics.

The archive keeps ``(topic, raw_payload, date)`` and no log positions, so ties between
rows of one location at the same instant go to the greatest (bikes, docks, renting,
returning, station id, name), NULL lowest and false below true. Archived duplicates are
identical and change nothing. Bad payloads are set aside with their reason, keyed by
topic, date and the payload's digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velomart.operators.decode import decode_payload
from velomart.operators.joins import spread_for_cpu
from velomart.operators.parse import classify_records
from velomart.plans.mart import mart_with_quarantine, split_mart, with_dialect
from velomart.session import run_folder
from velomart.sinks.parquet import append_new_parquet
from velomart.sinks.snapshot import write_snapshot
from velomart.sources.tables import read_table
from velomart.streaming.archive import read_archive

ARCHIVE_TIEBREAK = (
    "bikes_available",
    "docks_available",
    "is_renting",
    "is_returning",
    "station_id",
    "name",
    "last_updated",
)
ARCHIVE_RECORD_KEY = ("topic", "date", "digest")


def archive_mart_state(archive: DataFrame, feeds: DataFrame) -> DataFrame:
    """Newest row per location and each distinct bad payload, from archived rows."""
    rows = archive.select(
        "topic",
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        "date",
        "raw_payload",
    )
    classified = classify_records(with_dialect(spread_for_cpu(rows), feeds))
    # Only bad payloads need a key of their own; good ones are keyed by location.
    digest = F.when(F.col("reason").isNotNull(), F.sha2(F.col("raw_payload"), 256))
    return mart_with_quarantine(classified.withColumn("digest", digest), ARCHIVE_TIEBREAK, ARCHIVE_RECORD_KEY)


def archive_window(archive: DataFrame, first_date: str | None = None, last_date: str | None = None) -> DataFrame:
    """Archived rows whose processing date lies in ``[first_date, last_date]`` (``yyyy-MM-dd``;
    an open end when None). The filter is on the partition column, so only those date
    folders are read."""
    rows = archive
    if first_date:
        rows = rows.where(F.col("date") >= F.lit(first_date))
    if last_date:
        rows = rows.where(F.col("date") <= F.lit(last_date))
    return rows


def rebuild_mart_from_archive(
    spark: SparkSession,
    archive_root: str,
    feeds: DataFrame,
    snapshot_path: str | None = None,
    quarantine_path: str | None = None,
    first_date: str | None = None,
    last_date: str | None = None,
) -> DataFrame:
    """Replay the archived rows (every date, or the dates of a window), publish the mart as a
    CSV snapshot, set bad payloads aside, and return the mart."""
    archive = archive_window(read_archive(spark, archive_root), first_date, last_date)
    return _publish_mart(spark, archive, feeds, snapshot_path, quarantine_path)


def _publish_mart(spark: SparkSession, archive: DataFrame, feeds: DataFrame, snapshot_path: str | None, quarantine_path: str | None) -> DataFrame:
    folder = run_folder(spark, "rebuild_mart")
    state = archive_mart_state(archive, feeds).checkpoint(eager=True)
    mart, bad = split_mart(state, ARCHIVE_RECORD_KEY)
    write_snapshot(mart, snapshot_path or f"{folder}/snapshot")
    append_new_parquet(bad, quarantine_path or f"{folder}/quarantine", ARCHIVE_RECORD_KEY)
    return mart


def archive_replay_window(
    spark: SparkSession,
    tables_dir: str,
    first_date: str = "2024-06-07",
    last_date: str = "2024-06-10",
    snapshot_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """The mart as the archive rows written from ``first_date`` to ``last_date`` (both included) give it,
    to recover or inspect a period. Rows written on other days are not read."""
    archive = archive_window(read_table(spark, tables_dir, "archive_rows"), first_date, last_date)
    return _publish_mart(spark, archive, read_table(spark, tables_dir, "feeds"), snapshot_path, quarantine_path)


def compact_archive(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rewrite the archive's many small files as few large ones per topic and date, and read it back.

    The compacted archive is a new folder, and the old one is left as it is: a run that stops midway
    leaves a folder without ``_SUCCESS`` and loses or doubles nothing. Adaptive execution merges small
    partitions and splits a busy topic's, so file sizes follow
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    path = target or f"{run_folder(spark, 'compact_archive')}/archive"
    rows = read_table(spark, tables_dir, "archive_rows").select("topic", "date", "raw_payload")
    rows.hint("rebalance", "topic", "date").write.mode("errorifexists").partitionBy("topic", "date").parquet(path)
    # Declared types keep dates, and topics named like numbers, as text.
    return spark.read.schema(rows.schema).parquet(path).select("topic", "date", "raw_payload")


def reconcile_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads that the archive holds more or less often than the topics delivered them.

    Payloads are compared by SHA-256 digest, and both sides are counted in one partial
    aggregation, so payloads are not shuffled.
    """
    delivered = decode_payload(read_table(spark, tables_dir, "feed_messages"), ("topic",))
    archived = read_table(spark, tables_dir, "archive_rows").select("topic", "raw_payload")
    digest = F.sha2(F.col("raw_payload"), 256).alias("payload_sha256")
    both = delivered.select("topic", digest, F.lit(1).alias("_d"), F.lit(0).alias("_a")).unionAll(
        archived.select("topic", digest, F.lit(0).alias("_d"), F.lit(1).alias("_a"))
    )
    counts = both.groupBy("topic", "payload_sha256").agg(F.sum("_d").alias("delivered"), F.sum("_a").alias("archived"))
    return counts.where(F.col("delivered") != F.col("archived"))


def repaired_rows(messages: DataFrame, archive: DataFrame, today: str) -> DataFrame:
    """The rows of the repaired archive (see ``repair_archive``), those of a topic in few tasks. Payloads are shuffled once."""
    delivered = decode_payload(messages, ("topic",)).select("topic", F.lit(today).alias("date"), "raw_payload", F.lit(True).alias("sent"))
    archived = archive.select("topic", "date", "raw_payload", F.lit(False).alias("sent"))
    # Ranges bring equal payloads together and leave few topics to a task, so that the files are written from there.
    both = delivered.unionAll(archived).withColumn("range", F.xxhash64("raw_payload")).repartitionByRange("topic", "range")
    both = both.withColumn("digest", F.sha2("raw_payload", 256))
    # Rows without a topic or payload agree with none of the other side.
    both = both.withColumn("alone", F.when(F.col("topic").isNull() | F.col("digest").isNull(), F.col("sent")))
    payload = ["topic", "range", "digest", "alone"]
    rows = both.groupBy(*payload, "sent", "date").agg(F.count(F.lit(1)).alias("n"), F.any_value("raw_payload").alias("raw_payload"))

    same = Window.partitionBy(*payload)
    wanted, held = (F.coalesce(F.sum(F.when(F.col("sent") == side, F.col("n"))).over(same), F.lit(0)) for side in (True, False))
    earlier = same.orderBy("sent", "date").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select("*", wanted.alias("wanted"), held.alias("held"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    left = F.when(F.col("sent"), F.col("wanted") - F.col("held")).when(F.col("wanted") == 0, F.col("n")).otherwise(F.least("n", F.col("wanted") - F.col("before")))
    rows = rows.select("topic", "date", "raw_payload", left.alias("n")).where("n > 0")
    # Very many copies are counted out in blocks, not from one array.
    block = 100_000
    rows = rows.withColumn("n", F.explode(F.transform(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / block)), lambda i: F.least(F.lit(block), F.col("n") - i * block))))
    return rows.select("topic", "date", "raw_payload", F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int")))).drop("col")


def repair_archive(spark: SparkSession, tables_dir: str, today: str = "2024-06-17", target: str | None = None) -> DataFrame:
    """Write a repaired archive, in which each payload that the topics still hold stands as often as they delivered it,
    and read it back.

    Missing copies are added under ``today``; surplus ones go, those with the latest dates first. Payloads that
    their topic has forgotten keep all rows. The repaired archive is a new folder, so a run that stops midway
    leaves a folder without ``_SUCCESS`` and loses or doubles nothing.
    """
    path = target or f"{run_folder(spark, 'repair_archive')}/archive"
    rows = repaired_rows(read_table(spark, tables_dir, "feed_messages"), read_table(spark, tables_dir, "archive_rows"), today)
    rows.write.mode("errorifexists").partitionBy("topic", "date").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select("topic", "date", "raw_payload")
