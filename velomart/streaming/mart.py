"""The mart as a long-running stream, and the same stream with a content check per batch.

Each micro-batch is reduced to the newest row of its locations and its bad records, in one pass. The newest rows are
folded into those kept from the batch before, one row per location; there is no watermark, so late records are
accepted at any lateness, an older row never replaces a newer one, and nothing expires. Then the batch rewrites the
whole CSV snapshot and a typed Parquet copy of the mart. Bad records are listed once, in a folder for their batch, and
are not carried along. The checkpoint holds the offsets and the kept rows, so a restart resumes where the last
completed batch ended, and a repeated batch replaces its own output.

Every batch rewrites all locations, so its cost grows with the number of locations (thousands to millions), not with
the records seen so far.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from velomart.operators.checks import content_report
from velomart.operators.latest import LOCATION, latest_per_key, publish_latest, rejected_timestamps
from velomart.plans.mart import MART_TIEBREAK, classified_records, mart_with_quarantine
from velomart.schemas import SOURCE_COLUMNS, STATUS_COLUMNS, STATUS_SCHEMA
from velomart.sinks.snapshot import replace_parquet, write_snapshot
from velomart.sources.snapshots import scan_snapshot
from velomart.sources.topics import TopicLog, read_topic_stream
from velomart.streaming.kept import KeptTable

# Tasks that parse a micro-batch, for each core of the session.
TASKS_PER_CORE = 3


@dataclass(frozen=True)
class MartOutputs:
    """Where the streaming mart writes: the CSV snapshot, its typed copy, the quarantine list
    and (optionally) the per-batch verdicts of the content check and the list of lost locations, those
    that the mart leaves out because the time of their newest status cannot be formatted."""

    snapshot: str
    table: str
    quarantine: str
    verdicts: str | None = None
    lost: str | None = None


def _trigger_kwargs(trigger: dict | None) -> dict:
    return trigger if trigger is not None else {"processingTime": "10 seconds"}


def mart_batch_writer(outputs: MartOutputs, feeds: DataFrame, checkpoint: str, single_file: bool = False, spread_partitions: int | None = None):
    """The function run on every micro-batch of topic records."""
    kept = KeptTable(f"{checkpoint}/locations", f"{STATUS_SCHEMA.toDDL()}, topic string, partition int, offset long, pos int")

    def write(records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        tasks = spread_partitions or TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        # Dealt by their place in the log, a repeated task gets the same records without sorting them first.
        records = records.repartition(tasks, "topic", "partition", "offset")
        fresh = mart_with_quarantine(classified_records(records, feeds, spread=False)).persist()
        try:
            bad = fresh.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason")
            bad.write.mode("overwrite").parquet(f"{outputs.quarantine}/batch={batch_id}")
            known = fresh.where(F.col("reason").isNull()).select(*STATUS_COLUMNS, *SOURCE_COLUMNS).unionByName(kept.after(spark, batch_id - 1))
            newest = kept.replace(latest_per_key(known, LOCATION, "last_updated", MART_TIEBREAK), batch_id)
        finally:
            fresh.unpersist()
        mart = publish_latest(newest)
        write_snapshot(mart, outputs.snapshot, single_file=single_file)
        replace_parquet(mart, outputs.table)
        if outputs.lost:
            replace_parquet(rejected_timestamps(newest), outputs.lost)
        if outputs.verdicts:
            written = scan_snapshot(spark, outputs.snapshot)
            # One folder per batch: a retried batch replaces its own verdict.
            replace_parquet(content_report(written), f"{outputs.verdicts.rstrip('/')}/batch_id={batch_id}")

    return write


def start_station_mart_stream(
    records: DataFrame,
    feeds: DataFrame,
    outputs: MartOutputs,
    checkpoint: str,
    trigger: dict | None = None,
    single_file: bool = False,
    query_name: str | None = None,
    spread_partitions: int | None = None,
) -> StreamingQuery:
    """Start the streaming mart over a stream of topic records (transport columns).

    Each micro-batch's records are spread evenly over ``spread_partitions`` tasks before parsing (by default three for
    each core), because a source's splits follow its topics and files, and one topic may hold most of the records.
    """
    messages = records.select("value", "topic", "partition", "offset")
    writer = messages.writeStream.foreachBatch(mart_batch_writer(outputs, feeds, checkpoint, single_file, spread_partitions))
    writer = writer.option("checkpointLocation", checkpoint).trigger(**_trigger_kwargs(trigger))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def start_country_marts(
    spark: SparkSession, log: TopicLog, feeds: DataFrame, root: str, checkpoint_root: str, trigger: dict | None = None,
    starting_offsets: str | None = None, max_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """One streaming mart per country of the registry, subscribed only to the topics of that country's feeds.

    Each has its own checkpoint, CSV snapshot (``root/snapshots/<country>``), quarantine list and typed table, so
    countries stop, resume and fail on their own. Feeds without a dialect are not subscribed. The registry
    is configuration: it is read on the driver.
    """
    topics: dict[str, list[str]] = {}
    subscribed = feeds.where("country_code is not null and topic is not null and dialect is not null")
    for row in subscribed.select("country_code", "topic").distinct().orderBy("country_code", "topic").collect():
        topics.setdefault(row["country_code"], []).append(row["topic"])
    queries = []
    for country, names in topics.items():
        outputs = MartOutputs(f"{root}/snapshots/{country}", f"{root}/marts/country_code={country}", f"{root}/quarantine/{country}")
        records = read_topic_stream(spark, log, names, starting_offsets, max_per_trigger)
        queries.append(start_station_mart_stream(records, feeds, outputs, f"{checkpoint_root}/{country}", trigger))
    return queries


def read_country_marts(spark: SparkSession, root: str) -> DataFrame:
    """The latest published mart of every country: country_code, then the nine status columns."""
    schema = T.StructType([*STATUS_SCHEMA.fields, T.StructField("country_code", T.StringType())])
    return spark.read.schema(schema).parquet(f"{root}/marts").select("country_code", *STATUS_COLUMNS)


def read_mart_table(spark: SparkSession, outputs: MartOutputs) -> DataFrame:
    """The latest published mart, typed, from the Parquet copy."""
    return spark.read.parquet(outputs.table)


def read_quarantine(spark: SparkSession, outputs: MartOutputs) -> DataFrame:
    """Every bad record so far with its reason."""
    return spark.read.schema("topic string, partition int, offset long, reason string").parquet(outputs.quarantine).drop("batch")


def read_latest_verdict(spark: SparkSession, outputs: MartOutputs) -> DataFrame:
    """The content check of the snapshot written by the latest batch."""
    verdicts = spark.read.parquet(outputs.verdicts)
    last = verdicts.agg(F.max("batch_id").alias("batch_id"))
    return verdicts.join(last, "batch_id").drop("batch_id")
