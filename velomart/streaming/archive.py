"""The raw archive: every topic record kept verbatim, one archive folder per topic,
partitioned by processing date.

Each topic has its own streaming query and checkpoint, so one feed's archive can be
stopped, restarted or rebuilt without touching the others. The file sink commits each
micro-batch's files with the batch, so after a restart no record is archived twice and
none is skipped; duplicate deliveries stay separate rows. Nothing is parsed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velomart.operators.decode import ingest_date
from velomart.sources.topics import TopicLog, read_topic_stream


def archive_rows(records: DataFrame) -> DataFrame:
    """``raw_payload`` (the value as UTF-8 text) and the processing ``date`` of every record."""
    decoded = records.select(F.col("value").cast("string").alias("raw_payload"))
    return ingest_date(decoded)


def topic_archive_path(root: str, topic: str) -> str:
    return f"{root.rstrip('/')}/topic={topic}"


def start_topic_archiver(
    spark: SparkSession,
    log: TopicLog,
    topic: str,
    root: str,
    checkpoint_root: str,
    trigger: dict | None = None,
    starting_offsets: str | None = None,
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Archive one topic: append each micro-batch to ``root/topic=<topic>/date=<day>/``."""
    stream = read_topic_stream(spark, log, [topic], starting_offsets, max_per_trigger)
    writer = (
        archive_rows(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("date")
        .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{topic}")
        .trigger(**(trigger if trigger is not None else {"processingTime": "10 seconds"}))
    )
    return writer.start(topic_archive_path(root, topic))


def start_archivers(
    spark: SparkSession,
    log: TopicLog,
    topics: Sequence[str],
    root: str,
    checkpoint_root: str,
    trigger: dict | None = None,
    starting_offsets: str | None = None,
    max_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """One archiver per topic, each with its own checkpoint."""
    return [
        start_topic_archiver(spark, log, t, root, checkpoint_root, trigger, starting_offsets, max_per_trigger)
        for t in topics
    ]


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every archived row: topic, raw_payload and date (as text), from all topic folders."""
    # Each topic folder is read by itself, so that its stream's commit log decides which files count; a file
    # left behind by an interrupted write is in no log.
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in fs.listStatus(base) if s.isDirectory() and s.getPath().getName().startswith("topic="))
    archives = [
        spark.read.schema("raw_payload string, date string")
        .parquet(f"{root.rstrip('/')}/{name}")
        .select(F.lit(name.removeprefix("topic=")).alias("topic"), "raw_payload", "date")
        for name in names
    ]
    return reduce(DataFrame.union, archives) if archives else spark.createDataFrame([], "topic string, raw_payload string, date string")
