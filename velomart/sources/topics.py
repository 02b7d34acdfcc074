"""Subscribing to feed topics.

A :class:`TopicLog` is where topic records come from: a Kafka cluster (Spark's ``kafka``
source, given the connector on the classpath) or, offline, a folder of Parquet files
with the transport's columns and one subfolder per topic (``topic=<name>``). Both
deliver the same columns: key, value, topic, partition, offset, timestamp,
timestampType.

Streams start from the latest offset by default and keep going when offsets were lost
(Kafka: ``failOnDataLoss=false``; folder: files removed before they were read are
skipped).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velomart.schemas import TRANSPORT_SCHEMA
from velomart.session import make_folder

TRANSPORT_COLUMNS = [f.name for f in TRANSPORT_SCHEMA.fields]
# Columns stored in a topic folder; ``topic`` comes from the subfolder name.
_FOLDER_SCHEMA = T.StructType([f for f in TRANSPORT_SCHEMA.fields if f.name != "topic"] + [T.StructField("topic", T.StringType())])


@dataclass(frozen=True)
class TopicLog:
    folder: str | None = None
    kafka_options: dict[str, str] = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return bool(self.kafka_options)

    def topic_folder(self, topic: str) -> str:
        return f"{self.folder.rstrip('/')}/topic={topic}"


def kafka_stream_options(
    topics: Sequence[str] | None,
    starting_offsets: str,
    max_per_trigger: int | None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options of Spark's Kafka source for a subscription to ``topics`` (all when None).

    ``min_partitions`` splits each topic partition's offset range over several tasks, so a
    topic with one partition is still parsed in parallel.
    """
    opts = {"startingOffsets": starting_offsets, "failOnDataLoss": "false"}
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    if topics:
        opts["subscribe"] = ",".join(topics)
    else:
        opts["subscribePattern"] = ".*"
    if max_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
    return opts


def read_topic_stream(
    spark: SparkSession,
    log: TopicLog,
    topics: Sequence[str] | None = None,
    starting_offsets: str | None = None,
    max_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """A stream of the records of ``topics`` (every topic when None), transport columns in order.

    Kafka topics start from the latest offset unless told otherwise. A folder log has no offsets to skip to:
    it starts from its first record, and asking for anything but ``earliest`` is an error.
    """
    if log.is_kafka:
        opts = {**kafka_stream_options(topics, starting_offsets or "latest", max_per_trigger, min_partitions), **log.kafka_options}
        return spark.readStream.format("kafka").options(**opts).load().select(*TRANSPORT_COLUMNS)
    if starting_offsets not in (None, "earliest"):
        raise ValueError("a folder log is always read from its earliest record")
    reader = spark.readStream.schema(_FOLDER_SCHEMA).option("ignoreMissingFiles", "true")
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    if topics and len(topics) == 1:
        # A topic exists before its first record; so does its folder.
        make_folder(spark, log.topic_folder(topics[0]))
        stream = reader.parquet(log.topic_folder(topics[0])).drop("topic").withColumn("topic", F.lit(topics[0]))
        return stream.select(*TRANSPORT_COLUMNS)
    stream = reader.parquet(log.folder)
    if topics:
        stream = stream.where(stream["topic"].isin(list(topics)))
    return stream.select(*TRANSPORT_COLUMNS)


def read_topics(spark: SparkSession, log: TopicLog, topics: Sequence[str] | None = None) -> DataFrame:
    """Every record currently in the log (a batch read)."""
    if log.is_kafka:
        opts = {**kafka_stream_options(topics, "earliest", None), **log.kafka_options}
        opts.pop("failOnDataLoss", None)
        return spark.read.format("kafka").options(**opts).load().select(*TRANSPORT_COLUMNS)
    df = spark.read.schema(_FOLDER_SCHEMA).parquet(log.folder)
    if topics:
        df = df.where(df["topic"].isin(list(topics)))
    return df.select(*TRANSPORT_COLUMNS)
