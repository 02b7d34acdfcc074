"""Publishing keyed records to feed topics, and reading them back.

A :class:`TopicTarget` is either a Kafka cluster (Spark's ``kafka`` format, given the
connector on the classpath) or, offline, a folder of Parquet files with one subfolder
per topic (``topic=<name>``). Offline records may carry extra columns such as the
source feed and poll number, the way Kafka records carry headers.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.session import make_folder



# Where a record came from; only offline topics keep it.
SOURCE_COLUMNS = {"feed": "string", "seq": "long"}


@dataclass(frozen=True)
class TopicTarget:
    folder: str | None = None
    kafka_options: dict[str, str] = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return bool(self.kafka_options)


def publish(records: DataFrame, target: TopicTarget, batch_id: int | None = None) -> None:
    """Write ``topic``, ``key`` and ``value`` (bytes) of every row to its topic; nothing is deduplicated.

    With a ``batch_id`` (a stream's micro-batch), the offline folder keeps each batch in its
    own partition and a retried batch replaces only its own files, so a retry after a
    failure never publishes a record twice. Kafka's sink is at-least-once.
    """
    if target.is_kafka:
        records.select("topic", "key", "value").write.format("kafka").options(**target.kafka_options).save()
        return
    if batch_id is None:
        records.write.mode("append").partitionBy("topic").parquet(target.folder)
        return
    (
        records.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic", "batch_id")
        .parquet(target.folder)
    )


def read_published(spark: SparkSession, target: TopicTarget) -> DataFrame:
    """Every record published so far (batch read of all topics)."""
    if target.is_kafka:
        opts = {"subscribePattern": ".*", "startingOffsets": "earliest", **target.kafka_options}
        published = spark.read.format("kafka").options(**opts).load()
        return published.withColumns({c: F.lit(None).cast(kind) for c, kind in SOURCE_COLUMNS.items()})
    # Declared types keep a topic named 007 as text and let a folder without records be read.
    schema = "key binary, value binary, topic string, " + ", ".join(f"{c} {kind}" for c, kind in SOURCE_COLUMNS.items())
    make_folder(spark, target.folder)
    return spark.read.schema(schema).parquet(target.folder)
