"""An alarm for feeds that fall silent.

Each topic's arrivals are kept as spans of activity, between which it was silent for at least the limit. A micro-batch
is first narrowed to the first and last arrival of each topic and stretch of the limit's length, within which no
silence fits, and then merged into the spans. A late record that falls into a silence becomes a span or joins one, so
it shortens, splits or removes the alarm however late it comes. What is kept grows with silences, not with records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velomart.functions.timestamps import utc_instant
from velomart.session import path_exists
from velomart.sinks.snapshot import replace_parquet
from velomart.streaming.kept import KeptTable

# A mart counts as stale from this age on.
SILENCE_MINUTES = 6
SPANS = "topic string, first long, last long"


def merge_spans(spans: DataFrame, limit_micros: int) -> DataFrame:
    """Spans of activity (``topic``, ``first``, ``last`` in microseconds) with those joined that lie closer than the limit."""
    by_time = Window.partitionBy("topic").orderBy("first", "last")
    before = F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.withColumn("opens", (before.isNull() | (F.col("first") - before >= limit_micros)).cast("int"))
    numbered = opened.withColumn("span", F.sum("opens").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("topic", "span").agg(F.min("first").alias("first"), F.max("last").alias("last")).select("topic", "first", "last")


def silences(spans: DataFrame, now: str | None = None, minutes: int = SILENCE_MINUTES) -> DataFrame:
    """(``topic``, ``silent_since``, ``resumed_at``) for every silence up to ``now`` (the current time by default); one
    that still lasts has no ``resumed_at``."""
    at = F.unix_micros(utc_instant(now) if now else F.current_timestamp())
    found = spans.withColumn("next", F.lead("first").over(Window.partitionBy("topic").orderBy("first")))
    lasting = F.coalesce("next", at) - F.col("last") >= minutes * 60_000_000
    return found.where(lasting).select("topic", F.timestamp_micros("last").alias("silent_since"), F.timestamp_micros("next").alias("resumed_at"))


def start_silence_stream(
    records: DataFrame, output: str, checkpoint: str, minutes: int = SILENCE_MINUTES, now: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Watch a stream of topic records. After every micro-batch ``output/alarms`` holds all silences up to then, each
    once; ``read_silences`` tells them for any moment, also when no topic sends anything."""
    limit, kept = minutes * 60_000_000, KeptTable(f"{output}/spans", SPANS)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        at = F.unix_micros("timestamp")
        fresh = batch.groupBy("topic", F.floor(at / limit).alias("stretch")).agg(F.min(at).alias("first"), F.max(at).alias("last"))
        fresh = fresh.select("topic", "first", "last").unionAll(kept.after(spark, batch_id - 1))
        spans = kept.replace(merge_spans(fresh, limit), batch_id)
        replace_parquet(silences(spans, now, minutes), f"{output}/alarms")
        replace_parquet(spark.range(1).select(F.lit(batch_id).cast("long").alias("batch")), f"{output}/latest")

    writer = records.select("topic", "timestamp").writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger if trigger is not None else {"processingTime": "1 minute"})).start()


def read_silences(spark: SparkSession, output: str, now: str | None = None, minutes: int = SILENCE_MINUTES) -> DataFrame:
    """All silences up to ``now`` from what the stream has seen so far; empty before its first batch."""
    latest = spark.read.parquet(f"{output}/latest").first()["batch"] if path_exists(spark, f"{output}/latest") else -1
    return silences(KeptTable(f"{output}/spans", SPANS).after(spark, latest), now, minutes)
