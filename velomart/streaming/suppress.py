"""Change suppression across micro-batches, and the producer stream built on it.

Each micro-batch runs the comparison of ``plans.responses.suppress``, over bounded ranges of poll numbers, so that a
feed with very many responses is spread over tasks and no body leaves the JVM. From one batch to the next only the
SHA-256 digest of each feed's last body is kept (at first that of '', so a leading empty body is dropped). Within a
batch a feed's rows are taken in poll order; across batches, in arrival order.

A dropped body equals the one before it, so comparing with the last body seen is the same as comparing with the last
one let through. The digests move on only after a batch was written: when that fails, or after a stop, the batch is
repeated from the digests of the batch before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velomart.plans.responses import stamp, suppress, wrap
from velomart.sinks.topics import TopicTarget, publish
from velomart.streaming.kept import KeptTable

COLUMNS = "feed string, seq long, fetched_at timestamp, body string"


def start_suppression_stream(responses: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Call ``write`` with the responses that each micro-batch lets through, and the batch's number. A repeated batch has
    the same number."""
    kept = KeptTable(f"{checkpoint}/last_bodies", "feed string, digest string")

    def run(batch: DataFrame, batch_id: int) -> None:
        before = kept.after(batch.sparkSession, batch_id - 1)
        write(suppress(batch, remembered=before), batch_id)
        bodies = batch.where(F.col("body").isNotNull())
        last = bodies.groupBy("feed").agg(F.max_by(F.sha2("body", 256), "seq").alias("digest"))
        kept.replace(last.unionByName(before.join(last, "feed", "left_anti")), batch_id)

    writer = responses.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger if trigger is not None else {"processingTime": "10 seconds"})).start()


def start_suppression(
    responses: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Add the rows let through to a Parquet table with a folder for each batch, which a repeated batch replaces."""

    def write(rows: DataFrame, batch_id: int) -> None:
        rows.select("feed", "seq", "fetched_at", "body").write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    return start_suppression_stream(responses, write, checkpoint, trigger)


def read_suppressed(spark: SparkSession, output: str) -> DataFrame:
    """All rows let through so far."""
    return spark.read.schema(COLUMNS).parquet(output).drop("batch")


def start_producer(
    responses: DataFrame,
    registry: DataFrame,
    target: TopicTarget,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Suppress unchanged responses, stamp each kept one with its producer id, declared size, a
    fresh message id and the publish time, wrap it in the envelope and publish it to its
    feed's topic. ``registry`` maps feed to producer_id and topic (a small static table)."""

    def publish_batch(rows: DataFrame, batch_id: int) -> None:
        publish(wrap(stamp(rows, registry)).select("topic", "key", "value", "feed", "seq"), target, batch_id)

    return start_suppression_stream(responses, publish_batch, checkpoint, trigger)
