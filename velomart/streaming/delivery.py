"""An audit of the producers while they run: messages that were sent but did not reach their topic in time.

The log of sent messages is joined with that of appended ones, both as streams. A message without a match in time is
reported once, when both logs have moved past the last moment at which the match could still arrive. Settled messages
then leave the state, so it holds the messages of a few hours, not of the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

IN_TIME_SECONDS = 120
# Each log is in order give or take an hour, so a line may stand up to two hours behind a later one.
DISORDER = "2 hours"


def undelivered(sent: DataFrame, appended: DataFrame, in_time_seconds: int = IN_TIME_SECONDS, disorder: str = DISORDER) -> DataFrame:
    """The messages of ``sent`` (message_id, topic, sent_at) for which ``appended`` (topic, message_id, appended_at) has no
    row of the same topic from ``sent_at`` to ``in_time_seconds`` later. Log lines that repeat count once."""
    logged = sent.withWatermark("sent_at", disorder).dropDuplicatesWithinWatermark(["message_id"]).alias("s")
    arrived = appended.withWatermark("appended_at", disorder).alias("a")
    # The coalesce keeps the topic out of the join's key. With the same key as the removal of repeats, message_id alone,
    # the sent messages are shuffled once for both.
    in_time = F.expr(
        "s.message_id = a.message_id and coalesce(s.topic = a.topic, false) and a.appended_at >= s.sent_at "
        f"and a.appended_at <= s.sent_at + interval {int(in_time_seconds)} seconds"
    )
    return logged.join(arrived, in_time, "left_outer").where("a.message_id is null").select("s.message_id", "s.topic", "s.sent_at")


def start_delivery_audit(
    sent: DataFrame, appended: DataFrame, output: str, checkpoint: str, in_time_seconds: int = IN_TIME_SECONDS, disorder: str = DISORDER,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append every message that missed its time to the Parquet table ``output``, once, as soon as both logs are past it."""
    found = undelivered(sent, appended, in_time_seconds, disorder)
    writer = found.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger if trigger is not None else {"processingTime": "1 minute"})).start(output)
