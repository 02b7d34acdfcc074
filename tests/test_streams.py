"""Streams over several micro-batches with a stop and restart, compared with the batch jobs.

Payloads and bodies are made up for the test.
"""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from velomart.operators.latest import latest_per_key
from velomart.plans import mart as mart_plans
from velomart.plans.mart import build_mart, classified_records
from velomart.plans.responses import suppress
from velomart.schemas import RESPONSE_SCHEMA
from velomart.sinks.topics import TopicTarget, read_published
from velomart.sources.topics import TopicLog, read_topic_stream
from velomart.streaming import mart as streaming_mart
from velomart.streaming.archive import read_archive, start_archivers
from velomart.streaming.latest_state import start_latest_state_stream
from velomart.streaming.mart import MartOutputs, read_latest_verdict, read_mart_table, read_quarantine, start_station_mart_stream
from velomart.streaming.suppress import start_producer, start_suppression

NOW = {"availableNow": True}
STATUS = (
    "bikes_available int, docks_available int, is_renting boolean, is_returning boolean, last_updated string, "
    "station_id string, name string, latitude double, longitude double, feed string, source_offset long, source_pos int"
)


def _status_rows():
    rows = []
    for off in range(12):
        for pos in range(3):
            hour = (off * 7 + pos) % 10
            t = f"2024-03-04T0{hour}:00:00.000000Z" if off % 5 else "junk"
            rows.append((off, pos, True, False, t, f"s{pos}", "n", float(pos % 2), 1.0, "f", off, pos))
    return rows


def test_latest_state_with_late_batches_and_restart(spark, scratch):
    rows = _status_rows()
    landing, out, ck = (os.path.join(scratch, x) for x in ("in", "out", "ck"))
    df = spark.createDataFrame(rows, STATUS)
    for k in (2, 0, 1):  # out of order: later offsets first
        df.where(df.source_offset % 3 == k).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        start_latest_state_stream(stream, out, ck, trigger=NOW).awaitTermination()
    expected = latest_per_key(df, ("latitude", "longitude"), "last_updated", ("source_offset", "source_pos"))
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(map(tuple, expected.collect()))


def _responses(spark, rows):
    t0 = dt.datetime(2024, 6, 3)
    return spark.createDataFrame(
        [(f, s, t0 + dt.timedelta(seconds=s), b, 10) for f, s, b in rows], RESPONSE_SCHEMA
    )


def test_suppression_holds_across_restart(spark, scratch):
    batches = [[("w", 1, ""), ("w", 2, "A"), ("w", 3, "A"), ("e", 1, "A")],
               [("w", 4, "A"), ("w", 5, "B"), ("w", 5, "B"), ("e", 2, None)],
               [("w", 6, "A"), ("e", 3, "A"), ("e", 4, "C")]]
    landing, out, ck = (os.path.join(scratch, x) for x in ("in", "out", "ck"))
    for batch in batches:
        _responses(spark, batch).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(RESPONSE_SCHEMA).parquet(landing)
        start_suppression(stream, out, ck, NOW).awaitTermination()
    got = sorted((r["feed"], r["seq"], r["body"]) for r in spark.read.parquet(out).collect())
    every = _responses(spark, [r for b in batches for r in b])
    expected = sorted((r["feed"], r["seq"], r["body"]) for r in suppress(every).collect())
    assert got == expected == [("e", 1, "A"), ("e", 4, "C"), ("w", 2, "A"), ("w", 5, "B"), ("w", 6, "A")]


def test_producer_publishes_envelopes(spark, scratch):
    landing, ck = os.path.join(scratch, "in"), os.path.join(scratch, "ck")
    target = TopicTarget(folder=os.path.join(scratch, "topics"))
    registry = spark.createDataFrame([("w", "pw", "topic_w")], "feed string, producer_id string, topic string")
    for batch in ([("w", 1, "A"), ("w", 2, "A")], [("w", 3, "A"), ("w", 4, "B")]):
        _responses(spark, batch).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(RESPONSE_SCHEMA).parquet(landing)
        start_producer(stream, registry, target, ck, NOW).awaitTermination()
    got = read_published(spark, target).orderBy("seq").collect()
    assert [(r["topic"], r["seq"]) for r in got] == [("topic_w", 1), ("topic_w", 4)]
    value = bytes(got[1]["value"]).decode()
    assert value.startswith('{"metadata": {"producer_id": "pw", "size": 10, "message_id": "')
    assert value.endswith('"payload": B}') and bytes(got[1]["key"]).decode() in value
    assert got[0]["key"] != got[1]["key"]


def _records(spark, n_batches=3):
    feeds = spark.createDataFrame([("topic_a", "numeric"), ("topic_b", "boolean")], "topic string, dialect string")
    rows = []
    for off in range(9):
        for topic in ("topic_a", "topic_b"):
            extra = {"renting": 1, "returning": off % 2} if topic == "topic_a" else {"bonus": True, "banking": False}
            stations = [{"id": f"{topic}-{i}", "name": f"n{i}", "latitude": float(i), "longitude": 1.5 if topic == "topic_a" else 2.5,
                         "free_bikes": off + i, "empty_slots": 3, "timestamp": f"2024-03-04T0{(off * 5) % 9}:00:0{i}.000000Z",
                         "extra": extra} for i in range(3)]
            value = json.dumps({"payload": {"network": {"stations": stations}}}) if off != 4 else '{"payload": '
            rows.append((None, bytearray(value.encode()), topic, 0, off, dt.datetime(2024, 6, 3, 0, off), 0))
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    return spark.createDataFrame(rows, schema), feeds


def test_mart_stream_parses_one_large_topic_in_many_tasks(spark, scratch, monkeypatch):
    records, feeds = _records(spark)
    records = records.where("topic = 'topic_a'").drop("offset").crossJoin(spark.range(40).withColumnRenamed("id", "offset"))
    uneven = records.select("value", "topic", "partition", "offset").repartition(64, "topic")  # more parts than cores, all but one empty
    sizes = []

    def watched(messages, *args, **options):
        sizes.extend(r["count"] for r in messages.groupBy(F.spark_partition_id()).count().collect())
        return classified_records(messages, *args, **options)

    monkeypatch.setattr(streaming_mart, "classified_records", watched)
    outputs = MartOutputs(*(os.path.join(scratch, x) for x in ("snap", "mart", "bad")))
    streaming_mart.mart_batch_writer(outputs, feeds, os.path.join(scratch, "ck"))(uneven, 0)
    assert sum(sizes) == 9 * 40 and max(sizes) < 9 * 40 / 2


def test_mart_stream_shuffles_a_batch_once_before_parsing(spark, scratch, monkeypatch):
    records, feeds = _records(spark)
    spread = []
    monkeypatch.setattr(mart_plans, "spread_for_cpu", lambda df: spread.append(df) or df)
    outputs = MartOutputs(*(os.path.join(scratch, x) for x in ("snap", "mart", "bad")))
    streaming_mart.mart_batch_writer(outputs, feeds, os.path.join(scratch, "ck"))(records.select("value", "topic", "partition", "offset"), 0)
    assert not spread and read_mart_table(spark, outputs).count() == 6


def test_mart_stream_equals_batch_after_restart(spark, scratch):
    records, feeds = _records(spark)
    log = TopicLog(folder=os.path.join(scratch, "log"))
    outputs = MartOutputs(*(os.path.join(scratch, x) for x in ("snap", "mart", "bad", "verdicts")))
    for lo, hi in ((0, 3), (3, 6), (6, 9)):
        records.where((F.col("offset") >= lo) & (F.col("offset") < hi)).write.mode("append").partitionBy("topic").parquet(log.folder)
        stream = read_topic_stream(spark, log, max_per_trigger=2)
        start_station_mart_stream(stream, feeds, outputs, os.path.join(scratch, "ck"), NOW).awaitTermination()
    expected = sorted(map(tuple, build_mart(records.select("value", "topic", "partition", "offset"), feeds).collect()))
    assert sorted(map(tuple, read_mart_table(spark, outputs).collect())) == expected
    assert sorted((r["topic"], r["offset"], r["reason"]) for r in read_quarantine(spark, outputs).collect()) == [("topic_a", 4, "corrupt"), ("topic_b", 4, "corrupt")]
    verdict = read_latest_verdict(spark, outputs).collect()[0]
    assert verdict["row_count"] == len(expected)


def test_archivers_keep_every_record_once(spark, scratch):
    records, _ = _records(spark)
    log = TopicLog(folder=os.path.join(scratch, "log"))
    root, ck = os.path.join(scratch, "archive"), os.path.join(scratch, "ck")
    for lo, hi in ((0, 5), (5, 9)):
        records.where((F.col("offset") >= lo) & (F.col("offset") < hi)).write.mode("append").partitionBy("topic").parquet(log.folder)
        for q in start_archivers(spark, log, ["topic_a", "topic_b", "topic_never"], root, ck, NOW, "earliest"):
            q.awaitTermination()
    archive = read_archive(spark, root)
    got = sorted((r["topic"], r["raw_payload"]) for r in archive.collect())
    expected = sorted((r["topic"], bytes(r["value"]).decode()) for r in records.collect())
    assert got == expected
    assert archive.select("date").distinct().count() == 1


def test_kafka_options():
    from velomart.sources.topics import kafka_stream_options

    opts = kafka_stream_options(["a", "b"], "latest", 1000, 64)
    assert opts == {"startingOffsets": "latest", "failOnDataLoss": "false", "minPartitions": "64",
                    "subscribe": "a,b", "maxOffsetsPerTrigger": "1000"}
    assert kafka_stream_options(None, "earliest", None)["subscribePattern"] == ".*"


def test_archive_window_reads_only_its_dates(spark, scratch):
    from velomart.plans.archive import archive_window

    root = os.path.join(scratch, "archive")
    rows = [("t", "a", "2024-06-01"), ("t", "b", "2024-06-02"), ("u", "c", "2024-06-03")]
    spark.createDataFrame(rows, "topic string, raw_payload string, date string").write.partitionBy("topic", "date").parquet(root)
    window = archive_window(read_archive(spark, root), "2024-06-02", "2024-06-02")
    assert [r["raw_payload"] for r in window.collect()] == ["b"]
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan


def test_failed_publish_keeps_the_remembered_body(spark, scratch):
    import pytest

    landing, ck = os.path.join(scratch, "in"), os.path.join(scratch, "ck")
    blocked = os.path.join(scratch, "blocked")
    with open(blocked, "w") as f:  # a file where the topic folder should be: every write fails
        f.write("x")
    registry = spark.createDataFrame([("w", "pw", "topic_w")], "feed string, producer_id string, topic string")
    _responses(spark, [("w", 1, "A"), ("w", 2, "B")]).write.parquet(landing)
    stream = spark.readStream.schema(RESPONSE_SCHEMA).parquet(landing)
    with pytest.raises(Exception):
        start_producer(stream, registry, TopicTarget(folder=blocked), ck, NOW).awaitTermination()
    target = TopicTarget(folder=os.path.join(scratch, "topics"))
    stream = spark.readStream.schema(RESPONSE_SCHEMA).parquet(landing)
    start_producer(stream, registry, target, ck, NOW).awaitTermination()
    got = sorted(r["seq"] for r in read_published(spark, target).collect())
    assert got == [1, 2]


def test_snapshot_stream_rewrites_the_whole_result(spark, scratch):
    from velomart.sources.snapshots import scan_snapshot
    from velomart.streaming.snapshot import start_snapshot_stream

    landing, out, ck = (os.path.join(scratch, x) for x in ("in", "out", "ck"))
    for batch in ([("a", 1), ("b", 2)], [("a", 5)]):
        spark.createDataFrame(batch, "k string, v long").write.mode("append").parquet(landing)
        counts = spark.readStream.schema("k string, v long").parquet(landing).groupBy("k").agg(F.sum("v").alias("total"))
        start_snapshot_stream(counts, out, ck, single_file=True, trigger=NOW).awaitTermination()
    assert sorted(tuple(r) for r in scan_snapshot(spark, out).collect()) == [("a", "6"), ("b", "2")]
