"""Reruns into kept folders, and input that small test tables rarely hold. All rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from velomart import cli
from velomart.functions.envelope import envelope_text
from velomart.functions.timestamps import instant_micros, normalize_timestamp
from velomart.operators.parse import is_complete_json
from velomart.plans import mart, monitoring, snapshots, topics
from velomart.plans.archive import repaired_rows
from velomart.sinks.topics import TopicTarget, publish, read_published
from velomart.sources.snapshots import scan_snapshot_reads
from velomart.sources.topics import TopicLog, read_topic_stream
from velomart.streaming.archive import read_archive


def test_text_after_a_record_makes_it_incomplete(spark):
    texts = ['{"a":1}', '{"a":1}]x', '{"a":1}] {"b":2}', '{"a":1},{"b":2}', '{"a":1', '{"a":1} x', ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_complete_json(F.col("t")).alias("ok")).collect()
    assert [r.t for r in rows if r.ok] == ['{"a":1}']


def test_second_run_returns_its_own_rows_only(spark, sf001, scratch):
    for job, path in ((monitoring.validation_metric, "metrics_path"), (topics.quarantine_bad_messages, "quarantine_path")):
        kept = {path: f"{scratch}/{job.__name__}"}
        first = job(spark, sf001, **kept).count()
        assert first > 0 and job(spark, sf001, **kept).count() == first
        assert spark.read.parquet(kept[path]).count() == 2 * first


def test_published_topics_keep_names_and_may_be_empty(spark, scratch):
    target = TopicTarget(folder=f"{scratch}/topics")
    assert read_published(spark, target).count() == 0
    rows = spark.createDataFrame([("007", b"k", b"v", "f", 1)], "topic string, key binary, value binary, feed string, seq long")
    publish(rows, target)
    assert [(r.topic, r.feed, r.seq) for r in read_published(spark, target).collect()] == [("007", "f", 1)]


def test_missing_producer_keeps_the_body(spark):
    null = F.lit(None).cast("string")
    text = spark.range(1).select(envelope_text(null, F.lit(1), F.lit("m"), F.lit(2), F.lit("{}"))).first()[0]
    assert text == '{"metadata": {"producer_id": "", "size": 1, "message_id": "m", "ingestion_time": 2}, "payload": {}}'


def test_files_outside_the_commit_log_are_not_archived_rows(spark, scratch):
    source, root = f"{scratch}/in", f"{scratch}/archive"
    rows = spark.createDataFrame([("p1", "2024-06-03"), ("p2", "2024-06-03")], "raw_payload string, date string")
    rows.write.parquet(source)
    stream = spark.readStream.schema(rows.schema).parquet(source).writeStream.format("parquet").partitionBy("date")
    stream.option("checkpointLocation", f"{scratch}/c").trigger(availableNow=True).start(f"{root}/topic=t 1").awaitTermination()
    rows.select("raw_payload").write.mode("append").parquet(f"{scratch}/left")
    left = next(f for f in os.listdir(f"{scratch}/left") if f.startswith("part-"))
    os.link(f"{scratch}/left/{left}", f"{root}/topic=t 1/date=2024-06-03/{left}")
    assert sorted(tuple(r) for r in read_archive(spark, root).collect()) == [("t 1", "p1", "2024-06-03"), ("t 1", "p2", "2024-06-03")]


def test_mart_names_with_blanks_and_signs_survive(spark, scratch):
    folder = f"{scratch}/reads (1)/my mart+%/read_at=5"
    os.makedirs(folder)
    with open(f"{folder}/a.csv", "w") as f:
        f.write("bikes_available,docks_available,is_renting,is_returning,last_updated,station_id,name,latitude,longitude\n1,2,true,true,t,s,n,1.0,2.0\n")
    assert [r.mart for r in scan_snapshot_reads(spark, f"{scratch}/reads (1)").collect()] == ["/my mart+%"]


@pytest.mark.parametrize("column", ["name", "latitude", "is_renting"])
def test_an_absent_status_column_is_a_bad_schema(spark, sf001, scratch, column):
    for table in ("file_listing", "expected_outputs"):
        os.symlink(f"{sf001}/{table}.parquet", f"{scratch}/{table}.parquet")
    spark.read.parquet(f"{sf001}/snapshot_rows.parquet").drop(column).write.parquet(f"{scratch}/snapshot_rows.parquet")
    whole = {r.dataset: r.reason for r in monitoring.quality_gate(spark, sf001).collect()}
    cut = {r.dataset: r.reason for r in monitoring.quality_gate(spark, scratch).collect()}
    assert cut == {d: reason if reason in ("missing", "stale") else "bad_schema" for d, reason in whole.items()}


def test_vanished_canary_is_missing(spark, scratch):
    columns = "mart string, read_at timestamp, name string, latitude string, longitude string, last_updated string"
    reads = [("m", 1, "canary", "t1"), ("m", 2, "canary", "t2"), ("m", 2, "other", "t2"), ("m", 3, "other", "t3")]
    rows = spark.createDataFrame(reads, "mart string, at long, name string, last_updated string")
    rows = rows.select("mart", F.timestamp_seconds("at").alias("read_at"), "name", F.col("name").alias("latitude"), F.lit("0").alias("longitude"), "last_updated")
    assert [f.split()[0] for f in columns.split(", ")] == rows.columns
    rows.write.parquet(f"{scratch}/snapshot_rows.parquet")
    assert [r.status for r in snapshots.snapshot_progress(spark, scratch, name_contains="canary").collect()] == ["missing"]


def test_folder_log_refuses_the_latest_offset(spark, scratch):
    with pytest.raises(ValueError):
        read_topic_stream(spark, TopicLog(folder=scratch), starting_offsets="latest")


def test_check_folders_command_fails_on_a_missing_mart(spark, scratch):
    assert cli.main(["check_folders", f"{scratch}/none"]) == 1


def test_reruns_list_each_bad_record_once(spark, sf001, scratch):
    listed = []
    for run in (1, 2):
        mart.station_mart(spark, sf001, f"{scratch}/snapshot", f"{scratch}/bad")
        listed.append(spark.read.parquet(f"{scratch}/bad").count())
    assert listed[0] == listed[1] == topics.quarantine_bad_messages(spark, sf001).count() > 0


def test_archive_repair_shuffles_payloads_once(spark):
    # Payloads made up for the test.
    sent = spark.createDataFrame([("t", bytearray(b"a"))] * 3 + [("t", bytearray(b"b")), ("u", bytearray(b"a"))], "topic string, value binary")
    held = [("t", "a", "2024-06-01"), ("t", "b", "2024-06-03"), ("t", "b", "2024-06-02"), ("t", "old", "2024-06-02"), ("t", "old", "2024-06-02")]
    rows = repaired_rows(sent, spark.createDataFrame(held, "topic string, raw_payload string, date string"), "2024-06-17")
    expected = [("t", "2024-06-01", "a"), ("t", "2024-06-02", "b"), *[("t", "2024-06-02", "old")] * 2, *[("t", "2024-06-17", "a")] * 2, ("u", "2024-06-17", "a")]
    assert sorted(map(tuple, rows.collect())) == expected
    assert rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange ") == 1


def test_times_are_read_without_a_pattern_and_impossible_ones_have_no_instant(spark):
    good = {"1970-01-01T00:00:01.500000Z": 1_500_000, "2024-02-29T23:59:59.999999Z": 1_709_251_199_999_999, "0001-01-01T00:00:00.000000Z": -62_135_596_800_000_000}
    bad = ["0000-01-01T00:00:00.000000Z", "2023-02-29T00:00:00.000000Z", "2024-01-01T24:00:00.000000Z", "2024-01-01T23:59:60.000000Z", "2024-13-01T00:00:00.000000Z", "2024-01-01", "", None]
    rows = spark.createDataFrame([(t,) for t in [*good, *bad]], "t string").select("t", instant_micros("t").alias("micros"), normalize_timestamp("t").alias("text"))
    for r in rows.collect():
        assert (r.micros, r.text) == ((good[r.t], r.t[:19]) if r.t in good else (None, ""))
    assert "yyyy" not in rows._jdf.queryExecution().optimizedPlan().toString()
