"""Silence alarms and the delivery audit over streams that stop and start again, on records made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from velomart.streaming.delivery import start_delivery_audit, undelivered
from velomart.streaming.silence import read_silences, start_silence_stream

NOW = {"availableNow": True}
START = dt.datetime(2024, 6, 3, tzinfo=dt.timezone.utc)


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def minutes(time):
    return time and (time.astimezone(dt.timezone.utc) - START).total_seconds() / 60


def silences(arrivals, now, limit=6):
    found = set()
    for topic in arrivals:
        times = sorted(arrivals[topic])
        found |= {(topic, a, b) for a, b in zip(times, [*times[1:], None]) if (now if b is None else b) - a >= limit}
    return found


def test_alarms_follow_late_records_and_restarts(spark, scratch):
    rng = random.Random(1)
    seen = {}
    batches = [
        [("a", 0), ("a", 5.9), ("a", 20), ("b", 1)],
        [("a", 12), ("a", 26), ("b", 1), ("c", 3)],  # a late record splits a silence
        [("a", 9), ("a", 17), ("b", 7)],  # and these remove its parts
        [(rng.choice("abd"), rng.randrange(600) / 4 + 30) for _ in range(60)],
    ]
    assert read_silences(spark, f"{scratch}/out", at(200).isoformat()).count() == 0
    for rows in batches:
        made = spark.createDataFrame([(t, at(m)) for t, m in rows], "topic string, timestamp timestamp")
        made.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        records = spark.readStream.schema(made.schema).parquet(f"{scratch}/in")
        start_silence_stream(records, f"{scratch}/out", f"{scratch}/checkpoint", now=at(200).isoformat(), trigger=NOW).awaitTermination()
        for topic, m in rows:
            seen.setdefault(topic, set()).add(m)
        for found in (read_silences(spark, f"{scratch}/out", at(200).isoformat()), spark.read.parquet(f"{scratch}/out/alarms")):
            rows = [(r.topic, minutes(r.silent_since), minutes(r.resumed_at)) for r in found.collect()]
            assert len(rows) == len(set(rows)) and set(rows) == silences(seen, 200)


def test_each_undelivered_message_is_reported_once(spark, scratch):
    sent = [("in time", "t", 0), ("at the limit", "t", 10), ("late", "t", 20), ("early", "t", 30), ("other topic", "t", 40), ("never", "t", 50),
            ("never", "t", 50), ("late, then again", "t", 60), ("after the restart", "t", 600), ("last", "t", 1200), ("never either", "t", 1300)]
    arrived = [("t", "in time", 0), ("t", "at the limit", 12), ("t", "late", 22.001), ("t", "early", 29.9), ("u", "other topic", 40), ("t", None, 50),
               ("t", "late, then again", 70), ("t", "late, then again", 61), ("t", "late, then again", 60.5), ("t", "unlogged", 65), ("t", "last", 1201)]
    steps = [(sent[:4], arrived[:3]), (sent[4:8], arrived[3:10]), (sent[8:], arrived[10:]), ([("end", "t", 5000)], [("t", "end", 5000)]), ([("end", "t", 9000)], [("t", "end", 9000)])]
    for logged, appended in steps:
        tables = (
            spark.createDataFrame([(m, t, at(x)) for m, t, x in logged], "message_id string, topic string, sent_at timestamp"),
            spark.createDataFrame([(t, m, at(x)) for t, m, x in appended], "topic string, message_id string, appended_at timestamp"),
        )
        streams = []
        for name, rows in zip(("sent", "appended"), tables):
            rows.coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
            streams.append(spark.readStream.schema(rows.schema).parquet(f"{scratch}/{name}"))
        start_delivery_audit(*streams, f"{scratch}/missed", f"{scratch}/checkpoint", trigger=NOW).awaitTermination()
    found = spark.read.parquet(f"{scratch}/missed").orderBy(F.col("sent_at")).collect()
    assert [r.message_id for r in found] == ["late", "early", "other topic", "never", "after the restart", "never either"]
    assert [minutes(r.sent_at) for r in found] == [20, 30, 40, 50, 600, 1300]


def test_the_audit_shuffles_each_log_once_and_matches_whole_topics(spark, scratch, capsys):
    sent = [("no topic", None, 0), ("empty topic", "", 1), ("longer topic", "t", 2), ("two topics", "t", 3), ("two topics", "t", 3), (None, "t", 4), ("end", "t", 5000)]
    arrived = [(None, "no topic", 0), ("", "empty topic", 1), ("t ", "longer topic", 2), ("u", "two topics", 3), ("t", "two topics", 4), ("t", None, 4), ("t", "end", 5000)]
    streams = []
    for name, rows, schema in (("sent", sent, "message_id string, topic string, sent_at timestamp"), ("appended", arrived, "topic string, message_id string, appended_at timestamp")):
        spark.createDataFrame([(a, b, at(x)) for a, b, x in rows], schema).coalesce(1).write.parquet(f"{scratch}/{name}")
        streams.append(spark.readStream.schema(schema).parquet(f"{scratch}/{name}"))
    start_delivery_audit(*streams, f"{scratch}/missed", f"{scratch}/checkpoint", trigger=NOW).awaitTermination()
    found = spark.read.parquet(f"{scratch}/missed").orderBy("sent_at").collect()
    assert [(r.message_id, r.topic) for r in found] == [("no topic", None), ("longer topic", "t"), (None, "t")]
    capsys.readouterr()
    undelivered(*streams).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
