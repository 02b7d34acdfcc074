"""Change suppression, ordered windows over bounded ranges, and the envelope text.

Bodies and ids are made up for the test.
"""

import datetime as dt
import random

from pyspark.sql import functions as F

from velomart.operators.ordered import previous_in_order, running_max_before
from velomart.plans.responses import replay_stamp, suppress, wrap

T0 = dt.datetime(2024, 6, 3)


def responses(spark, rows):
    return spark.createDataFrame(
        [(f, s, T0 + dt.timedelta(seconds=s), b, None) for f, s, b in rows],
        "feed string, seq long, fetched_at timestamp, body string, content_length long",
    )


def kept(spark, rows, bucket=1 << 20):
    out = suppress(responses(spark, rows), bucket).select("feed", "seq", "body").orderBy("feed", "seq").collect()
    return [(r["feed"], r["seq"], r["body"]) for r in out]


def brute_force(rows):
    out, seen = [], set()
    for feed in sorted({r[0] for r in rows}):
        prev = ""
        for f, s, b in sorted({r for r in rows if r[0] == feed and r[2] is not None}, key=lambda r: r[1]):
            if (f, s) in seen:
                continue
            seen.add((f, s))
            if b != prev:
                out.append((f, s, b))
            prev = b
    return out


def test_a_b(spark):
    assert [r[2] for r in kept(spark, [("w", 1, "A"), ("w", 2, "B")])] == ["A", "B"]


def test_a_a_b_a(spark):
    assert [r[2] for r in kept(spark, [("w", 1, "A"), ("w", 2, "A"), ("w", 3, "B"), ("w", 4, "A")])] == ["A", "B", "A"]


def test_leading_empty_and_nulls(spark):
    assert [r[2] for r in kept(spark, [("w", 1, ""), ("w", 2, None), ("w", 3, "A"), ("w", 4, None), ("w", 5, "A")])] == ["A"]


def test_feeds_are_separate_and_copies_count_once(spark):
    got = kept(spark, [("w", 1, "A"), ("e", 1, "A"), ("w", 1, "A"), ("w", 3, "a")])
    assert got == [("e", 1, "A"), ("w", 1, "A"), ("w", 3, "a")]


def test_ranges_are_stitched(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("xy"), rnd.randint(0, 60), rnd.choice(["A", "B", "", None])) for _ in range(150)]
    # keep copies identical: one body per (feed, seq)
    first = {}
    rows = [(f, s, first.setdefault((f, s), b)) for f, s, b in rows]
    expected = brute_force(rows)
    for bucket in (1, 2, 7, 1000):
        assert kept(spark, rows, bucket) == expected


def test_running_max_before(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice("pq"), i, rnd.randint(0, 100)) for i in range(120)]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    for bucket in (1, 4, 1000):
        got = {(r["g"], r["o"]): r["prior"] for r in running_max_before(df, ("g",), "o", "v", "prior", bucket).collect()}
        for g, o, _ in rows:
            earlier = [v for gg, oo, v in rows if gg == g and oo < o]
            assert got[(g, o)] == (max(earlier) if earlier else None)


def test_previous_in_order_skips_gaps(spark):
    df = spark.createDataFrame([("g", 1, "a"), ("g", 5, "b"), ("g", 9, "c")], "g string, o long, v string")
    got = previous_in_order(df, ("g",), "o", "v", "p", 2).orderBy("o").collect()
    assert [(r["p"], r["p_order"]) for r in got] == [(None, None), ("a", 1), ("b", 5)]


def test_envelope_text(spark):
    df = spark.createDataFrame(
        [("west", 7, dt.datetime(2023, 11, 14, 22, 13, 20), '{"k": 1}', 99)],
        "feed string, seq long, fetched_at timestamp, body string, content_length long",
    )
    registry = spark.createDataFrame([("west", "west", "topic_w")], "feed string, producer_id string, topic string")
    stamped = replay_stamp(df, registry).withColumn("message_id", F.lit("m-1")).withColumn("ingestion_time", F.lit(1700000000000))
    row = wrap(stamped).collect()[0]
    assert bytes(row["key"]) == b"m-1"
    assert bytes(row["value"]).decode() == (
        '{"metadata": {"producer_id": "west", "size": 99, "message_id": "m-1", "ingestion_time": 1700000000000}, '
        '"payload": {"k": 1}}'
    )


def test_unknown_size_and_non_json_body(spark):
    df = spark.createDataFrame([("west", 1, T0, "not json", None)], "feed string, seq long, fetched_at timestamp, body string, content_length long")
    registry = spark.createDataFrame([("west", "p", "t")], "feed string, producer_id string, topic string")
    value = bytes(wrap(replay_stamp(df, registry)).collect()[0]["value"]).decode()
    assert '"size": -1' in value and value.endswith('"payload": not json}') and '"message_id": "west:1"' in value


def test_previous_in_order_with_composite_order(spark):
    rows = [("g", 1, 2, "b"), ("g", 1, 1, "a"), ("g", 1, 1, "a"), ("g", 4, 0, "c"), ("h", 1, 0, "z")]
    df = spark.createDataFrame(rows, "g string, t long, o long, v string")
    for bucket in (1, 2, 100):
        got = previous_in_order(df, ("g",), ("t", "o"), "v", "p", bucket).orderBy("g", "t", "o").collect()
        assert [(r["v"], r["p"]) for r in got] == [("a", None), ("b", "a"), ("c", "b"), ("z", None)]


def test_suppress_with_other_column_names(spark):
    df = spark.createDataFrame([("k", 1, "A"), ("k", 2, "A"), ("k", 3, "B")], "station string, polled long, text string")
    got = suppress(df, key="station", order="polled", body="text").orderBy("polled").collect()
    assert [r["text"] for r in got] == ["A", "B"]
