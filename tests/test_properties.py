"""Properties: suppression is idempotent, and wrapping a network document in the envelope
then flattening it returns the stations put in.

Station documents are made up for the test.
"""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from velomart.operators.normalize import normalize_by_dialect
from velomart.operators.parse import flatten_stations
from velomart.plans.mart import classified_records
from velomart.plans.responses import replay_stamp, suppress, wrap

T0 = dt.datetime(2024, 6, 3)
SCHEMA = "feed string, seq long, fetched_at timestamp, body string, content_length long"


def test_suppression_is_idempotent(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice("abc"), s, T0, rnd.choice(["A", "B", "C", ""]), None) for s in range(300)]
    once = suppress(spark.createDataFrame(rows, SCHEMA))
    twice = suppress(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def _stations(rnd, n):
    return [
        {
            "id": f"s{i}",
            "name": rnd.choice(["Quai \"Sud\", Nord", "  spaces  ", "Église", "x" * 300, ""]),
            "latitude": rnd.choice([0.0, 5e-05, -33.86, 48.8566]),
            "longitude": rnd.uniform(-180, 180),
            "free_bikes": rnd.randint(0, 40),
            "empty_slots": rnd.randint(0, 40),
            "timestamp": f"2024-06-03T0{rnd.randint(0, 9)}:00:00.{rnd.randint(0, 999999):06d}Z",
            "extra": {"renting": rnd.choice([0, 1]), "returning": rnd.choice([0, 1]), "uid": str(i)},
        }
        for i in range(n)
    ]


def test_envelope_then_flatten_returns_the_stations(spark):
    rnd = random.Random(5)
    docs = [_stations(rnd, rnd.randint(0, 6)) for _ in range(12)]
    bodies = [json.dumps({"network": {"id": "n", "stations": s}}) for s in docs]
    responses = spark.createDataFrame([("w", i, T0, b, len(b)) for i, b in enumerate(bodies)], SCHEMA)
    registry = spark.createDataFrame([("w", "pw", "topic_w")], "feed string, producer_id string, topic string")
    envelopes = wrap(replay_stamp(responses, registry))
    records = envelopes.select(
        "key", "value", "topic", F.lit(0).alias("partition"), F.col("seq").alias("offset"),
        F.lit(T0).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    feeds = spark.createDataFrame([("topic_w", "numeric")], "topic string, dialect string")
    status = normalize_by_dialect(flatten_stations(classified_records(records, feeds)))
    got = sorted((r["offset"], r["pos"], r["station_id"], r["name"], r["latitude"], r["longitude"], r["bikes_available"],
                  r["last_updated"], r["is_renting"]) for r in status.collect())
    expected = sorted((i, p, s["id"], s["name"], s["latitude"], s["longitude"], s["free_bikes"], s["timestamp"],
                       s["extra"]["renting"] == 1) for i, d in enumerate(docs) for p, s in enumerate(d))
    assert got == expected
