"""The record classifier against a brute-force restatement in plain Python, on random
documents with injected faults. Every document is made up for the test."""

import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import Row

from velomart.plans.mart import classified_records

TOPICS = {"t_num": "numeric", "t_bool": "boolean", "t_unknown": None}


def _reject_constant(name):
    raise ValueError(name)


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def brute_force_reason(text, dialect):
    """The first failed rule, or None for a good record."""
    try:
        doc = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "corrupt"
    if not isinstance(doc, dict):
        return "corrupt"
    payload = doc.get("payload")
    network = payload.get("network") if isinstance(payload, dict) else None
    stations = network.get("stations") if isinstance(network, dict) else None
    if not isinstance(stations, list):
        return "no_stations"
    if any(not isinstance(s, dict) or not isinstance(s.get("extra"), dict) for s in stations):
        return "no_extra"

    def wrong(s):
        for f in ("free_bikes", "empty_slots", "latitude", "longitude"):
            v = s.get(f)
            if v is not None and not _is_number(v):
                return True
        extra = s["extra"]
        flags = {"numeric": ("renting", "returning"), "boolean": ("bonus", "banking")}.get(dialect, ())
        for f in flags:
            v = extra.get(f)
            if v is None:
                continue
            if dialect == "numeric" and not _is_number(v):
                return True
            if dialect == "boolean" and not isinstance(v, bool):
                return True
        return False

    if any(wrong(s) for s in stations):
        return "bad_type"

    def overflows(v):
        if v is None:
            return False
        t = math.trunc(v) if not (isinstance(v, float) and math.isinf(v)) else v
        return t < -2147483648 or t > 2147483647

    if any(overflows(s.get("free_bikes")) or overflows(s.get("empty_slots")) for s in stations):
        return "overflow"
    return None


def random_value(rnd, kind):
    choices = {
        "number": [0, 7, 5.9, -3, 2147483647.5, 2147483648, -2147483649, 1e300, 12.0],
        "flag_num": [0, 1, 2, None, 1.0],
        "flag_bool": [True, False, None],
    }
    odd = ["x", "5", True, None, [1], {"a": 1}]
    if rnd.random() < 0.08:
        return rnd.choice(odd)
    return rnd.choice(choices[kind])


def random_station(rnd, dialect):
    if rnd.random() < 0.02:
        return rnd.choice([None, 3, "s", [1]])
    s = {"id": rnd.choice(["a", "b", 12, None]), "name": rnd.choice(["n", "", None, "Quai \"x\""]),
         "timestamp": rnd.choice(["2024-06-03T00:00:00.000000Z", None, "junk"])}
    for f in ("free_bikes", "empty_slots", "latitude", "longitude"):
        if rnd.random() > 0.05:
            s[f] = random_value(rnd, "number")
    if rnd.random() > 0.04:
        flag_kind = "flag_bool" if dialect == "boolean" else "flag_num"
        extra = {}
        for f in ("renting", "returning", "bonus", "banking"):
            if rnd.random() > 0.3:
                own = (f in ("bonus", "banking")) == (dialect == "boolean")
                extra[f] = random_value(rnd, flag_kind if own else rnd.choice(["flag_bool", "flag_num", "number"]))
        s["extra"] = extra if rnd.random() > 0.02 else rnd.choice([None, "x", [extra]])
    return s


def random_record(rnd, dialect):
    stations = [random_station(rnd, dialect) for _ in range(rnd.randint(0, 4))]
    doc = {"payload": {"network": {"stations": stations}}}
    roll = rnd.random()
    if roll < 0.03:
        doc["payload"]["network"] = {"name": "no stations"}
    elif roll < 0.05:
        doc["payload"] = rnd.choice([None, [1], "x"])
    if rnd.random() < 0.5:
        doc = {"metadata": rnd.choice([{"producer_id": "p", "size": 1}, None, "m"]), **doc}
    text = json.dumps(doc)
    fault = rnd.random()
    if fault < 0.04:
        text = text[: rnd.randint(0, len(text) - 1)]
    elif fault < 0.06:
        text = text + rnd.choice([" x", "}", " {}", "\n"])
    elif fault < 0.07:
        text = rnd.choice(["[]", "null", "", "  ", '"s"', "NaN"])
    elif fault < 0.08:
        text = "  " + text + "  "
    return text


@pytest.mark.parametrize("seed", [2024, 7, 99])
def test_classifier_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    cases = []
    for i in range(800):
        topic = rnd.choice(list(TOPICS))
        cases.append((topic, random_record(rnd, TOPICS[topic])))
    rows = [
        Row(key=None, value=bytearray(text.encode()), topic=topic, partition=0, offset=i,
            timestamp=dt.datetime(2024, 6, 3), timestampType=0)
        for i, (topic, text) in enumerate(cases)
    ]
    records = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    )
    feeds = spark.createDataFrame([(t, d) for t, d in TOPICS.items() if d], "topic string, dialect string")
    got = {r["offset"]: r["reason"] for r in classified_records(records, feeds).select("offset", "reason").collect()}
    mismatches = [
        (i, got[i], brute_force_reason(text, TOPICS[topic]), text[:200])
        for i, (topic, text) in enumerate(cases)
        if got[i] != brute_force_reason(text, TOPICS[topic])
    ]
    assert not mismatches, mismatches[:5]
    reasons = {brute_force_reason(text, TOPICS[topic]) for topic, text in cases}
    assert reasons == {None, "corrupt", "no_stations", "no_extra", "bad_type", "overflow"}


def brute_force_status(text, dialect):
    """Status rows (nine columns and position) of a good record of a known dialect."""
    doc = json.loads(text)
    rows = []
    for pos, s in enumerate(doc["payload"]["network"]["stations"]):
        extra = s["extra"]

        def count(v):
            return math.trunc(v) if v is not None else 0

        def text_of(v):
            return v if isinstance(v, str) or v is None else json.dumps(v)

        if dialect == "numeric":
            renting, returning = extra.get("renting") == 1, extra.get("returning") == 1
        else:
            renting, returning = extra.get("bonus") is True, extra.get("banking") is True
        rows.append((
            count(s.get("free_bikes")), count(s.get("empty_slots")), renting, returning,
            text_of(s.get("timestamp")), text_of(s.get("id")), text_of(s.get("name")),
            float(s.get("latitude") or 0.0), float(s.get("longitude") or 0.0), pos,
        ))
    return rows


def test_status_values_match_brute_force(spark):
    from velomart.operators.normalize import normalize_by_dialect
    from velomart.operators.parse import flatten_stations

    rnd = random.Random(31)
    cases = []
    while len(cases) < 400:
        topic = rnd.choice(["t_num", "t_bool"])
        text = random_record(rnd, TOPICS[topic])
        if brute_force_reason(text, TOPICS[topic]) is None:
            cases.append((topic, text))
    rows = [
        Row(key=None, value=bytearray(text.encode()), topic=topic, partition=0, offset=i,
            timestamp=dt.datetime(2024, 6, 3), timestampType=0)
        for i, (topic, text) in enumerate(cases)
    ]
    records = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    )
    feeds = spark.createDataFrame([(t, d) for t, d in TOPICS.items() if d], "topic string, dialect string")
    status = normalize_by_dialect(flatten_stations(classified_records(records, feeds)))
    got = sorted((r["offset"], *tuple(r)[:9], r["pos"]) for r in status.collect())
    expected = sorted((i, *row) for i, (topic, text) in enumerate(cases) for row in brute_force_status(text, TOPICS[topic]))
    assert got == expected
