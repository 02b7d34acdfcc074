"""Record classification, flattening and dialect mapping on hand-built records.

Every payload below is made up for the test.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import Row

from velomart.operators.normalize import normalize_by_dialect
from velomart.operators.parse import flatten_stations
from velomart.plans.mart import build_mart, classified_records, mart_with_quarantine, split_mart

NUMERIC_TOPIC = "t_num"
BOOLEAN_TOPIC = "t_bool"


def station(**kw):
    base = {
        "id": "st-1",
        "name": "Mill Lane",
        "latitude": 40.5,
        "longitude": -73.25,
        "free_bikes": 7,
        "empty_slots": 11,
        "timestamp": "2024-03-04T05:06:07.890000Z",
        "extra": {"renting": 1, "returning": 0, "uid": "9"},
    }
    base.update(kw)
    return base


def doc(stations, metadata=True):
    d = {"payload": {"network": {"stations": stations}}}
    if metadata:
        d = {"metadata": {"producer_id": "p", "size": 1, "message_id": "m", "ingestion_time": 1}, **d}
    return json.dumps(d)


def records(spark, values):
    """values: list of (topic, text); offsets follow list order."""
    rows = [
        Row(key=None, value=bytearray(v.encode()), topic=t, partition=0, offset=i,
            timestamp=dt.datetime(2024, 6, 3), timestampType=0)
        for i, (t, v) in enumerate(values)
    ]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")


@pytest.fixture()
def feeds(spark):
    return spark.createDataFrame(
        [("a", NUMERIC_TOPIC, "numeric", "pa"), ("b", BOOLEAN_TOPIC, "boolean", "pb"), ("legacy", "t_old", None, None)],
        "feed string, topic string, dialect string, producer_id string",
    )


def reasons(spark, feeds, values):
    out = classified_records(records(spark, values), feeds).select("offset", "reason").orderBy("offset").collect()
    return [r["reason"] for r in out]


def test_reasons_in_order(spark, feeds):
    values = [
        (NUMERIC_TOPIC, doc([station()])),
        (NUMERIC_TOPIC, doc([station()])[:-5]),  # truncated
        (NUMERIC_TOPIC, '{"metadata": {}, "payload": <html><body>503</body></html>}'),
        (NUMERIC_TOPIC, doc([station()]) + " trailing"),
        (NUMERIC_TOPIC, "[1, 2]"),
        (NUMERIC_TOPIC, ""),
        (NUMERIC_TOPIC, json.dumps({"payload": {"network": {"name": "x"}}})),
        (NUMERIC_TOPIC, json.dumps({"payload": {"network": {"stations": {"a": 1}}}})),
        (NUMERIC_TOPIC, doc([station(), {k: v for k, v in station().items() if k != "extra"}])),
        (NUMERIC_TOPIC, doc([station(extra=None)])),
        (NUMERIC_TOPIC, doc([station(free_bikes="x")])),
        (NUMERIC_TOPIC, doc([station(latitude="40.5")])),
        (NUMERIC_TOPIC, doc([station(extra={"renting": "1", "returning": 0})])),
        (BOOLEAN_TOPIC, doc([station(extra={"bonus": 1, "banking": True})])),
        (NUMERIC_TOPIC, doc([station(free_bikes=3000000000)])),
        (NUMERIC_TOPIC, doc([station(empty_slots=-2147483649.5)])),
        (NUMERIC_TOPIC, doc([station(free_bikes=2147483647.9)])),
        (NUMERIC_TOPIC, doc([])),
        (BOOLEAN_TOPIC, doc([station(extra={"bonus": False, "banking": True, "last_update": 1})], metadata=False)),
        (NUMERIC_TOPIC, doc([station(extra={"renting": 1, "returning": 1, "bonus": "yes"})])),
        (NUMERIC_TOPIC, doc([station(extra={"renting": 1}, free_bikes=None, latitude=None)])),
        (NUMERIC_TOPIC, doc([station(free_bikes="x", extra=None)])),
    ]
    assert reasons(spark, feeds, values) == [
        None, "corrupt", "corrupt", "corrupt", "corrupt", "corrupt", "no_stations", "no_stations",
        "no_extra", "no_extra", "bad_type", "bad_type", "bad_type", "bad_type", "overflow", "overflow",
        None, None, None, None, None, "no_extra",
    ]


def status_of(spark, feeds, topic, stations):
    classified = classified_records(records(spark, [(topic, doc(stations))]), feeds)
    return [tuple(r)[:9] for r in normalize_by_dialect(flatten_stations(classified)).orderBy("pos").collect()]


def test_numeric_dialect(spark, feeds):
    rows = status_of(spark, feeds, NUMERIC_TOPIC, [
        station(),
        station(extra={"renting": 1, "returning": 1}),
        station(extra={"renting": 2, "returning": None}, free_bikes=5.9, empty_slots=7.0),
        station(free_bikes=None, empty_slots=None, latitude=None, longitude=None, name=None, extra={}),
    ])
    assert rows == [
        (7, 11, True, False, "2024-03-04T05:06:07.890000Z", "st-1", "Mill Lane", 40.5, -73.25),
        (7, 11, True, True, "2024-03-04T05:06:07.890000Z", "st-1", "Mill Lane", 40.5, -73.25),
        (5, 7, False, False, "2024-03-04T05:06:07.890000Z", "st-1", "Mill Lane", 40.5, -73.25),
        (0, 0, False, False, "2024-03-04T05:06:07.890000Z", "st-1", None, 0.0, 0.0),
    ]


def test_boolean_dialect(spark, feeds):
    rows = status_of(spark, feeds, BOOLEAN_TOPIC, [
        station(extra={"bonus": False, "banking": True}),
        station(extra={"bonus": None}),
    ])
    assert [r[2:4] for r in rows] == [(False, True), (False, False)]


def test_text_kept_exactly(spark, feeds):
    name = '  Quai "Sud", Église  '
    rows = status_of(spark, feeds, NUMERIC_TOPIC, [station(name=name, latitude=5e-05, id="éé")])
    assert rows[0][6] == name and rows[0][7] == 5e-05 and rows[0][5] == "éé"


def test_unknown_topic_has_no_status(spark, feeds):
    assert status_of(spark, feeds, "t_unregistered", [station()]) == []


def test_mart_keeps_good_records_and_lists_bad(spark, feeds):
    values = [
        (NUMERIC_TOPIC, doc([station(timestamp="2024-03-04T01:00:00.000000Z")])),
        (NUMERIC_TOPIC, doc([station(free_bikes="x", timestamp="2024-03-04T09:00:00.000000Z")])),
        (BOOLEAN_TOPIC, doc([station(id="b", latitude=1.5, timestamp="2024-03-04T02:00:00.000000Z",
                                     extra={"bonus": True, "banking": False})])),
    ]
    combined = mart_with_quarantine(classified_records(records(spark, values), feeds))
    mart, bad = split_mart(combined)
    assert sorted(tuple(r) for r in mart.collect()) == [
        (7, 11, True, False, "2024-03-04T01:00:00", "st-1", "Mill Lane", 40.5, -73.25),
        (7, 11, True, False, "2024-03-04T02:00:00", "b", "Mill Lane", 1.5, -73.25),
    ]
    assert [tuple(r) for r in bad.collect()] == [(NUMERIC_TOPIC, 0, 1, "bad_type")]
    assert sorted(map(tuple, build_mart(records(spark, values), feeds).collect())) == sorted(map(tuple, mart.collect()))


def test_metadata_is_never_checked(spark, feeds):
    stations = {"payload": {"network": {"stations": [station()]}}}
    values = [
        (NUMERIC_TOPIC, json.dumps({"metadata": {"size": "abc", "producer_id": 5}, **stations})),
        (NUMERIC_TOPIC, json.dumps({"metadata": "not an object", **stations})),
        (NUMERIC_TOPIC, json.dumps({"metadata": None, **stations})),
    ]
    assert reasons(spark, feeds, values) == [None, None, None]


def test_fail_mode_stops_on_a_bad_record(spark, feeds):
    good = classified_records(records(spark, [(NUMERIC_TOPIC, doc([station()]))]), feeds)
    assert flatten_stations(good, on_error="fail").count() == 1
    bad = classified_records(records(spark, [(NUMERIC_TOPIC, doc([station(free_bikes="x")]))]), feeds)
    with pytest.raises(Exception, match="bad_type"):
        flatten_stations(bad, on_error="fail").collect()
