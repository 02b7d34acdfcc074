"""The gate over mart folders on disk, with ages set on the files themselves."""

import os

from velomart.plans.monitoring import gate_folders
from velomart.sinks.snapshot import write_snapshot

STATUS = (
    "bikes_available int, docks_available int, is_renting boolean, is_returning boolean, last_updated string, "
    "station_id string, name string, latitude double, longitude double"
)
NOW = "2024-06-17T00:00:00Z"
NOW_EPOCH = 1718582400


def _age(folder, seconds):
    for name in os.listdir(folder):
        os.utime(os.path.join(folder, name), (NOW_EPOCH - seconds, NOW_EPOCH - seconds))


def test_gate_folders(spark, scratch):
    good = [(1, 2, True, False, "2024-06-16T23:59:00", "a", "n", 1.5, 2.5), (3, 4, True, True, "2024-06-16T23:58:00", "b", "m", 1.25, 2.0)]
    bad = good + [(5, 6, False, False, "2024-06-16T23:57:00", "a", "o", 1.0, 2.0)]
    marts = {name: os.path.join(scratch, "marts", name) for name in ("fresh", "edge", "stale", "dupes", "noschema", "empty", "absent")}
    df = spark.createDataFrame(good, STATUS)
    write_snapshot(df, marts["fresh"], single_file=True)
    write_snapshot(df, marts["edge"], single_file=True)
    write_snapshot(df, marts["stale"], single_file=True)
    write_snapshot(spark.createDataFrame(bad, STATUS), marts["dupes"], single_file=True)
    write_snapshot(df.drop("latitude"), marts["noschema"], single_file=True)
    write_snapshot(df.limit(0), marts["empty"], single_file=True)
    _age(marts["fresh"], 180)
    _age(marts["edge"], 5 * 60 + 59)
    _age(marts["stale"], 6 * 60)
    for name in ("dupes", "noschema", "empty"):
        _age(marts[name], 60)
    got = {os.path.basename(r["dataset"]): (r["passed"], r["reason"]) for r in gate_folders(spark, list(marts.values()), NOW).collect()}
    assert got == {
        "fresh": (True, None), "edge": (True, None), "stale": (False, "stale"), "dupes": (False, "bad_content"),
        "noschema": (False, "bad_schema"), "empty": (False, "bad_content"), "absent": (False, "missing"),
    }
