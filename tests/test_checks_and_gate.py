"""Content checks of a snapshot and the quality gate over a file listing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from velomart.operators.checks import MissingColumnError, content_report, is_empty
from velomart.plans.monitoring import existence, freshness, gate, metric_rows

NOW = dt.datetime(2024, 6, 17, 0, 0, 0)


def report(spark, rows, schema="station_id string, latitude string, longitude string"):
    df = spark.createDataFrame(rows, schema)
    return content_report(df).collect()[0]


def test_valid_snapshot(spark):
    r = report(spark, [("1", "40.5", "-73.25"), ("2", "999.0", "0.0")])
    assert (r["row_count"], r["duplicate_ids"], r["invalid_latitudes"], r["invalid_longitudes"], r["is_valid"]) == (2, 0, 0, 0, True)


@pytest.mark.parametrize("bad", ["3.5x", "x3.5", "1", ".5", "+1.0", "1.0E-4", "5.0E-5", "NaN", None, "1.5\n"])
def test_malformed_coordinates(spark, bad):
    assert report(spark, [("1", bad, "1.0")])["invalid_latitudes"] == 1
    assert report(spark, [("1", "1.0", bad)])["invalid_longitudes"] == 1


def test_duplicates_count_ids_not_rows(spark):
    r = report(spark, [("1", "1.0", "1.0")] * 3 + [("2", "1.0", "1.0")] * 2 + [(None, "1.0", "1.0")] * 2)
    assert (r["duplicate_ids"], r["is_valid"]) == (2, False)


def test_null_ids_pass(spark):
    assert report(spark, [(None, "1.0", "1.0"), (None, "2.0", "2.0")])["is_valid"] is True


def test_empty_is_invalid(spark):
    r = report(spark, [], "station_id string, latitude string, longitude string")
    assert (r["row_count"], r["is_valid"]) == (0, False)
    assert is_empty(spark.createDataFrame([], "a int")).collect()[0][0] is True


def test_missing_column_is_an_error(spark):
    with pytest.raises(MissingColumnError):
        content_report(spark.createDataFrame([("1", "1.0")], "station_id string, longitude string"))


def listing(spark, rows):
    return spark.createDataFrame(rows, "dataset string, path string, modification_time timestamp")


def test_freshness_ages(spark):
    rows = []
    for name, age in [("m3", dt.timedelta(minutes=3)), ("m5", dt.timedelta(minutes=5)),
                      ("m559", dt.timedelta(minutes=5, seconds=59, microseconds=999000)), ("m6", dt.timedelta(minutes=6))]:
        rows += [(name, f"/x/{name}/part-0.csv", NOW - age), (name, f"/x/{name}/_SUCCESS", NOW)]
    got = {r["dataset"]: (r["age_minutes"], r["stale"]) for r in freshness(listing(spark, rows), F.lit(NOW)).collect()}
    assert got == {"m3": (3, False), "m5": (5, False), "m559": (5, False), "m6": (6, True)}


def test_gate_reasons(spark):
    rows = [
        ("ok", "/m/ok/part-0.csv", NOW - dt.timedelta(minutes=1)),
        ("stale_bad", "/m/stale_bad/part-0.csv", NOW - dt.timedelta(minutes=30)),
        ("bad", "/m/bad/part-0.csv", NOW),
        ("markers", "/m/markers/_SUCCESS", NOW),
        ("markers", "/m/markers/.part-0.csv.crc", NOW),
    ]
    expected = spark.createDataFrame([(d,) for d in ["ok", "stale_bad", "bad", "markers", "absent", "ok"]], "dataset string")
    content = spark.createDataFrame(
        [("ok", True), ("stale_bad", False), ("bad", False), ("markers", True)], "dataset string, is_valid boolean"
    )
    report_df = gate(expected, listing(spark, rows), content, F.lit(NOW))
    got = {r["dataset"]: (r["passed"], r["reason"]) for r in report_df.collect()}
    assert got == {
        "ok": (True, None), "stale_bad": (False, "stale"), "bad": (False, "bad_content"),
        "markers": (False, "missing"), "absent": (False, "missing"),
    }
    assert {r["dataset"]: r["present"] for r in existence(expected, listing(spark, rows)).collect()}["markers"] is False
    metrics = {r["dataset"]: r["value"] for r in metric_rows(report_df, F.lit(NOW)).collect()}
    assert metrics == {"ok": 0, "stale_bad": 1, "bad": 1, "markers": 1, "absent": 1}


def test_progress_statuses_and_canary(spark, scratch):
    import os

    from velomart.plans.snapshots import snapshot_progress

    t1, t2, t3 = dt.datetime(2024, 6, 16, 10), dt.datetime(2024, 6, 16, 11), dt.datetime(2024, 6, 16, 12)
    cols = "mart string, read_at timestamp, last_updated string, station_id string, name string, latitude string, longitude string"
    rows = [
        ("m", t1, "2024-06-16T09:00:00", "1", "Probe", "1.0", "2.0"),  # oldest read, ignored
        ("m", t2, "2024-06-16T10:00:00", "1", "Probe", "1.0", "2.0"),
        ("m", t3, "2024-06-16T11:00:00", "1", "Probe", "1.0", "2.0"),  # advanced
        ("m", t2, "2024-06-16T10:00:00", "2", "Dock", "3.0", "4.0"),
        ("m", t3, "2024-06-16T10:00:00", "2", "Dock", "3.0", "4.0"),  # stalled
        ("m", t2, "2024-06-16T10:00:00", "3", "Dock", None, "5.0"),  # missing, NULL text as a value
        ("m", t2, None, "4", "Dock", "6.0", "7.0"),
        ("m", t3, "2024-06-16T11:00:00", "4", "Dock", "6.0", "7.0"),  # no earlier time: stalled
        ("single", t1, "2024-06-16T10:00:00", "9", "Dock", "1.0", "1.0"),  # one read only: not compared
    ]
    folder = os.path.join(scratch, "tables")
    df = spark.createDataFrame(rows, cols).withColumns({c: F.lit(None).cast("string") for c in
                                                       ("bikes_available", "docks_available", "is_renting", "is_returning")})
    df.write.parquet(os.path.join(folder, "snapshot_rows.parquet"))
    got = {(r["latitude"], r["longitude"]): r["status"] for r in snapshot_progress(spark, folder).collect()}
    assert got == {("1.0", "2.0"): "advanced", ("3.0", "4.0"): "stalled", (None, "5.0"): "missing", ("6.0", "7.0"): "stalled"}
    canary = snapshot_progress(spark, folder, name_contains="Probe").collect()
    assert [(r["status"], r["before_time"], r["after_time"]) for r in canary] == [
        ("advanced", "2024-06-16T10:00:00", "2024-06-16T11:00:00")
    ]
