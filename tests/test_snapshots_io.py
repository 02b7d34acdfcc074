"""Snapshot files: exact CSV round trips, replacement, the typed table and snapshot reads.

Station names are made up for the test.
"""

import os

from pyspark.sql import functions as F

from velomart.schemas import STATUS_COLUMNS
from velomart.sinks.snapshot import write_snapshot
from velomart.sources.snapshots import declare_snapshot_table, scan_snapshot, scan_snapshot_reads, typed_snapshot

STATUS = (
    "bikes_available int, docks_available int, is_renting boolean, is_returning boolean, last_updated string, "
    "station_id string, name string, latitude double, longitude double"
)
NAMES = ['Quai "Sud", Nord', "  outer spaces  ", "Église Saint-Ouen", "x" * 310, ""]


def status(spark):
    rows = [(i, 2, True, False, "2024-06-03T05:06:07", f"s{i}", n, 40.5 + i, 5e-05) for i, n in enumerate(NAMES)]
    rows.append((9, 9, False, True, "2024-06-03T05:06:08", None, None, -0.0, 1e-3))
    return spark.createDataFrame(rows, STATUS)


def test_round_trip_keeps_text(spark, scratch):
    path = os.path.join(scratch, "snap")
    write_snapshot(status(spark), path)
    back = scan_snapshot(spark, path)
    assert back.columns == list(STATUS_COLUMNS)
    got = {r["bikes_available"]: r for r in back.collect()}
    for i, name in enumerate(NAMES):
        assert got[str(i)]["name"] == (name or None)
        assert got[str(i)]["longitude"] == "5.0E-5"
        assert got[str(i)]["is_renting"] == "true"
    assert got["9"]["latitude"] == "-0.0" and got["9"]["longitude"] == "0.001" and got["9"]["station_id"] is None


def test_second_write_replaces_first(spark, scratch):
    path = os.path.join(scratch, "snap")
    write_snapshot(status(spark), path)
    write_snapshot(status(spark).limit(1), path, single_file=True)
    assert scan_snapshot(spark, path).count() == 1


def test_typed_values(spark):
    texts = [("+5", "7.0", "TRUE", "False", "2024-06-03T05:06:07", "a", "n", "NaN", "5.0E-5"),
             ("x", "2147483648", "yes", None, "2024-02-30T00:00:00", "b", "m", "3.5x", ".5"),
             ("-3", "0", "true", "false", "2024-06-03 05:06:07", "c", "o", "-", "1")]
    df = spark.createDataFrame([("m",) + t for t in texts], "mart string, " + ", ".join(f"{c} string" for c in STATUS_COLUMNS))
    rows = typed_snapshot(df).collect()
    assert (rows[0]["bikes_available"], rows[0]["docks_available"], rows[0]["is_renting"], rows[0]["is_returning"]) == (5, None, True, False)
    assert str(rows[0]["latitude"]) == "nan" and rows[0]["longitude"] == 5e-05
    assert str(rows[0]["last_updated"]) == "2024-06-03 05:06:07"
    assert (rows[1]["bikes_available"], rows[1]["docks_available"], rows[1]["is_renting"], rows[1]["last_updated"]) == (None, None, None, None)
    assert (rows[1]["latitude"], rows[1]["longitude"]) == (None, 0.5)
    assert (rows[2]["bikes_available"], rows[2]["last_updated"], rows[2]["latitude"], rows[2]["longitude"]) == (-3, None, None, 1.0)


def test_catalog_table_over_marts(spark, scratch):
    root = os.path.join(scratch, "marts")
    write_snapshot(status(spark), root + "/data/marts/a", single_file=True)
    write_snapshot(status(spark).limit(2), root + "/data/marts/b")
    typed = declare_snapshot_table(spark, "test_snapshots", root, mart_prefix=root)
    counts = {r["mart"]: r["count"] for r in typed.groupBy("mart").count().collect()}
    assert counts == {"/data/marts/a": 6, "/data/marts/b": 2}
    assert spark.table("test_snapshots_typed").where(F.col("name") == NAMES[0]).count() == 2


def test_snapshot_reads(spark, scratch):
    root = os.path.join(scratch, "reads")
    write_snapshot(status(spark).limit(3), root + "/data/marts/a/read_at=1718000000000000")
    write_snapshot(status(spark), root + "/data/marts/a/read_at=1718000000000001")
    got = scan_snapshot_reads(spark, root).groupBy("mart", F.unix_micros("read_at").alias("u")).count().collect()
    assert sorted(tuple(r) for r in got) == [("/data/marts/a", 1718000000000000, 3), ("/data/marts/a", 1718000000000001, 6)]


def test_foreign_folder_is_not_replaced(spark, scratch):
    import pytest

    from velomart.sinks.owned import ForeignOutputError

    foreign = os.path.join(scratch, "foreign")
    os.makedirs(foreign)
    with open(os.path.join(foreign, "keep.txt"), "w") as f:
        f.write("not ours")
    with pytest.raises(ForeignOutputError):
        write_snapshot(status(spark), foreign)
    assert os.path.exists(os.path.join(foreign, "keep.txt"))


def test_scan_marts_names_each_folder(spark, scratch):
    from velomart.sources.snapshots import scan_marts

    a, b = os.path.join(scratch, "m", "a"), os.path.join(scratch, "m", "b")
    write_snapshot(status(spark), a)
    write_snapshot(status(spark).limit(2), b)
    counts = {r["mart"]: r["count"] for r in scan_marts(spark, [a, b]).groupBy("mart").count().collect()}
    assert counts == {a: 6, b: 2}


def test_dashboard_over_the_catalog_view(spark, scratch):
    from velomart.plans.snapshots import availability, measures

    root = os.path.join(scratch, "dash")
    write_snapshot(status(spark), root + "/m", single_file=True)
    typed = declare_snapshot_table(spark, "dash_snapshots", root, mart_prefix=root)
    by_mart = measures(spark.table("dash_snapshots_typed"), by=("mart",)).collect()
    assert [(r["mart"], r["records"]) for r in by_mart] == [("/m", 6)]
    assert availability(typed).count() == 6


def test_all_marts_are_written_in_one_job(spark, scratch):
    from velomart.sinks.snapshot import write_snapshots

    marts = ["/data/marts/a b", "/data/marts/50%+é", "c=d"]
    rows = status(spark).crossJoin(spark.createDataFrame([(m, 1718000000000000 + i) for i, m in enumerate(marts)], "mart string, at long"))
    rows = rows.withColumn("read_at", F.timestamp_micros("at"))
    write_snapshots(rows, f"{scratch}/reads", reads=True)
    got = scan_snapshot_reads(spark, f"{scratch}/reads").groupBy("mart", F.unix_micros("read_at").alias("u")).count().collect()
    assert sorted(tuple(r) for r in got) == sorted((m, 1718000000000000 + i, 6) for i, m in enumerate(marts))
    write_snapshots(rows, f"{scratch}/marts")
    typed = declare_snapshot_table(spark, "all_marts", f"{scratch}/marts", mart_prefix=f"{scratch}/marts")
    assert {r["mart"]: r["count"] for r in typed.groupBy("mart").count().collect()} == dict.fromkeys(marts, 6)
