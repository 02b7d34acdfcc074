"""History laid out by area: nothing is lost, and a small area lies in few files."""

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from velomart.plans.areas import curve_key, history_by_area
from velomart.sources.tables import read_table


def test_a_small_area_reads_few_files(spark, sf001, scratch):
    path = f"{scratch}/history"
    status = read_table(spark, sf001, "status_rows")
    report = history_by_area(spark, sf001, path, rows_per_file=status.count() // 40).collect()
    back = spark.read.parquet(path)
    assert back.exceptAll(status).isEmpty() and status.exceptAll(back).isEmpty()
    expected = status.groupBy(F.floor("latitude").alias("a"), F.floor("longitude").alias("b")).count().collect()
    assert {(r.latitude, r.longitude): r.rows for r in report} == {(r.a, r.b): r["count"] for r in expected}

    bounds = []
    for file in glob.glob(f"{path}/*.parquet"):
        meta = pq.ParquetFile(file)
        at = [meta.schema_arrow.names.index(c) for c in ("latitude", "longitude")]
        groups = [[meta.metadata.row_group(g).column(i).statistics for i in at] for g in range(meta.num_row_groups)]
        bounds.append([(min(g[i].min for g in groups), max(g[i].max for g in groups)) for i in (0, 1)])
    assert len(bounds) >= 30
    # What a filter on one square degree has to read, by the files' own statistics.
    read = [sum(la <= r.latitude + 1 and r.latitude <= lb and oa <= r.longitude + 1 and r.longitude <= ob for (la, lb), (oa, ob) in bounds) for r in report]
    assert sum(read) / len(read) <= len(bounds) / 4


def test_the_curve_takes_turns_and_stays_on_the_globe(spark):
    places = [(-90.0, -180.0, 0), (-90.0, 0.0, 4), (0.0, -180.0, 8), (0.0, 0.0, 12), (90.0, 180.0, 15), (200.0, 999.0, 15), (None, None, 0), (-999.0, -999.0, 0)]
    rows = spark.createDataFrame(places, "latitude double, longitude double, key long")
    assert rows.where(curve_key(F.col("latitude"), F.col("longitude"), 2) != F.col("key")).count() == 0
