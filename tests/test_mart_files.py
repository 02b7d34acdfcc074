"""The gate over mart files given as text, against a plain-Python restatement."""

import csv
import datetime as dt
import io
import os
import re

import duckdb

from velomart.plans.monitoring import check_mart_folders, gate_files, utc_instant
from velomart.schemas import STATUS_COLUMNS

NOW = dt.datetime(2024, 6, 17, tzinfo=dt.timezone.utc)
HEADER = ",".join(STATUS_COLUMNS)


def verdict(files):
    """``files``: (path, modification time, text) of one folder."""
    data = [f for f in files if os.path.basename(f[0])[0] not in "_."]
    if not data:
        return "missing"
    if (NOW - max(f[1] for f in data)) // dt.timedelta(minutes=1) > 5:
        return "stale"
    rows = []
    for _, _, text in data:
        records = list(csv.reader(io.StringIO(text, newline=""), escapechar="\\", doublequote=False))
        header = [c.lower() for c in records[0]] if records else []
        if set(STATUS_COLUMNS) - set(header):
            return "bad_schema"
        rows += [dict(zip(header, r)) for r in records[1:] if r]
    ids = [r["station_id"] for r in rows if r["station_id"]]
    plain = re.compile(r"-?[0-9]+\.[0-9]+\Z")
    good = rows and len(set(ids)) == len(ids) and all(plain.match(r[c]) for r in rows for c in ("latitude", "longitude"))
    return None if good else "bad_content"


def expected(rows):
    folders = {}
    for folder, path, time, text in rows:
        folders.setdefault(folder, []).append((path, time.astimezone(dt.timezone.utc), text))
    return {folder: verdict(files) for folder, files in folders.items()}


def test_given_mart_files(spark, data_root):
    for name in ("sf0.01", "sf0.1", "odd"):
        rows = duckdb.sql(f"SELECT folder, path, modification_time, content FROM '{data_root}/{name}/mart_files.parquet'").fetchall()
        got = check_mart_folders(spark, os.path.join(data_root, name)).collect()
        assert {r["folder"]: r["reason"] for r in got} == expected(rows)
        assert all(r["passed"] == (r["reason"] is None) for r in got)


def test_quotes_line_breaks_and_headers(spark):
    # File texts made up for the test.
    row = '1,2,true,true,2024-06-16T23:00:00,{},{},1.5,-2.5\n'
    texts = {
        "quoted": HEADER + "\n" + row.format("a", r'"A \"b\", c"') + row.format("b", '"two\nlines"'),
        "upper": HEADER.upper() + "\r\n" + row.format("a", "x").replace("\n", "\r\n"),
        "repeated": HEADER + "\n" + row.format("a", "x") * 2,
        "no_ids": HEADER + "\n" + row.format("", "") * 2,
        "short": HEADER.replace(",name", "") + "\n",
        "header_only": HEADER + "\n",
        "empty": "",
        "bad_place": HEADER + "\n" + row.format("a", "x").replace("-2.5", ""),
    }
    rows = [(name, f"{name}/part-0.csv", NOW - dt.timedelta(minutes=5, seconds=59), text) for name, text in texts.items()]
    rows += [("marker", "marker/_SUCCESS", NOW, ""), ("late", "late/part-0.csv", NOW - dt.timedelta(minutes=6), texts["quoted"])]
    files = spark.createDataFrame(rows, "folder string, path string, modification_time timestamp, content string")
    got = {r["folder"]: r["reason"] for r in gate_files(files, utc_instant("2024-06-17T00:00:00Z")).collect()}
    assert got == expected(rows)
    assert got["quoted"] is got["upper"] is got["no_ids"] is None
