"""Helpers for comparing Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("feeds", "feed_responses", "feed_messages", "status_rows", "snapshot_rows", "file_listing", "expected_outputs",
          "poll_windows", "archive_rows", "mart_files", "mart_versions", "send_log", "append_log")


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0.0:
            return 0.0
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "is_integer") and not isinstance(v, bool) and not isinstance(v, int):
        return float(f"{float(v):.10g}")
    return v


def canon_rows(rows) -> list[tuple]:
    out = [tuple(_canon(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, tables_dir: str, check_names: bool = True):
    names, rows = spark_rows(df)
    dnames, drows = duck_rows(sql, tables_dir)
    if check_names:
        assert names == dnames, (names, dnames)
    a, b = canon_rows(rows), canon_rows(drows)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:5]
        only_b = [r for r in b if r not in sa][:5]
        raise AssertionError(f"rows differ: spark={len(a)} duckdb={len(b)}\nonly spark: {only_a}\nonly duckdb: {only_b}")


def shuffled_rows(df) -> int:
    """How many rows ``df`` shuffles when it is run."""
    df.collect()

    def count(plan) -> int:
        name = plan.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return count(plan.executedPlan())
        if name.endswith("QueryStageExec"):
            return count(plan.plan())
        own = plan.metrics().apply("shuffleRecordsWritten").value() if name == "ShuffleExchangeExec" else 0
        return own + sum(count(plan.children().apply(i)) for i in range(plan.children().size()))

    return count(df._jdf.queryExecution().executedPlan())
