"""Incremental and failing runs: the station history appends only new records, and the
gate fails a run when a dataset fails."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from velomart.plans import monitoring, topics


def test_history_appends_only_new_records(spark, sf001, scratch):
    tables = os.path.join(scratch, "tables")
    os.makedirs(tables)
    for name in ("feeds", "feed_messages"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), os.path.join(tables, f"{name}.parquet"))
    messages = spark.read.parquet(os.path.join(sf001, "feed_messages.parquet"))
    early = os.path.join(scratch, "early")
    os.makedirs(early)
    shutil.copy(os.path.join(sf001, "feeds.parquet"), os.path.join(early, "feeds.parquet"))
    messages.where(F.col("offset") < 5).write.parquet(os.path.join(early, "feed_messages.parquet"))

    history = os.path.join(scratch, "history")
    first = topics.station_history(spark, early, history).count()
    full = topics.station_history(spark, tables, history)
    again = topics.station_history(spark, tables, history)
    expected = topics.union_feeds(spark, tables).count()
    assert 0 < first < expected
    assert full.count() == expected == again.count()
    assert again.groupBy("topic", "partition", "offset", "pos").count().where("count > 1").count() == 0


def test_enforce_fails_the_run(spark):
    report = spark.createDataFrame([("a", True, None), ("b", False, "stale")], "dataset string, passed boolean, reason string")
    with pytest.raises(monitoring.GateFailed, match="b \\(stale\\)"):
        monitoring.enforce(report)
    assert monitoring.enforce(report.where("passed")).count() == 1


def test_gate_uses_now_parameter(spark, sf001):
    late = monitoring.quality_gate(spark, sf001, now="2030-01-01T00:00:00Z")
    reasons = {r["reason"] for r in late.collect()}
    assert reasons <= {"stale", "missing"}


def test_gate_on_the_current_clock(spark, sf001):
    reasons = {r["reason"] for r in monitoring.quality_gate(spark, sf001, now=None).collect()}
    assert reasons <= {"stale", "missing"}
