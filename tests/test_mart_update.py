"""The incremental batch mart equals the mart rebuilt from the whole log."""

import os
import shutil

from pyspark.sql import functions as F

from velomart.plans import mart


def _tables(spark, sf001, folder, where=None):
    os.makedirs(folder)
    shutil.copy(os.path.join(sf001, "feeds.parquet"), os.path.join(folder, "feeds.parquet"))
    messages = spark.read.parquet(os.path.join(sf001, "feed_messages.parquet"))
    if where is not None:
        messages = messages.where(where)
    messages.write.parquet(os.path.join(folder, "feed_messages.parquet"))
    return folder


def test_update_in_two_steps_equals_full_rebuild(spark, sf001, scratch):
    early = _tables(spark, sf001, os.path.join(scratch, "early"), F.col("offset") < 6)
    full = _tables(spark, sf001, os.path.join(scratch, "full"))
    first = os.path.join(scratch, "state1")
    second = os.path.join(scratch, "state2")
    mart.station_mart_update(spark, early, first)
    updated = mart.station_mart_update(spark, full, second, previous_state=first)
    expected = mart.station_mart_rows(spark, full)
    assert sorted(map(tuple, updated.collect())) == sorted(map(tuple, expected.collect()))
    bad = spark.read.parquet(os.path.join(second, "rows")).where("reason IS NOT NULL").count()
    assert bad == mart.classified_records(
        spark.read.parquet(os.path.join(full, "feed_messages.parquet")), spark.read.parquet(os.path.join(full, "feeds.parquet"))
    ).where("reason IS NOT NULL").count()
