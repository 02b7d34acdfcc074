"""Physical plans keep the properties the jobs rely on at scale."""

import os
import re

from pyspark.sql import functions as F

from velomart.operators.checks import content_report
from velomart.operators.joins import broadcast_if_small
from velomart.operators.marks import past_marks
from velomart.plans import mart


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_has_one_keyed_shuffle_and_no_python(spark, sf001):
    messages = spark.read.parquet(os.path.join(sf001, "feed_messages.parquet")).select("value", "topic", "partition", "offset")
    feeds = spark.read.parquet(os.path.join(sf001, "feeds.parquet"))
    plan = plan_text(mart.build_mart(messages, feeds))
    keyed = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(keyed) == 2  # one for the mart, one for the 24-row registry's de-duplication
    assert any("latitude" in line or "_key0" in line for line in keyed)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert re.search(r"(Sort|Hash)Aggregate\(key=\[.*\], functions=\[partial_max_by", plan)


def test_cutoff_is_pushed_into_the_scan(spark, sf001):
    df = mart.mart_as_of(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "LessThan(timestamp" in plan
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in plan


def test_content_report_scans_once(spark, sf001):
    snapshots = spark.read.parquet(os.path.join(sf001, "snapshot_rows.parquet"))
    plan = plan_text(content_report(snapshots, ("mart", "read_at")))
    assert plan.count("FileScan parquet") == 1


def test_broadcast_only_below_the_limit(spark):
    small = spark.range(5).withColumn("v", F.col("id") * 2)
    big = spark.range(1000)
    joined_small = big.join(broadcast_if_small(small, 10), "id")
    joined_shuffled = big.join(broadcast_if_small(small, 3), "id")
    assert "BroadcastHashJoin" in plan_text(joined_small)
    assert sorted(joined_small.collect()) == sorted(joined_shuffled.collect())


def test_hot_location_is_collapsed_before_the_shuffle(spark):
    from velomart.operators.latest import latest_per_key

    hot = [(i, 1.0, 1.0, f"2024-03-04T00:00:{i % 60:02d}.000000Z") for i in range(3000)]
    cold = [(i, float(i), 2.0, "2024-03-04T00:00:00.000000Z") for i in range(3000, 6000)]
    df = spark.createDataFrame(hot + cold, "source_offset long, latitude double, longitude double, last_updated string").repartition(8)
    result = latest_per_key(df, ("latitude", "longitude"), "last_updated", ("source_offset",))
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan
    assert result.where((F.col("latitude") == 1.0)).collect()[0]["source_offset"] == 2999


def test_each_record_is_parsed_once(spark, sf001):
    messages = spark.read.parquet(os.path.join(sf001, "feed_messages.parquet")).select("value", "topic", "partition", "offset")
    feeds = spark.read.parquet(os.path.join(sf001, "feeds.parquet"))
    optimized = mart.build_mart(messages, feeds)._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("from_json") == 1


def test_marks_filter_the_scan(spark, sf001):
    messages = spark.read.parquet(os.path.join(sf001, "feed_messages.parquet")).select("topic", "partition", "offset")
    marks = messages.groupBy("topic", "partition").agg((F.max("offset") - 1).alias("_done"))
    new = past_marks(messages, marks)
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = plan_text(new)
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters"):]
    assert "GreaterThan(offset" in pushed and "Join" not in plan
    assert new.count() == marks.count()
    assert past_marks(messages, marks.where("false")).count() == messages.count()
