"""Whole-file rewrites of marts as a change feed, and copies that follow by applying it.

A content is one combination of the status columns. Rows are compared by how often their content occurs, so
repeated rows are respected, and NULL equals NULL. Each content adds its count to its own version and takes it off
the next one; what is left over is a change. Unchanged rows cancel out in that sum, whose partial step runs before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.operators.ordered import next_in_order
from velomart.schemas import STATUS_COLUMNS
from velomart.session import path_exists, run_folder
from velomart.sinks.parquet import materialized
from velomart.sources.tables import read_table

# Marts are spread over so many folders of a copy; a change rewrites only the folders of its marts.
COPY_BUCKETS = 64


def version_changes(versions: DataFrame) -> DataFrame:
    """(``mart``, ``version``, the status columns, ``change``, ``copies``) from all rows of all versions."""
    counts = versions.groupBy("mart", "version", *STATUS_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    following = next_in_order(versions.select("mart", "version").distinct(), ("mart",), "version", "following")
    both = F.array(F.struct("version", "n"), F.struct(F.col("following").alias("version"), (-F.col("n")).alias("n")))
    steps = counts.join(following, ["mart", "version"]).select("mart", *STATUS_COLUMNS, F.inline(both)).where("version is not null")
    changed = steps.groupBy("mart", "version", *STATUS_COLUMNS).agg(F.sum("n").alias("n")).where("n != 0")
    return changed.select("mart", "version", *STATUS_COLUMNS, F.when(F.col("n") > 0, "added").otherwise("removed").alias("change"), F.abs("n").alias("copies"))


def read_copy(spark: SparkSession, path: str, contents: DataFrame) -> DataFrame:
    """The contents of a copy with their ``copies`` and the last ``version`` applied; none before its first write.
    ``contents`` gives the types of the columns."""
    empty = contents.select("mart", "version", *STATUS_COLUMNS, "copies", F.lit(0).alias("bucket")).limit(0)
    return spark.read.schema(empty.schema).parquet(path) if path_exists(spark, path) else empty


def apply_changes(spark: SparkSession, path: str, changes: DataFrame) -> None:
    """Bring the copy at ``path`` up to date, rewriting only the folders of marts that changed.

    The copy remembers the last version of each mart, and older changes are passed over: a feed may be applied
    again as a whole, also after a run that stopped midway.
    """
    bucket = F.pmod(F.xxhash64("mart"), F.lit(COPY_BUCKETS)).cast("int")
    copy = read_copy(spark, path, changes)
    done = copy.groupBy("mart").agg(F.max("version").alias("done"))
    fresh = changes.join(done, "mart", "left").where("done is null or version > done").withColumn("bucket", bucket)
    signed = fresh.withColumn("copies", F.when(F.col("change") == "added", F.col("copies")).otherwise(-F.col("copies")))
    signed = materialized(signed.select("mart", "version", *STATUS_COLUMNS, "copies", "bucket"), "apply_changes")
    touched = [r["bucket"] for r in signed.select("bucket").distinct().collect()]  # COPY_BUCKETS numbers at most
    rows = copy.where(F.col("bucket").isin(touched)).unionByName(signed)
    newest = rows.groupBy("mart").agg(F.max("version").alias("version"))
    contents = rows.groupBy("mart", "bucket", *STATUS_COLUMNS).agg(F.sum("copies").alias("copies")).where("copies != 0")
    rewritten = materialized(contents.join(newest, "mart").select(*copy.columns), "apply_changes")
    rewritten.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def copy_differences(copy: DataFrame, versions: DataFrame) -> DataFrame:
    """Contents that a copy holds more or less often than the newest version of their mart."""
    newest = versions.groupBy("mart").agg(F.max("version").alias("version"))
    expected = versions.join(newest, ["mart", "version"], "left_semi").select("mart", *STATUS_COLUMNS, F.lit(-1).cast("long").alias("copies"))
    both = copy.select(*expected.columns).unionAll(expected)
    return both.groupBy("mart", *STATUS_COLUMNS).agg(F.sum("copies").alias("copies")).where("copies != 0")


def snapshot_changes(spark: SparkSession, tables_dir: str, feed_path: str | None = None, copy_path: str | None = None) -> DataFrame:
    """Write the change feed of all marts, bring a copy of them up to date with it, and return the feed as read back.
    Fails when the copy then differs from the newest versions."""
    folder = run_folder(spark, "snapshot_changes")
    feed_path, copy_path = feed_path or f"{folder}/changes", copy_path or f"{folder}/copy"
    versions = read_table(spark, tables_dir, "mart_versions")
    found = version_changes(versions)
    found.write.mode("errorifexists").parquet(feed_path)
    changes = spark.read.schema(found.schema).parquet(feed_path)
    apply_changes(spark, copy_path, changes)
    if not copy_differences(read_copy(spark, copy_path, changes), versions).isEmpty():
        raise RuntimeError(f"the copy at {copy_path} differs from the newest versions")
    return changes
