"""Monitoring of published outputs from a file listing: existence, freshness, the quality
gate over existence, freshness and content, its metric, and the raw archive inventory.

The listing has one row per file: ``dataset`` (its folder), ``path``,
``modification_time`` and ``size``. A *data file* is one whose name starts with neither
'_' nor '.', so a folder holding only ``_SUCCESS`` or checksum files does not exist.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.functions.text import is_data_file
from velomart.operators.checks import REQUIRED_COLUMNS, content_report as content_report_op
from velomart.functions.timestamps import utc_instant
from velomart.plans.snapshots import content_report as content_report_job
from velomart.schemas import STATUS_COLUMNS
from velomart.session import run_folder
from velomart.sinks.parquet import append_parquet
from velomart.sources.listing import list_data_files
from velomart.sources.snapshots import scan_snapshot
from velomart.sources.tables import read_table

FRESHNESS_LIMIT_MINUTES = 5
# Failed datasets that an error message names; it also gives their total number.
NAMED_FAILURES = 20
METRIC_NAME = "output-file-validation-failed"
# The evaluation instant these reports are specified for; pass now=None for the current clock.
GATE_NOW = "2024-06-17T00:00:00Z"


def _clock(now: str | None) -> Column:
    return utc_instant(now) if now else F.current_timestamp()


class GateFailed(RuntimeError):
    """At least one expected dataset failed the quality gate."""


def whole_minutes(newest: Column, now: Column) -> Column:
    """Whole minutes from ``newest`` to ``now``, truncated (5 min 59.999 s is 5)."""
    return ((F.unix_micros(now) - F.unix_micros(newest)) / F.lit(60_000_000)).cast("long")


def data_files(listing: DataFrame) -> DataFrame:
    return listing.where(is_data_file("path"))


def freshness(listing: DataFrame, now: Column, limit_minutes: int = FRESHNESS_LIMIT_MINUTES) -> DataFrame:
    """Per dataset with a data file: newest data file time, age in whole minutes, stale flag."""
    newest = data_files(listing).groupBy("dataset").agg(F.max("modification_time").alias("newest"))
    age = whole_minutes(F.col("newest"), now)
    return newest.select("dataset", "newest", age.alias("age_minutes"), (age > limit_minutes).alias("stale"))


def existence(expected: DataFrame, listing: DataFrame) -> DataFrame:
    """Per expected dataset: whether it holds at least one data file."""
    present = data_files(listing).select("dataset").distinct().withColumn("present", F.lit(True))
    joined = expected.select("dataset").distinct().join(present, "dataset", "left")
    return joined.select("dataset", F.coalesce("present", F.lit(False)).alias("present"))


def gate(expected: DataFrame, listing: DataFrame, content: DataFrame, now: Column,
         limit_minutes: int = FRESHNESS_LIMIT_MINUTES) -> DataFrame:
    """The first failed check per expected dataset: missing, stale, bad_schema, bad_content.

    ``content`` is the content report per dataset (``dataset``, ``is_valid`` and, when the
    snapshot's columns were checked, ``schema_ok``).
    """
    exists = existence(expected, listing)
    fresh = freshness(listing, now, limit_minutes).select("dataset", "stale")
    checks = content.select(
        "dataset",
        "is_valid",
        (F.col("schema_ok") if "schema_ok" in content.columns else F.lit(True)).alias("schema_ok"),
    )
    joined = exists.join(fresh, "dataset", "left").join(checks, "dataset", "left")
    reason = (
        F.when(~F.col("present"), "missing")
        .when(F.coalesce("stale", F.lit(False)), "stale")
        .when(~F.coalesce("schema_ok", F.lit(True)), "bad_schema")
        .when(~F.coalesce("is_valid", F.lit(False)), "bad_content")
    )
    return joined.select("dataset", reason.isNull().alias("passed"), reason.alias("reason"))


def enforce(gate_report: DataFrame) -> DataFrame:
    """Raise GateFailed when any dataset failed; return the report otherwise."""
    failures = gate_report.where(~F.col("passed")).select("dataset", "reason")
    total = failures.count()
    if total:
        named = failures.orderBy("dataset").limit(NAMED_FAILURES).collect()
        listed = ", ".join(f"{r['dataset']} ({r['reason']})" for r in named)
        more = f", and {total - len(named)} more" if total > len(named) else ""
        raise GateFailed(f"quality gate failed for {total} datasets: {listed}{more}")
    return gate_report


def metric_rows(gate_report: DataFrame, now: Column, metric: str = METRIC_NAME) -> DataFrame:
    """1 for a failed dataset, 0 for a passed one, stamped with the check time."""
    return gate_report.select(
        "dataset",
        now.alias("checked_at"),
        F.lit(metric).alias("metric"),
        F.when(F.col("passed"), 0).otherwise(1).cast("int").alias("value"),
    )


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "file_listing").select("dataset", "path", "modification_time", "size")


def _expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "expected_outputs").select("dataset")


def dataset_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per expected dataset, whether its folder holds a data file."""
    return existence(_expected(spark, tables_dir), _listing(spark, tables_dir))


def dataset_freshness(spark: SparkSession, tables_dir: str, now: str | None = GATE_NOW) -> DataFrame:
    """Per listed dataset, the age of its newest data file at ``now`` and whether it is stale."""
    return freshness(_listing(spark, tables_dir), _clock(now))


def quality_gate(spark: SparkSession, tables_dir: str, now: str | None = GATE_NOW) -> DataFrame:
    """The gate for every expected mart: existence, then freshness, then content."""
    columns = read_table(spark, tables_dir, "snapshot_rows").columns
    if all(c in columns for c in STATUS_COLUMNS):
        content = content_report_job(spark, tables_dir)
    else:
        content = _expected(spark, tables_dir).distinct().select("dataset", F.lit(False).alias("is_valid"), F.lit(False).alias("schema_ok"))
    return gate(_expected(spark, tables_dir), _listing(spark, tables_dir), content, _clock(now))


def validation_metric(
    spark: SparkSession, tables_dir: str, now: str | None = GATE_NOW, metrics_path: str | None = None
) -> DataFrame:
    """Append the gate's verdict as metric rows to a metrics table; return the rows appended."""
    clock = _clock(now)
    path = metrics_path or f"{run_folder(spark, 'validation_metric')}/metrics"
    rows = metric_rows(quality_gate(spark, tables_dir, now), clock).checkpoint()
    append_parquet(rows, path)
    return rows


def archive_partition_report(spark: SparkSession, tables_dir: str, archive_root: str = "/data/raw") -> DataFrame:
    """Data files, bytes and newest write per topic and date partition of the raw archive."""
    root = archive_root.rstrip("/")
    pattern = "^" + root.replace(".", r"\.") + r"/([^/]+)/date=([0-9]{4}-[0-9]{2}-[0-9]{2})$"
    listing = _listing(spark, tables_dir).where(F.col("dataset").rlike(pattern))
    data = is_data_file("path")
    return listing.groupBy("dataset").agg(
        F.regexp_extract(F.first("dataset"), pattern, 1).alias("topic"),
        F.regexp_extract(F.first("dataset"), pattern, 2).alias("date"),
        F.count_if(data).alias("files"),
        F.coalesce(F.sum(F.when(data, F.col("size"))), F.lit(0)).cast("long").alias("bytes"),
        F.max(F.when(data, F.col("modification_time"))).alias("newest"),
    )


def gate_folders(spark: SparkSession, marts: Sequence[str], now: str | None = None) -> DataFrame:
    """The gate over mart folders as they are on disk: existence and freshness from a file
    listing, the header checked for the status columns (``bad_schema``), then the content.

    Each mart is read on its own, since marts may differ in header; the list of marts is
    configuration, so the loop over it stays small.
    """
    listing = list_data_files(spark, list(marts))
    present = {r["dataset"] for r in listing.select("dataset").distinct().collect()}
    reports, schema_rows = [], []
    for mart in marts:
        if mart not in present:
            continue
        text = scan_snapshot(spark, mart)
        ok = all(c in text.columns for c in STATUS_COLUMNS)
        schema_rows.append((mart, ok))
        if ok:
            reports.append(content_report_op(text.withColumn("dataset", F.lit(mart)), ("dataset",)))
    schema = spark.createDataFrame(schema_rows, "dataset string, schema_ok boolean")
    if reports:
        content = reduce(DataFrame.unionByName, reports).join(schema, "dataset", "right")
    else:
        content = schema.withColumn("is_valid", F.lit(False))
    expected = spark.createDataFrame([(m,) for m in marts], "dataset string")
    return gate(expected, listing, content, _clock(now))


# A record of CSV text: line breaks inside double quotes belong to it.
_CSV_RECORD = r'(?:[^"\n]++|"(?:[^"\\]++|\\.)*+"?)++'
# A field and the comma before it; the record is given a leading comma.
_CSV_FIELD = r',("(?:[^"\\]++|\\.)*+"|[^,]*+)'


def _csv_fields(record: Column) -> Column:
    """The fields of one CSV record, unquoted; an empty field is NULL."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.regexp_replace(record, r"\r\z", "")), F.lit(_CSV_FIELD), F.lit(1))

    def plain(field: Column) -> Column:
        inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), r'\\(["\\])', "$1")
        return F.nullif(F.when(field.startswith('"'), inner).otherwise(field), F.lit(""))

    return F.transform(fields, plain)


def gate_files(files: DataFrame, now: Column, limit_minutes: int = FRESHNESS_LIMIT_MINUTES) -> DataFrame:
    """The gate over mart files given with their text: ``folder``, ``path``, ``modification_time``, ``content``.

    Each file's columns are found by its own header, whatever their order and case, so files of
    one folder may differ. One row per folder: folder, passed, reason.
    """
    listing = files.select(F.col("folder").alias("dataset"), "path", "modification_time")
    records = files.where(is_data_file("path")).select(
        F.col("folder").alias("dataset"), F.regexp_extract_all("content", F.lit(_CSV_RECORD), F.lit(0)).alias("_records")
    )
    header = F.transform(_csv_fields(F.coalesce(F.get("_records", F.lit(0)), F.lit(""))), lambda c: F.lower(c))
    parsed = records.withColumn("_header", header)
    complete = F.size(F.array_except(F.array(*[F.lit(c) for c in STATUS_COLUMNS]), "_header")) == 0
    schema = parsed.groupBy("dataset").agg(F.bool_and(complete).alias("schema_ok"))
    rows = parsed.select("dataset", "_header", F.explode(F.slice("_records", 2, F.greatest(F.size("_records"), F.lit(1)))).alias("_record"))
    rows = rows.withColumn("_fields", _csv_fields(F.col("_record")))
    checked = rows.select("dataset", *[F.get("_fields", F.array_position("_header", c).cast("int") - 1).alias(c) for c in REQUIRED_COLUMNS])
    content = schema.join(content_report_op(checked, ("dataset",)), "dataset", "left")
    return gate(listing, listing, content, now, limit_minutes).withColumnRenamed("dataset", "folder")


def check_mart_folders(spark: SparkSession, tables_dir: str, now: str | None = GATE_NOW) -> DataFrame:
    """The first failed check of every mart folder in ``mart_files``."""
    files = read_table(spark, tables_dir, "mart_files").select("folder", "path", "modification_time", "content")
    return gate_files(files, _clock(now))
