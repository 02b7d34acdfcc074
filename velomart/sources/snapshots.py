"""Reading CSV snapshots back: as text, or as the typed served table.

A snapshot read as text has its column names from the header and every value as a
string, byte for byte (commas, quotes, outer spaces kept); an empty field reads as NULL.
The typed view parses each column strictly and shows text it cannot read as NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.functions.timestamps import seconds_text_to_ntz
from velomart.schemas import STATUS_COLUMNS
from velomart.sinks.snapshot import CSV_OPTIONS

# Text that the typed table reads: optional-sign integers, decimal or exponent numbers.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Snapshot columns the typed table converts, with their target type.
TYPED_COLUMNS = {
    "bikes_available": "int",
    "docks_available": "int",
    "is_renting": "boolean",
    "is_returning": "boolean",
    "last_updated": "timestamp_ntz",
    "latitude": "double",
    "longitude": "double",
}


def scan_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """One snapshot file or folder, every column as text, names from the header."""
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)


def scan_marts(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Several mart folders at once, with ``mart`` (the folder) and ``read_at`` (now) first."""
    df = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(paths)
    return df.select(_folder_of_file().alias("mart"), F.current_timestamp().alias("read_at"), *STATUS_COLUMNS)


def scan_snapshot_reads(spark: SparkSession, root: str) -> DataFrame:
    """Kept snapshot reads under ``root``: a file in ``root/<mart>/read_at=<epoch micros>/``, or with ``mart=<mart>``
    as ``write_snapshots`` names the folder, holds the mart as read at that instant. Returns mart, read_at and the text columns."""
    df = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").option("recursiveFileLookup", "true").csv(root)
    folder = _folder_of_file(root)
    mart = F.regexp_extract(folder, r"^(.*)/read_at=[0-9]+$", 1)
    micros = F.regexp_extract(folder, r"/read_at=([0-9]+)$", 1).cast("long")
    return df.select(_mart_of_folder(mart).alias("mart"), F.timestamp_micros(micros).alias("read_at"), *STATUS_COLUMNS)


def typed_value(column: str, text: Column) -> Column:
    """The typed reading of one snapshot column; NULL when the text does not parse."""
    kind = TYPED_COLUMNS[column]
    if kind == "int":
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))
    if kind == "boolean":
        low = F.lower(text)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if kind == "timestamp_ntz":
        return seconds_text_to_ntz(text)
    return F.when(text.rlike(NUMBER_TEXT) | (text == "NaN"), text.try_cast("double"))


def typed_snapshot(text_rows: DataFrame, keep: tuple[str, ...] = ("mart",)) -> DataFrame:
    """The served table: ``keep`` columns, then the nine status columns typed, in order."""
    cols = [typed_value(c, F.col(c)).alias(c) if c in TYPED_COLUMNS else F.col(c) for c in STATUS_COLUMNS]
    return text_rows.select(*keep, *cols)


def _folder_of_file(prefix: str = "") -> Column:
    """The folder of the file a row came from, without a leading ``prefix``."""
    # The path is percent-encoded; a plus sign in it stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    folder = F.regexp_replace(F.regexp_replace(path, r"^file:(//)?", ""), r"/[^/]*$", "")
    base = re.sub("^file:(//)?", "", prefix).rstrip("/")
    return F.when(folder.startswith(base), F.substring(folder, len(base) + 1, 1 << 20)).otherwise(folder) if base else folder


def _mart_of_folder(folder: Column) -> Column:
    """The mart that a folder stands for: its path, or what follows ``mart=`` with escaped characters put back."""
    named = F.url_decode(F.replace(F.regexp_extract(folder, "^/?mart=(.*)$", 1), F.lit("+"), F.lit("%2B")))
    return F.when(folder.rlike("^/?mart="), named).otherwise(folder)


def declare_snapshot_table(spark: SparkSession, name: str, location: str, mart_prefix: str = "") -> DataFrame:
    """Register ``name`` as an external CSV table over the snapshot files under ``location``
    (header, every column declared as text, nested mart folders read recursively) and
    ``name + '_typed'`` as the typed view: ``mart`` (the file's folder without
    ``mart_prefix``), then the nine status columns typed."""
    columns = ", ".join(f"`{c}` STRING" for c in STATUS_COLUMNS)
    options = {**CSV_OPTIONS, "recursiveFileLookup": "true"}
    rendered = ", ".join(f"'{k}' '{v}'" for k, v in options.items() if v != '"')
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING csv "
        f"OPTIONS ({rendered}, 'quote' '\"', 'escape' '\"') LOCATION '{location}'"
    )
    text = spark.table(name).select(_mart_of_folder(_folder_of_file(mart_prefix)).alias("mart"), *STATUS_COLUMNS)
    typed = typed_snapshot(text)
    typed.createOrReplaceTempView(f"{name}_typed")
    return typed
