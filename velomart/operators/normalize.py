"""Mapping flattened stations of both flag dialects onto the nine-column status record.

Counts are truncated toward zero (5.9 bikes is 5) and default to 0; coordinates default
to 0.0; flags default to false. A ``numeric`` feed's flag is true only when it equals 1
(so 2, 0 and null are false); a ``boolean`` feed's ``bonus`` becomes ``is_renting`` and
``banking`` becomes ``is_returning``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.schemas import BOOLEAN, NUMERIC, SOURCE_COLUMNS, STATUS_COLUMNS


def _count(c: str) -> Column:
    return F.coalesce(F.col(c).try_cast("int"), F.lit(0))


def _coordinate(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0.0))


def _numeric_flag(c: str) -> Column:
    return F.coalesce(F.col(c) == F.lit(1.0), F.lit(False))


def _boolean_flag(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(False))


def _status(renting: Column, returning: Column) -> list[Column]:
    return [
        _count("free_bikes").alias("bikes_available"),
        _count("empty_slots").alias("docks_available"),
        renting.alias("is_renting"),
        returning.alias("is_returning"),
        F.col("last_updated"),
        F.col("station_id"),
        F.col("name"),
        _coordinate("latitude").alias("latitude"),
        _coordinate("longitude").alias("longitude"),
    ]


def normalize_numeric_flags(flat: DataFrame) -> DataFrame:
    """Status rows of stations from numeric-flag feeds, then their source position."""
    return flat.select(
        *_status(_numeric_flag("extra.renting"), _numeric_flag("extra.returning")), *SOURCE_COLUMNS
    )


def normalize_boolean_flags(flat: DataFrame) -> DataFrame:
    """Status rows of stations from boolean-flag feeds, then their source position."""
    return flat.select(*_status(_boolean_flag("extra.bonus"), _boolean_flag("extra.banking")), *SOURCE_COLUMNS)


def normalize_by_dialect(flat: DataFrame, dialect: str = "dialect", keep: tuple[str, ...] = ()) -> DataFrame:
    """Both dialects in one pass: the same rows as the union of the two mappings.

    Stations of feeds with an unknown dialect have no status row. One projection over one
    scan replaces a union of two filtered scans of the same records.
    """
    d = F.col(dialect)
    renting = F.when(d == NUMERIC, _numeric_flag("extra.renting")).otherwise(_boolean_flag("extra.bonus"))
    returning = F.when(d == NUMERIC, _numeric_flag("extra.returning")).otherwise(_boolean_flag("extra.banking"))
    return flat.where(d.isin(NUMERIC, BOOLEAN)).select(*_status(renting, returning), *SOURCE_COLUMNS, *keep)


def union_feeds(*frames: DataFrame) -> DataFrame:
    """Concatenate status frames by column name, keeping duplicates."""
    columns = [*STATUS_COLUMNS, *[c for c in frames[0].columns if c not in STATUS_COLUMNS]]
    return reduce(lambda a, b: a.unionByName(b), [f.select(*columns) for f in frames])
