"""Keeping the newest row per key, and publishing it with second-precision times.

The newest row of a key is the one with the greatest ``(instant, *tiebreak)``, where the
instant follows ``functions.timestamps``: invalid, empty and NULL times are equal and
rank below every real instant. The tiebreak columns (log position, array position)
make the choice deterministic, so row order, partitioning and exact repeats never change
the result.

Plan: ``groupBy(keys).agg(max_by(row, order))``. The aggregate is split into a partial
step before the shuffle and a final step after it, so a key holding a third of all
rows is collapsed on every map task and never reaches one reducer whole. Floating
point keys are normalised by Spark, so -0.0 and 0.0 are one location.

The mart chooses first and formats second: when the newest row's time cannot be
formatted, the location is dropped and never falls back to an older row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.functions.timestamps import instant_rank, normalize_timestamp
from velomart.schemas import STATUS_COLUMNS

LOCATION = ("latitude", "longitude")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = LOCATION,
    time: str = "last_updated",
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """One row per key: the whole newest row, every column unchanged and in order."""
    columns = df.columns
    order = F.struct(instant_rank(time).alias("_rank"), *[F.col(c) for c in tiebreak])
    row = F.struct(*[F.col(c) for c in columns])
    return (
        df.groupBy(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)])
        .agg(F.max_by(row, order).alias("_winner"))
        .select(*[F.col(f"_winner.{c}").alias(c) for c in columns])
    )


def with_normalized_time(df: DataFrame, time: str = "last_updated") -> DataFrame:
    """Replace the time text by its second-precision form, or '' when it has no such form."""
    return df.withColumn(time, normalize_timestamp(time))


def drop_bad_timestamps(df: DataFrame, time: str = "last_updated") -> DataFrame:
    """Remove rows whose time could not be formatted (normalised to '')."""
    return df.where(F.col(time) != F.lit(""))


def publish_latest(winners: DataFrame, time: str = "last_updated") -> DataFrame:
    """The mart from the newest rows: format the time, drop unformattable ones, keep nine columns."""
    return drop_bad_timestamps(with_normalized_time(winners, time), time).select(*STATUS_COLUMNS)


def rejected_timestamps(winners: DataFrame, time: str = "last_updated") -> DataFrame:
    """Locations the mart loses: newest rows whose time normalises to '', with the original text."""
    lost = winners.where(normalize_timestamp(time) == F.lit(""))
    return lost.select("latitude", "longitude", "station_id", time)
