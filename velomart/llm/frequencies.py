"""Picking the most frequent of many counted things without sorting them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows of ``counts``, those with the highest ``n``.

    Frequencies are compared by levels a sixteenth of a doubling apart, so their list is short whatever the
    input. Of the last level that has room, a hash of ``key`` picks as large a share as fits.
    """
    level, left = F.floor(F.log2("n") * 16), size
    for one in counts.groupBy(level.alias("level")).agg(F.count("*").alias("rows")).orderBy(F.desc("level")).collect():
        if one.rows > left:
            picked = F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(left / one.rows * (1 << 30))
            return counts.where((level > one.level) | ((level == one.level) & picked))
        left -= one.rows
    return counts
