"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that a job ships to every executor instead of shuffling.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows, else leave the join
    to the planner (a shuffled join). The count stops after ``max_rows + 1`` rows.

    Meant for small base tables (the feed registry), where the count is a cheap scan.
    A side derived from the data by an aggregation is better left to adaptive execution,
    which measures it after its shuffle and broadcasts it only when it is small, without
    computing it twice."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread a batch scan over all cores before CPU-heavy work when it has fewer tasks.

    A few large row groups of compressed JSON expand tenfold when parsed; with fewer
    input splits than cores, a round-robin repartition puts every core to work. A scan
    with more splits than cores (any large input) is returned unchanged.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
