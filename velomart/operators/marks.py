"""Reading only the records that arrived since an earlier run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def past_marks(records: DataFrame, marks: DataFrame) -> DataFrame:
    """Records beyond the marks: ``topic``, ``partition`` and ``_done``, the highest offset already processed.

    The marks come to the driver, one row per topic partition, and turn into conditions on the
    scan, so that Parquet skips row groups already processed. A topic partition without a mark
    is read whole.
    """
    done: dict[str, list] = {}
    for mark in marks.where("topic is not null and partition is not null").collect():
        done.setdefault(mark["topic"], []).append((mark["partition"], mark["_done"]))
    conditions = []
    for topic, partitions in done.items():
        other = F.col("topic").isNull() | (F.col("topic") != topic)
        conditions += [other | F.col("partition").isNull() | (F.col("partition") != p) | (F.col("offset") > o) for p, o in partitions]
    return records.where(_all_of(conditions)) if conditions else records


def _all_of(conditions: list):
    """The conjunction as a balanced tree, which stays shallow for thousands of topic partitions."""
    while len(conditions) > 1:
        conditions = [reduce(lambda a, b: a & b, conditions[i : i + 2]) for i in range(0, len(conditions), 2)]
    return conditions[0]
