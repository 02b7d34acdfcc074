"""Order-dependent comparisons within a group, without sending a whole group to one task.

A plain ``Window.partitionBy(group).orderBy(order)`` puts every row of a group in one
task; a feed or topic partition holding a third of all rows would then be processed
by one core. These helpers cut each group into fixed ranges of the order column
(``bucket_size`` consecutive values), run the window within each range, and stitch the
ranges together through a small per-range summary (one row per range). The summary is
joined back by an ordinary join: adaptive execution measures it after its shuffle and
broadcasts it when it is small, so the summary is never computed twice. The result is
exact, and no task holds more than one range of one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_BUCKET = 1 << 12


def _bucket(order: str, bucket_size: int):
    return F.floor(F.col(order) / F.lit(bucket_size)).cast("long")


def running_max_before(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    value: str,
    out: str,
    bucket_size: int = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``out`` = the greatest ``value`` among rows of the same group with a smaller ``order``."""
    keyed = df.withColumn("_rm_b", _bucket(order, bucket_size))
    within = Window.partitionBy(*group, "_rm_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    keyed = keyed.withColumn("_rm_within", F.max(value).over(within))
    ranges = keyed.groupBy(*group, "_rm_b").agg(F.max(value).alias("_rm_range_max"))
    earlier = Window.partitionBy(*group).orderBy("_rm_b").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*group, "_rm_b", F.max("_rm_range_max").over(earlier).alias("_rm_before"))
    joined = keyed.join(ranges, [*group, "_rm_b"], "left")
    return joined.withColumn(out, F.greatest("_rm_within", "_rm_before")).drop("_rm_b", "_rm_within", "_rm_before")


def previous_in_order(
    df: DataFrame,
    group: Sequence[str],
    order: str | Sequence[str],
    value: str,
    out: str,
    bucket_size: int = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``out`` = ``value`` of the row just before in ``order`` within the group (NULL for
    the first row), and ``out + '_order'`` = that row's order value (a struct when ``order``
    has several columns).

    Ranges are cut on the first order column, which must be numeric. Rows with equal
    group and order are treated as copies of one row: only the first copy is kept.
    """
    columns = [order] if isinstance(order, str) else list(order)
    ordinal = F.col(columns[0]) if len(columns) == 1 else F.struct(*columns)
    keyed = df.withColumn("_po_b", _bucket(columns[0], bucket_size)).withColumn("_po_ord", ordinal)
    w = Window.partitionBy(*group, "_po_b").orderBy(*columns)
    keyed = keyed.withColumn("_po_prev_order", F.lag("_po_ord").over(w)).withColumn("_po_prev", F.lag(value).over(w))
    keyed = keyed.where(F.col("_po_prev_order").isNull() | (F.col("_po_prev_order") != F.col("_po_ord")))
    last = keyed.groupBy(*group, "_po_b").agg(
        F.max_by(F.struct(F.col(value).alias("v"), F.col("_po_ord").alias("o")), F.col("_po_ord")).alias("_po_last")
    )
    chain = Window.partitionBy(*group).orderBy("_po_b")
    last = last.select(*group, "_po_b", F.lag("_po_last").over(chain).alias("_po_carry"))
    joined = keyed.join(last, [*group, "_po_b"], "left")
    first_in_range = F.col("_po_prev_order").isNull()
    return (
        joined.withColumn(out, F.when(first_in_range, F.col("_po_carry.v")).otherwise(F.col("_po_prev")))
        .withColumn(f"{out}_order", F.when(first_in_range, F.col("_po_carry.o")).otherwise(F.col("_po_prev_order")))
        .drop("_po_b", "_po_prev", "_po_prev_order", "_po_carry", "_po_ord")
    )


def next_in_order(df: DataFrame, group: Sequence[str], order: str, out: str, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Add ``out`` = the next greater ``order`` within the group, NULL for the last row. Rows with
    equal group and order are treated as copies of one row, as in ``previous_in_order``."""
    backwards = df.withColumn("_no_back", -F.col(order))
    return previous_in_order(backwards, group, "_no_back", order, out, bucket_size).drop("_no_back", f"{out}_order")
