"""How availability develops: shares of each hour of the day, stock at every full hour, the worst moment of each
network, and expected demand.

All jobs start from one observation per location and instant. Comparisons along time run over day ranges (see
``operators.ordered``), and results over time come from sums of changes instead of a row per location and moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velomart.functions.timestamps import utc_instant
from velomart.operators.joins import broadcast_if_small
from velomart.operators.ordered import next_in_order, previous_in_order
from velomart.plans.timelines import DAY_MICROS, exact_location, observations, stockouts
from velomart.sources.tables import read_table

HOUR_MICROS = 3_600_000_000
# Share of the newest hour in the expected demand.
SMOOTHING = 0.2
# Hours of a location's history that are added up before they are put together.
DEMAND_RANGE_HOURS = 168


def _observed(spark: SparkSession, tables_dir: str, *values: Column) -> DataFrame:
    return observations(read_table(spark, tables_dir, "status_rows"), exact_location(), *values)


def daily_availability_profile(spark: SparkSession, tables_dir: str, range_micros: int = DAY_MICROS) -> DataFrame:
    """Per location and hour of the day (UTC), the seconds observed, without bikes, without free docks, and with both.

    An observation holds until the location's next one. Such a span touches each hour of the day in closed form, as
    the difference of the time spent in that hour up to its end and up to its start, so a span of years costs no
    more than one of a day.
    """
    seen = _observed(spark, tables_dir, F.col("bikes_available"), F.col("docks_available"))
    spans = next_in_order(seen, ("_key",), "_instant", "_next", range_micros).where(F.col("_next").isNotNull())
    first, last = (F.floor(F.col(c) / HOUR_MICROS).cast("long") for c in ("_instant", "_next"))
    spans = spans.withColumn("_hour", F.explode(F.sequence(first, F.least(last, first + 23)))).withColumn("hour", F.pmod("_hour", F.lit(24)).cast("int"))

    def spent(until: str) -> Column:
        days = F.floor(F.col(until) / DAY_MICROS).cast("long")
        inside = F.pmod(F.col(until), F.lit(DAY_MICROS)) - F.col("hour") * HOUR_MICROS
        return days * HOUR_MICROS + F.greatest(F.lit(0), F.least(inside, F.lit(HOUR_MICROS)))

    spans = spans.withColumn("_held", spent("_next") - spent("_instant")).where("_held > 0")
    empty, full = F.col("bikes_available") == 0, F.col("docks_available") == 0

    def seconds(when: Column) -> Column:
        return F.sum(F.when(when, F.col("_held")).otherwise(0)) / 1_000_000

    return spans.groupBy("_key", "hour").agg(
        seconds(F.lit(True)).alias("observed_s"), seconds(empty).alias("empty_s"), seconds(full).alias("full_s"), seconds(~empty & ~full).alias("served_s")
    ).select("_key.*", "hour", "observed_s", "empty_s", "full_s", "served_s")


def feed_inventory_timeline(
    spark: SparkSession, tables_dir: str, start: str = "2024-06-03T00:00:00Z", end: str = "2024-06-17T00:00:00Z", range_micros: int = DAY_MICROS
) -> DataFrame:
    """Locations, bikes, free docks and empty locations of each feed at every full hour from ``start`` to ``end``,
    each location with its newest status at that hour.

    A status counts from the first hour at or after it until the first one at or after the next status. Both are
    added up as changes per feed and hour, and running sums over a feed's hours give its stock.
    """
    seen = _observed(spark, tables_dir, F.col("feed"), F.col("bikes_available"), F.col("docks_available"))
    spans = next_in_order(seen, ("_key",), "_instant", "_next", range_micros)
    first = F.unix_micros(utc_instant(start))
    count = F.floor((F.unix_micros(utc_instant(end)) - first) / HOUR_MICROS).cast("long")

    def moment(instant: str) -> Column:
        return F.when(F.col(instant).isNotNull(), F.greatest(F.lit(0), F.ceil((F.col(instant) - first) / HOUR_MICROS).cast("long")))

    sums = {"locations": F.lit(1), "bikes": F.col("bikes_available"), "docks": F.col("docks_available"), "empty": (F.col("bikes_available") == 0).cast("int")}
    spans = spans.withColumn("_from", moment("_instant")).withColumn("_to", moment("_next"))
    spans = spans.where(F.col("_to").isNull() | (F.col("_from") < F.col("_to")))
    edges = F.array(F.struct(F.col("_from").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("_to").alias("at"), F.lit(-1).alias("sign")))
    changes = spans.select("feed", *[v.cast("long").alias(k) for k, v in sums.items()], F.inline(edges)).where(F.col("at") <= count)
    changes = changes.groupBy("feed", "at").agg(*[F.sum(F.col(k) * F.col("sign")).alias(k) for k in sums])
    # Each change holds until the feed's next one; at most a row per feed and hour comes here.
    by_time = Window.partitionBy("feed").orderBy("at")
    totals = changes.select("feed", "at", F.lead("at").over(by_time).alias("until"), *[F.sum(k).over(by_time).alias(k) for k in sums]).where("locations > 0")
    hours = F.sequence(F.col("at"), F.coalesce(F.col("until") - 1, count))
    return totals.withColumn("at", F.explode(hours)).select(F.timestamp_micros(first + F.col("at") * HOUR_MICROS).alias("moment"), "feed", *sums)


def stockout_peaks(spark: SparkSession, tables_dir: str, range_micros: int = DAY_MICROS) -> DataFrame:
    """Per feed, the most of its locations that were without bikes ('empty') or without free docks ('full') at one
    instant, the first instant with that number, and until when it lasted.

    Starts and ends of all periods are swept in order of time. Running sums are taken within ranges of time and put
    together by the ranges' totals, so no task holds all periods of a feed.
    """
    place = F.struct("feed", *[(F.col(c) + 0.0).alias(c) for c in ("latitude", "longitude")])
    seen = observations(read_table(spark, tables_dir, "status_rows"), place, F.col("bikes_available"), F.col("docks_available"))
    edges = F.array(F.struct(F.col("_start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("_end").alias("at"), F.lit(-1).alias("step")))
    edges = stockouts(seen, range_micros).select(F.col("_key.feed").alias("feed"), "kind", F.inline(edges)).where(F.col("at").isNotNull())
    # A location that recovers at the instant at which another runs out leaves the number as it is.
    steps = edges.groupBy("feed", "kind", "at").agg(F.sum("step").alias("step")).where("step != 0")
    steps = next_in_order(steps, ("feed", "kind"), "at", "until", range_micros).withColumn("part", F.floor(F.col("at") / range_micros))
    totals = steps.groupBy("feed", "kind", "part").agg(F.sum("step").alias("total"))
    earlier = Window.partitionBy("feed", "kind").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("feed", "kind", "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    inside = F.sum("step").over(Window.partitionBy("feed", "kind", "part").orderBy("at"))
    levels = steps.withColumn("inside", inside).join(totals, ["feed", "kind", "part"]).withColumn("peak", F.col("before") + F.col("inside"))
    top = levels.groupBy("feed", "kind").agg(F.max(F.struct("peak", (-F.col("at")).alias("first"), "until")).alias("top"))
    return top.select("feed", "kind", "top.peak", F.timestamp_micros(-F.col("top.first")).alias("peak_from"), F.timestamp_micros("top.until").alias("peak_until"))


def location_demand(spark: SparkSession, tables_dir: str, smoothing: float = SMOOTHING, range_micros: int = DAY_MICROS) -> DataFrame:
    """Bikes expected to be taken per hour at each location: its hourly takings, smoothed exponentially.

    Each hour weighs ``1 - smoothing`` times as much as the next one, so the forecast is a weighted sum. It is taken
    per range of hours relative to the range's end, and the few sums of a location are then put together.
    """
    seen = previous_in_order(_observed(spark, tables_dir, F.col("bikes_available").alias("bikes")), ("_key",), "_instant", "bikes", "_before", range_micros)
    taken = F.greatest(F.coalesce(F.col("_before") - F.col("bikes"), F.lit(0)), F.lit(0))
    hourly = seen.groupBy("_key", F.floor(F.col("_instant") / HOUR_MICROS).cast("long").alias("hour")).agg(F.sum(taken).alias("x"))
    part = F.floor(F.col("hour") / DEMAND_RANGE_HOURS).cast("long")
    left = 1 - smoothing
    ranges = hourly.withColumn("part", part).groupBy("_key", "part").agg(
        F.sum(F.col("x") * F.pow(F.lit(left), (F.col("part") + 1) * DEMAND_RANGE_HOURS - F.col("hour"))).alias("sum"),
        F.min(F.struct("hour", "x")).alias("first"), F.max("hour").alias("last"),
    )
    found = ranges.groupBy("_key").agg(F.max("last").alias("last"), F.min("first").alias("first"), F.collect_list(F.struct("part", "sum")).alias("parts"))

    def aged(value: Column, hour: Column) -> Column:
        return value * F.pow(F.lit(left), F.col("last") - hour)

    total = F.aggregate("parts", F.lit(0.0), lambda sofar, p: sofar + aged(p["sum"], (p["part"] + 1) * DEMAND_RANGE_HOURS))
    # The first hour has no level before it and counts in full.
    expected = total * smoothing + aged(F.col("first.x"), F.col("first.hour")) * left
    return found.select("_key.*", F.timestamp_micros(F.col("last") * HOUR_MICROS).alias("last_hour"), expected.alias("expected_taken"))


def states_at(seen: DataFrame, moments: DataFrame, range_micros: int = DAY_MICROS) -> DataFrame:
    """For every ``moment`` (microseconds) the newest row of ``seen`` of each location at or before it, in one pass.

    ``seen`` comes from ``observations``. A row holds until the location's next one. Rows and moments meet by ranges of
    time, in which each row stands for as long as it holds, so no moment is compared with the whole history.
    """
    part = F.floor(F.col("moment") / range_micros).cast("long")
    moments = moments.select("moment").distinct().withColumn("part", part)
    first, last = moments.agg(F.min("part"), F.max("part")).first()
    if first is None:
        return next_in_order(seen, ("_key",), "_instant", "_next", range_micros).limit(0).withColumn("moment", F.lit(None).cast("long"))
    spans = next_in_order(seen, ("_key",), "_instant", "_next", range_micros)
    begin = F.greatest(F.floor(F.col("_instant") / range_micros).cast("long"), F.lit(first))
    end = F.least(F.coalesce(F.floor(F.col("_next") / range_micros).cast("long"), F.lit(last)), F.lit(last))
    spans = spans.where(begin <= end).withColumn("part", F.explode(F.sequence(begin, end)))
    held = (F.col("moment") >= F.col("_instant")) & (F.col("_next").isNull() | (F.col("moment") < F.col("_next")))
    return spans.join(broadcast_if_small(moments), "part").where(held).drop("part")


def status_at_reads(spark: SparkSession, tables_dir: str, range_micros: int = DAY_MICROS) -> DataFrame:
    """For every instant at which a snapshot was read, what each location's newest observation said at that instant, to
    compare published marts with what was known."""
    reads = read_table(spark, tables_dir, "snapshot_rows").select(F.unix_micros("read_at").alias("moment"))
    seen = _observed(spark, tables_dir, F.col("feed"), F.col("station_id"), F.col("bikes_available"), F.col("docks_available"))
    return states_at(seen, reads, range_micros).select(
        F.timestamp_micros("moment").alias("read_at"), "_key.*", "feed", "station_id", "bikes_available", "docks_available",
        F.timestamp_micros("_instant").alias("observed_at"),
    )
