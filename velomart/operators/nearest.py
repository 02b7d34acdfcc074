"""The nearest of many points on a sphere, exactly and at any distance, without comparing all pairs.

Points are placed in space, where the 180th meridian and the poles are nothing special, and sorted into nested cells:
each level cuts a cell into 4 x 4 x 4 smaller ones, of which a sphere fills a few. All searches go down the levels
together. A search keeps the cells that may hold its nearest point: those that begin nearer than the nearest point
known so far, which is one point of each kept cell. It ends when each of its cells holds a single point.

Every level is a join of the searches with the cells inside their own, so a search meets some dozens of cells, however
many points there are. Searches whose own area is crowded are spread by the join on small cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velomart.sinks.parquet import materialized

EARTH_RADIUS_M = 6_371_000.0
# Levels of cells. The smallest are below a metre wide.
LEVELS = 12
_AXES = ("x", "y", "z")
# Larger than any error of the coordinates below, far smaller than a millimetre on the ground.
_SLACK = 1e-14


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in metres between two places given in degrees."""
    lat1, lon1, lat2, lon2 = (F.radians(c) for c in (lat1, lon1, lat2, lon2))
    half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _in_space(df: DataFrame) -> DataFrame:
    """Add x, y and z in [0, 1], with the sphere's centre at one half."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    places = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return df.select("*", *[((p + 1) / 2).alias(axis) for axis, p in zip(_AXES, places)])


def _cell(level: int) -> Column:
    return F.struct(*[F.least(F.floor(F.col(a) * 4**level), F.lit(4**level - 1)).cast("int").alias(a) for a in _AXES])


def _parent() -> Column:
    return F.struct(*[F.floor(F.col("cell")[a] / 4).cast("int").alias(a) for a in _AXES])


def _to_point() -> Column:
    """Squared distance of a search to the point known of a cell."""
    return sum(((F.col(a) - F.col("known")[a]) * (F.col(a) - F.col("known")[a]) for a in _AXES), F.lit(0.0))


def _to_cell(level: int) -> Column:
    """Squared distance of a search to the nearest place of a cell."""
    low = {a: F.col("cell")[a] / 4**level for a in _AXES}
    away = {a: F.greatest(F.lit(0.0), low[a] - F.col(a), F.col(a) - low[a] - 4.0**-level) for a in _AXES}
    return sum((away[a] * away[a] for a in _AXES), F.lit(0.0))


def nearest_points(searches: DataFrame, points: DataFrame) -> DataFrame:
    """(``latitude``, ``longitude``, ``distance_m``, ``near``) for each distinct place of ``searches``, where ``near`` is
    the whole row of ``points`` at the least great-circle distance; of several equally near ones, any.

    Both tables have ``latitude`` in -90 to 90 and ``longitude`` in -180 to 180 degrees. Without points the result is
    empty.
    """
    placed = materialized(_in_space(points.select("latitude", "longitude", F.struct("*").alias("row"))), "nearest")
    open_ = _in_space(searches.select("latitude", "longitude").distinct()).withColumn("cell", F.struct(*[F.lit(0).alias(a) for a in _AXES]))
    found = None
    for level in range(1, LEVELS + 1):
        cells = placed.groupBy(_cell(level).alias("cell")).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*_AXES)).alias("known"))
        cells = materialized(cells.withColumn("outer", _parent()), "nearest")
        inside = open_.withColumnRenamed("cell", "outer").drop("n").join(cells, "outer").drop("outer")
        bound = F.min(_to_point()).over(Window.partitionBy("latitude", "longitude"))
        open_ = inside.withColumn("bound", bound).where(_to_cell(level) <= F.col("bound") + _SLACK).drop("bound", "known")
        open_ = materialized(open_, "nearest")
        if level == LEVELS or open_.where("n > 1").isEmpty():
            found = open_.join(placed.select(_cell(level).alias("cell"), "row"), "cell")
            break
    distance = great_circle_m(F.col("latitude"), F.col("longitude"), F.col("row.latitude"), F.col("row.longitude"))
    best = found.groupBy("latitude", "longitude").agg(F.min_by(F.struct(distance.alias("distance_m"), "row"), distance).alias("best"))
    return best.select("latitude", "longitude", "best.distance_m", F.col("best.row").alias("near"))
