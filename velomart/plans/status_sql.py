"""DuckDB statements of the status-row jobs, used by the tests as an independent check."""

from __future__ import annotations

from velomart.plans.mart_sql import instant_micros_sql, instant_rank_sql, normalized_time_sql

_ALL = (
    "bikes_available, docks_available, is_renting, is_returning, last_updated, station_id, name, "
    "latitude, longitude, feed, source_offset, source_pos"
)
_WITH_NORMALIZED = (
    f"bikes_available, docks_available, is_renting, is_returning, {normalized_time_sql('last_updated')} AS last_updated, "
    "station_id, name, latitude, longitude, feed, source_offset, source_pos"
)


def _latest(partition: str, where: str = "TRUE") -> str:
    return f"""
SELECT {_ALL} FROM (
  SELECT *, row_number() OVER (PARTITION BY {partition}
    ORDER BY {instant_rank_sql('last_updated')} DESC, source_offset DESC, source_pos DESC) AS rn
  FROM status_rows WHERE {where}) WHERE rn = 1
"""


# Newest row per exact location.
LATEST_PER_LOCATION_SQL = _latest("latitude + 0.0, longitude + 0.0")
# Newest row per non-NULL station id.
LATEST_PER_STATION_ID_SQL = _latest("station_id", "station_id IS NOT NULL")
# Every row with its time at second precision, or ''.
NORMALIZE_TIMESTAMP_SQL = f"SELECT {_WITH_NORMALIZED} FROM status_rows"
# Rows whose time formats to the second.
DROP_BAD_TIMESTAMPS_SQL = f"SELECT * FROM (SELECT {_WITH_NORMALIZED} FROM status_rows) WHERE last_updated <> ''"
# Newest rows whose time does not format.
REJECTED_TIMESTAMPS_SQL = f"""
SELECT latitude, longitude, station_id, last_updated FROM ({LATEST_PER_LOCATION_SQL})
WHERE {normalized_time_sql('last_updated')} = ''
"""
# Ids at more than one location.
MOVED_STATION_IDS_SQL = """
SELECT station_id, count(*) AS locations, sum(n)::BIGINT AS rows FROM (
  SELECT station_id, latitude + 0.0 AS lat, longitude + 0.0 AS lon, count(*) AS n
  FROM status_rows WHERE station_id IS NOT NULL GROUP BY ALL)
GROUP BY station_id HAVING count(*) > 1
"""
# Locations under more than one id.
SHARED_LOCATIONS_SQL = """
SELECT latitude + 0.0 AS latitude, longitude + 0.0 AS longitude,
       count(DISTINCT station_id) AS station_ids, count(*) AS rows
FROM status_rows GROUP BY latitude + 0.0, longitude + 0.0 HAVING count(DISTINCT station_id) > 1
"""
# Bikes per location and hour over rows with a valid time, exact repeats once.
HOURLY_LOCATION_AVAILABILITY_SQL = f"""
WITH once AS (
  SELECT DISTINCT ON (source_offset, source_pos) latitude + 0.0 AS latitude, longitude + 0.0 AS longitude,
         make_timestamp(({instant_micros_sql('last_updated')} // 3600000000) * 3600000000) AS hour, bikes_available
  FROM status_rows WHERE {instant_micros_sql('last_updated')} IS NOT NULL
)
SELECT latitude, longitude, hour, count(*) AS observations, min(bikes_available) AS min_bikes,
       max(bikes_available) AS max_bikes, avg(bikes_available) AS avg_bikes
FROM once GROUP BY ALL
"""
# Current totals per feed over the newest row of each location.
FEED_AVAILABILITY_TOTALS_SQL = f"""
SELECT feed, count(*) AS locations, sum(bikes_available)::BIGINT AS bikes, sum(docks_available)::BIGINT AS docks,
       count(*) FILTER (WHERE is_renting) AS renting
FROM ({LATEST_PER_LOCATION_SQL}) GROUP BY feed
"""
# Exact distinct locations per feed (what the sketch estimates).
EXACT_DISTINCT_LOCATIONS_SQL = """
SELECT feed, count(*) AS rows, count(DISTINCT (latitude + 0.0, longitude + 0.0)) AS locations
FROM status_rows GROUP BY feed
"""

# Observations whose availability differs from the location's previous one.
LOCATION_CHANGE_LOG_SQL = f"""
WITH r AS (
  SELECT DISTINCT ON (source_offset, source_pos) latitude + 0.0 AS latitude, longitude + 0.0 AS longitude,
         {instant_micros_sql('last_updated')} AS t, source_offset, source_pos, station_id,
         bikes_available, docks_available, is_renting, is_returning
  FROM status_rows WHERE {instant_micros_sql('last_updated')} IS NOT NULL
),
l AS (
  SELECT *, lag(struct_pack(bikes_available, docks_available, is_renting, is_returning)) OVER (
           PARTITION BY latitude, longitude ORDER BY t, source_offset, source_pos) AS prev
  FROM r
)
SELECT latitude, longitude, make_timestamp(t) AS changed_at, station_id, bikes_available, docks_available,
       is_renting, is_returning, prev.bikes_available AS previous_bikes, prev.docks_available AS previous_docks
FROM l
WHERE prev IS NULL
   OR prev <> struct_pack(bikes_available, docks_available, is_renting, is_returning)
"""
