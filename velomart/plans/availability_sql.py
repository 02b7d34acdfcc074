"""DuckDB statements of the availability jobs, for comparing results."""

from velomart.plans.timelines_sql import OBSERVED_SQL

_SEEN = OBSERVED_SQL + """, seen AS (
  SELECT latitude + 0.0 AS latitude, longitude + 0.0 AS longitude, feed, bikes_available, docks_available, station_id, instant FROM timed
  WHERE instant IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY latitude + 0.0, longitude + 0.0, instant ORDER BY source_offset DESC, source_pos DESC) = 1
), spans AS (
  SELECT *, lead(instant) OVER w AS following, lag(bikes_available) OVER w AS bikes_before
  FROM seen WINDOW w AS (PARTITION BY latitude, longitude ORDER BY instant)
)"""

DAILY_AVAILABILITY_PROFILE_SQL = _SEEN + """, split AS (
  SELECT *, unnest(generate_series(date_trunc('hour', instant), date_trunc('hour', following), INTERVAL 1 HOUR)) AS h FROM spans WHERE following IS NOT NULL
), held AS (
  SELECT *, epoch_us(least(following, h + INTERVAL 1 HOUR)) - epoch_us(greatest(instant, h)) AS us FROM split
)
SELECT latitude, longitude, CAST(hour(h) AS INT) AS hour, sum(us) / 1e6 AS observed_s, coalesce(sum(us) FILTER (bikes_available = 0), 0) / 1e6 AS empty_s,
  coalesce(sum(us) FILTER (docks_available = 0), 0) / 1e6 AS full_s,
  coalesce(sum(us) FILTER (bikes_available <> 0 AND docks_available <> 0), 0) / 1e6 AS served_s
FROM held GROUP BY latitude, longitude, hour(h) HAVING sum(us) > 0
"""

FEED_INVENTORY_TIMELINE_SQL = _SEEN + """, moments AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-06-03', TIMESTAMP '2024-06-17', INTERVAL 1 HOUR)) AS moment
)
SELECT moment, feed, count(*) AS locations, sum(bikes_available) AS bikes, sum(docks_available) AS docks, count(*) FILTER (bikes_available = 0) AS empty
FROM moments JOIN spans ON instant <= moment AND (following IS NULL OR following > moment)
GROUP BY moment, feed
"""

LOCATION_DEMAND_SQL = _SEEN + """, hourly AS (
  SELECT latitude, longitude, date_trunc('hour', instant) AS h, sum(greatest(coalesce(bikes_before - bikes_available, 0), 0)) AS x
  FROM spans GROUP BY latitude, longitude, h
), bounds AS (
  SELECT latitude, longitude, min(h) AS first_hour, max(h) AS last_hour FROM hourly GROUP BY latitude, longitude
)
SELECT latitude, longitude, last_hour,
  sum(x * pow(0.8, date_diff('hour', h, last_hour)) * CASE WHEN h = first_hour THEN 1 ELSE 0.2 END) AS expected_taken
FROM hourly JOIN bounds USING (latitude, longitude) GROUP BY latitude, longitude, last_hour
"""

STOCKOUT_PEAKS_SQL = OBSERVED_SQL + """, seen AS (
  SELECT feed, latitude + 0.0 AS latitude, longitude + 0.0 AS longitude, bikes_available, docks_available, instant FROM timed
  WHERE instant IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY feed, latitude + 0.0, longitude + 0.0, instant ORDER BY source_offset DESC, source_pos DESC) = 1
), spans AS (
  SELECT *, lead(instant) OVER (PARTITION BY feed, latitude, longitude ORDER BY instant) AS following FROM seen
), kinds AS (
  SELECT feed, instant, following, 'empty' AS kind FROM spans WHERE bikes_available = 0
  UNION ALL SELECT feed, instant, following, 'full' FROM spans WHERE docks_available = 0
), steps AS (
  SELECT feed, kind, t, sum(step) AS step FROM (
    SELECT feed, kind, instant AS t, 1 AS step FROM kinds UNION ALL SELECT feed, kind, following, -1 FROM kinds WHERE following IS NOT NULL
  ) GROUP BY feed, kind, t HAVING sum(step) <> 0
), levels AS (
  SELECT *, sum(step) OVER w AS level, lead(t) OVER w AS following FROM steps WINDOW w AS (PARTITION BY feed, kind ORDER BY t)
)
SELECT feed, kind, CAST(level AS BIGINT) AS peak, t AS peak_from, following AS peak_until
FROM levels QUALIFY row_number() OVER (PARTITION BY feed, kind ORDER BY level DESC, t) = 1
"""

STATUS_AT_READS_SQL = _SEEN + """
SELECT read_at, latitude, longitude, feed, station_id, bikes_available, docks_available, instant AS observed_at
FROM (SELECT DISTINCT read_at FROM snapshot_rows) JOIN spans
  ON instant <= timezone('UTC', read_at) AND (following IS NULL OR following > timezone('UTC', read_at))
"""
