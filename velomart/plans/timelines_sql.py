"""DuckDB statements of the timeline jobs, for comparing results."""

OBSERVED_SQL = """
WITH timed AS (
  SELECT *, CASE WHEN regexp_full_match(last_updated, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?Z')
    THEN try_cast(left(last_updated, 19) AS TIMESTAMP)
      + to_microseconds(CAST(left(rpad(regexp_extract(last_updated, '\\.(\\d+)Z', 1), 6, '0'), 6) AS BIGINT)) END AS instant
  FROM status_rows
)"""

STATION_VERSIONS_SQL = OBSERVED_SQL + """, seen AS (
  SELECT station_id, name, latitude + 0.0 AS latitude, longitude + 0.0 AS longitude, instant FROM timed
  WHERE station_id IS NOT NULL AND instant IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, instant ORDER BY source_offset DESC, source_pos DESC) = 1
), compared AS (
  SELECT *, row_number() OVER w AS n, lag(name) OVER w AS n0, lag(latitude) OVER w AS lat0, lag(longitude) OVER w AS lon0
  FROM seen WINDOW w AS (PARTITION BY station_id ORDER BY instant)
)
SELECT station_id, name, latitude, longitude, instant AS valid_from,
  lead(instant) OVER (PARTITION BY station_id ORDER BY instant) AS valid_to
FROM compared
WHERE n = 1 OR name IS DISTINCT FROM n0 OR latitude <> lat0 OR longitude <> lon0
"""

STOCKOUT_PERIODS_SQL = OBSERVED_SQL + """, seen AS (
  SELECT latitude + 0.0 AS latitude, longitude + 0.0 AS longitude, bikes_available, docks_available, instant FROM timed
  WHERE instant IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY latitude + 0.0, longitude + 0.0, instant ORDER BY source_offset DESC, source_pos DESC) = 1
), numbered AS (
  SELECT *, row_number() OVER w AS n, lead(instant) OVER w AS following
  FROM seen WINDOW w AS (PARTITION BY latitude, longitude ORDER BY instant)
), kinds AS (
  SELECT *, 'empty' AS kind FROM numbered WHERE bikes_available = 0
  UNION ALL SELECT *, 'full' FROM numbered WHERE docks_available = 0
), runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY latitude, longitude, kind ORDER BY instant) AS run FROM kinds
)
SELECT latitude, longitude, kind, min(instant) AS started_at, nullif(arg_max(coalesce(following, 'infinity'), instant), 'infinity') AS ended_at,
  count(*) AS observations
FROM runs GROUP BY latitude, longitude, kind, run
"""
