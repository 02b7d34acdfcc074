"""DuckDB statements of the snapshot jobs, used by the tests as an independent check."""

from __future__ import annotations

_CURRENT = """cur AS (
  SELECT s.* FROM snapshot_rows s
  JOIN (SELECT mart, max(read_at) AS m FROM snapshot_rows GROUP BY mart) l ON s.mart = l.mart AND s.read_at = l.m
)"""

_DEC = "'-?[0-9]+\\.[0-9]+'"


def _int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"


def _bool(c: str) -> str:
    return f"CASE lower({c}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def _ts(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S') END"
    )


def _dbl(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') OR {c} = 'NaN' "
        f"THEN TRY_CAST({c} AS DOUBLE) END"
    )


_TYPED = {
    "bikes_available": _int,
    "docks_available": _int,
    "is_renting": _bool,
    "is_returning": _bool,
    "last_updated": _ts,
    "latitude": _dbl,
    "longitude": _dbl,
}

_TYPED_SELECT = ", ".join(
    f"{_TYPED[c](c)} AS {c}" if c in _TYPED else c
    for c in ("bikes_available", "docks_available", "is_renting", "is_returning", "last_updated", "station_id",
              "name", "latitude", "longitude")
)

# The typed served rows of every mart's current snapshot.
SERVE_SNAPSHOT_TABLE_SQL = f"WITH {_CURRENT} SELECT mart, {_TYPED_SELECT} FROM cur"

AVAILABILITY_MAP_SQL = f"""
SELECT mart, latitude, longitude, name, bikes_available, date_trunc('second', last_updated) AS second,
       sum(docks_available)::BIGINT AS docks
FROM ({SERVE_SNAPSHOT_TABLE_SQL}) GROUP BY ALL
"""

MART_MEASURES_SQL = f"""
SELECT mart, year(last_updated)::INTEGER AS year, count(*) AS records, sum(bikes_available)::BIGINT AS bikes,
       sum(docks_available)::BIGINT AS docks, avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude
FROM ({SERVE_SNAPSHOT_TABLE_SQL}) GROUP BY ALL
"""

SNAPSHOT_TYPED_REJECTS_SQL = f"WITH {_CURRENT} " + " UNION ALL ".join(
    f"SELECT mart, station_id, '{c}' AS \"column\", {c} AS text FROM cur WHERE {c} IS NOT NULL AND ({f(c)}) IS NULL"
    for c, f in _TYPED.items()
)

DUPLICATE_STATION_IDS_SQL = """
SELECT mart, read_at, station_id, count(*) AS total FROM snapshot_rows
WHERE station_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def _invalid(c: str) -> str:
    return f"""
SELECT mart, read_at, count(*) FILTER (WHERE NOT coalesce(regexp_full_match({c}, {_DEC}), false)) AS invalid
FROM snapshot_rows GROUP BY ALL
"""


INVALID_LATITUDES_SQL = _invalid("latitude")
INVALID_LONGITUDES_SQL = _invalid("longitude")

IS_EMPTY_SQL = """
SELECT e.dataset, m.mart IS NULL AS is_empty
FROM (SELECT DISTINCT dataset FROM expected_outputs) e
LEFT JOIN (SELECT DISTINCT mart FROM snapshot_rows) m ON e.dataset = m.mart
"""

CONTENT_REPORT_SQL = f"""
WITH {_CURRENT},
per_id AS (
  SELECT mart, station_id, count(*) AS n,
         count(*) FILTER (WHERE NOT coalesce(regexp_full_match(latitude, {_DEC}), false)) AS bad_lat,
         count(*) FILTER (WHERE NOT coalesce(regexp_full_match(longitude, {_DEC}), false)) AS bad_lon
  FROM cur GROUP BY mart, station_id
),
rep AS (
  SELECT mart, sum(n)::BIGINT AS row_count,
         count(*) FILTER (WHERE station_id IS NOT NULL AND n > 1) AS duplicate_ids,
         sum(bad_lat)::BIGINT AS invalid_latitudes, sum(bad_lon)::BIGINT AS invalid_longitudes
  FROM per_id GROUP BY mart
)
SELECT e.dataset, coalesce(row_count, 0) AS row_count, coalesce(duplicate_ids, 0) AS duplicate_ids,
       coalesce(invalid_latitudes, 0) AS invalid_latitudes, coalesce(invalid_longitudes, 0) AS invalid_longitudes,
       coalesce(row_count, 0) > 0 AND coalesce(duplicate_ids, 0) = 0 AND coalesce(invalid_latitudes, 0) = 0
         AND coalesce(invalid_longitudes, 0) = 0 AS is_valid
FROM (SELECT DISTINCT dataset FROM expected_outputs) e LEFT JOIN rep ON e.dataset = rep.mart
"""

SNAPSHOT_PROGRESS_SQL = """
WITH reads AS (
  SELECT mart, read_at, dense_rank() OVER (PARTITION BY mart ORDER BY read_at DESC) AS r
  FROM (SELECT DISTINCT mart, read_at FROM snapshot_rows)
),
b AS (
  SELECT s.mart, s.latitude, s.longitude, max(s.last_updated) AS before_time
  FROM snapshot_rows s JOIN reads USING (mart, read_at) WHERE r = 2 GROUP BY ALL
),
a AS (
  SELECT s.mart, s.latitude, s.longitude, max(s.last_updated) AS after_time, true AS present
  FROM snapshot_rows s JOIN reads USING (mart, read_at) WHERE r = 1 GROUP BY ALL
)
SELECT b.mart, b.latitude, b.longitude, b.before_time, a.after_time,
       CASE WHEN a.present IS NULL THEN 'missing'
            WHEN b.before_time IS NOT NULL AND a.after_time IS NOT NULL AND a.after_time > b.before_time THEN 'advanced'
            ELSE 'stalled' END AS status
FROM b LEFT JOIN a ON b.mart = a.mart AND b.latitude IS NOT DISTINCT FROM a.latitude
                  AND b.longitude IS NOT DISTINCT FROM a.longitude
"""
