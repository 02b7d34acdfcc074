"""DuckDB statement of the marts' change feed, for comparing results."""

_CONTENT = "bikes_available, docks_available, is_renting, is_returning, last_updated, station_id, name, latitude, longitude"

SNAPSHOT_CHANGES_SQL = f"""
WITH numbered AS (
  SELECT mart, version, lag(version) OVER (PARTITION BY mart ORDER BY version) AS before, lead(version) OVER (PARTITION BY mart ORDER BY version) AS after
  FROM (SELECT DISTINCT mart, version FROM mart_versions)
), counts AS (
  SELECT mart, version, {_CONTENT}, count(*) AS n FROM mart_versions GROUP BY ALL
), now_and_before AS (
  SELECT mart, version, {_CONTENT}, n, 0 AS old FROM counts
  UNION ALL SELECT c.mart, v.version, {_CONTENT}, 0, n FROM counts c JOIN numbered v ON c.mart = v.mart AND c.version = v.before
)
SELECT mart, version, {_CONTENT}, CASE WHEN sum(n) > sum(old) THEN 'added' ELSE 'removed' END AS change, CAST(abs(sum(n) - sum(old)) AS BIGINT) AS copies
FROM now_and_before GROUP BY mart, version, {_CONTENT} HAVING sum(n) <> sum(old)
"""
