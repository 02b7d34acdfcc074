"""DuckDB statement of exact weekly counts, with which the estimates are compared."""

from velomart.plans.timelines_sql import OBSERVED_SQL

EXACT_WEEKLY_LOCATIONS_SQL = OBSERVED_SQL + """, seen AS (
  SELECT DISTINCT feed, CAST(instant AS DATE) AS day, latitude + 0.0 AS latitude, longitude + 0.0 AS longitude FROM timed WHERE instant IS NOT NULL
)
SELECT d.feed, d.day, count(DISTINCT (s.latitude, s.longitude)) AS locations
FROM (SELECT DISTINCT feed, day FROM seen) d JOIN seen s ON s.feed = d.feed AND s.day BETWEEN d.day - 6 AND d.day GROUP BY d.feed, d.day
"""
