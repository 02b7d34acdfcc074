"""DuckDB statements of the monitoring jobs (now = 2024-06-17T00:00:00Z), used by the tests."""

from __future__ import annotations

from velomart.plans.snapshots_sql import CONTENT_REPORT_SQL

_NOW = "TIMESTAMPTZ '2024-06-17 00:00:00+00'"
_DATA = "NOT (regexp_extract(path, '[^/]*$') LIKE '\\_%' ESCAPE '\\' OR regexp_extract(path, '[^/]*$') LIKE '.%')"

DATASET_EXISTS_SQL = f"""
SELECT e.dataset, coalesce(p.present, false) AS present
FROM (SELECT DISTINCT dataset FROM expected_outputs) e
LEFT JOIN (SELECT DISTINCT dataset, true AS present FROM file_listing WHERE {_DATA}) p USING (dataset)
"""

DATASET_FRESHNESS_SQL = f"""
SELECT dataset, max(modification_time) AS newest,
       ((epoch_us({_NOW}) - epoch_us(max(modification_time))) // 60000000)::BIGINT AS age_minutes,
       ((epoch_us({_NOW}) - epoch_us(max(modification_time))) // 60000000) > 5 AS stale
FROM file_listing WHERE {_DATA} GROUP BY dataset
"""

QUALITY_GATE_SQL = f"""
WITH ex AS ({DATASET_EXISTS_SQL}), fr AS ({DATASET_FRESHNESS_SQL}), cr AS ({CONTENT_REPORT_SQL}),
g AS (
  SELECT ex.dataset,
    CASE WHEN NOT ex.present THEN 'missing' WHEN coalesce(fr.stale, false) THEN 'stale'
         WHEN NOT coalesce(cr.is_valid, false) THEN 'bad_content' END AS reason
  FROM ex LEFT JOIN fr USING (dataset) LEFT JOIN cr USING (dataset)
)
SELECT dataset, reason IS NULL AS passed, reason FROM g
"""

VALIDATION_METRIC_SQL = f"""
SELECT dataset, {_NOW} AS checked_at, 'output-file-validation-failed' AS metric,
       CASE WHEN passed THEN 0 ELSE 1 END::INTEGER AS value
FROM ({QUALITY_GATE_SQL})
"""

ARCHIVE_PARTITION_REPORT_SQL = f"""
SELECT dataset,
       regexp_extract(dataset, '^/data/raw/([^/]+)/date=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})$', 1) AS topic,
       regexp_extract(dataset, '^/data/raw/([^/]+)/date=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})$', 2) AS date,
       count(*) FILTER (WHERE {_DATA}) AS files,
       coalesce(sum(size) FILTER (WHERE {_DATA}), 0)::BIGINT AS bytes,
       max(modification_time) FILTER (WHERE {_DATA}) AS newest
FROM file_listing
WHERE regexp_full_match(dataset, '/data/raw/([^/]+)/date=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})')
GROUP BY dataset
"""
