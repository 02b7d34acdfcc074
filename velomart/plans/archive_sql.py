"""DuckDB statements of the archive jobs, for comparing results."""

from velomart.plans.mart_sql import CLASSIFIED_CTES, instant_rank_sql, normalized_time_sql

# The newest row per location from records without log positions; needs CLASSIFIED_CTES.
REPLAYED_MART_SQL = f"""
chosen AS (
  SELECT *, row_number() OVER (
    PARTITION BY latitude + 0.0, longitude + 0.0
    ORDER BY {instant_rank_sql('last_updated')} DESC, bikes_available DESC NULLS LAST, docks_available DESC NULLS LAST,
             is_renting DESC NULLS LAST, is_returning DESC NULLS LAST, station_id DESC NULLS LAST,
             name DESC NULLS LAST, last_updated DESC NULLS LAST) AS rn
  FROM status
)
SELECT bikes_available, docks_available, is_renting, is_returning, substr(last_updated, 1, 19) AS last_updated,
       station_id, name, latitude, longitude
FROM chosen WHERE rn = 1 AND {normalized_time_sql('last_updated')} <> ''
"""

ARCHIVE_REPLAY_WINDOW_SQL = f"""
WITH feed_messages AS (
  SELECT topic, encode(raw_payload) AS value, 0 AS "partition", row_number() OVER () AS "offset", NULL::TIMESTAMPTZ AS "timestamp"
  FROM archive_rows WHERE date BETWEEN '2024-06-07' AND '2024-06-10'
), {CLASSIFIED_CTES}, {REPLAYED_MART_SQL}
"""

COMPACT_ARCHIVE_SQL = "SELECT topic, date, raw_payload FROM archive_rows"

RECONCILE_ARCHIVE_SQL = """
WITH d AS (SELECT topic, sha256(decode(value)) AS payload_sha256, count(*) AS n FROM feed_messages GROUP BY ALL),
a AS (SELECT topic, sha256(raw_payload) AS payload_sha256, count(*) AS n FROM archive_rows GROUP BY ALL)
SELECT topic, payload_sha256, coalesce(d.n, 0) AS delivered, coalesce(a.n, 0) AS archived
FROM d FULL JOIN a USING (topic, payload_sha256)
WHERE coalesce(d.n, 0) <> coalesce(a.n, 0)
"""

REPAIR_ARCHIVE_SQL = """
WITH delivered AS (
  SELECT topic, decode(value) AS raw_payload, count(*) AS wanted FROM feed_messages GROUP BY ALL
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY topic, raw_payload ORDER BY date) AS i, count(*) OVER (PARTITION BY topic, raw_payload) AS held FROM archive_rows
)
SELECT n.topic, n.date, n.raw_payload FROM numbered n LEFT JOIN delivered d USING (topic, raw_payload) WHERE wanted IS NULL OR i <= wanted
UNION ALL
SELECT topic, '2024-06-17', raw_payload FROM (
  SELECT d.topic, d.raw_payload, unnest(range(wanted - coalesce(held, 0))) FROM delivered d
  LEFT JOIN (SELECT DISTINCT topic, raw_payload, held FROM numbered) h USING (topic, raw_payload) WHERE wanted > coalesce(held, 0)
)
"""
