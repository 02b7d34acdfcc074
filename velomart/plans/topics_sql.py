"""DuckDB statements of the record-level topic-log jobs, used by the tests as an independent check."""

from __future__ import annotations

DECODE_PAYLOAD_SQL = """SELECT topic, "partition", "offset", decode(value) AS raw_payload FROM feed_messages"""

INGEST_DATE_SQL = """
SELECT topic, "partition", "offset", decode(value) AS raw_payload, '2024-06-17' AS date FROM feed_messages
"""


def _meta_string(field: str) -> str:
    return f"json_extract_string(raw, '$.metadata.{field}')"


def _meta_long(field: str) -> str:
    return (
        f"CASE WHEN json_type(raw, '$.metadata.{field}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string(raw, '$.metadata.{field}') AS BIGINT) END"
    )


ENVELOPE_METADATA_SQL = f"""
WITH r AS (SELECT topic, "partition", "offset", decode(value) AS raw FROM feed_messages),
v AS (SELECT *, CASE WHEN coalesce(json_valid(raw), false) THEN json_type(raw) = 'OBJECT' ELSE false END AS ok FROM r)
SELECT topic, "partition", "offset",
  CASE WHEN ok THEN {_meta_string('producer_id')} END AS producer_id,
  CASE WHEN ok THEN {_meta_long('size')} END AS size,
  CASE WHEN ok THEN {_meta_string('message_id')} END AS message_id,
  CASE WHEN ok THEN {_meta_long('ingestion_time')} END AS ingestion_time
FROM v
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT topic, "partition", decode(key) AS message_id, count(*) AS deliveries, min("offset") AS first_offset,
       max("offset") AS last_offset, count(DISTINCT value) = 1 AS same_value
FROM feed_messages WHERE key IS NOT NULL GROUP BY topic, "partition", key HAVING count(*) > 1
"""

LATE_RECORDS_SQL = """
WITH p AS (
  SELECT topic, "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM feed_messages
)
SELECT topic, "partition", "offset", "timestamp", (epoch_us(prior) - epoch_us("timestamp")) // 1000 AS lateness_ms
FROM p WHERE "timestamp" < prior
"""

FEED_MESSAGE_COUNTS_SQL = """
SELECT topic, CAST(timezone('UTC', "timestamp") AS DATE) AS date, count(*) AS records,
       count(DISTINCT key) AS message_ids, coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes
FROM feed_messages GROUP BY ALL
"""

FEED_SCHEMA_REPORT_SQL = """
WITH docs AS (
  SELECT topic, "timestamp" AS ts, CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS doc FROM feed_messages
), stations AS (
  SELECT topic, ts, unnest(json_extract(doc, '$.payload.network.stations[*]')) AS station
  FROM docs WHERE json_type(doc, '$.payload.network.stations') = 'ARRAY'
), objects AS (
  SELECT topic, ts, '' AS prefix, station AS o FROM stations WHERE json_type(station) = 'OBJECT'
  UNION ALL SELECT topic, ts, 'extra.', station->'extra' FROM stations WHERE json_type(station, '$.extra') = 'OBJECT'
), fields AS (SELECT o.topic, o.ts, o.prefix || e.key AS field, e.type AS t FROM objects o, json_each(o.o) e)
SELECT topic, field, CASE WHEN t = 'VARCHAR' THEN 'string' WHEN t IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(t) ELSE 'number' END AS type,
  count(*) AS stations, min(ts) AS first_seen, max(ts) AS last_seen
FROM fields GROUP BY ALL
"""
