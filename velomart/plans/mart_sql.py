"""DuckDB statements of the mart jobs over the raw tables, used by the tests as an
independent check of the Spark plans.

They restate the rules directly in SQL: JSON is taken apart with DuckDB's JSON
functions, and the newest row comes from a ranking window rather than an aggregate.
Tables are referenced by name (``feed_messages``, ``feeds``, ``status_rows``).
"""

from __future__ import annotations


def instant_rank_sql(col: str) -> str:
    """Microseconds of a valid instant text, else the lowest BIGINT."""
    secs = f"try_strptime(substr({col}, 1, 19), '%Y-%m-%dT%H:%M:%S')"
    frac = f"CAST(rpad(coalesce(regexp_extract({col}, '\\.(\\d+)Z', 1), ''), 6, '0')[1:6] AS BIGINT)"
    return (
        f"(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?Z') "
        f"AND {secs} IS NOT NULL THEN epoch_us({secs}) + {frac} ELSE -9223372036854775808 END)"
    )


def instant_micros_sql(col: str) -> str:
    """Microseconds of a valid instant text, else NULL."""
    rank = instant_rank_sql(col)
    return f"(CASE WHEN {rank} = -9223372036854775808 THEN NULL ELSE {rank} END)"


def normalized_time_sql(col: str) -> str:
    """Second-precision text for exactly six fraction digits, else ''."""
    secs = f"try_strptime(substr({col}, 1, 19), '%Y-%m-%dT%H:%M:%S')"
    return (
        f"(CASE WHEN coalesce(regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{6}}Z'), false) "
        f"AND {secs} IS NOT NULL THEN substr({col}, 1, 19) ELSE '' END)"
    )


_NUMBER = "('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"


def _num(e: str, path: str) -> str:
    return f"TRY_CAST(json_extract_string({e}, '{path}') AS DOUBLE)"


def _not_number(e: str, path: str) -> str:
    return f"coalesce(json_type({e}, '{path}'), 'NULL') NOT IN {_NUMBER}"


def _not_boolean(e: str, path: str) -> str:
    return f"coalesce(json_type({e}, '{path}'), 'NULL') NOT IN ('NULL', 'BOOLEAN')"


def _overflow(e: str, path: str) -> str:
    return f"coalesce(trunc({_num(e, path)}) NOT BETWEEN -2147483648 AND 2147483647, false)"


# Records with their dialect, classification and station elements.
CLASSIFIED_CTES = f"""
records AS (
  SELECT m.topic, m."partition", m."offset", m."timestamp", decode(m.value) AS raw, r.dialect
  FROM feed_messages m
  LEFT JOIN (SELECT topic, any_value(dialect) AS dialect FROM feeds WHERE topic IS NOT NULL GROUP BY topic) r
    USING (topic)
),
valid AS (
  SELECT *, CASE WHEN coalesce(json_valid(raw), false) THEN json_type(raw) = 'OBJECT' ELSE false END AS is_object
  FROM records
),
parsed AS (
  SELECT *, CASE WHEN is_object THEN json_extract(raw, '$.payload.network.stations') END AS st
  FROM valid
),
elems AS (
  SELECT topic, "partition", "offset", "timestamp", dialect,
         unnest(range(json_array_length(st)::BIGINT)) AS pos,
         unnest(json_extract(st, '$[*]')) AS e
  FROM parsed WHERE CASE WHEN st IS NOT NULL THEN json_type(st) = 'ARRAY' ELSE false END
),
checks AS (
  SELECT topic, "partition", "offset",
    bool_or(coalesce(json_type(e, '$.extra'), 'MISSING') <> 'OBJECT') AS no_extra,
    bool_or({_not_number('e', '$.free_bikes')} OR {_not_number('e', '$.empty_slots')}
            OR {_not_number('e', '$.latitude')} OR {_not_number('e', '$.longitude')}
            OR CASE dialect
                 WHEN 'numeric' THEN {_not_number('e', '$.extra.renting')} OR {_not_number('e', '$.extra.returning')}
                 WHEN 'boolean' THEN {_not_boolean('e', '$.extra.bonus')} OR {_not_boolean('e', '$.extra.banking')}
                 ELSE false END) AS bad_type,
    bool_or({_overflow('e', '$.free_bikes')} OR {_overflow('e', '$.empty_slots')}) AS overflow
  FROM elems GROUP BY topic, "partition", "offset"
),
classified AS (
  SELECT p.topic, p."partition", p."offset", p."timestamp", p.dialect,
    CASE WHEN NOT p.is_object THEN 'corrupt'
         WHEN coalesce(json_type(p.st), 'MISSING') <> 'ARRAY' THEN 'no_stations'
         WHEN c.no_extra THEN 'no_extra'
         WHEN c.bad_type THEN 'bad_type'
         WHEN c.overflow THEN 'overflow' END AS reason
  FROM parsed p LEFT JOIN checks c USING (topic, "partition", "offset")
),
flat AS (
  SELECT e.topic, e."partition", e."offset", e."timestamp", e.pos::INTEGER AS pos, e.dialect, e.e
  FROM elems e JOIN classified c USING (topic, "partition", "offset")
  WHERE c.reason IS NULL
),
status AS (
  SELECT
    coalesce(trunc({_num('e', '$.free_bikes')})::INTEGER, 0) AS bikes_available,
    coalesce(trunc({_num('e', '$.empty_slots')})::INTEGER, 0) AS docks_available,
    CASE WHEN dialect = 'numeric' THEN coalesce({_num('e', '$.extra.renting')} = 1, false)
         ELSE coalesce(TRY_CAST(json_extract_string(e, '$.extra.bonus') AS BOOLEAN), false) END AS is_renting,
    CASE WHEN dialect = 'numeric' THEN coalesce({_num('e', '$.extra.returning')} = 1, false)
         ELSE coalesce(TRY_CAST(json_extract_string(e, '$.extra.banking') AS BOOLEAN), false) END AS is_returning,
    json_extract_string(e, '$.timestamp') AS last_updated,
    json_extract_string(e, '$.id') AS station_id,
    json_extract_string(e, '$.name') AS name,
    coalesce({_num('e', '$.latitude')}, 0.0) AS latitude,
    coalesce({_num('e', '$.longitude')}, 0.0) AS longitude,
    topic, "partition", "offset", pos, "timestamp", dialect,
    TRY_CAST(json_extract_string(e, '$.extra.last_updated') AS DOUBLE) AS epoch_last_updated
  FROM flat WHERE dialect IN ('numeric', 'boolean')
)"""

_STATUS9 = "bikes_available, docks_available, is_renting, is_returning, last_updated, station_id, name, latitude, longitude"


def mart_sql(where: str = "TRUE") -> str:
    """The published mart over the records that satisfy ``where`` (a filter on ``timestamp``)."""
    return f"""
WITH {CLASSIFIED_CTES},
chosen AS (
  SELECT *, row_number() OVER (
    PARTITION BY latitude + 0.0, longitude + 0.0
    ORDER BY {instant_rank_sql('last_updated')} DESC, "partition" DESC, "offset" DESC, pos DESC, topic DESC) AS rn
  FROM status WHERE {where}
)
SELECT bikes_available, docks_available, is_renting, is_returning, substr(last_updated, 1, 19) AS last_updated,
       station_id, name, latitude, longitude
FROM chosen WHERE rn = 1 AND {normalized_time_sql('last_updated')} <> ''
"""


# The flagship mart over every record.
STATION_MART_SQL = mart_sql()
# The mart as of 2024-06-10T00:00:00Z.
MART_AS_OF_SQL = mart_sql("\"timestamp\" < TIMESTAMPTZ '2024-06-10 00:00:00+00'")

# Bad records with their reason.
QUARANTINE_SQL = f"""
WITH {CLASSIFIED_CTES}
SELECT topic, "partition", "offset", reason FROM classified WHERE reason IS NOT NULL
"""

# One row per station of every good record, raw fields.
FLATTEN_STATIONS_SQL = f"""
WITH {CLASSIFIED_CTES}
SELECT topic, "partition", "offset", pos,
       json_extract_string(e, '$.id') AS station_id, json_extract_string(e, '$.name') AS name,
       json_extract_string(e, '$.timestamp') AS last_updated,
       {_num('e', '$.latitude')} AS latitude, {_num('e', '$.longitude')} AS longitude,
       {_num('e', '$.free_bikes')} AS free_bikes, {_num('e', '$.empty_slots')} AS empty_slots
FROM flat
"""


def _status_of(dialects: str) -> str:
    return f"""
WITH {CLASSIFIED_CTES}
SELECT {_STATUS9}, topic, "partition", "offset", pos FROM status WHERE dialect IN ({dialects})
"""


NORMALIZE_NUMERIC_FLAGS_SQL = _status_of("'numeric'")
NORMALIZE_BOOLEAN_FLAGS_SQL = _status_of("'boolean'")
UNION_FEEDS_SQL = _status_of("'numeric', 'boolean'")

# Every status row with the UTC date of its valid time.
STATION_HISTORY_SQL = f"""
WITH {CLASSIFIED_CTES}
SELECT {_STATUS9}, topic, "partition", "offset", pos,
       CAST(make_timestamp({instant_micros_sql('last_updated')}) AS DATE) AS event_date
FROM status
"""

# Epoch-second station times of numeric feeds as ISO text.
EPOCH_TO_ISO_SQL = f"""
WITH {CLASSIFIED_CTES}
SELECT topic, "partition", "offset", pos,
       CAST(trunc(epoch_last_updated) AS BIGINT) AS epoch_seconds,
       strftime(make_timestamp(CAST(trunc(epoch_last_updated) AS BIGINT) * 1000000), '%Y-%m-%dT%H:%M:%SZ') AS iso
FROM status WHERE dialect = 'numeric'
"""

# Mart locations with no bikes or no docks.
EMPTY_FULL_LOCATIONS_SQL = f"""
SELECT latitude, longitude, station_id, name, last_updated,
       CASE WHEN bikes_available = 0 AND docks_available = 0 THEN 'both'
            WHEN bikes_available = 0 THEN 'empty' ELSE 'full' END AS status
FROM ({STATION_MART_SQL}) m
WHERE bikes_available = 0 OR docks_available = 0
"""

# Per topic of the winning row: locations, published, lost to unformattable times.
MART_COVERAGE_SQL = f"""
WITH {CLASSIFIED_CTES},
chosen AS (
  SELECT *, row_number() OVER (
    PARTITION BY latitude + 0.0, longitude + 0.0
    ORDER BY {instant_rank_sql('last_updated')} DESC, "partition" DESC, "offset" DESC, pos DESC, topic DESC) AS rn
  FROM status
)
SELECT topic, count(*) AS locations,
       count(*) FILTER (WHERE {normalized_time_sql('last_updated')} <> '') AS published,
       count(*) FILTER (WHERE {normalized_time_sql('last_updated')} = '') AS rejected
FROM chosen WHERE rn = 1 GROUP BY topic
"""

# Per topic: records with a valid station time, those lagging over an hour, largest lag.
PAYLOAD_LAG_SQL = f"""
WITH {CLASSIFIED_CTES},
per_record AS (
  SELECT topic, "partition", "offset", "timestamp", max({instant_micros_sql('last_updated')}) AS newest
  FROM status GROUP BY topic, "partition", "offset", "timestamp"
)
SELECT topic, count(*) AS records,
       count(*) FILTER (WHERE (epoch_us("timestamp") - newest) // 1000 > 3600000) AS lagging_records,
       max((epoch_us("timestamp") - newest) // 1000) AS max_lag_ms
FROM per_record WHERE newest IS NOT NULL GROUP BY topic
"""
