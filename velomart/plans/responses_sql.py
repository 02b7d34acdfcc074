"""DuckDB statements of the producer jobs, used by the tests as an independent check."""

from __future__ import annotations

SUPPRESS_UNCHANGED_SQL = """
WITH r AS (SELECT DISTINCT feed, seq, fetched_at, body FROM feed_responses WHERE body IS NOT NULL),
l AS (SELECT *, lag(body) OVER (PARTITION BY feed ORDER BY seq) AS prev FROM r)
SELECT feed, seq, fetched_at, body FROM l WHERE body <> coalesce(prev, '')
"""

FEED_CHANGE_RATE_SQL = f"""
WITH p AS (SELECT feed, count(body) AS polls FROM feed_responses GROUP BY feed),
s AS (SELECT feed, count(*) AS published FROM ({SUPPRESS_UNCHANGED_SQL}) GROUP BY feed)
SELECT p.feed, p.polls, coalesce(s.published, 0)::BIGINT AS published,
       CASE WHEN p.polls > 0 THEN coalesce(s.published, 0) / p.polls END AS share
FROM p LEFT JOIN s USING (feed)
"""

_ENVELOPE = """
  '{"metadata": {"producer_id": "' || f.producer_id || '", "size": ' || coalesce(r.content_length, -1)::VARCHAR
  || ', "message_id": "' || r.feed || ':' || r.seq::VARCHAR || '", "ingestion_time": '
  || (epoch_us(r.fetched_at) // 1000)::VARCHAR || '}, "payload": ' || r.body || '}'
"""

WRAP_ENVELOPE_SQL = f"""
SELECT r.feed, r.seq, encode(r.feed || ':' || r.seq::VARCHAR) AS key, encode({_ENVELOPE}) AS value
FROM feed_responses r LEFT JOIN (SELECT feed, any_value(producer_id) AS producer_id FROM feeds GROUP BY feed) f
  USING (feed)
WHERE r.body IS NOT NULL
"""

TOPIC_SINK_SQL = f"""
SELECT f.topic, encode(r.feed || ':' || r.seq::VARCHAR) AS key, encode({_ENVELOPE}) AS value
FROM feed_responses r
JOIN (SELECT feed, any_value(producer_id) AS producer_id, any_value(topic) AS topic FROM feeds GROUP BY feed) f
  USING (feed)
WHERE r.body IS NOT NULL
"""

FEED_POLL_GAPS_SQL = """
WITH windows AS (SELECT DISTINCT window_id, feed, first_seq, last_seq FROM poll_windows),
slots AS (SELECT window_id, feed, unnest(range(first_seq, last_seq + 1)) AS seq FROM windows),
lost AS (
  SELECT window_id, seq, seq - row_number() OVER (PARTITION BY window_id ORDER BY seq) AS run
  FROM slots ANTI JOIN feed_responses USING (feed, seq)
),
runs AS (SELECT window_id, run, count(*) AS n FROM lost GROUP BY window_id, run),
gaps AS (SELECT window_id, sum(n)::BIGINT AS missing, max(n) AS longest_gap FROM runs GROUP BY window_id)
SELECT window_id, feed, greatest(last_seq - first_seq + 1, 0) AS slots,
  coalesce(missing, 0) AS missing, coalesce(longest_gap, 0) AS longest_gap
FROM windows LEFT JOIN gaps USING (window_id)
"""
