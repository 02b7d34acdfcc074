"""Every library job against its DuckDB statement, over the sf0.01 tables and the odd copy
(nulls, repeated rows, repeated keys)."""

import os
import time

import pytest
from pyspark.sql import functions as F

from support import assert_same, duck_rows
from velomart.plans import archive, archive_sql, availability, availability_sql, changes, changes_sql, mart, mart_sql, monitoring, monitoring_sql, responses, responses_sql
from velomart.plans import snapshots, snapshots_sql, status, status_sql, timelines, timelines_sql, topics, topics_sql

CASES = [
    (mart.station_mart, mart_sql.STATION_MART_SQL),
    (mart.mart_as_of, mart_sql.MART_AS_OF_SQL),
    (mart.empty_full_locations, mart_sql.EMPTY_FULL_LOCATIONS_SQL),
    (mart.mart_coverage, mart_sql.MART_COVERAGE_SQL),
    (topics.payload_lag, mart_sql.PAYLOAD_LAG_SQL),
    (topics.quarantine_bad_messages, mart_sql.QUARANTINE_SQL),
    (topics.decode_payload, topics_sql.DECODE_PAYLOAD_SQL),
    (topics.ingest_date, topics_sql.INGEST_DATE_SQL),
    (topics.envelope_metadata, topics_sql.ENVELOPE_METADATA_SQL),
    (topics.flatten_stations, mart_sql.FLATTEN_STATIONS_SQL),
    (topics.normalize_numeric_flags, mart_sql.NORMALIZE_NUMERIC_FLAGS_SQL),
    (topics.normalize_boolean_flags, mart_sql.NORMALIZE_BOOLEAN_FLAGS_SQL),
    (topics.union_feeds, mart_sql.UNION_FEEDS_SQL),
    (topics.epoch_to_iso, mart_sql.EPOCH_TO_ISO_SQL),
    (topics.station_history, mart_sql.STATION_HISTORY_SQL),
    (topics.duplicate_deliveries, topics_sql.DUPLICATE_DELIVERIES_SQL),
    (topics.late_records, topics_sql.LATE_RECORDS_SQL),
    (topics.feed_message_counts, topics_sql.FEED_MESSAGE_COUNTS_SQL),
    (status.latest_per_location, status_sql.LATEST_PER_LOCATION_SQL),
    (status.latest_per_station_id, status_sql.LATEST_PER_STATION_ID_SQL),
    (status.normalize_timestamp, status_sql.NORMALIZE_TIMESTAMP_SQL),
    (status.drop_bad_timestamps, status_sql.DROP_BAD_TIMESTAMPS_SQL),
    (status.rejected_timestamps, status_sql.REJECTED_TIMESTAMPS_SQL),
    (status.moved_station_ids, status_sql.MOVED_STATION_IDS_SQL),
    (status.shared_locations, status_sql.SHARED_LOCATIONS_SQL),
    (status.hourly_location_availability, status_sql.HOURLY_LOCATION_AVAILABILITY_SQL),
    (status.location_change_log, status_sql.LOCATION_CHANGE_LOG_SQL),
    (status.feed_availability_totals, status_sql.FEED_AVAILABILITY_TOTALS_SQL),
    (snapshots.availability_map, snapshots_sql.AVAILABILITY_MAP_SQL),
    (snapshots.mart_measures, snapshots_sql.MART_MEASURES_SQL),
    (snapshots.snapshot_typed_rejects, snapshots_sql.SNAPSHOT_TYPED_REJECTS_SQL),
    (snapshots.duplicate_station_ids, snapshots_sql.DUPLICATE_STATION_IDS_SQL),
    (snapshots.invalid_latitudes, snapshots_sql.INVALID_LATITUDES_SQL),
    (snapshots.invalid_longitudes, snapshots_sql.INVALID_LONGITUDES_SQL),
    (snapshots.is_empty, snapshots_sql.IS_EMPTY_SQL),
    (snapshots.content_report, snapshots_sql.CONTENT_REPORT_SQL),
    (snapshots.snapshot_progress, snapshots_sql.SNAPSHOT_PROGRESS_SQL),
    (monitoring.dataset_exists, monitoring_sql.DATASET_EXISTS_SQL),
    (monitoring.dataset_freshness, monitoring_sql.DATASET_FRESHNESS_SQL),
    (monitoring.quality_gate, monitoring_sql.QUALITY_GATE_SQL),
    (monitoring.validation_metric, monitoring_sql.VALIDATION_METRIC_SQL),
    (monitoring.archive_partition_report, monitoring_sql.ARCHIVE_PARTITION_REPORT_SQL),
    (responses.suppress_unchanged, responses_sql.SUPPRESS_UNCHANGED_SQL),
    (responses.feed_change_rate, responses_sql.FEED_CHANGE_RATE_SQL),
    (responses.wrap_envelope, responses_sql.WRAP_ENVELOPE_SQL),
    (responses.topic_sink, responses_sql.TOPIC_SINK_SQL),
    (responses.feed_poll_gaps, responses_sql.FEED_POLL_GAPS_SQL),
    (topics.feed_schema_report, topics_sql.FEED_SCHEMA_REPORT_SQL),
    (timelines.station_versions, timelines_sql.STATION_VERSIONS_SQL),
    (timelines.stockout_periods, timelines_sql.STOCKOUT_PERIODS_SQL),
    (availability.daily_availability_profile, availability_sql.DAILY_AVAILABILITY_PROFILE_SQL),
    (availability.feed_inventory_timeline, availability_sql.FEED_INVENTORY_TIMELINE_SQL),
    (availability.stockout_peaks, availability_sql.STOCKOUT_PEAKS_SQL),
    (availability.location_demand, availability_sql.LOCATION_DEMAND_SQL),
    (availability.status_at_reads, availability_sql.STATUS_AT_READS_SQL),
    (changes.snapshot_changes, changes_sql.SNAPSHOT_CHANGES_SQL),
    (archive.repair_archive, archive_sql.REPAIR_ARCHIVE_SQL),
    (archive.archive_replay_window, archive_sql.ARCHIVE_REPLAY_WINDOW_SQL),
    (archive.compact_archive, archive_sql.COMPACT_ARCHIVE_SQL),
    (archive.reconcile_archive, archive_sql.RECONCILE_ARCHIVE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_duckdb(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same(job(spark, tables), sql, tables)


def test_approx_distinct_locations(spark, sf001):
    got = {r["feed"]: (r["rows"], r["locations"]) for r in status.approx_distinct_locations(spark, sf001).collect()}
    _, exact = duck_rows(status_sql.EXACT_DISTINCT_LOCATIONS_SQL, sf001)
    assert len(got) == len(exact)
    for feed, rows, locations in exact:
        assert got[feed][0] == rows
        if locations < 100:
            assert got[feed][1] == locations
        else:
            assert abs(got[feed][1] - locations) <= 0.05 * locations


def test_approx_bikes_quantiles(spark, sf001):
    import math

    got = {r["feed"]: r for r in status.approx_bikes_quantiles(spark, sf001).collect()}
    _, rows = duck_rows("SELECT feed, list(bikes_available ORDER BY bikes_available) FROM status_rows GROUP BY feed", sf001)
    for feed, values in rows:
        n = len(values)
        assert got[feed]["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            first = values.index(got[feed][col]) + 1
            last = n - values[::-1].index(got[feed][col])
            assert first - 0.01 * n <= target <= last + 0.01 * n


def test_ingest_responses_publishes_suppressed_rows(spark, sf001):
    published = responses.ingest_responses(spark, sf001)
    _, kept = duck_rows(responses_sql.SUPPRESS_UNCHANGED_SQL, sf001)
    assert sorted((r["feed"], r["seq"]) for r in published.collect()) == sorted((f, s) for f, s, _, _ in kept)
    keys = [bytes(r["key"]) for r in published.collect()]
    assert len(set(keys)) == len(keys)
    first = published.collect()[0]
    assert bytes(first["value"]).decode().startswith('{"metadata": {"producer_id": "')


def test_stamp_metadata(spark, sf001):
    rows = responses.stamp_metadata(spark, sf001).collect()
    _, raw = duck_rows("SELECT count(*) FROM feed_responses", sf001)
    assert len(rows) == raw[0][0]
    assert len({r["message_id"] for r in rows}) == len(rows)
    assert all(r["size"] == -1 or r["size"] >= 0 for r in rows)
    _, producers = duck_rows("SELECT feed, producer_id FROM feeds", sf001)
    assert all(r["producer_id"] == dict(producers)[r["feed"]] for r in rows)
    assert len({r["ingestion_time"] for r in rows}) == 1 and abs(rows[0]["ingestion_time"] / 1000 - time.time()) < 600


def test_snapshot_sink_round_trip(spark, sf001):
    back = status.snapshot_sink(spark, sf001)
    latest = status.latest_per_location(spark, sf001)
    assert all(t == "string" for _, t in back.dtypes)
    # An empty text and NULL are both read back as NULL.
    texts = latest.select([F.nullif(F.col(c).cast("string"), F.lit("")).alias(c) for c in back.columns])
    assert back.exceptAll(texts).isEmpty() and texts.exceptAll(back).isEmpty()
