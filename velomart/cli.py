"""Run one job over a folder of tables.

    python -m velomart.cli JOB TABLES_DIR [--out PATH] [--enforce]

``--out`` writes the job's result as Parquet; without it the first rows are shown.
``--enforce`` (quality_gate) exits with status 1 when any expected dataset fails.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from velomart.plans import activity, archive, areas, availability, changes, mart, monitoring, responses, snapshots, status, timelines, topics
from velomart.session import configure_session
from velomart.sources.snapshots import declare_snapshot_table

JOBS = {
    "station_mart": mart.station_mart,
    "mart_as_of": mart.mart_as_of,
    "empty_full_locations": mart.empty_full_locations,
    "mart_coverage": mart.mart_coverage,
    "payload_lag": topics.payload_lag,
    "decode_payload": topics.decode_payload,
    "ingest_date": topics.ingest_date,
    "envelope_metadata": topics.envelope_metadata,
    "quarantine_bad_messages": topics.quarantine_bad_messages,
    "flatten_stations": topics.flatten_stations,
    "normalize_numeric_flags": topics.normalize_numeric_flags,
    "normalize_boolean_flags": topics.normalize_boolean_flags,
    "union_feeds": topics.union_feeds,
    "epoch_to_iso": topics.epoch_to_iso,
    "station_history": topics.station_history,
    "duplicate_deliveries": topics.duplicate_deliveries,
    "late_records": topics.late_records,
    "feed_message_counts": topics.feed_message_counts,
    "latest_per_location": status.latest_per_location,
    "latest_per_station_id": status.latest_per_station_id,
    "normalize_timestamp": status.normalize_timestamp,
    "drop_bad_timestamps": status.drop_bad_timestamps,
    "rejected_timestamps": status.rejected_timestamps,
    "moved_station_ids": status.moved_station_ids,
    "shared_locations": status.shared_locations,
    "hourly_location_availability": status.hourly_location_availability,
    "location_change_log": status.location_change_log,
    "approx_distinct_locations": status.approx_distinct_locations,
    "approx_bikes_quantiles": status.approx_bikes_quantiles,
    "feed_availability_totals": status.feed_availability_totals,
    "snapshot_sink": status.snapshot_sink,
    "availability_map": snapshots.availability_map,
    "mart_measures": snapshots.mart_measures,
    "snapshot_typed_rejects": snapshots.snapshot_typed_rejects,
    "duplicate_station_ids": snapshots.duplicate_station_ids,
    "invalid_latitudes": snapshots.invalid_latitudes,
    "invalid_longitudes": snapshots.invalid_longitudes,
    "is_empty": snapshots.is_empty,
    "content_report": snapshots.content_report,
    "snapshot_progress": snapshots.snapshot_progress,
    "dataset_exists": monitoring.dataset_exists,
    "dataset_freshness": monitoring.dataset_freshness,
    "quality_gate": monitoring.quality_gate,
    "validation_metric": monitoring.validation_metric,
    "archive_partition_report": monitoring.archive_partition_report,
    "suppress_unchanged": responses.suppress_unchanged,
    "feed_change_rate": responses.feed_change_rate,
    "stamp_metadata": responses.stamp_metadata,
    "wrap_envelope": responses.wrap_envelope,
    "topic_sink": responses.topic_sink,
    "ingest_responses": responses.ingest_responses,
    "feed_poll_gaps": responses.feed_poll_gaps,
    "feed_schema_report": topics.feed_schema_report,
    "nearest_available_bikes": mart.nearest_available_bikes,
    "station_versions": timelines.station_versions,
    "stockout_periods": timelines.stockout_periods,
    "daily_availability_profile": availability.daily_availability_profile,
    "feed_inventory_timeline": availability.feed_inventory_timeline,
    "stockout_peaks": availability.stockout_peaks,
    "location_demand": availability.location_demand,
    "status_at_reads": availability.status_at_reads,
    "history_by_area": areas.history_by_area,
    "weekly_active_locations": activity.weekly_active_locations,
    "snapshot_changes": changes.snapshot_changes,
    "archive_replay_window": archive.archive_replay_window,
    "compact_archive": archive.compact_archive,
    "reconcile_archive": archive.reconcile_archive,
    "repair_archive": archive.repair_archive,
    "check_mart_folders": monitoring.check_mart_folders,
}


# Jobs evaluated at an instant; on the command line it is the current time unless --now is given.
TIMED_JOBS = ("ingest_date", "dataset_freshness", "quality_gate", "validation_metric")


def check_folders(argv: list[str]) -> int:
    """Check published mart folders; exit status 1 when one fails."""
    parser = argparse.ArgumentParser(prog="velomart check_folders")
    parser.add_argument("folders", nargs="+")
    parser.add_argument("--now", help="evaluation instant; the current time by default")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("velomart-check_folders").config("spark.ui.enabled", "false")
    report = monitoring.gate_folders(configure_session(builder.getOrCreate()), args.folders, now=args.now)
    report.show(len(args.folders), truncate=False)
    try:
        monitoring.enforce(report)
    except monitoring.GateFailed as failed:
        print(failed, file=sys.stderr)
        return 1
    return 0


def declare_table(argv: list[str]) -> int:
    """Register the served table over published mart folders in the session's catalog and show its first rows."""
    parser = argparse.ArgumentParser(prog="velomart declare_table")
    parser.add_argument("name")
    parser.add_argument("location", help="folder with the mart folders")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("velomart-declare_table").config("spark.ui.enabled", "false")
    declare_snapshot_table(configure_session(builder.getOrCreate()), args.name, args.location, mart_prefix=args.location).show(20, truncate=False)
    return 0


COMMANDS = {"check_folders": check_folders, "declare_table": declare_table}


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] in COMMANDS:
        return COMMANDS[argv[0]](argv[1:])
    parser = argparse.ArgumentParser(prog="velomart", epilog="Also: velomart check_folders FOLDER... and velomart declare_table NAME LOCATION")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--enforce", action="store_true", help="exit 1 when the quality gate fails")
    parser.add_argument("--now", help="evaluation instant (ISO, e.g. 2024-06-17T00:00:00Z) for jobs that use one; "
                        "the current time by default")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"velomart-{args.job}").config("spark.ui.enabled", "false")
    spark = configure_session(builder.getOrCreate())
    timed = args.job in TIMED_JOBS
    result = JOBS[args.job](spark, args.tables_dir, now=args.now) if timed else JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    if args.enforce:
        try:
            gate = result if args.job == "quality_gate" else monitoring.quality_gate(spark, args.tables_dir, now=args.now)
            monitoring.enforce(gate)
        except monitoring.GateFailed as failed:
            print(failed, file=sys.stderr)
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
