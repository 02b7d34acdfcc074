"""Copies of marts that follow a change feed, and activity summaries taken in step by step."""

import pytest

from support import duck_rows
from velomart.plans import activity, activity_sql, changes
from velomart.schemas import STATUS_COLUMNS
from velomart.sources.tables import read_table


def test_a_copy_follows_in_steps_and_rewrites_only_changed_folders(spark, sf001, scratch):
    versions = read_table(spark, sf001, "mart_versions")
    feed = changes.version_changes(versions).cache()
    copy = f"{scratch}/copy"
    middle = versions.selectExpr("percentile(version, 0.5)").first()[0]
    changes.apply_changes(spark, copy, feed.where(feed.version <= middle))
    assert changes.copy_differences(changes.read_copy(spark, copy, feed), versions.where(versions.version <= middle)).isEmpty()

    def files():
        return {r.mart: r.file for r in changes.read_copy(spark, copy, feed).selectExpr("mart", "_metadata.file_path as file").distinct().collect()}

    before, one = files(), versions.where(versions.version > middle).first().mart
    changes.apply_changes(spark, copy, feed.where(feed.mart == one))
    after = files()
    assert after[one] != before.get(one)
    assert all(after[m] == before[m] for m in before if before[m].split("/")[-2] != after[one].split("/")[-2])
    for _ in range(2):  # applying the whole feed again changes nothing
        changes.apply_changes(spark, copy, feed)
        assert changes.copy_differences(changes.read_copy(spark, copy, feed), versions).isEmpty()


def test_a_repeated_and_a_null_row_are_told_apart(spark):
    row = lambda version, name: ("m", version, *(name if c == "name" else "1" for c in STATUS_COLUMNS))
    rows = [row(1, None), row(1, None), row(1, ""), row(4, None), row(4, ""), row(4, "x")]
    made = spark.createDataFrame(rows, "mart string, version long, " + ", ".join(f"{c} string" for c in STATUS_COLUMNS))
    found = {(r.version, r.name, r.change, r.copies) for r in changes.version_changes(made).collect()}
    assert found == {(1, None, "added", 2), (1, "", "added", 1), (4, None, "removed", 1), (4, "x", "added", 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_weekly_active_locations(spark, data_root, scratch, folder):
    tables = f"{data_root}/{folder}"
    status = read_table(spark, tables, "status_rows")
    for part in (status.where("source_offset % 3 = 1"), status.where("source_offset % 3 != 1"), status.limit(50)):
        activity.add_activity(part, f"{scratch}/summaries")
    found = {(r.feed, r.day): r.locations for r in activity.active_locations(spark, f"{scratch}/summaries").collect()}
    _, exact = duck_rows(activity_sql.EXACT_WEEKLY_LOCATIONS_SQL, tables)
    assert len(found) == len(exact)
    for feed, day, locations in exact:
        assert abs(found[feed, day] - locations) <= (0 if locations < 100 else 0.05 * locations)
