"""Time rules and the choice of the newest row per location."""

import datetime as dt
import random
import re

from velomart.functions.timestamps import epoch_to_iso, instant_micros, normalize_timestamp
from velomart.operators.latest import latest_per_key, publish_latest, rejected_timestamps

COLUMNS = (
    "bikes_available int, docks_available int, is_renting boolean, is_returning boolean, last_updated string, "
    "station_id string, name string, latitude double, longitude double, feed string, source_offset long, source_pos int"
)
P = "2024-03-04T"


def row(t, sid="a", lat=1.0, lon=2.0, off=0, pos=0, bikes=1):
    return (bikes, 2, True, True, t, sid, "n", lat, lon, "f", off, pos)


def latest(spark, rows):
    df = spark.createDataFrame(rows, COLUMNS)
    return latest_per_key(df, ("latitude", "longitude"), "last_updated", ("source_offset", "source_pos"))


def mart(spark, rows):
    return sorted(tuple(r) for r in publish_latest(latest(spark, rows)).collect())


def test_time_texts(spark):
    texts = [f"{P}05:06:07.890000Z", f"{P}05:06:07.8Z", f"{P}05:06:07Z", f"{P}05:06:07.123456789Z",
             "2024-02-30T00:00:00Z", f"{P}24:00:00Z", f"{P}23:59:60Z", f"{P}05:06:07.890000+00:00",
             "junk", "", None, f"{P}05:06:07.890000Z\n", "2024-03-04 05:06:07.890000Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(normalize_timestamp("t").alias("n"), instant_micros("t").alias("u")).collect()
    assert [r["n"] for r in got] == ["2024-03-04T05:06:07"] + [""] * 12
    base = 1709528767000000
    assert [r["u"] for r in got] == [base + 890000, base + 800000, base, base + 123456] + [None] * 9


def test_an_instant_is_matched_once_and_read_with_its_fraction(spark):
    base = 1709528767000000
    instants = {f"{P}05:06:07.000001Z": base + 1, f"{P}05:06:07.12Z": base + 120_000, f"{P}05:06:07.9999999Z": base + 999_999, "1969-12-31T23:59:59.25Z": -750_000}
    df = spark.createDataFrame([(t,) for t in instants], "t string").select("t", instant_micros("t").alias("u"))
    assert {r["t"]: r["u"] for r in df.collect()} == instants
    assert len(re.findall("rlike|regexp", df._jdf.queryExecution().analyzed().toString(), re.IGNORECASE)) == 1


def test_epoch_to_iso(spark):
    df = spark.createDataFrame([(1717372800,), (None,)], "s long")
    assert [r[0] for r in df.select(epoch_to_iso("s")).collect()] == ["2024-06-03T00:00:00Z", None]


def test_seconds_kept_as_text_not_rounded(spark):
    assert mart(spark, [row(f"{P}05:06:07.890000Z")])[0][4] == "2024-03-04T05:06:07"


def test_short_fraction_drops_location(spark):
    assert mart(spark, [row(f"{P}05:06:07.8Z")]) == []


def test_newest_wins_across_ids(spark):
    got = mart(spark, [row(f"{P}01:00:00.000000Z", "a"), row(f"{P}05:00:00.000000Z", "b")])
    assert [r[5] for r in got] == ["b"]


def test_both_coordinates_are_the_key(spark):
    assert len(mart(spark, [row(f"{P}01:00:00.000000Z", lon=1.0), row(f"{P}01:00:00.000000Z", lon=3.0)])) == 2


def test_tie_goes_to_later_offset(spark):
    got = mart(spark, [row(f"{P}01:00:00.000000Z", off=1, bikes=1), row(f"{P}01:00:00.000000Z", off=2, bikes=9)])
    assert got[0][0] == 9


def test_newest_short_fraction_does_not_fall_back(spark):
    rows = [row(f"{P}01:00:00.000000Z"), row(f"{P}05:00:00.8Z", off=1)]
    assert mart(spark, rows) == []
    lost = rejected_timestamps(latest(spark, rows)).collect()
    assert [tuple(r) for r in lost] == [(1.0, 2.0, "a", f"{P}05:00:00.8Z")]


def test_invalid_times_rank_lowest(spark):
    rows = [row(f"{P}01:00:00.000000Z", off=0), row("junk", off=5), row(None, off=6)]
    assert mart(spark, rows)[0][4] == "2024-03-04T01:00:00"


def test_instants_not_text(spark):
    rows = [row(f"{P}05:06:06.900000Z", off=2, bikes=1), row(f"{P}05:06:07Z", off=1, bikes=2)]
    winner = latest(spark, rows).collect()[0]
    assert winner["bikes_available"] == 2


def test_negative_zero_is_zero(spark):
    rows = [row(f"{P}01:00:00.000000Z", lat=-0.0, lon=0.0, bikes=1), row(f"{P}02:00:00.000000Z", lat=0.0, lon=-0.0, bikes=2)]
    assert len(latest(spark, rows).collect()) == 1


def test_order_and_partitioning_do_not_matter(spark):
    rnd = random.Random(7)
    times = [f"{P}0{h}:00:00.000000Z" for h in range(6)] + ["junk", None, f"{P}03:00:00.5Z"]
    rows = [row(rnd.choice(times), sid=str(rnd.randint(0, 3)), lat=float(rnd.randint(0, 4)), lon=1.0,
                off=rnd.randint(0, 3), pos=i, bikes=rnd.randint(0, 9)) for i in range(200)]
    rows += rows[:20]
    expected = sorted(tuple(r) for r in latest(spark, rows).collect())
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    df = spark.createDataFrame(shuffled, COLUMNS).repartition(7)
    got = latest_per_key(df, ("latitude", "longitude"), "last_updated", ("source_offset", "source_pos"))
    assert sorted(tuple(r) for r in got.collect()) == expected


def _py_instant(t):
    """Plain-Python restatement of the instant rule, in microseconds, or None."""
    if t is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z", t):
        return None
    try:
        whole = dt.datetime.strptime(t[:19], "%Y-%m-%dT%H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    digits = (t[20:-1] if len(t) > 20 else "") + "000000"
    return int(whole.timestamp()) * 1_000_000 + int(digits[:6])


def test_latest_and_publish_match_brute_force(spark):
    rnd = random.Random(17)
    shapes = [f"{P}0{h}:0{m}:00.{f:06d}Z" for h in range(3) for m in range(3) for f in (0, 123456)]
    shapes += [f"{P}01:00:00Z", f"{P}01:00:00.5Z", f"{P}01:00:00.123456789Z", f"{P}01:00:00.123456+00:00",
               "2024-02-30T00:00:00.000000Z", "junk", "", None]
    rows = [row(rnd.choice(shapes), sid=rnd.choice(["a", "b", None]), lat=rnd.choice([0.0, -0.0, 1.0, 2.5]),
                lon=rnd.choice([0.0, 1.0]), off=rnd.randint(0, 5), pos=rnd.randint(0, 2), bikes=rnd.randint(0, 9))
            for _ in range(400)]
    # rows equal in (source_offset, source_pos) are copies
    first = {}
    rows = [first.setdefault((r[10], r[11]), r) for r in rows]
    best = {}
    for r in rows:
        key = (r[7] + 0.0, r[8] + 0.0)
        rank = (_py_instant(r[4]) if _py_instant(r[4]) is not None else -(2**63), r[10], r[11])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    expected_latest = sorted(tuple(r) for _, r in best.values())
    got = latest(spark, rows)
    assert sorted(tuple(x + 0.0 if isinstance(x, float) else x for x in r) for r in got.collect()) == sorted(
        tuple(x + 0.0 if isinstance(x, float) else x for x in r) for r in expected_latest
    )
    six = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}Z")
    expected_mart = sorted(
        (r[0], r[1], r[2], r[3], r[4][:19], r[5], r[6], r[7] + 0.0, r[8] + 0.0)
        for r in expected_latest if r[4] is not None and six.fullmatch(r[4]) and _py_instant(r[4]) is not None
    )
    assert sorted(tuple(x + 0.0 if isinstance(x, float) else x for x in r) for r in publish_latest(got).collect()) == expected_mart
