"""The nearest-point search against comparing all pairs, on places made up for the test."""

import math
import random

import pytest

from velomart.operators.nearest import nearest_points
from velomart.plans import mart
from velomart.schemas import STATUS_COLUMNS


def metres(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000.0 * math.asin(math.sqrt(min(half, 1.0)))


def places(rng, n):
    """Anywhere, in crowded towns, around the 180th meridian and the poles, and at round coordinates."""
    towns = [(48.1, 11.5), (-17.8, 179.999), (-17.8, -179.999), (89.99, 0.0), (-90.0, 77.0), (0.0, 0.0)]
    near = [(lat + rng.gauss(0, 0.01), lon + rng.gauss(0, 0.01)) for lat, lon in rng.choices(towns, k=n)]
    wide = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(n // 4)]
    return [(max(-90.0, min(90.0, a)), max(-180.0, min(180.0, b))) for a, b in near + wide] + towns


@pytest.mark.parametrize("searches,points", [(300, 400), (50, 1), (1, 800)])
def test_equals_comparing_all_pairs(spark, searches, points):
    rng = random.Random(searches)
    wanted, given = places(rng, searches), places(rng, points) if points > 1 else [(10.0, 20.0)]
    make = lambda rows: spark.createDataFrame([(a, b, i) for i, (a, b) in enumerate(rows)], "latitude double, longitude double, i int")
    found = nearest_points(make(wanted), make(given + given[:5])).collect()
    assert {(r.latitude, r.longitude) for r in found} == set(wanted) and len(found) == len(set(wanted))
    for r in found:
        best = min(metres((r.latitude, r.longitude), p) for p in given)
        assert abs(r.distance_m - best) <= 1e-6 + 1e-9 * best
        assert (given + given[:5])[r.near.i] == (r.near.latitude, r.near.longitude)


@pytest.mark.parametrize("bikes", [0, 4])
def test_nearest_available_bikes(spark, monkeypatch, bikes):
    rows = [(0, 5, True, True, "t", "a", "A", 1.0, 2.0), (bikes, 5, True, True, "t", "b", None, 1.0, 3.0), (9, 5, True, True, "t", "c", "C", 91.0, 2.0)]
    made = spark.createDataFrame(rows, "bikes_available int, docks_available int, is_renting boolean, is_returning boolean, last_updated string, "
                                       "station_id string, name string, latitude double, longitude double").select(*STATUS_COLUMNS)
    monkeypatch.setattr(mart, "station_mart_rows", lambda *_: made)
    found = {r.station_id: (r.name, r.near_latitude, r.near_longitude, r.near_bikes) for r in mart.nearest_available_bikes(spark, "").collect()}
    assert found == ({"a": ("A", 1.0, 3.0, 4)} if bikes else {"a": ("A", None, None, None), "b": (None, None, None, None)})
