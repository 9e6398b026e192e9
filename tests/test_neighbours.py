"""Nearest positions, neighbours and the temperature map against brute force, also at the poles and the date line."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from strato.operators import neighbours, sphere
from strato.plans import jobs


def km(a, b) -> float:
    (la, oa), (lb, ob) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


SPECIAL = [(90.0, 0.0), (-90.0, 10.0), (0.0, 180.0), (0.0, -180.0), (0.0, 0.0), (0.0, 90.0), (89.9, 170.0), (10.0, 179.99), (10.0, -179.99)]


def _positions(n: int, seed: int) -> list[tuple]:
    r = random.Random(seed)
    crowd = [(48 + r.random() / 9, 11 + r.random() / 9) for _ in range(n // 2)]
    return sorted({*SPECIAL, *crowd, *((r.uniform(-90, 90), r.uniform(-180, 180)) for _ in range(n // 2))})


@pytest.mark.parametrize("n", [1, 300])
def test_nearest(spark, n):
    stored, points = _positions(n, 1)[-n:], _positions(200, 2)
    rows = spark.createDataFrame([(*p, i) for i, p in enumerate(stored)], "latitude double, longitude double, i long")
    found = sphere.nearest(spark.createDataFrame(points, "latitude double, longitude double"), rows).collect()
    assert len(found) == len(points)
    for r in found:
        here = (r.latitude, r.longitude)
        assert r.distance_km == pytest.approx(min(km(here, p) for p in stored), abs=1e-3)
        assert km(here, stored[r.found.i]) == pytest.approx(r.distance_km, abs=1e-3)
        assert here not in stored or r.distance_km == 0
    assert sphere.nearest(rows, rows.limit(0)).collect() == []


def test_neighbour_means(spark):
    r, hours = random.Random(3), [dt.datetime(2025, 3, 1, h) for h in range(2)]
    rows = [(*p, h, float(r.randrange(40))) for p in _positions(300, 4) for h in hours if r.random() < 0.8]
    table = spark.createDataFrame(rows, "latitude double, longitude double, hour timestamp, t double")
    found = {tuple(x[:3]): (x.neighbours, x.neighbour_mean) for x in sphere.neighbour_means(table, "hour", "t", 300).collect()}
    expected = {}
    for a in rows:
        near = [b[3] for b in rows if b[2] == a[2] and b is not a and km(a[:2], b[:2]) <= 300]
        if near:
            expected[a[:3]] = (len(near), pytest.approx(sum(near) / len(near)))
    assert found == expected


def test_temperature_map(spark):
    rows = [(*p, dt.date(2025, 3, 1), float(i % 50)) for i, p in enumerate(_positions(60, 5))]
    table = spark.createDataFrame(rows, "latitude double, longitude double, day date, t double")
    found = {(x.grid_lat, x.grid_lon): (x.positions, x.t) for x in sphere.weighted_grid(table, "day", "t", 1000, 5).collect()}
    expected = {}
    for lat in [x - 87.5 for x in range(0, 180, 5)]:
        for lon in [x - 177.5 for x in range(0, 360, 5)]:
            near = [(max(km((lat, lon), x[:2]), 1.0), x[3]) for x in rows if km((lat, lon), x[:2]) <= 1000]
            if near:
                weights = [1 / d**2 for d, _ in near]
                expected[lat, lon] = (len(near), pytest.approx(sum(w * t for w, (_, t) in zip(weights, near)) / sum(weights)))
    assert found == expected


def test_neighbours_are_not_gathered_in_the_driver(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 3, 4.0), (1.5, 2.0, 3, 5.0)], "latitude double, longitude double, hour long, t double").checkpoint()
    found = sphere.neighbour_means(rows, "hour", "t", 300)
    assert found.count() == 2
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().toString()


def test_places_get_the_latest_conditions_of_the_nearest_position(spark, data_dir):
    odd = f"{data_dir}/odd"
    feed = [r for r in jobs.clean_feed_with_metadata(spark, odd).collect() if r.latitude is not None and r.longitude is not None]
    latest = {}
    for r in feed:
        if abs(r.latitude) <= 90 and abs(r.longitude) <= 180:
            order = (r.event_time, r.msg_time, r.msg_partition, r.msg_offset)
            latest[r.latitude, r.longitude] = max(latest.get((r.latitude, r.longitude), (order, r)), (order, r), key=lambda x: x[0])
    found = jobs.nearest_conditions_per_place(spark, odd).collect()
    places = spark.read.parquet(f"{odd}/places.parquet").collect()
    assert sorted(r.place_id for r in found) == sorted(p.place_id for p in places)
    where = {p.place_id: (p.lat, p.lon) for p in places}
    for r in found:
        lat, lon = where[r.place_id]
        if lat is None or lon is None or not (abs(lat) <= 90 and abs(lon) <= 180):
            assert list(r)[1:] == [None] * 6
            continue
        distance = min(km((lat, lon), p) for p in latest)
        assert r.distance_km == pytest.approx(distance, abs=1e-3)
        values = [[x[c] for c in neighbours.CONDITIONS] for p, (_, x) in latest.items() if km((lat, lon), p) <= distance + 1e-3]
        assert [r[c] for c in neighbours.CONDITIONS] in values


def test_jobs_over_the_feed(spark, sf001):
    checked = jobs.neighbour_temperature_check(spark, sf001)
    assert checked.columns == ["latitude", "longitude", "hour_start", "temperature_c", "neighbours", "neighbour_mean_c"]
    assert checked.count() > 0
    days = jobs.daily_temperature_map(spark, sf001)
    assert days.columns == ["day", "grid_lat", "grid_lon", "positions", "temperature_c"] and days.filter("positions < 1").count() == 0
