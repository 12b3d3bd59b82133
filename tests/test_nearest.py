"""Nearest neighbours on a sphere against brute force."""

from __future__ import annotations

import math
import random

import pytest

from sparkcalls.operators import nearest


def km(a, b):
    (la, lo), (lb, lp) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_neighbours_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "PART", 40)
    monkeypatch.setattr(nearest, "STRETCH", 64)
    rng = random.Random(9)
    spots = [(52 + rng.gauss(0, 0.01), 13 + rng.gauss(0, 0.01)) for _ in range(250)]  # a city
    spots += [(rng.uniform(-20, -15), rng.choice([-1, 1]) * rng.uniform(179, 180)) for _ in range(60)]  # both sides of the 180th meridian
    spots += [(90.0, rng.uniform(-180, 180)) for _ in range(5)] + [(89.9, rng.uniform(-180, 180)) for _ in range(20)] + [(-90.0, 0.0), (0.0, 180.0), (0.0, -180.0)]
    spots += [(10.0, 10.0)] * 60 + [(10.0, 10.0001)] * 3  # one crowded place
    rows = [(i, "a" if i % 40 else "few", *p, float(i)) for i, p in enumerate(spots)] + [(9999, "alone", 1.0, 1.0, 5.0)]
    points = spark.createDataFrame(rows, "id long, kind string, lat double, lon double, price double")
    got = {r["id"]: r for r in nearest.nearest_neighbours(points, 10, "kind", "id", "lat", "lon", "price").collect()}
    assert len(got) == len(rows)
    for i, kind, lat, lon, price in rows:
        away = sorted((km((lat, lon), r[2:4]), r[0]) for r in rows if r[1] == kind and r[0] != i)[:10]
        near = got[i]["near"]
        assert [n["km"] for n in near] == pytest.approx([d for d, _ in away], abs=1e-6)
        assert all(n["value"] == n["id"] for n in near if kind != "alone")
        if (lat, lon) == (10.0, 10.0) and kind == "a":
            assert [n["id"] for n in near] == [j for _, j in away], "ties go to the lower id"


def test_no_points(spark):
    points = spark.createDataFrame([], "id long, kind string, lat double, lon double, price double")
    assert nearest.nearest_neighbours(points, 10, "kind", "id", "lat", "lon", "price").collect() == []
