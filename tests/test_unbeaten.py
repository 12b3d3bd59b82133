"""Rows that none beats, against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from sparkcalls.operators.unbeaten import unbeaten

SCHEMA = "id long, kind string, price double, rating double, reviews long"


def beats(a, b):
    return a[1] == b[1] and a[2] <= b[2] and a[3] >= b[3] and a[4] >= b[4] and a[2:] != b[2:]


def found(spark, rows):
    return sorted(r["id"] for r in unbeaten(spark.createDataFrame(rows, SCHEMA), "kind", "price", "rating", "reviews").collect())


@pytest.mark.parametrize("spread", [5, 40, 10_000])
def test_unbeaten_rows_match_brute_force(spark, spread):
    rng = random.Random(spread)
    rows = []
    for i in range(1200):
        price, rating = rng.randrange(spread), rng.randrange(spread)
        # In the kind "trade", more reviews always cost price or rating, so most rows stay.
        kind = rng.choice(["trade", "any", "any"])
        reviews = price - rating + spread if kind == "trade" else rng.randrange(spread)
        rows.append((i, kind, float(price), rating / 2, reviews))
    rows += [(2000 + r[0], *r[1:]) for r in rows[:100]]
    want = sorted(r[0] for r in rows if not any(beats(o, r) for o in rows))
    assert len(want) > 3 and found(spark, rows) == want


def test_missing_measures_take_no_part(spark):
    rows = [(1, "a", 5.0, 4.0, 10), (2, "a", None, 5.0, 99), (3, "a", 1.0, float("nan"), 99), (4, None, 1.0, 5.0, 99), (5, "a", 5.0, 4.0, 10), (6, "a", 6.0, 4.0, 10)]
    assert found(spark, rows) == [1, 5]
    assert found(spark, []) == []
