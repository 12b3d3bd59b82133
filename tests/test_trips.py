"""Trip jobs against plain-Python aggregation of the same tables."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from sparkcalls.plans import trips as T
from tests import models
from tests.conftest import load_pandas
from tests.helpers import assert_rows_match, by_key, none_if_nan


@pytest.fixture(scope="module", params=["odd", "mid"])
def tables(request, odd_dir, mid_dir):
    return {"odd": odd_dir, "mid": mid_dir}[request.param]


def _trips(tables_dir):
    pdf = load_pandas(tables_dir, "trips")
    out = []
    for r in pdf.to_dict("records"):
        r = {k: none_if_nan(v) for k, v in r.items()}
        for k in ("pickup_zip", "dropoff_zip"):
            if r[k] is not None:
                r[k] = int(r[k])
        if r["tpep_dropoff_datetime"] is not None and str(r["tpep_dropoff_datetime"]) == "NaT":
            r["tpep_dropoff_datetime"] = None
        out.append(r)
    return out


def _minutes(r):
    if r["tpep_dropoff_datetime"] is None:
        return None
    micros = (r["tpep_dropoff_datetime"].value - r["tpep_pickup_datetime"].value) // 1000
    return micros / 1e6 / 60.0


def test_distance_by_zip_and_function(spark, tables):
    acc = defaultdict(lambda: [0, 0.0, 0])
    for r in _trips(tables):
        z = r["pickup_zip"]
        if z is None:
            continue
        a = acc[z]
        a[0] += 1
        if r["trip_distance"] is not None:
            a[1] += r["trip_distance"]
            a[2] += 1
    want = {(z,): {"trips": a[0], "mean_distance": a[1] / a[2] if a[2] else None} for z, a in acc.items()}
    assert_rows_match(by_key(T.mean_distance_by_zip(spark, tables).collect(), ["pickup_zip"]), want, ["trips", "mean_distance"])
    fares = by_key(T.fare_by_zip(spark, tables).collect(), ["pickup_zip"])
    assert_rows_match(
        fares, {k: {"estimated_fare": models.fare(v["mean_distance"], 20.0)} for k, v in want.items()}, ["estimated_fare"]
    )
    one = T.mean_distance_for_zip(spark, tables, 10001).first()["mean_distance"]
    assert (one is None and want.get((10001,), {}).get("mean_distance") is None) or math.isclose(one, want[(10001,)]["mean_distance"])
    sql = spark.sql("SELECT mean_distance(10001) AS m").first()["m"]
    assert (sql is None and one is None) or math.isclose(sql, one)
    assert spark.sql("SELECT mean_distance(-5) AS m").first()["m"] is None


def test_fare_estimate_rows_and_function(spark, tables):
    rows = _trips(tables)
    got = T.trip_fare_estimate(spark, tables).collect()
    assert len(got) == len(rows)
    want = sorted((str(models.fare(r["trip_distance"], _minutes(r))), str(_minutes(r))) for r in rows)
    have = sorted((str(g["estimated_fare"]), str(g["minutes"])) for g in got)
    for (wf, wm), (hf, hm) in zip(want, have):
        if wf == "None":
            assert hf == "None"
        else:
            assert math.isclose(float(wf), float(hf), rel_tol=1e-9, abs_tol=1e-9)
    assert spark.sql("SELECT estimate_fare(minutes => 20, miles => 7) AS f").first()["f"] == 30.5
    assert spark.sql("SELECT estimate_fare(20, 7) AS f").first()["f"] == 56.5


def test_error_by_zip_and_fit(spark, tables):
    acc = defaultdict(list)
    xs = []
    for r in _trips(tables):
        m = _minutes(r)
        if r["pickup_zip"] is not None and r["trip_distance"] is not None and r["fare_amount"] is not None and m is not None:
            acc[r["pickup_zip"]].append(r["fare_amount"] - models.fare(r["trip_distance"], m))
        if r["trip_distance"] is not None and r["trip_distance"] >= 0 and r["fare_amount"] is not None and m is not None and m >= 0:
            xs.append((r["trip_distance"], m, r["fare_amount"]))
    want = {(z,): {"trips": len(d), "mean_diff": sum(d) / len(d), "mean_abs_diff": sum(abs(x) for x in d) / len(d)} for z, d in acc.items()}
    got = by_key(T.fare_estimate_error_by_zip(spark, tables).collect(), ["pickup_zip"])
    assert set(got) == set(want)
    for k, w in want.items():
        for c in ("mean_diff", "mean_abs_diff"):
            assert math.isclose(got[k][c], w[c], rel_tol=1e-7, abs_tol=1e-7)
        assert got[k]["trips"] == w["trips"]
    import numpy as np

    a = np.array([[1.0, x1, x2] for x1, x2, _ in xs])
    y = np.array([v for *_, v in xs])
    coef, *_ = np.linalg.lstsq(a, y, rcond=None)
    rmse = float(np.sqrt(np.mean((y - a @ coef) ** 2)))
    fit = T.fare_rate_fit(spark, tables).first()
    assert fit["rows"] == len(xs)
    assert fit["base"] == pytest.approx(coef[0], rel=1e-6, abs=1e-6)
    assert fit["per_mile"] == pytest.approx(coef[1], rel=1e-6, abs=1e-6)
    assert fit["per_minute"] == pytest.approx(coef[2], rel=1e-6, abs=1e-6)
    assert fit["rmse"] == pytest.approx(rmse, rel=1e-6)


def test_daily_rolling_and_top(spark, tables):
    daily = defaultdict(lambda: [0, 0.0, 0])
    pairs = defaultdict(int)
    per_zip = defaultdict(int)
    for r in _trips(tables):
        z = r["pickup_zip"]
        if z is None:
            continue
        per_zip[z] += 1
        if r["dropoff_zip"] is not None:
            pairs[(z, r["dropoff_zip"])] += 1
        d = r["tpep_pickup_datetime"].tz_convert("UTC").date()
        a = daily[(z, d)]
        a[0] += 1
        if r["trip_distance"] is not None:
            a[1] += r["trip_distance"]
            a[2] += 1
    want = {k: {"trips": a[0], "mean_distance": a[1] / a[2] if a[2] else None} for k, a in daily.items()}
    assert_rows_match(by_key(T.zip_daily_distance(spark, tables).collect(), ["pickup_zip", "pickup_date"]), want, ["trips", "mean_distance"])
    roll = {}
    for (z, d) in daily:
        win = [daily[(z, d - timedelta(days=i))] for i in range(7) if (z, d - timedelta(days=i)) in daily]
        n = sum(a[2] for a in win)
        roll[(z, d)] = {"rolling_trips": sum(a[0] for a in win), "rolling_mean_distance": sum(a[1] for a in win) / n if n else None}
    assert_rows_match(
        by_key(T.zip_distance_rolling_7d(spark, tables).collect(), ["pickup_zip", "pickup_date"]),
        roll,
        ["rolling_trips", "rolling_mean_distance"],
    )
    top = [(r["rank"], r["pickup_zip"], r["trips"]) for r in T.top_pickup_zips(spark, tables).orderBy("rank").collect()]
    want_top = sorted(per_zip.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert top == [(i + 1, z, n) for i, (z, n) in enumerate(want_top)]
    tp = [(r["rank"], r["pickup_zip"], r["dropoff_zip"], r["trips"]) for r in T.top_zip_pairs(spark, tables).orderBy("rank").collect()]
    want_pairs = sorted(pairs.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:20]
    assert tp == [(i + 1, p, d, n) for i, ((p, d), n) in enumerate(want_pairs)]


def test_quantiles_within_rank_error(spark, tables):
    vals = defaultdict(list)
    for r in _trips(tables):
        if r["pickup_zip"] is not None and r["trip_distance"] is not None:
            vals[r["pickup_zip"]].append(r["trip_distance"])
    got = by_key(T.approx_distance_quantiles_by_zip(spark, tables).collect(), ["pickup_zip"])
    assert set(k[0] for k in got) == set(vals)
    for (z,), r in got.items():
        v = sorted(vals[z])
        n = len(v)
        assert r["trips"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            pos = [i + 1 for i, x in enumerate(v) if x == r[col]]
            assert any(abs(p - q * n) <= 0.01 * n + 1 for p in pos), (z, col)


def test_validation_split(spark, tables, scratch):
    rows = _trips(tables)

    def err(r):
        if r["trip_distance"] is None:
            return "missing_distance"
        if r["trip_distance"] < 0:
            return "negative_distance"
        if r["tpep_dropoff_datetime"] is None:
            return "missing_dropoff"
        if r["tpep_dropoff_datetime"] < r["tpep_pickup_datetime"]:
            return "negative_duration"
        return None

    got = T.trip_validation(spark, tables, output_dir=scratch + "/trips")
    assert sorted(str(g["error"]) for g in got.collect()) == sorted(str(err(r)) for r in rows)
    from sparkcalls.operators.sinks import SplitTables

    split = SplitTables(scratch + "/trips")
    assert split.clean(spark).where("error IS NOT NULL").count() == 0
    assert split.quarantine(spark).where("error IS NULL").count() == 0
    assert split.clean(spark).count() + split.quarantine(spark).count() == len(rows)
