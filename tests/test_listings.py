"""Listings jobs against plain-Python aggregation of the same tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from sparkcalls.plans import listings as L
from tests.conftest import load_pandas
from tests.helpers import assert_rows_match, by_key, none_if_nan
from tests import models


@pytest.fixture(scope="module", params=["odd", "mid"])
def tables(request, odd_dir, mid_dir):
    return {"odd": odd_dir, "mid": mid_dir}[request.param]


def _rows(tables_dir):
    pdf = load_pandas(tables_dir, "listings")
    return [{k: none_if_nan(v) for k, v in r.items()} for r in pdf.to_dict("records")]


def test_price_parse_rows(spark, tables):
    got = L.listing_price_parse(spark, tables).collect()
    rows = _rows(tables)
    assert len(got) == len(rows)
    want = sorted((r["id"], str(r["price"]), models.price_value(r["price"]), models.price_usable(r["price"])) for r in rows)
    have = sorted((g["id"], str(g["price"]), g["price_value"], g["usable"]) for g in got)
    assert have == want


def test_mean_price_by_area_and_function(spark, tables):
    sums = defaultdict(lambda: [0.0, 0])
    seen = set()
    for r in _rows(tables):
        a = r["neighbourhood_cleansed"]
        if a is None:
            continue
        seen.add(a)
        v = models.price_value(r["price"])
        if v is not None:
            sums[a][0] += v
            sums[a][1] += 1
    want = {(a,): {"mean_price": (sums[a][0] / sums[a][1]) if sums[a][1] else None} for a in seen}
    got = by_key(L.mean_price_by_area(spark, tables).collect(), ["neighbourhood_cleansed"])
    assert_rows_match(got, want, ["mean_price"])
    L.register_listing_functions(spark, L.read_listings(spark, tables))
    area = max(seen, key=lambda a: sums[a][1])
    one = spark.sql("SELECT mean_price(:a) AS m", args={"a": area}).first()["m"]
    assert abs(one - want[(area,)]["mean_price"]) < 1e-9
    assert L.mean_price(L.read_listings(spark, tables), area).first()[0] == pytest.approx(one)
    assert spark.sql("SELECT mean_price('no such area') AS m").first()["m"] is None


def test_counts_by_area_kind_and_function(spark, tables):
    counts = defaultdict(int)
    for r in _rows(tables):
        if r["neighbourhood_cleansed"] is not None and r["room_type"] is not None:
            counts[(r["neighbourhood_cleansed"], r["room_type"])] += 1
    got = by_key(L.listing_count_by_area_kind(spark, tables).collect(), ["neighbourhood_cleansed", "room_type"])
    assert_rows_match(got, {k: {"n": v} for k, v in counts.items()}, ["n"])
    L.register_listing_functions(spark, L.read_listings(spark, tables))
    (a, k), n = max(counts.items(), key=lambda kv: kv[1])
    assert spark.sql("SELECT listing_count(kind => :k, area => :a) AS n", args={"a": a, "k": k}).first()["n"] == n
    assert spark.sql("SELECT listing_count(:a, NULL) AS n", args={"a": a}).first()["n"] == 0
    shares = by_key(L.room_type_share_by_area(spark, tables).collect(), ["neighbourhood_cleansed", "room_type"])
    totals = defaultdict(int)
    for (area, _), v in counts.items():
        totals[area] += v
    assert_rows_match(shares, {k: {"share": v / totals[k[0]]} for k, v in counts.items()}, ["share"])


def test_area_report_and_quality(spark, tables):
    acc = defaultdict(lambda: {"rows": 0, "ids": set(), "vals": []})
    quality = defaultdict(lambda: [0, 0, 0, 0])
    for r in _rows(tables):
        a = r["neighbourhood_cleansed"]
        v = models.price_value(r["price"])
        q = quality[a]
        if r["price"] is None:
            q[0] += 1
        elif not models.price_usable(r["price"]):
            q[1] += 1
        elif v is None:
            q[2] += 1
        else:
            q[3] += 1
        if a is None:
            continue
        acc[a]["rows"] += 1
        acc[a]["ids"].add(r["id"])
        if v is not None:
            acc[a]["vals"].append(v)
    want = {
        (a,): {
            "rows": s["rows"],
            "listings": len(s["ids"]),
            "priced_rows": len(s["vals"]),
            "mean_price": sum(s["vals"]) / len(s["vals"]) if s["vals"] else None,
            "min_price": min(s["vals"]) if s["vals"] else None,
            "max_price": max(s["vals"]) if s["vals"] else None,
        }
        for a, s in acc.items()
    }
    got = by_key(L.area_listing_report(spark, tables).collect(), ["neighbourhood_cleansed"])
    assert_rows_match(got, want, ["rows", "listings", "priced_rows", "mean_price", "min_price", "max_price"])
    gq = by_key(L.price_text_quality(spark, tables).collect(), ["neighbourhood_cleansed"])
    wq = {(a,): dict(zip(["null_price", "no_digits", "unparseable", "usable"], q), rows=sum(q)) for a, q in quality.items()}
    assert_rows_match(gq, wq, ["rows", "null_price", "no_digits", "unparseable", "usable"])


def test_approximate_median_and_distinct(spark, tables):
    vals = defaultdict(list)
    ids = defaultdict(set)
    rows = defaultdict(int)
    for r in _rows(tables):
        a = r["neighbourhood_cleansed"]
        if a is None:
            continue
        rows[a] += 1
        ids[a].add(r["id"])
        v = models.price_value(r["price"])
        if v is not None:
            vals[a].append(v)
    med = by_key(L.approx_median_price_by_area(spark, tables).collect(), ["neighbourhood_cleansed"])
    assert set(k[0] for k in med) == set(vals)
    for (a,), r in med.items():
        v = sorted(vals[a])
        n = len(v)
        assert r["priced_rows"] == n
        positions = [i + 1 for i, x in enumerate(v) if x == r["median_price"]]
        assert any(abs(p - 0.5 * n) <= 0.01 * n + 1 for p in positions)
    dist = by_key(L.approx_distinct_listings_by_area(spark, tables).collect(), ["neighbourhood_cleansed"])
    for (a,), r in dist.items():
        d = len(ids[a])
        assert r["rows"] == rows[a]
        assert abs(r["listings_estimate"] - d) <= (1 if d < 20 else 0.05 * d)


def test_snapshot_preview_and_count(spark, tables):
    rows = _rows(tables)
    latest = {}
    for r in rows:
        cur = latest.get(r["id"])
        if cur is None or r["last_scraped"] > cur["last_scraped"]:
            latest[r["id"]] = r
    got = L.listing_latest_snapshot(spark, tables).collect()
    assert len(got) == len(latest)
    for g in got:
        assert g["last_scraped"].replace(tzinfo=None) == latest[g["id"]]["last_scraped"].to_pydatetime().replace(tzinfo=None)
    assert L.listing_row_count(spark, tables).first()["n"] == len(rows)
    prev = L.listing_preview(spark, tables).collect()
    want = sorted(rows, key=lambda r: (r["id"], r["last_scraped"]))[:5]
    assert [(p["id"]) for p in prev] == [w["id"] for w in want]


def test_area_filter_reaches_the_scan(spark, mid_dir):
    L.register_listing_functions(spark, L.read_listings(spark, mid_dir))
    plan = spark.sql("SELECT mean_price('Harbor Flats') AS m")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(neighbourhood_cleansed,Harbor Flats)" in plan
    assert "ReadSchema: struct<neighbourhood_cleansed:string,price:string>" in plan
