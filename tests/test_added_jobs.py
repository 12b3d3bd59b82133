"""Jobs added for monitoring and data quality, against plain-Python versions."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timezone

import pytest

from sparkcalls.plans import calls as K
from sparkcalls.plans import listings as L
from tests import models
from tests.conftest import load_rows
from tests.helpers import assert_rows_match, by_key


@pytest.fixture(scope="module", params=["odd", "mid"])
def tables(request, odd_dir, mid_dir):
    return {"odd": odd_dir, "mid": mid_dir}[request.param]


def test_delivery_delay(spark, tables):
    first = {}
    for r in load_rows(tables, "tool_calls"):
        cur = first.get(r["call_id"])
        if cur is None or r["received_at"] < cur["received_at"]:
            first[r["call_id"]] = r
    groups = defaultdict(list)
    for r in first.values():
        d = (r["received_at"] - r["called_at"]).total_seconds()
        groups[(r["called_at"].astimezone(timezone.utc).date(), r["function_name"])].append(d)
    got = by_key(K.call_delivery_delay_daily(spark, tables).collect(), ["call_date", "function_name"])
    assert set(got) == set(groups)
    for k, ds in groups.items():
        g = got[k]
        v = sorted(ds)
        n = len(v)
        assert g["calls"] == n and g["late_calls"] == sum(1 for x in v if x > 3600)
        assert math.isclose(g["max_delay_s"], v[-1], abs_tol=1e-6)
        for q, col in ((0.5, "median_delay_s"), (0.99, "p99_delay_s")):
            pos = [i + 1 for i, x in enumerate(v) if math.isclose(x, g[col], abs_tol=1e-6)]
            assert any(abs(p - q * n) <= 0.01 * n + 1 for p in pos), (k, col)


def test_price_outliers_use_the_fences(spark, tables):
    got = L.price_outliers(spark, tables).collect()
    rows = [r for r in load_rows(tables, "listings") if r["neighbourhood_cleansed"] is not None]
    for g in got:
        assert g["price_value"] == models.price_value(g["price"])
        assert g["price_value"] < g["low_fence"] or g["price_value"] > g["high_fence"]
    fences = {g["neighbourhood_cleansed"]: (g["low_fence"], g["high_fence"]) for g in got}
    expected = 0
    for r in rows:
        v = models.price_value(r["price"])
        f = fences.get(r["neighbourhood_cleansed"])
        if v is not None and f is not None and (v < f[0] or v > f[1]):
            expected += 1
    assert expected == len(got)


def test_host_portfolio(spark, tables):
    latest = {}
    for r in load_rows(tables, "listings"):
        cur = latest.get(r["id"])
        if cur is None or r["last_scraped"] > cur["last_scraped"]:
            latest[r["id"]] = r
    acc = defaultdict(lambda: {"listings": 0, "areas": set(), "prices": []})
    for r in latest.values():
        if r["host_id"] is None:
            continue
        a = acc[r["host_id"]]
        a["listings"] += 1
        if r["neighbourhood_cleansed"] is not None:
            a["areas"].add(r["neighbourhood_cleansed"])
        v = models.price_value(r["price"])
        if v is not None:
            a["prices"].append(v)
    want = {
        (h,): {"listings": a["listings"], "neighbourhoods": len(a["areas"]), "mean_price": sum(a["prices"]) / len(a["prices"]) if a["prices"] else None}
        for h, a in acc.items()
    }
    assert_rows_match(by_key(L.host_portfolio(spark, tables).collect(), ["host_id"]), want, ["listings", "neighbourhoods", "mean_price"])


def test_page_fetch_backlog(spark, tables):
    from sparkcalls.plans import pages as P

    ids = {r["id"] for r in load_rows(tables, "listings")}
    attempts = {}
    for r in load_rows(tables, "listing_pages"):
        attempts.setdefault(r["listing_id"], {})[r["fetched_at"]] = r
    want = {}
    for i in ids:
        if i not in attempts:
            want[(i,)] = {"reason": "never_fetched", "failed_streak": None}
            continue
        rs = [attempts[i][t] for t in sorted(attempts[i])]
        ok = lambda r: r["error"] is None and r["status_code"] == 200
        if not ok(rs[-1]):
            streak = 0
            for r in reversed(rs):
                if ok(r):
                    break
                streak += 1
            want[(i,)] = {"reason": "last_failed", "failed_streak": streak}
    got = by_key(P.page_fetch_backlog(spark, tables).collect(), ["id"])
    assert_rows_match(got, want, ["reason", "failed_streak"])
