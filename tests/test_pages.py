"""Page jobs against the plain-Python page model over the same tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from sparkcalls.plans import pages as P
from tests import models
from tests.conftest import load_pandas
from tests.helpers import assert_rows_match, by_key, none_if_nan


@pytest.fixture(scope="module", params=["odd", "mid"])
def tables(request, odd_dir, mid_dir):
    return {"odd": odd_dir, "mid": mid_dir}[request.param]


def _pages(tables_dir):
    pdf = load_pandas(tables_dir, "listing_pages")
    out = []
    for r in pdf.to_dict("records"):
        r = {k: none_if_nan(v) for k, v in r.items()}
        if r["status_code"] is not None:
            r["status_code"] = int(r["status_code"])
        out.append(r)
    return out


def _latest(pages):
    latest = {}
    for r in pages:
        cur = latest.get(r["listing_id"])
        if cur is None or r["fetched_at"] > cur["fetched_at"]:
            latest[r["listing_id"]] = r
    return latest


def _ok(r):
    return r["error"] is None and r["status_code"] == 200


def test_page_summary_rows(spark, tables):
    pages = _pages(tables)
    got = P.page_summary(spark, tables).collect()
    assert len(got) == len(pages)
    want = sorted(
        (r["listing_id"], str(r["fetched_at"].value), *[str(x) for x in models.page_fields(r)])
        for r in pages
    )
    have = sorted(
        (g["listing_id"], str(int(g["fetched_at"].timestamp() * 1e6) * 1000), *[str(g[c]) for c in ["description", "reviews", "rating", "summary"]])
        for g in got
    )
    assert have == want


def test_latest_lookup_and_profile(spark, tables):
    pages = _pages(tables)
    latest = _latest(pages)
    got = by_key(P.listing_page_latest(spark, tables).collect(), ["listing_id"])
    want = {(k,): {"summary": models.page_fields(r)[3], "status_code": r["status_code"]} for k, r in latest.items()}
    assert_rows_match(got, want, ["summary", "status_code"])
    ids = set(load_pandas(tables, "listings")["id"].tolist())
    look = by_key(P.page_lookup(spark, tables).collect(), ["id"])
    assert set(k[0] for k in look) == ids
    for (i,), r in look.items():
        w = want.get((i,), {"summary": "Request failed with status code: 404"})["summary"]
        assert r["summary"] == w
    some = next(iter(latest))
    assert spark.sql("SELECT page_summary(:i) AS s", args={"i": some}).first()["s"] == want[(some,)]["summary"]
    assert spark.sql("SELECT page_summary(-1) AS s").first()["s"] == "Request failed with status code: 404"


def _candidates(tables):
    pages = _pages(tables)
    latest = _latest(pages)
    listings = load_pandas(tables, "listings").to_dict("records")
    snap = {}
    for r in listings:
        cur = snap.get(r["id"])
        if cur is None or r["last_scraped"] > cur["last_scraped"]:
            snap[r["id"]] = r
    out = []
    for i, r in snap.items():
        area = none_if_nan(r["neighbourhood_cleansed"])
        page = latest.get(i)
        ok = page is not None and _ok(page)
        rating = reviews = None
        if ok:
            _, rev, rat, _ = models.page_fields(page)
            rating, reviews = models.rating_number(rat), models.reviews_number(rev)
        out.append({"id": i, "area": area, "ok": ok, "rating": rating, "reviews": reviews})
    return out


def test_rankings(spark, tables):
    cands = _candidates(tables)
    by_area = defaultdict(list)
    for c in cands:
        if c["area"] is not None and c["ok"]:
            by_area[c["area"]].append(c)
    ranks = by_key(P.compare_listings(spark, tables).collect(), ["id"])
    want = {}
    for area, cs in by_area.items():
        non_null = [c["rating"] for c in cs if c["rating"] is not None]
        for c in cs:
            if c["rating"] is None:
                rank = 1 + len(non_null)
            else:
                rank = 1 + sum(1 for x in non_null if x > c["rating"])
            want[(c["id"],)] = {"rank": rank, "rating": c["rating"], "reviews": c["reviews"], "neighbourhood_cleansed": area}
    assert_rows_match(ranks, want, ["rank", "rating", "reviews", "neighbourhood_cleansed"])
    top = by_key(P.best_listing_by_area(spark, tables).collect(), ["neighbourhood_cleansed", "rank"])
    want_top = {}
    for area, cs in by_area.items():
        rated = [c for c in cs if c["rating"] is not None]
        rated.sort(key=lambda c: (-c["rating"], c["reviews"] is None, -(c["reviews"] or 0), c["id"]))
        for i, c in enumerate(rated[:3]):
            want_top[(area, i + 1)] = {"id": c["id"], "rating": c["rating"], "reviews": c["reviews"]}
    assert_rows_match(top, want_top, ["id", "rating", "reviews"])


def test_area_rating_summary(spark, tables):
    acc = defaultdict(lambda: {"listings": 0, "rated": [], "reviews": None})
    for c in _candidates(tables):
        if c["area"] is None:
            continue
        a = acc[c["area"]]
        a["listings"] += 1
        if c["ok"] and c["rating"] is not None:
            a["rated"].append(c["rating"])
        if c["ok"] and c["reviews"] is not None:
            a["reviews"] = (a["reviews"] or 0) + c["reviews"]
    want = {
        (k,): {
            "listings": v["listings"],
            "rated": len(v["rated"]),
            "mean_rating": sum(v["rated"]) / len(v["rated"]) if v["rated"] else None,
            "total_reviews": v["reviews"],
        }
        for k, v in acc.items()
    }
    got = by_key(P.area_rating_summary(spark, tables).collect(), ["neighbourhood_cleansed"])
    assert_rows_match(got, want, ["listings", "rated", "mean_rating", "total_reviews"])


def test_best_listing(spark, tables):
    latest = _latest(_pages(tables))
    best = {}
    for i, r in latest.items():
        if not _ok(r):
            continue
        _, rev, rat, _ = models.page_fields(r)
        for measure, v in (("rating", models.rating_number(rat)), ("reviews", models.reviews_number(rev))):
            if v is None:
                continue
            cur = best.get(measure)
            if cur is None or v > cur[1] or (v == cur[1] and i < cur[0]):
                best[measure] = (i, v)
    got = by_key(P.best_listing(spark, tables).collect(), ["measure"])
    assert_rows_match(got, {(m,): {"listing_id": i, "value": float(v)} for m, (i, v) in best.items()}, ["listing_id", "value"])


def test_fetch_history_jobs(spark, tables):
    pages = _pages(tables)
    attempts = {(r["listing_id"], r["fetched_at"]): r for r in pages}
    per = defaultdict(list)
    for (i, t), r in attempts.items():
        per[i].append(r)
    want_refetch, want_changes = {}, {}
    for i, rs in per.items():
        rs.sort(key=lambda r: r["fetched_at"])
        if not _ok(rs[-1]):
            streak = 0
            for r in reversed(rs):
                if _ok(r):
                    break
                streak += 1
            want_refetch[(i,)] = {"failed_streak": streak, "status_code": rs[-1]["status_code"], "error": rs[-1]["error"]}
        prev = None
        for r in rs:
            if not _ok(r):
                continue
            rating = models.page_fields(r)[2]
            if prev is not None and rating != prev:
                want_changes[(i, r["fetched_at"].value // 1000)] = {"previous_rating": prev, "rating": rating}
            prev = rating
    got = by_key(P.page_refetch_candidates(spark, tables).collect(), ["listing_id"])
    assert_rows_match(got, want_refetch, ["failed_streak", "status_code", "error"])
    changes = {}
    for r in P.rating_change_log(spark, tables).collect():
        micros = int(round(r["fetched_at"].timestamp() * 1e6))
        changes[(r["listing_id"], micros)] = r.asDict()
    assert_rows_match(changes, want_changes, ["previous_rating", "rating"])


def test_fetch_health_daily(spark, tables):
    pages = _pages(tables)
    attempts = {(r["listing_id"], r["fetched_at"]): r for r in pages}
    days = defaultdict(lambda: {"attempts": 0, "ok": 0, "http_failures": 0, "transport_errors": 0, "ids": set()})
    for r in attempts.values():
        d = days[r["fetched_at"].tz_convert("UTC").date()]
        d["attempts"] += 1
        d["ok"] += _ok(r)
        d["http_failures"] += r["status_code"] is not None and r["status_code"] != 200
        d["transport_errors"] += r["error"] is not None
        d["ids"].add(r["listing_id"])
    want = {(k,): dict(v, listings=len(v["ids"])) for k, v in days.items()}
    got = by_key(P.page_fetch_health_daily(spark, tables).collect(), ["fetch_date"])
    assert_rows_match(got, want, ["attempts", "ok", "http_failures", "transport_errors", "listings"])


def test_listing_profile(spark, tables):
    pages = _latest(_pages(tables))
    snap = {}
    for r in load_pandas(tables, "listings").to_dict("records"):
        cur = snap.get(r["id"])
        if cur is None or r["last_scraped"] > cur["last_scraped"]:
            snap[r["id"]] = r
    want = {}
    for i, r in snap.items():
        page = pages.get(i)
        rating = reviews = None
        if page is None:
            summary = "Request failed with status code: 404"
        else:
            _, rev, rat, summary = models.page_fields(page)
            if _ok(page):
                rating, reviews = models.rating_number(rat), models.reviews_number(rev)
        want[(i,)] = {
            "neighbourhood_cleansed": none_if_nan(r["neighbourhood_cleansed"]),
            "room_type": none_if_nan(r["room_type"]),
            "price_value": models.price_value(none_if_nan(r["price"])),
            "rating": rating,
            "reviews": reviews,
            "summary": summary,
        }
    got = by_key(P.listing_profile(spark, tables).collect(), ["id"])
    assert_rows_match(got, want, ["neighbourhood_cleansed", "room_type", "price_value", "rating", "reviews", "summary"])


def test_made_up_pages_give_back_what_they_hold(spark):
    """Pages built from known values, with cases that only look like a field."""
    found = lambda *fields: "<script>{" + ",".join(fields) + "}</script>"
    pages = {
        1: (found('"metaDescription":"Loft · 2 beds · Near the park\\nQuiet"', '"reviewCount":12', '"starRating":4.80'), ("Near the park Quiet", "12", "4.80")),
        2: (found('"metaDescription":"Loft · 2 beds"', '"reviewCount": 12', '"starRating":null'), ("Loft · 2 beds", "N/A", "N/A")),
        3: (found('"metaDescription":""', '"reviewCount":"7"'), ("Description not found", "N/A", "N/A")),
        4: (found('"metaDescription":""', '"metaDescription":"Second"', '"reviewCount":1', '"reviewCount":2'), ("Second", "1", "N/A")),
    }
    rows = [(i, 200, None, html) for i, (html, _) in pages.items()]
    fetched = spark.createDataFrame(rows, "listing_id long, status_code int, error string, html string")
    got = {r["listing_id"]: r for r in P.with_page_fields(fetched).collect()}
    for i, (_, (description, reviews, rating)) in pages.items():
        assert (got[i]["description"], got[i]["reviews"], got[i]["rating"]) == (description, reviews, rating)
        assert got[i]["summary"] == f"Description: {description}\n\nReviews: {reviews}\nRating: {rating} stars"


def test_page_bodies_are_never_shuffled(spark, tables):
    for job in (P.listing_page_latest, P.page_lookup, P.best_listing, P.rating_change_log):
        plan = job(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
        above = plan.rsplit("regexp_extract", 1)[0].splitlines()[:-1]
        assert not any("html" in line for line in above if "Aggregate" in line or "Join" in line)
        assert all(line.count("metaDescription") <= 1 for line in plan.splitlines())
