"""Page fetching with a fake transport: successes, HTTP failures and transport errors."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkcalls.plans.fetching import fetch_at_hosts_pace, refresh_pages
from sparkcalls.sources.catalog import save_table
from sparkcalls.sources.fetch import fetch_pages, in_minutes


def fake_transport(url: str, timeout: float):
    # Made-up responses keyed by the id at the end of the URL.
    listing = int(url.rsplit("/", 1)[1])
    if listing % 3 == 0:
        raise TimeoutError("timed out")
    if listing % 3 == 1:
        return 200, f'<script>{{"metaDescription":"Loft {listing}","reviewCount":{listing}}}</script>'
    return 404, "missing"


def test_fetch_turns_failures_into_rows(spark):
    ids = spark.createDataFrame([(i,) for i in [1, 2, 3, 4, 4, None]], "lid bigint")
    got = {r["listing_id"]: r for r in fetch_pages(ids, "lid", "https://example.invalid/rooms/{}", fake_transport, 2).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert got[1]["status_code"] == 200 and "Loft 1" in got[1]["html"]
    assert got[2]["status_code"] == 404 and got[2]["html"] is None
    assert got[3]["status_code"] is None and got[3]["error"] == "timed out"
    assert all(r["fetched_at"] is not None for r in got.values())


def test_refresh_appends_what_it_fetched_once(spark, scratch):
    stored = spark.sql(
        "SELECT * FROM VALUES (1L, TIMESTAMP '2999-01-01', 500, NULL, NULL), (6L, TIMESTAMP '2020-01-01', 200, NULL, 'x')"
        " AS t(listing_id, fetched_at, status_code, error, html)"
    ).selectExpr("listing_id", "fetched_at", "status_code", "CAST(error AS string) error", "CAST(html AS string) html")
    save_table(stored, "refreshed_pages", scratch)
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,), (6,)], "id bigint")
    url = "https://example.invalid/rooms/{}"
    got = {r["listing_id"]: r for r in refresh_pages(spark, "refreshed_pages", ids, url, fake_transport, 2).collect()}
    assert {i: (r["refetched"], r["attempts"], r["status_code"]) for i, r in got.items()} == {
        1: (True, 2, 200), 2: (True, 1, 404), 3: (True, 1, None), 6: (False, 1, 200)
    }
    assert got[3]["summary"] == "Request error: timed out" and "Loft 1" in got[1]["summary"]
    assert spark.table("refreshed_pages").count() == 5


class FakeClock:
    """Time that passes only when someone waits, or by a second for every ``tick``."""

    def __init__(self):
        self.time = 0.0

    def now(self):
        return self.time

    def sleep(self, seconds):
        self.time += seconds


def flaky_transport(url: str, timeout: float):
    # Made-up answers: page n fails n % 4 times in different ways before it is there; every tenth is gone.
    request, listing = map(int, url.rsplit("/", 2)[1:])
    if request <= listing % 4:
        if request == 1:
            raise TimeoutError("timed out")
        return (429, None) if request == 2 else (503, None)
    return (404, None) if listing % 10 == 0 else (200, f"page {listing}")


def test_hosts_are_asked_at_their_pace(spark, scratch):
    schema = "listing_id bigint, fetched_at timestamp, status_code int, error string, html string"
    save_table(spark.createDataFrame([], schema), "paced_pages", scratch)
    host = lambda i: ["slow", "slow", "fast", "free", "barred", None][i % 6]
    ids = spark.createDataFrame([(i,) for i in range(1, 301)], "id bigint")
    hosts = spark.createDataFrame([(i, host(i)) for i in range(1, 301) if i != 7] * 2, "listing_id bigint, host string")
    limits = spark.createDataFrame([("slow", 7), ("fast", 40), ("barred", 0), ("idle", 3), ("slow", 7)], "host string, per_minute int")
    url = F.concat(F.lit("https://example.invalid/{request}/"), F.col("id").cast("string"))
    rows = [r.asDict() for r in fetch_at_hosts_pace(spark, "paced_pages", ids, url, hosts, limits, flaky_transport, FakeClock()).collect()]
    by_listing = {i: sorted((r for r in rows if r["listing_id"] == i), key=lambda r: r["request"]) for i in range(1, 301)}
    for i, own in by_listing.items():
        if i == 7 or host(i) in (None, "barred"):
            assert [(r["request"], r["minute"], r["status_code"]) for r in own] == [(0, None, None)]
            continue
        assert [r["request"] for r in own] == list(range(1, i % 4 + 2))
        assert own[-1]["status_code"] == (404 if i % 10 == 0 else 200)
        assert all(a["minute"] < b["minute"] for a, b in zip(own, own[1:]))
    for name, limit in (("slow", 7), ("fast", 40), ("free", 10**9)):
        own = [r for r in rows if r["host"] == name]
        for minute in range(1, max(r["minute"] for r in own) + 1):
            asked = [r for r in own if r["minute"] == minute]
            left = [r for r in own if r["minute"] > minute]
            due = len({r["listing_id"] for r in left} - {r["listing_id"] for r in asked})
            assert len(asked) == limit or len(asked) < limit and not due
    stored = spark.table("paced_pages").collect()
    assert len(stored) == sum(r["request"] > 0 for r in rows) == len({(r["listing_id"], r["fetched_at"]) for r in stored})


def test_a_late_minute_delays_the_next():
    clock, begun = FakeClock(), []

    def ask(page, request):
        begun.append(clock.now())
        clock.sleep(50)
        return False

    assert [m for _, _, m in in_minutes(range(5), 2, clock, ask)] == [1, 1, 2, 2, 3]
    assert begun == [0, 50, 100, 150, 200]
