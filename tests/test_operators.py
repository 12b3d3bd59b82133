"""Operators on small made-up tables: chains with cycles, previous values,
interval lookup and ranking, each against a brute-force version."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkcalls.operators.graph import resolve_roots
from sparkcalls.operators.intervals import interval_lookup
from sparkcalls.operators.latest import latest_per_key
from sparkcalls.operators.ranking import rank_by_counting
from sparkcalls.operators.sequence import previous_value


def test_chain_roots_with_cycles_and_unknown_parents(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5), (7, 8), (8, 7), (9, 7), (10, 10), (11, 4)]
    df = spark.createDataFrame(rows, "id bigint, parent bigint")
    got = {r["id"]: (r["root"], r["depth"]) for r in resolve_roots(df, "id", "parent").collect()}
    assert got == {
        1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 11: (1, 4),
        5: (5, 0), 6: (5, 1),
        7: (None, None), 8: (None, None), 9: (None, None), 10: (None, None),
    }


def test_long_chain_resolves(spark):
    n = 300
    rows = [(i, i - 1 if i > 0 else None) for i in range(n)]
    got = {r["id"]: (r["root"], r["depth"]) for r in resolve_roots(spark.createDataFrame(rows, "id bigint, parent bigint"), "id", "parent").collect()}
    assert all(got[i] == (0, i) for i in range(n))


def test_previous_value_equals_lag(spark):
    rnd = random.Random(7)
    base = datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows = []
    for key in range(5):
        # One hot key with many rows, spread over hours.
        count = 400 if key == 0 else rnd.randint(1, 30)
        times = sorted(rnd.sample(range(0, 72 * 3600), count))
        rows += [(key, base + timedelta(seconds=t), rnd.choice("abc")) for t in times]
    df = spark.createDataFrame(rows, "k int, t timestamp, v string")
    ours = {(r["k"], r["t"]): r["previous"] for r in previous_value(df, ["k"], "t", "v").collect()}
    lagged = {(r["k"], r["t"]): r["p"] for r in df.withColumn("p", F.lag("v").over(Window.partitionBy("k").orderBy("t"))).collect()}
    assert ours == lagged


def test_interval_lookup_matches_scan(spark):
    t = lambda d, h=0: datetime(2026, 1, 1, tzinfo=timezone.utc) + timedelta(days=d, hours=h)
    intervals = spark.createDataFrame(
        [("f", 1, t(0), t(3)), ("f", 2, t(3), t(3)), ("f", 3, t(3), t(10, 5)), ("f", 4, t(12), None), ("g", 5, t(1), None)],
        "_k string, _id int, _from timestamp, _to timestamp",
    )
    events = spark.createDataFrame(
        [(i, k, t(d, h)) for i, (k, d, h) in enumerate([("f", 0, 0), ("f", 2, 23), ("f", 3, 0), ("f", 10, 4), ("f", 10, 5), ("f", 11, 0), ("f", 40, 0), ("g", 0, 0), ("g", 5, 0), ("h", 1, 0)])],
        "eid int, k string, ts timestamp",
    )
    got = {r["eid"]: r["_id"] for r in interval_lookup(events, "k", "ts", intervals, "_k", "_from", "_to").collect()}
    assert got == {0: 1, 1: 1, 2: 3, 3: 3, 4: None, 5: None, 6: 4, 7: None, 8: 5, 9: None}


def test_rank_by_counting_equals_rank(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["a", "b", "c"]), rnd.choice([None, 4.5, 4.7, 4.9, 5.0])) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, g string, m double")
    ours = {r["id"]: r["rank"] for r in rank_by_counting(df, ["g"], "m").collect()}
    w = Window.partitionBy("g").orderBy(F.col("m").desc_nulls_last())
    ref = {r["id"]: r["r"] for r in df.withColumn("r", F.rank().over(w)).collect()}
    assert ours == ref


def test_latest_per_key_with_two_ordering_columns(spark):
    df = spark.createDataFrame([(1, 5, 1, "a"), (1, 5, 2, "b"), (1, 4, 9, "c"), (2, 1, 1, "d")], "k int, t int, s int, v string")
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], ["t", "s"]).collect()}
    assert got == {1: "b", 2: "d"}
