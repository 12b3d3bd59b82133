"""Longest chains of uses, against a walk through a small graph in plain Python."""

from __future__ import annotations

import random

import pytest

from sparkcalls.operators.graph import longest_chains
from sparkcalls.plans.definitions import uses


def chains(links):
    """The longest chain from each node to each other by following all links; None where there is no longest."""
    nodes = {n for link in links for n in link}
    reached, longest = {(a, b) for a, b in links}, {}
    for steps in range(1, 2 * len(nodes) + 1):
        for pair in reached:
            longest[pair] = steps
        reached = {(a, d) for a, b in reached for c, d in links if b == c}
    return {pair: n if n < len(nodes) else None for pair, n in longest.items()}


@pytest.mark.parametrize("seed,downward", [(1, True), (2, True), (3, False), (4, False)])
def test_longest_chains(spark, seed, downward):
    rng = random.Random(seed)
    pairs = [(rng.randrange(14), rng.randrange(14)) for _ in range(18)]
    links = [(f"n{a}", f"n{b}") for a, b in pairs if a < b or not downward]
    got = {(r["a"], r["b"]): r["length"] for r in longest_chains(spark.createDataFrame(links + links[:3], "a string, b string"), "a", "b").collect()}
    want = chains(links)
    assert got == want and (None in want.values()) != downward


def test_a_long_chain_and_no_links(spark):
    line = spark.createDataFrame([(i, i + 1) for i in range(20)], "a int, b int")
    assert {(r["a"], r["b"]): r["length"] for r in longest_chains(line, "a", "b").collect()} == {
        (i, j): j - i for i in range(21) for j in range(i + 1, 21)
    }
    assert longest_chains(line.where("a < 0"), "a", "b").collect() == []


def test_bodies_use_whole_words_in_any_case(spark):
    # Made-up function bodies.
    bodies = {
        "price": "SELECT avg(x) FROM Listings WHERE price.a = 1",
        "report": "SELECT PRICE(a) || old_trips || trips2",
        "ping": "pong()", "pong": "ping() + report()", "empty": None,
    }
    functions = spark.createDataFrame(list(bodies.items()), "function_name string, body string")
    found = uses(functions, ["listings", "trips"])
    assert {tuple(r) for r in found.collect()} == {
        ("listings", "price"), ("price", "report"), ("pong", "ping"), ("ping", "pong"), ("report", "pong"),
    }
    steps = {tuple(r)[:2]: r["length"] for r in longest_chains(found, "changed", "function_name").collect()}
    assert steps[("listings", "report")] == 2 and steps[("ping", "ping")] is None and steps[("listings", "ping")] is None
