"""Text search over a few listings made up for the test, scored by hand in plain Python."""

from __future__ import annotations

import math
import random

import pytest

from sparkcalls.plans.search import best_matches, logged_searches, matches_by_block


@pytest.mark.parametrize("block", [1_000_000, 2])
def test_scores_match_the_formula(spark, monkeypatch, block):
    monkeypatch.setattr("sparkcalls.plans.search.BLOCK", block)
    texts = {1: ["sea", "view", "sea"], 2: ["view"], 3: [], 4: ["old", "mill", "view", "flat"], 5: ["view"]}
    wanted = [["sea", "view"], ["nothing"], ["mill"]]
    mean = sum(map(len, texts.values())) / len(texts)

    def score(words, asked):
        total = 0.0
        for word in asked:
            n, f = sum(word in t for t in texts.values()), words.count(word)
            total += math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(words) / mean)
        return round(total, 6)

    rows = spark.createDataFrame(list(texts.items()), "id long, words array<string>")
    searches = spark.createDataFrame([(i, w) for i, w in enumerate(wanted * 2)], "call_id long, wanted array<string>")
    got = sorted((tuple(r["wanted"]), r["rank"], r["id"], r["score"]) for r in best_matches(rows, searches, 3).collect())
    want = []
    for asked in wanted:
        hits = sorted((-score(t, asked), i) for i, t in texts.items() if set(t) & set(asked))[:3]
        want += [(tuple(asked), n, i, pytest.approx(-s, abs=1e-6)) for n, (s, i) in enumerate(hits, 1)]
    assert got == sorted(want, key=lambda r: r[:3])
    assert best_matches(rows.limit(0), searches, 3).collect() == []


def test_only_the_best_of_a_block_are_left_to_rank(spark):
    """Every search shares a word with most of the texts, but few rows are made for it."""
    chance = random.Random(3)
    vocabulary = [f"w{i}" for i in range(12)]
    texts = {i: chance.choices(vocabulary, k=chance.randint(1, 30)) for i in range(600)} | {None: ["w0", "w1"]}
    wanted = [sorted(chance.sample(vocabulary, 3)) for _ in range(40)]
    rows = spark.createDataFrame(list(texts.items()), "id long, words array<string>")
    asked = spark.createDataFrame([(i, w) for i, ws in enumerate(wanted) for w in ws], "search long, word string")
    found = matches_by_block(rows, asked, 5).collect()
    assert len(found) == 5 * len(wanted)

    mean = sum(map(len, texts.values())) / len(texts)
    holding = {w: sum(w in t for t in texts.values()) for w in vocabulary}

    def score(text, asked):
        parts = [(text.count(w), math.log(1 + (len(texts) - holding[w] + 0.5) / (holding[w] + 0.5))) for w in asked]
        return round(sum(r * 2.2 * f / (f + 0.3 + 0.9 * len(text) / mean) for f, r in parts), 6)

    for i, ws in enumerate(wanted):
        best = sorted((-score(t, ws), -1 if n is None else n) for n, t in texts.items())[:5]
        got = sorted((-r["score"], -1 if r["id"] is None else r["id"]) for r in found if r["search"] == i)
        assert got == [(pytest.approx(s, abs=1e-6), n) for s, n in best]


def test_only_searches_with_a_text_count(spark):
    # Made-up calls; an accent may be a character of its own.
    given = ['{"query": "Café, cafÉ 2nd-floor"}', '{"query": 5}', '{"query": null}', "{}", "[", None, '{"query": ""}']
    calls = spark.createDataFrame([(i, "search_listings", a) for i, a in enumerate(given)] + [(0, "search_listings", given[0]), (99, "other", given[0])], "call_id long, function_name string, arguments string")
    assert {r["call_id"]: r["wanted"] for r in logged_searches(calls).collect()} == {0: ["2nd", "café", "floor"], 6: []}
