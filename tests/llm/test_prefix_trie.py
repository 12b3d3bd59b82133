"""Shared beginnings of conversations against a plain tree."""

import hashlib
import random
from collections import defaultdict

import numpy as np

from sparkcalls.llm import prefix_trie
from sparkcalls.llm.prefix_trie import DoubleArrayTrie, prefix_nodes


def plain_nodes(conversations):
    """For ids and their lists of (role, text): a set of tuples, one for every beginning."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
    return {
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n], hashlib.sha256(ends(n).encode()).hexdigest())
        for n, m in members.items()
    }


def test_double_arrays_hold_exactly_their_paths():
    rng = random.Random(1)
    paths = sorted({tuple(rng.choices(range(40), k=rng.randrange(7))) for _ in range(800)} | {tuple(range(300))})
    trie = DoubleArrayTrie([np.array(p, np.int64) for p in paths])
    prefixes = {p[:i] for p in paths for i in range(len(p) + 1)}
    assert sum(map(len, trie.levels)) == len(prefixes)
    for path in list(prefixes)[:500]:
        at = 0
        for turn in path:
            before, at = at, trie.base[at] + turn
            assert trie.check[at] == before
        for other in range(42):
            slot = trie.base[at] + other
            held = 0 < slot < len(trie.check) and trie.check[slot] == at
            assert held == ((*path, other) in prefixes)


def test_nodes_match_a_plain_tree(spark, monkeypatch):
    rng = random.Random(5)
    # Made-up turns: few texts, so that most beginnings are shared, also over the ends of shards.
    said = [("user", "hi"), ("assistant", "hé 😀"), ("user", ""), ("", "hi"), ("user", "what?" * 50)]
    talks = {i: [said[0]] * (i % 3 > 0) + rng.choices(said, k=rng.randrange(6)) for i in range(0, 900, 2)}
    talks |= {i: [said[0]] * 150 + [said[i % 5]] for i in range(1001, 1009)} | {i: talks[2] for i in range(40_000, 40_500, 7)} | {-3: [said[1]]}
    rows = [(c, t, *turn, "clash") for c, turns in talks.items() for t, turn in enumerate(turns)]
    rows = [(c, None if t == 0 else t, r or None, x or None, k) for c, t, r, x, k in rows] + [(None, 1, "user", "lost", "clash")]
    rng.shuffle(rows)
    talks |= {5000: []}
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, key string")
    ids = spark.createDataFrame([(c,) for c, turns in talks.items() if not turns] + [(2,)], "conv_id long")
    monkeypatch.setattr(prefix_trie, "IDS_AT_ONCE", 64)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        got = [tuple(r) for r in prefix_nodes(turns, ids).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(set(got))
    assert set(got) == plain_nodes(talks)


def test_no_conversations_have_no_nodes(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_nodes(turns).collect() == []
