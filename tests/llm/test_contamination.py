"""Passages of items in documents against a plain search."""

import random
import re

from sparkcalls.llm.contamination import find_passages, words_covered
from pyspark.sql import functions as F


def plain_words(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain_search(text, items, size=10):
    words, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        own = plain_words(item_text)
        n = min(size, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else ()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(item)
    return len(words), len(hit), sorted(found - {None})


def test_passages_match_a_plain_search(spark):
    rng = random.Random(3)
    some = ["the", "of", "a", "É", "œuf", "x9", "and", "İ", "K"]
    words = lambda n: " ".join(rng.choices(some, k=n))
    # Made-up items: long ones, some that share windows, short ones of one to three words, and odd rows.
    items = [(f"i{i}", words(25)) for i in range(12)] + [("short", "Unique-word"), ("two", "rare, pair"), ("three", "such a find")]
    items += [("i3", items[3][1]), ("same", items[3][1]), (None, words(12)), ("null", None), ("signs", "..."), ("ten", words(10))]
    texts = [None, "", "unique", "UNIQUE word!", "rare pair", "such a find", "no such a find", items[0][1], items[0][1].upper()]
    texts += [words(rng.randrange(60)) + rng.choice([" ", "\n", "; "]) + " ".join(rng.choice(items)[1].split()[3:20] if i % 3 else []) for i, items in enumerate([[x for x in items if x[1]]] * 150)]
    texts += [words(20) + (" " + items[5][1]) * 500, "w" * 100_000 + " " + items[6][1], "the " * 30_000]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, words string, n int")
    table = spark.createDataFrame(items, "item_id string, text string")
    got = {r[0]: tuple(r)[1:] for r in find_passages(docs, table).select("doc_id", "n_words", words_covered(F.col("places")), "items").collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i] == plain_search(text, items), text and text[:200]
    assert sum(bool(r[1]) for r in got.values()) > 60


def test_nothing_to_find(spark):
    docs = spark.createDataFrame([(1, "some words"), (1, "some words"), (None, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id string, text string")
    assert [(r["n_words"], r["places"], r["items"]) for r in find_passages(docs, none).orderBy("n_words").collect()] == [(0, [], []), (2, [], []), (2, [], [])]
    assert find_passages(docs.limit(0), spark.createDataFrame([("a", "some words")], none.schema)).collect() == []
