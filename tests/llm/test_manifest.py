"""Digest trees against a plain version in Python."""

import hashlib
import random

from pyspark.sql import functions as F

from sparkcalls.llm.manifest import path_digest, root_from, row_digest, with_proofs


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The root over a list of digests, and each one's siblings by level."""
    paths, over = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 8)
        for i, members in enumerate(over):
            first = i - i % 8
            for m in members:
                paths[m].append("".join(nodes[first:i]) + "".join(nodes[i + 1 : first + 8]))
        over = [sum(over[i : i + 8], []) for i in runs]
        nodes = [digest("".join(nodes[i : i + 8])) for i in runs]
    return nodes[0], ["".join(p) for p in paths]


def plain_proofs(rows, leaf):
    """For rows of (id, text, lang): sorted tuples of id, leaf, subroot, root and proof."""
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(r[2], []).append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([leaf(r) for r in groups[g]]) for g in names]
    root, upper = plain_tree([t[0] for t in trees])
    return sorted(
        ((r[0], leaf(r), sub, root, digest(p + up)) for g, (sub, paths), up in zip(names, trees, upper) for r, p in zip(groups[g], paths)), key=str
    )


def test_proofs_match_a_plain_tree(spark):
    rng = random.Random(4)
    # Made-up rows: one group with most of them, groups of one, and more groups than a run holds.
    rows = [(i, rng.choice([None, "", "é", "text " * 9]), "en" if i % 3 else f"l{i % 33}") for i in range(5000)]
    rows += [(5000, "only", "É"), (5001, "a", None), (5002, None, None), (7, "again", "en"), (None, "x", "en"), (5003, "b", "b")]
    rows += [(5003, "b", "b"), (5003, "b", "b")]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, lang string, root string, place int")
    got = with_proofs(docs.withColumn("leaf", row_digest(F.col("doc_id"), F.col("text"))), "lang", "doc_id")
    assert got.columns == ["doc_id", "text", "lang", "place", "leaf", "subroot", "root", "path"]
    found = got.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")), root_from(F.col("leaf"), F.col("path"))).collect()
    assert sorted((tuple(r)[:5] for r in found), key=str) == plain_proofs(rows, lambda r: plain_leaf(r[:2]))
    assert all(r[5] == r["root"] for r in found)
    wrong = got.where(root_from(F.sha2("leaf", 256), F.col("path")) == F.col("root"))
    assert wrong.count() == 0, "another row's digest never leads to the root"


def test_small_manifests(spark):
    schema = "doc_id long, lang string, leaf string"
    assert with_proofs(spark.createDataFrame([], schema), "lang", "doc_id").collect() == []
    row = with_proofs(spark.createDataFrame([(1, None, "ab")], schema), "lang", "doc_id").first()
    assert (row["subroot"], row["root"], row["path"]) == ("ab", "ab", [])
