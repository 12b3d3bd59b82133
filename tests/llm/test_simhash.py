"""Near-duplicate texts against a comparison of all pairs."""

import random

import xxhash

from sparkcalls.llm.simhash import covering_masks, near_duplicate_groups

WORDS = [f"w{i}" for i in range(300)]


def plain_fingerprint(text, size=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows, radius=4):
    prints = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {}
    for (i, _), g in zip(rows, group):
        if i is not None:
            smallest[g] = min(i, smallest.get(g, i))
    return sorted(((i, f"{p:016x}", smallest.get(g)) for (i, _), p, g in zip(rows, prints, group)), key=str)


def test_masks_cover_every_pair_within_the_radius():
    rng = random.Random(3)
    for radius in (0, 1, 3, 4):
        masks = [m % 2**64 for m in covering_masks(radius)]
        assert len(masks) == 2 ** (radius + 1) - 1
        for _ in range(3000):
            differing = sum(1 << b for b in rng.sample(range(64), radius))
            assert any(not m & differing for m in masks)


def test_groups_match_the_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    rows = [(1000, None), (1001, ""), (1002, " \n\t"), (1003, "one two"), (1004, "One\x0btwo"), (None, "one two"), (7, "É é"), (7, "É é")]
    for i in range(40):
        words = rng.choices(WORDS, k=rng.choice([3, 60, 400]))
        rows.append((i * 10 + 100, " ".join(words)))
        for j in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "changed"
            rows.append((i * 10 + 101 + j, "  ".join(words).title()))
    rows.append((5000, "x" * 300_000 + " y" * 70_000))
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, fingerprint int, `group` int")
    got = near_duplicate_groups(docs).collect()
    assert sorted(map(tuple, got), key=str) == plain_groups(rows)


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("sparkcalls.llm.simhash.BLOCK", 3)
    rng = random.Random(8)
    words = rng.choices(WORDS, k=200)
    rows = []
    for i in range(40):
        words[rng.randrange(200)] = f"new{i}"
        rows.append((i, " ".join(words)))
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == plain_groups(rows)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
