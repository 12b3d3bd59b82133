"""Near-duplicate texts: SimHash fingerprints and covering hash tables.

A text's fingerprint has 64 bits, each the majority vote of that bit in the
hashes of the text's word shingles. Fingerprints that differ in at most
``max_bits`` places are linked, and linked texts form a group.

Candidates come from a covering family of bit masks, so none is missed: every
bit position gets a small vector over {0, 1}, and every non-zero vector v of
``max_bits + 1`` coordinates gives a hash table that keeps the positions whose
vector has an odd inner product with v. The vectors of ``max_bits`` differing
positions cannot span the whole space, so some v is orthogonal to all of them;
its table ignores exactly those positions and both fingerprints meet there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcalls.llm.components import smallest_reachable
from sparkcalls.llm.storage import stored
from sparkcalls.sources.tables import read_table

HASH_SEED = 42
BLOCK = 1024
_VOTES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of fewer than ``shingle_words`` words is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    total = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), np.uint64, total
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, total, _VOTES_AT_ONCE):
        part = hashes[start : start + _VOTES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<i8")[0])


def covering_masks(max_bits: int) -> list[int]:
    """Bit masks of the hash tables, as signed 64-bit numbers.

    For any two 64-bit numbers that differ in at most ``max_bits`` places, at
    least one mask covers none of those places.
    """
    vectors = [1 + place % (2 ** (max_bits + 1) - 1) for place in range(64)]
    masks = []
    for v in range(1, 2 ** (max_bits + 1)):
        kept = sum(1 << place for place, m in enumerate(vectors) if (m & v).bit_count() % 2)
        masks.append(kept - (1 << 64) if kept >> 63 else kept)
    return masks


def spanning_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of ``prints`` that are connected within it."""
    bits = prints.astype(np.int64).view(np.uint64)
    left = np.ones(len(prints), bool)
    ends, starts = [], []
    for first in range(len(prints)):
        if not left[first]:
            continue
        left[first] = False
        reached = [first]
        while reached:
            rest = np.flatnonzero(left)
            here = reached.pop()
            near = rest[np.bitwise_count(bits[rest] ^ bits[here]) <= max_bits]
            left[near] = False
            reached.extend(near.tolist())
            ends.append(prints[near])
            starts.append(np.full(len(near), prints[here]))
    return np.concatenate(ends or [prints[:0]]), np.concatenate(starts or [prints[:0]])


def _fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all different fingerprints within reach.

    The fingerprints of one bucket are compared block by block: a bucket of
    more than ``BLOCK`` is dealt into blocks, and every two blocks meet in a
    group of their own, so that no task holds more than two of them.
    """
    bucket = ["mask", "key"]
    spread = prints.select(
        "fingerprint", F.explode(F.array([F.lit(m) for m in covering_masks(max_bits)])).alias("mask")
    ).withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
    large = stored(
        spread.groupBy(bucket)
        .count()
        .where(F.col("count") > BLOCK)
        .select(*bucket, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")),
        "large-buckets",
    )
    dealt = (
        spread.join(large, bucket, "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    met = (
        dealt.groupBy(*bucket, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .agg(F.collect_list("fingerprint").alias("prints"))
        .where(F.size("prints") > 1)
        .select("prints")
    )

    def link(batches):
        for batch in batches:
            found = [spanning_links(np.asarray(p), max_bits) for p in batch["prints"]]
            if found:
                yield pd.DataFrame(
                    {"a": np.concatenate([a for a, _ in found]), "b": np.concatenate([b for _, b in found])}
                )

    return met.mapInPandas(link, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``fingerprint`` and ``component_id``.

    ``fingerprint`` is written as 16 hexadecimal digits; ``component_id`` is
    the smallest id of the texts that can be reached over links, the text's
    own id included. Equal fingerprints are compared once, however many texts
    share them. NULL and empty texts have fingerprint zero and are linked like
    any other. Rows with repeated or NULL ids keep a row each; a group whose
    ids are all NULL has a NULL ``component_id``. Other columns are ignored.
    """

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    rows = stored(
        docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col)).alias("fingerprint")),
        "fingerprints",
    )
    prints = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    reach = smallest_reachable(_fingerprint_links(prints.select("fingerprint"), max_bits))
    groups = prints.join(reach, prints["fingerprint"] == reach["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("smallest", "fingerprint").alias("group")
    )
    named = groups.join(
        groups.groupBy("group").agg(F.min("first_id").alias("component_id")), "group"
    ).select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
