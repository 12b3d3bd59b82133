"""Passages of benchmark items inside documents, found by a prefix-filtered set join.

An item is looked for by its windows: every ``window_words`` words in a row, or
the whole item if it is shorter. A window is a set of shingles, and a document
holds the window only if it holds all of them, so:

* Shingles are ordered by how often the corpus has them. A window needs only
  its rarest one to be joined with the places that could hold it (prefix).
* The window must fit between the ends of the passage around such a place
  (length), at the offset of that shingle (position).
* What is left is compared word by word over a stretch as long as the window.

Before the join, documents are reduced to passages whose shingles all belong to
some window. That is tested against a bit table of fixed size, which may let
others through but never leaves one out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcalls.llm.storage import stored
from sparkcalls.sources.tables import read_table

SHINGLE_WORDS = 3
#: The bit table has 2 to this power bits: 2 MB.
TABLE_POWER = 24
#: Windows of up to so many bytes in all are sent to every executor; more are joined by a shuffle.
MOST_BROADCAST = 16_000_000

#: Bytes of words as they are compared: ASCII letters in lower case, and spaces for all that divides words.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
_ODD = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every ``size`` words in a row, from the words' own."""
    count = max(0, len(hashes) - size + 1)
    mixed = np.full(count, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i : i + count]) * _ODD
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _shingle_rows(hashes: np.ndarray) -> list[dict]:
    return [{"offset": i, "shingle": s} for i, s in enumerate(hashes.view(np.int64).tolist())]


def item_windows(text: str | None, window_words: int) -> list[dict]:
    """All windows of an item, each with its words and the shingles at their offsets."""
    words = split_words(text)
    if not words:
        return []
    hashes, size = hash_words(words), min(window_words, len(words))
    return [
        {
            "words": b" ".join(words[i : i + size]).decode("utf-8", "replace"),
            "n": size,
            "shingles": _shingle_rows(shingle_hashes(hashes[i : i + size], min(size, SHINGLE_WORDS))),
        }
        for i in range(len(words) - size + 1)
    ]


class KnownShingles:
    """Tells which passages of a text could hold a window of one of ``sizes`` words."""

    def __init__(self, table: np.ndarray, sizes: list[int]):
        self.table, self.sizes = table, sizes
        self.longest = max(sizes, default=1)

    def known(self, shingles: np.ndarray) -> np.ndarray:
        bit = shingles >> np.uint64(64 - TABLE_POWER)
        return (self.table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)

    def passages(self, text: str | None) -> tuple[int, list[dict]]:
        """How many words a text has, and its suspicious passages in parts that overlap.

        A part owns the windows that start in its first ``longest`` words and holds all their words.
        """
        words = split_words(text)
        hashes = hash_words(words)
        shingles = {k: shingle_hashes(hashes, k) for k in {min(n, SHINGLE_WORDS) for n in self.sizes}}
        known = {k: self.known(s) for k, s in shingles.items()}
        starts = np.zeros(len(words), bool)
        for n in self.sizes:
            k = min(n, SHINGLE_WORDS)
            if len(words) >= n and known[k].any():
                run = np.concatenate([[0], np.cumsum(known[k])])
                need = n - k + 1
                starts[: len(words) - n + 1] |= run[need:] - run[:-need] == need
        parts = []
        for block in np.unique(np.flatnonzero(starts) // self.longest).tolist():
            first = block * self.longest
            last = first + 2 * self.longest - 1
            held = [
                row
                for k, s in shingles.items()
                for row, there in zip(_shingle_rows(s[first : last - k + 1]), known[k][first : last - k + 1])
                if there
            ]
            text_part = b" ".join(words[first:last]).decode("utf-8", "replace")
            parts.append({"first": first, "words": text_part, "shingles": held})
        return len(words), parts


def _shingle_table(windows: DataFrame) -> np.ndarray:
    """A bit for every shingle of ``windows``. At most 2^18 numbers reach the driver, whatever there is."""
    bit = F.shiftrightunsigned("at.shingle", 64 - TABLE_POWER)
    rows = (
        windows.select(F.explode("shingles").alias("at"))
        .select(F.floor(bit / 64).alias("place"), (bit % 64).cast("int").alias("bit"))
        .groupBy("place")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
        .collect()
    )
    table = np.zeros(1 << (TABLE_POWER - 6), np.int64)
    table[[r["place"] for r in rows]] = [r["bits"] for r in rows]
    return table.view(np.uint64)


def _sent_if_small(rows: DataFrame) -> DataFrame:
    """``rows`` of windows, marked to be sent to every executor if their bytes allow it."""
    size = rows.agg(F.sum(F.octet_length("words") + 64)).first()[0] or 0
    return F.broadcast(rows) if size <= MOST_BROADCAST else rows


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: what it shares with ``items``, and where.

    Columns: ``id_col``; ``n_words``; ``places``, an array of structs ``first``
    and ``n`` in order, the first word (from 0) and number of words of every
    window found; ``items``, the ids of the items they belong to, as strings in
    order. NULL and empty texts have no words and hold nothing. An item that
    several rows repeat counts once; one without an id is found but not named.
    Rows with repeated or NULL ids keep a row each. Other columns are ignored.
    """
    shingles = "array<struct<offset:int,shingle:long>>"

    @F.pandas_udf(f"array<struct<words:string,n:int,shingles:{shingles}>>")
    def windows_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: item_windows(t, window_words), na_action=None)

    found = items.select(F.col(item_col).cast("string").alias("item"), F.explode(windows_of(F.col(item_text_col))).alias("window"))
    named = stored(found.select("item", "window.*"), "item-windows")
    windows = stored(
        named.groupBy("words").agg(F.first("n").alias("n"), F.first("shingles").alias("shingles")), "different-windows"
    )
    sizes = [r["n"] for r in windows.select("n").distinct().collect()]
    known = KnownShingles(_shingle_table(windows), sorted(sizes))

    @F.pandas_udf(f"n_words long, parts array<struct<first:long,words:string,shingles:{shingles}>>")
    def passages(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([known.passages(t) for t in texts], columns=["n_words", "parts"])

    texts = stored(
        docs.select(F.col(id_col).alias("id"), passages(F.col(text_col)).alias("found")).select(
            F.monotonically_increasing_id().alias("row"), "id", "found.*"
        ),
        "passages",
    )
    marks = texts.select("row", F.explode("parts").alias("part")).select(
        "row", "part.first", F.col("part.words").alias("passage"), F.explode("part.shingles").alias("at")
    )
    common = marks.groupBy("at.shingle").count()
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)), "at.shingle", "at.offset"))
    rarest_of = stored(
        windows.select("words", "n", F.explode("shingles").alias("at"))
        .join(common.withColumnRenamed("shingle", "known"), F.col("at.shingle") == F.col("known"), "left")
        .groupBy("words", "n")
        .agg(rarest.alias("rarest"))
        .where("rarest.col1 > 0")
        .select("words", "n", F.col("rarest.shingle").alias("shingle"), F.col("rarest.offset").alias("offset")),
        "rarest-shingles",
    )
    prefixes = _sent_if_small(rarest_of)
    start = F.col("at.offset") - F.col("offset")
    held = F.split("passage", " ")
    occurrences = (
        marks.join(prefixes, F.col("at.shingle") == F.col("shingle"))
        .where((start >= 0) & (start < known.longest))
        .where(start + F.col("n") <= F.size(held))
        .where(F.array_join(F.slice(held, F.greatest(start, F.lit(0)) + 1, F.col("n")), " ") == F.col("words"))
        .select("row", (F.col("first") + start).alias("first"), "n", "words")
    )
    seen = (
        occurrences.join(_sent_if_small(named.select("words", "item").distinct()), "words")
        .groupBy("row")
        .agg(
            F.array_sort(F.collect_set(F.struct("first", "n"))).alias("places"),
            F.array_sort(F.collect_set("item")).alias("items"),
        )
    )
    return texts.select("row", "id", "n_words").join(seen, "row", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("places", F.array()).alias("places"),
        F.coalesce("items", F.array()).alias("items"),
    )


def words_covered(places) -> F.Column:
    """How many different words lie in ``places``, which are in order."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))

    def add(so_far, place):
        end = F.greatest(so_far["end"], place["first"] + place["n"])
        return F.struct((so_far["n"] + end - F.greatest(so_far["end"], F.least(place["first"], end))).alias("n"), end.alias("end"))

    return F.aggregate(places, start, add, lambda total: total["n"])


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document of ``documents`` holds of the items of ``benchmark``."""
    found = find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        words_covered(F.col("places")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("places") > 0).alias("contaminated"),
    )
