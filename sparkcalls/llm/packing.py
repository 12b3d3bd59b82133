"""Documents packed into token sequences of one length, with little room left.

The plan is made for lengths, not for documents: how many pieces have which
length is a table of at most ``capacity`` rows, whatever the corpus holds.

1. Large pieces are put in groups of equal size by length, and each counts as
   long as the longest of its group (linear grouping).
2. For these few sizes, configurations are chosen that fill a sequence: the
   largest size left, and what fills the rest best. One configuration serves
   as many sequences as its sizes last.
3. Actual pieces take the places of their group, which frees the room that
   rounding up had kept.
4. Small pieces, from long to short, go where the least room is left that
   holds them.

The plan says which pieces of a length, by rank, lie in which sequences. Spark
numbers the pieces of every length and looks their sequences up.
"""

from __future__ import annotations

import os
import re
import struct
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sparkcalls.llm.storage import stored
from sparkcalls.sources.tables import read_table

SIZES = 128
ROWS_PER_SLOT = 100_000
_RANK_BITS = 40
#: Words of printable ASCII and Latin-1 letters, and how the tokenizer divides them in lower case.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


class WordIds(dict):
    """Token ids of white-space separated words, as little-endian 32-bit numbers.

    For tokenizers that lower the case, drop white space and encode every run
    of letters, every digit and every run of signs apart, so that a text's ids
    are those of its words in a row. The first ``limit`` words are remembered.
    """

    def __init__(self, tokenizer: Tokenizer, limit: int = 500_000):
        super().__init__()
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.limit = limit
        by_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.signs = str.maketrans({c: by_bytes.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xDF, 0x100))})

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if not _PLAIN.fullmatch(text) or "<|" in text:
            found = self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        else:
            small = text.lower()
            parts = [small] if small.isalpha() else _PARTS.findall(small)
            if parts == [text]:
                signs = text if text.isascii() else text.translate(self.signs)
                found = self._packed([t.id for t in self.model.tokenize(signs)])
            else:
                found = b"".join([self[part.encode()] for part in parts])
        if len(self) >= self.limit:
            self.clear()
        self[word] = found
        return found

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def of_text(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


def token_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document's token ids, cut into pieces of at most ``capacity``.

    One row per piece: ``id_col``, ``piece`` from 0, ``start`` (the document's
    ids before it), ``length`` and ``ids`` (binary, little-endian 32-bit). A
    document's ids end with ``end_id``; a NULL or empty text has that id only.
    ``tokenizer_file`` is read where this function is called.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    @F.pandas_udf("array<binary>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = WordIds(Tokenizer.from_str(definition))
        for texts in batches:
            ids = (words.of_text(t) + end for t in texts)
            yield pd.Series([[x[i : i + step] for i in range(0, len(x), step)] for x in ids], dtype=object)

    return docs.select(F.col(id_col), F.posexplode(encode(F.col(text_col))).alias("piece", "ids")).select(
        id_col,
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        F.expr("octet_length(ids) div 4").cast("long").alias("length"),
        "ids",
    )


def _best_filling(sizes: list[int], left: list[int], room: int) -> dict[int, int]:
    """Of sizes that are left, how many of each fill ``room`` best."""
    reach, steps = 1, []
    within = (1 << (room + 1)) - 1
    for k, size in enumerate(sizes):
        for _ in range(min(left[k], room // size)):
            steps.append((k, size, reach))
            reach |= (reach << size) & within
    filled, taken = reach.bit_length() - 1, defaultdict(int)
    for k, size, before in reversed(steps):
        if not before >> filled & 1:
            taken[k] += 1
            filled -= size
    return taken


def _size_groups(counts: dict[int, int], sizes: int) -> list[list[list[int]]]:
    """Pieces from long to short in groups of equal size: runs of [length, first rank, pieces]."""
    share = -(-sum(counts.values()) // sizes)
    groups, room = [], 0
    for length in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[length]:
            if not room:
                groups.append([])
                room = share
            n = min(room, counts[length] - rank)
            groups[-1].append([length, rank, n])
            rank, room = rank + n, room - n
    return groups


def plan_sequences(counts: dict[int, int], capacity: int, sizes: int = SIZES) -> np.ndarray:
    """Where the pieces of every length go, for ``counts`` pieces by length.

    Each row holds (length, first rank, pieces, first sequence): so many
    pieces of a length, from that rank on, lie in as many sequences in a row.
    """
    placed: list[tuple[int, int, int, int]] = []
    room_left: dict[int, list[tuple[int, int]]] = defaultdict(list)
    small = capacity // 8
    groups = _size_groups({k: n for k, n in counts.items() if k > small}, sizes)
    rounded = [runs[0][0] for runs in groups]
    left = [sum(n for *_, n in runs) for runs in groups]
    sequences = 0
    for largest in range(len(groups)):
        while left[largest]:
            left[largest] -= 1
            taken = _best_filling(rounded, left, capacity - rounded[largest])
            left[largest] += 1
            taken[largest] += 1
            times = min(left[k] // m for k, m in taken.items())
            bounds, filled = {0, times}, []
            for k, m in taken.items():
                left[k] -= m * times
                for _ in range(m):
                    at = 0
                    while at < times:
                        length, rank, n = groups[k][0]
                        used = min(n, times - at)
                        groups[k][0] = [length, rank + used, n - used]
                        if used == n:
                            groups[k].pop(0)
                        placed.append((length, rank, used, sequences + at))
                        filled.append((at, at + used, length))
                        bounds.add(at := at + used)
            edges = sorted(bounds)
            free = np.full(len(edges) - 1, capacity)
            for a, b, length in filled:
                free[edges.index(a) : edges.index(b)] -= length
            for a, b, r in zip(edges, edges[1:], free.tolist()):
                room_left[r].append((sequences + a, b - a))
            sequences += times
    for length in sorted((k for k in counts if k <= small), reverse=True):
        rank, room = 0, length
        while rank < counts[length]:
            while room <= capacity and not room_left[room]:
                room += 1
            if room > capacity:
                new = -(-(counts[length] - rank) // (capacity // length))
                room_left[capacity].append((sequences, new))
                sequences, room = sequences + new, capacity
            first, n = room_left[room].pop()
            used = min(n, counts[length] - rank)
            if used < n:
                room_left[room].append((first + used, n - used))
            placed.append((length, rank, used, first))
            room_left[room - length].append((first, used))
            rank, room = rank + used, max(length, room - length)
    return np.array(sorted(placed), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int, key_cols: list[str]) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, its place in a sequence of ``capacity``.

    ``length`` is a piece's length, from 1 to ``capacity``. ``key_cols`` tell
    pieces apart; rows that are equal in all of them get a place each. Pieces
    lie in a sequence without gaps, the first at 0. ``pieces`` is read several
    times, so it should be a written table.
    """
    by_length = pieces.groupBy("length").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in by_length.collect()}
    slots = max(1, -(-max(counts.values(), default=0) // ROWS_PER_SLOT))
    plan = plan_sequences(counts, capacity)
    starts, firsts = (plan[:, 0] << _RANK_BITS) + plan[:, 1], plan[:, 3]

    @F.pandas_udf("long")
    def sequence(length: pd.Series, rank: pd.Series) -> pd.Series:
        place = (length.to_numpy() << _RANK_BITS) + rank.to_numpy()
        run = np.searchsorted(starts, place, "right") - 1
        return pd.Series(firsts[run] + place - starts[run])

    dealt = pieces.withColumn("slot", F.pmod(F.xxhash64(*key_cols), F.lit(slots)))
    before = (
        dealt.groupBy("length", "slot")
        .agg(F.count("*").alias("n"))
        .select(
            "length",
            "slot",
            (F.sum("n").over(Window.partitionBy("length").orderBy("slot")) - F.col("n")).alias("before"),
        )
    )
    ranked = dealt.withColumn(
        "rank", F.row_number().over(Window.partitionBy("length", "slot").orderBy(*key_cols)) - 1
    ).join(F.broadcast(before) if slots * len(counts) < 100_000 else before, ["length", "slot"])
    own = Window.partitionBy("sequence_id").orderBy(F.desc("length"), *key_cols)
    return (
        ranked.withColumn("sequence_id", sequence("length", F.col("before") + F.col("rank")))
        .withColumn("offset", F.sum("length").over(own.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length"))
        .drop("slot", "rank", "before")
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every piece of every document with its place in a sequence of ``capacity`` tokens.

    Columns: ``id_col``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of
    the piece's ids, to check them when the sequences are written),
    ``sequence_id`` and ``offset``. NULL and empty texts take one token, the
    end id. Rows with repeated or NULL ids are packed one by one; an empty
    table gives an empty result. Other columns are ignored.
    """
    pieces = stored(
        token_pieces(docs, tokenizer_file, end_id, capacity, id_col, text_col).select(
            id_col, "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
        ),
        "pieces",
    )
    return pack(pieces, capacity, [id_col, "piece", "ids_crc32"]).select(
        id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The ``documents`` table packed into sequences of 4096 tokens.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
