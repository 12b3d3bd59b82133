"""Tokens per text, as a SentencePiece BPE model counts them.

Most words of a text are tokens of their own. Which ones is settled once,
before any text is read: every vocabulary string that the model encodes as
itself alone goes into a table of whole tokens. A text is cut where no token
of the vocabulary can reach across, and only pieces outside the table are
merged by the model.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcalls.sources.tables import read_table

SPACE = "▁"
_PIECE = re.compile(" +[^ ]*")


def whole_tokens(model: sentencepiece.SentencePieceProcessor) -> list[str]:
    """Words that the model encodes as exactly one token, without their leading space."""
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    words = [p[1:] for p in pieces if p.startswith(SPACE) and SPACE not in p[1:] and p != SPACE]
    return [w for w, ids in zip(words, model.encode(words, num_threads=1)) if len(ids) == 1]


def cuts_at_spaces(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether no token holds a space after another character, so that words are merged apart."""
    return all(SPACE not in model.id_to_piece(i).lstrip(SPACE) for i in range(model.get_piece_size()))


class PieceCounts(dict):
    """Token counts of text pieces: whole tokens from the start, others once the model merged them.

    At most ``limit`` pieces are remembered beside the whole tokens.
    """

    def __init__(self, model: sentencepiece.SentencePieceProcessor, whole: list[str], limit: int = 400_000):
        super().__init__({"": 1} | dict.fromkeys(whole, 1))
        self.model = model
        self.room = self.limit = limit
        self.whole = whole

    def __missing__(self, piece: str) -> int:
        if not self.room:
            self.clear()
            self.update({"": 1} | dict.fromkeys(self.whole, 1))
            self.room = self.limit
        self.room -= 1
        count = self[piece] = len(self.model.encode(piece))
        return count

    def of_text(self, text: str | None) -> int:
        """Tokens of a whole text; 0 for NULL and for the empty text."""
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        words = text.split(" ")
        if "" in words:
            words = [p[1:] for p in _PIECE.findall(" " + text)]
        return sum(map(self.__getitem__, words))


def count_tokens(docs: DataFrame, model_file: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """``docs`` with ``count_col``, the number of tokens of every whole text.

    ``model_file`` is a SentencePiece BPE model; begin, end and other special
    tokens are not added. It is read once, where this function is called. NULL
    and empty texts have 0 tokens. A column named ``count_col`` is replaced.
    """
    with open(model_file, "rb") as f:
        proto = f.read()
    model = sentencepiece.SentencePieceProcessor(model_proto=proto)
    if not cuts_at_spaces(model):
        raise ValueError(f"{model_file} has tokens that reach across a space")
    whole = whole_tokens(model)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = PieceCounts(sentencepiece.SentencePieceProcessor(model_proto=proto), whole)
        for texts in batches:
            yield pd.Series([counts.of_text(t) for t in texts], dtype="int64")

    return docs.withColumn(count_col, count(F.col(text_col)))


def document_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 4096
) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than ``limit`` tokens.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, os.path.join(folder, "piece_bpe_32k.model")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
