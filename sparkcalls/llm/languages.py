"""Language of a text from piece probabilities, summed over all segmentations.

Every language has a probability for each piece of a fixed vocabulary. A word
can be cut into pieces in many ways; its probability in a language is the sum
over all of them, which the forward algorithm finds in one pass. The words of
a text are independent, and its language is the one that makes it most likely.
Piece probabilities are learned by expectation maximisation from the counts of
words in labelled texts.
"""

from __future__ import annotations

import os
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcalls.llm.storage import stored
from sparkcalls.sources.tables import read_table

#: About so many labelled texts are used per language; all, where there are fewer.
TEXTS_PER_LANGUAGE = 1000
ROUNDS = 2
UNKNOWN = "und"
_SPACE = "▁"
#: Longer words are learned from in parts of this length, whose probability a float can hold; they are scored whole.
_PART = 32
_UNSEEN = 1e-8
#: So much of a language's probability goes to pieces by how common they are in all languages, and as much to all alike.
FALLBACK = 0.1
#: So much of the probability in an unknown language goes to all pieces alike.
ALIKE = 0.22
#: So many characters, words times the longest one, are scored at once.
_CHARS_AT_ONCE = 400_000


def split_words(text: str) -> list[str]:
    """Words of a text in lower case without common signs, each with its leading space mark."""
    text = text.lower()
    for sign in ".,;:!?|()\"":
        text = text.replace(sign, " ")
    return [_SPACE + w for w in text.split()]


def vocabulary(model_file: str) -> frozenset[str]:
    """The lower-case pieces of a SentencePiece model."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()) if not model.is_byte(i) and not model.is_control(i))
    return frozenset(p for p in pieces if p == p.lower())


def expected_pieces(word: str, pieces: dict[str, float], longest: int) -> Iterator[tuple[str, float]]:
    """How often each piece is expected in a word, over its segmentations, in one language."""
    size = len(word)
    steps = []
    for start in range(size):
        for end in range(start + 1, min(size, start + longest) + 1):
            chance = pieces.get(word[start:end]) or (_UNSEEN if end == start + 1 else 0)
            if chance:
                steps.append((start, end, chance))
    before, after = [1.0] + [0.0] * size, [0.0] * size + [1.0]
    for start, end, chance in steps:
        before[end] += before[start] * chance
    for start, end, chance in reversed(steps):
        after[start] += chance * after[end]
    for start, end, chance in steps:
        yield word[start:end], before[start] * chance * after[end] / before[size]


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, and for every piece its probability in each of them."""

    languages: list[str]
    pieces: dict[str, list[float]]


def fit_languages(
    labelled: DataFrame, model_file: str, text_col: str = "text", lang_col: str = "lang", per_language: int = TEXTS_PER_LANGUAGE
) -> LanguageModel:
    """Learn piece probabilities from texts with a language.

    Rows with a NULL text or language are left out. About ``per_language``
    different texts are drawn for each language by a hash of the text, so that common
    languages don't crowd out others and the files' layout plays no part. The
    result holds one number per piece and language. A language whose texts
    lack a piece falls back on how common the piece is in all of them.
    """
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    texts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages, pieces = sorted(texts), vocabulary(model_file)
    if not languages:
        return LanguageModel([], {})
    shares = known.sparkSession.createDataFrame(
        [(k, min(1.0, per_language / n)) for k, n in texts.items()], "lang string, share double"
    )

    @F.pandas_udf("array<string>")
    def parts(values: pd.Series) -> pd.Series:
        return values.map(lambda text: [w[i : i + _PART] for w in split_words(text) for i in range(0, len(w), _PART)])

    words = stored(
        known.join(F.broadcast(shares), "lang")
        .where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
        .distinct()
        .select("lang", F.explode(parts("text")).alias("word"))
        .groupBy("lang", "word")
        .count(),
        "language-words",
    )
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chances, longest = {lang: dict.fromkeys(pieces, 1 / len(pieces)) for lang in languages}, max(map(len, pieces))
    for _ in range(ROUNDS):

        def expect(batches: Iterator[pd.DataFrame], chances=chances) -> Iterator[pd.DataFrame]:
            for batch in batches:
                sums = Counter()
                for lang, word, n in batch.itertuples(index=False):
                    for piece, share in expected_pieces(word, chances[lang], longest):
                        if piece in pieces:
                            sums[lang, piece] += n * share
                yield pd.DataFrame([(*k, v) for k, v in sums.items()], columns=["lang", "piece", "n"])

        found = words.repartition(tasks, "word").mapInPandas(expect, "lang string, piece string, n double")
        counts = {lang: {} for lang in languages}
        for r in found.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toLocalIterator():
            counts[r["lang"]][r["piece"]] = r["n"]
        chances = {}
        for lang, own in counts.items():
            total = sum(own.values()) + 0.01 * len(pieces)
            chances[lang] = {p: max(_UNSEEN, (own.get(p, 0) + 0.01) / total) for p in pieces}
    model = {}
    for piece in pieces:
        own = [chances[lang][piece] for lang in languages]
        common = FALLBACK * sum(own) / len(own) + FALLBACK / len(pieces)
        model[piece] = [(1 - 2 * FALLBACK) * p + common for p in own]
    return LanguageModel(languages, model)


def with_unknown(model: LanguageModel) -> LanguageModel:
    """``model`` with one more language, ``und``: a mix of all, in which rare pieces are more likely."""
    alike = ALIKE / max(1, len(model.pieces))
    pieces = {p: [*own, (1 - ALIKE) * sum(own) / len(own) + alike] for p, own in model.pieces.items()}
    return LanguageModel([*model.languages, UNKNOWN], pieces)


class PieceTree:
    """Pieces by their characters, walked for many words at once.

    ``rows`` holds the row of ``chances`` for the piece that ends at a node, 0
    for none. Characters have small numbers; all that occur only as a piece of
    their own, or in none, share the number 0 and are looked up in ``single``.
    """

    def __init__(self, model: LanguageModel):
        self.longest = max(map(len, model.pieces), default=1)
        long = sorted(p for p in model.pieces if len(p) > 1)
        letters = sorted(set("".join(long)))
        number = {c: k for k, c in enumerate(letters, 1)}
        starts = sorted({p[:i] for p in long for i in range(1, len(p) + 1)})
        node = {"": 1} | {start: k for k, start in enumerate(starts, 2)}
        unseen = [_UNSEEN] * len(model.languages)
        row = {piece: k for k, piece in enumerate(model.pieces, 1)}
        self.chances = np.array([[0.0] * len(unseen), *model.pieces.values(), unseen])
        self.number = np.zeros(sys.maxunicode + 1, np.int32)
        self.number[[ord(c) for c in letters]] = list(number.values())
        self.single = np.full(sys.maxunicode + 1, len(self.chances) - 1, np.int32)
        for piece in model.pieces:
            if len(piece) == 1:
                self.single[ord(piece)] = row[piece]
        self.rows = np.array([0, 0, *(row.get(s, 0) if len(s) > 1 else 0 for s in starts)], np.int32)
        self.next = np.zeros((len(self.rows), len(letters) + 1), np.int32)
        for start in starts:
            self.next[node[start[:-1]], number[start[-1]]] = node[start]

    def log_chances(self, words: list[str]) -> np.ndarray:
        """Log probability of every word in each language; the words are in order of length, the longest first.

        ``sums`` holds the sums over all segmentations up to the next few places. They are
        brought back to 1 from time to time, so that words of any length can be scored.
        """
        lengths = np.array([len(w) for w in words])
        longer = np.searchsorted(-lengths, -np.arange(lengths[0] + 1), "left")
        places = np.arange(lengths[0])[:, None] < lengths
        letters = np.zeros((len(words), lengths[0]), np.uint32)
        letters[places.T] = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        letters = np.ascontiguousarray(letters.T)
        numbers, singles = self.number[letters], self.single[letters]
        ring = self.longest + 1
        sums = np.zeros((ring, len(words), self.chances.shape[1]))
        sums[0] = 1
        scale = np.zeros(sums.shape[1:])
        for start in range(lengths[0]):
            here, at = sums[start % ring], np.arange(longer[start])
            if start % 16 == 15:
                now = here[at].copy()
                scale[at] += np.log(now)
                sums[:, at] /= now
            sums[(start + 1) % ring, at] += here[at] * self.chances[singles[start, at]]
            nodes = self.next[1, numbers[start, at]]
            for end in range(start + 1, min(lengths[0], start + self.longest)):
                on = (nodes > 0) & places[end, at]
                at = at[on]
                if not len(at):
                    break
                nodes = self.next[nodes[on], numbers[end, at]]
                rows = self.rows[nodes]
                ends = np.flatnonzero(rows)
                sums[(end + 1) % ring, at[ends]] += here[at[ends]] * self.chances[rows[ends]]
            here[:] = 0
            ended = np.arange(longer[start + 1], longer[start])
            scale[ended] += np.log(sums[(start + 1) % ring, ended])
        return scale


class WordScores(dict):
    """Rows of ``scores``, the log probabilities of words in each language, by word."""

    def __init__(self, model: LanguageModel, limit: int = 400_000):
        super().__init__()
        self.languages = model.languages
        self.tree = PieceTree(model)
        self.scores = np.zeros((limit, len(model.languages)))

    def learn(self, words: set[str]) -> None:
        """Add the words that are not known yet; all others are forgotten when there is no room."""
        new = sorted(words - self.keys(), key=len, reverse=True)
        if len(self) + len(new) > len(self.scores):
            self.clear()
            new = sorted(words, key=len, reverse=True)
            if len(new) > len(self.scores):
                self.scores = np.zeros((len(new), len(self.languages)))
        start = 0
        while start < len(new):
            part, first = new[start : start + max(1, _CHARS_AT_ONCE // len(new[start]))], len(self)
            start += len(part)
            self.scores[first : first + len(part)] = self.tree.log_chances(part)
            self.update(zip(part, range(first, first + len(part))))

    def of_texts(self, texts: list[str | None]) -> list[tuple[str, float, float]]:
        """For each text, the language that makes it most likely, its share of the probability and its lead.

        The last language is the unknown one. The lead is how far the log
        probability is above that one's, for each character.
        """
        known = [bool(self.languages[1:] and t and any(map(str.isalpha, t))) for t in texts]
        parts = [split_words(t) if k else [] for t, k in zip(texts, known)]
        self.learn(set().union(*parts))
        found = []
        for words, scored in zip(parts, known):
            if not scored:
                found.append((UNKNOWN, 0.0, 0.0))
                continue
            total = self.scores[np.fromiter(map(self.__getitem__, words), np.int64, len(words))].sum(0)
            best = int(total[:-1].argmax())
            share, lead = 1 / np.exp(total[:-1] - total[best]).sum(), (total[best] - total[-1]) / sum(map(len, words))
            found.append((self.languages[best], float(share), float(lead)))
        return found


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``lead``.

    ``score`` is the language's share of the probability among those learned.
    ``lead`` tells whether it explains the text at all: it is the difference of
    log probabilities to an unknown language for each character. Texts like the
    learned ones have a positive lead. Others in a learned language lie around
    zero, and texts in other languages mostly below -0.17.

    A text that is NULL or has no letter is ``und`` with score and lead 0, and
    so is every text if the model has no language. Equal scores go to the
    language that comes first by name. Columns of these names are replaced.
    """
    whole = with_unknown(model)

    @F.pandas_udf("lang string, score double, lead double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = WordScores(whole)
        for texts in batches:
            found = [f for i in range(0, len(texts), 200) for f in words.of_texts(texts.iloc[i : i + 200].tolist())]
            yield pd.DataFrame(found, columns=["lang", "score", "lead"])

    found = docs.select(F.struct("*").alias("doc"), identify(F.col(text_col)).alias("found"))
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in ("lang_pred", "score", "lead")]
    return found.select(*kept, F.col("found.lang").alias("lang_pred"), "found.score", "found.lead")


def held_out(id_col: str):
    """Whether a row is kept from learning, by its id: one in four."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Language of every document, learned from three documents in four.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~held_out("doc_id")), os.path.join(folder, "piece_bpe_32k.model"))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score"
    )
