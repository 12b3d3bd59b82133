"""Token counts against the tokenizer library on whole texts."""

import os
import random

import sentencepiece

from sparkcalls.llm.token_counts import PieceCounts, count_tokens, whole_tokens

PARTS = ["the", "and", " ", "  ", "▁", "\n", "\t", "é", "<s>", "</s>", "<unk>", "　", "x", "ing", "日本", "😀", "\x00", ".", ",", "<0x0A>", "ﬁ", "\xa0", "12"]


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_are_those_of_whole_texts():
    model = sentencepiece.SentencePieceProcessor(model_file=model_file())
    counts = PieceCounts(model, whole_tokens(model), limit=20)
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randrange(12)))
        assert counts.of_text(text) == len(model.encode(text)), text


def test_odd_rows_and_other_columns(spark):
    texts = [None, "", " ", "a", "a", "word " * 50_000, "x" * 100_000]
    docs = spark.createDataFrame([(t, 5) for t in texts], "text string, n_tokens int")
    model = sentencepiece.SentencePieceProcessor(model_file=model_file())
    got = sorted((r["n_tokens"], r["text"] or "") for r in count_tokens(docs, model_file()).collect())
    assert got == sorted((len(model.encode(t or "")), t or "") for t in texts)
    assert count_tokens(docs.limit(0), model_file()).collect() == []
