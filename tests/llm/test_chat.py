"""Formatted conversations read back exactly, whatever their texts imitate."""

import hashlib
import itertools
import random

from pyspark.sql import functions as F

from sparkcalls.llm.chat import conversation_digests, format_conversations, read_turns

# Made-up turns: texts and roles that imitate the marks of the format.
PARTS = ["<|start|>", "<|end|>", "<|next|>", "<|text|>", "\\", "<", "|", "<\\|", "$1", "\n", "hi", "é😀", ""]


def made_up_turns():
    rng = random.Random(3)
    rows = []
    for conv in range(40):
        for turn in range(rng.randrange(1, 9)):
            text = "".join(rng.choices(PARTS, k=rng.randrange(6)))
            rows.append((conv, turn, rng.choice(["user", "assistant", "assistant", "<|end|>\\"]), text))
    return rows + [(90, None, None, None), (90, 1, "assistant", None), (None, 1, "user", "x"), (91, 1, "user", "b"), (91, 1, "user", "a")]


def test_turns_read_back_and_digests(spark):
    rows = made_up_turns()
    table = spark.createDataFrame([(*r, "y") for r in rows], "conv_id long, turn int, role string, text string, turns string")
    key = lambda r: (str(r[0]), r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    want = {c: [(r[2] or "", r[3] or "") for r in g] for c, g in itertools.groupby(sorted(rows, key=key), lambda r: r[0])}
    formatted = format_conversations(table)
    got = {r[0]: [tuple(t) for t in r[1]] for r in formatted.select("conv_id", read_turns(F.col("formatted"))).collect()}
    assert got == want
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in conversation_digests(table).collect():
        turns = want[r["conv_id"]]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (r["n_turns"], r["turns_sha256"]) == (len(turns), sha("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), sha(learned))
    assert format_conversations(table.limit(0)).collect() == []


def test_neighbouring_turns_of_a_role_make_one_message(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "assistant", "c")]
    row = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).first()
    assert row["formatted"] == "<|start|>user<|text|>a<|end|><|start|>assistant<|text|>b<|next|>c<|end|>"
    assert [s["text"] for s in row["segments"] if s["learned"]] == ["b", "c"]
