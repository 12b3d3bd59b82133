r"""Conversations as training text, with a mask of what the model learns from.

A message is written ``<|start|>role<|text|>text<|end|>``. Turns in a row by
the same role make one message, their texts divided by ``<|next|>``. Inside
roles and texts a backslash is doubled and ``<|`` becomes ``<\|``, so a text
can never imitate a mark and everything can be read back.

All of it is Spark expressions over one array of turns per conversation. A
conversation's text is one value, so it is put together in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"


def _escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """Text as it was before it was written between marks."""
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def _parts(text: Column, mark: str) -> Column:
    return F.split(text, mark.replace("|", r"\|"))


def format_conversations(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: ``conv_col``, ``formatted`` and ``segments``.

    ``segments`` holds the formatted text cut into structs of ``text`` and
    ``learned``, which is true for the texts of ``learned_role`` and false for
    marks and other roles' texts. Turns are in the order of ``turn_col``; ties
    follow role, then text, and a NULL turn comes last. NULL roles and texts
    are written as empty ones. Turns with a NULL ``conv_col`` make one
    conversation; other columns are ignored.
    """
    said = turns.select(
        F.col(conv_col).alias("conv"),
        F.struct(
            F.col(turn_col).isNull().alias("last"),
            F.col(turn_col).alias("turn"),
            F.coalesce(role_col, F.lit("")).alias("role"),
            F.coalesce(text_col, F.lit("")).alias("text"),
        ).alias("said"),
    )
    sorted_turns = said.groupBy("conv").agg(F.array_sort(F.collect_list("said")).alias("turns"))

    def written(turn: Column, place: Column) -> Column:
        before = F.get("turns", place - 1)["role"]
        opening = F.concat(F.lit(START), _escape(turn["role"]), F.lit(TEXT))
        mark = (
            F.when(place == 0, opening)
            .when(before == turn["role"], F.lit(NEXT))
            .otherwise(F.concat(F.lit(END), opening))
        )
        return F.array(
            F.struct(mark.alias("text"), F.lit(False).alias("learned")),
            F.struct(_escape(turn["text"]).alias("text"), (turn["role"] == learned_role).alias("learned")),
        )

    closing = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("learned")))
    return sorted_turns.select(
        F.col("conv").alias(conv_col),
        F.concat(F.flatten(F.transform("turns", written)), closing).alias("segments"),
    ).select(conv_col, F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of structs of ``role`` and ``text``."""
    messages = _parts(formatted, END)

    def turns_of(message: Column) -> Column:
        role = unescape(F.replace(_parts(message, TEXT)[0], F.lit(START), F.lit("")))
        return F.transform(
            _parts(_parts(message, TEXT)[1], NEXT),
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    return F.flatten(F.transform(F.slice(messages, F.lit(1), F.size(messages) - 1), turns_of))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What formatted conversations hold when read back, in numbers and digests.

    Per ``conv_id``: ``n_turns`` and ``turns_sha256`` (role, line break, text
    and line break of every turn), ``loss_chars`` and ``loss_sha256`` (the
    texts that the model learns from, in order) and ``formatted_chars``.
    """
    read = format_conversations(turns).select(
        "conv_id",
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: unescape(s["text"])), ""
        ).alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
