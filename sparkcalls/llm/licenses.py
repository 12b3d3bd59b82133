"""Licence statements found by an exact set-similarity join.

Texts are cut into overlapping blocks of words, long enough to hold every
template. A block matches a template if it contains at least the template's
share of different words. The join finds every such pair without comparing all:

* Words are ordered by how often the corpus has them, rare ones first. A block
  that holds enough of a template must hold one of its first words (prefix).
* It must have as many different words as the match needs (length).
* From the first word in common on, both must have enough words left (position).

Only words of templates are looked at. Templates of consecutive words are then
looked up word by word, and their places are counted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcalls.llm.storage import stored
from sparkcalls.sources.tables import read_table

#: Anything but ASCII digits, ASCII letters and characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """Words that mark a licence: in a row, or a share of them in any order.

    The words ``together``, which tell it from similar ones, must be there in a row.
    """

    label: str
    words: str
    share: float = 0.8
    in_a_row: bool = False
    together: str = ""


PHRASES = (
    Template("mit", "mit license", 1.0, True),
    Template("apache", "apache license", 1.0, True),
    Template("gpl", "general public license", 1.0, True),
)

#: Sentences of well-known licences and of notices that refer to them.
STATEMENTS = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("apache", "you may not use this file except in compliance with the license"),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", together="by nc"),
)


def _places(text: Column, known: list[str]) -> tuple[Column, Column]:
    """Of a text split into ``words``: how many there are, and where those of ``known`` stand."""
    edge = F.when(F.get("words", F.lit(0)) == "", 1).otherwise(0)
    last = F.when((F.size("words") > 1) & (F.element_at("words", -1) == ""), 1).otherwise(0)
    found = F.transform("words", lambda w, i: F.when(w.isin(known), F.struct(i.alias("place"), w.alias("word"))))
    return (F.size("words") - edge - last).cast("long"), F.array_compact(found)


def scan_licenses(
    docs: DataFrame, templates: tuple[Template, ...] = PHRASES + STATEMENTS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: the licences that its text states, and where.

    Columns: ``id_col``; ``n_words``; ``n_places``, ``first_word`` and
    ``last_word`` (how many places hold the words of an in-a-row template, and
    the smallest and largest word they start at, from 0); ``phrase_labels``
    (of those templates) and ``labels`` (of all), sorted and comma-joined;
    ``score``, the largest share of a matching template's words that a block
    holds, 0 without a match. Words are runs of ASCII letters and digits and
    characters beyond ASCII, with A-Z in lower case. NULL and empty texts have
    no words and no labels; repeated rows and NULL ids keep a row each.
    """
    spark = docs.sparkSession
    vocabulary = sorted({w for t in templates for w in t.words.split()})
    step = max(len(t.words.split()) for t in templates)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    split = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.split(F.translate(F.coalesce(text_col, F.lit("")), upper, lower), BETWEEN_WORDS).alias("words"),
    )
    n_words, found = _places(F.col("words"), vocabulary)
    shift = F.when(F.get("words", F.lit(0)) == "", 1).otherwise(0)
    texts = stored(
        split.select("row", "id", n_words.alias("n_words"), shift.alias("shift"), found.alias("found")), "license-words"
    )
    every_place = texts.select("row", "shift", F.explode("found").alias("at")).select(
        "row", (F.col("at.place") - F.col("shift")).alias("place"), F.col("at.word").alias("word")
    )
    counts = {r["word"]: r["count"] for r in every_place.groupBy("word").count().collect()}
    rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}

    wanted, first_words = [], []
    for number, t in enumerate(templates):
        words = [rank[w] for w in t.words.split()]
        ordered = sorted(set(words))
        needed = math.ceil(t.share * len(ordered) - 1e-9)
        row = [(i, r) for i, r in enumerate(words)] if t.in_a_row else None
        together = [(i, rank[w]) for i, w in enumerate(t.together.split())]
        for position, r in enumerate(ordered[: len(ordered) - needed + 1]):
            wanted.append((r, number, t.label, ordered, position, needed, row, together))
            first_words.append(r)
    table = F.broadcast(
        spark.createDataFrame(
            wanted,
            "word int, template int, label string, ordered array<int>, position int, needed int,"
            " in_a_row array<struct<step:int,word:int>>, together array<struct<step:int,word:int>>",
        )
    )
    ranks = F.broadcast(spark.createDataFrame(list(rank.items()), "word string, rank int"))

    rare = sorted({w for w, r in rank.items() if r in first_words})
    worth = texts.where(F.exists("found", lambda at: at["word"].isin(rare)))
    placed = (
        worth.select("row", "shift", F.explode("found").alias("at"))
        .select("row", (F.col("at.place") - F.col("shift")).alias("place"), F.col("at.word").alias("word"))
        .join(ranks, "word")
    )
    own = F.expr(f"place div {step}").cast("int")
    blocks = (
        placed.select("row", F.explode(F.array(own - 1, own)).alias("block"), F.struct("place", F.col("rank").alias("word")).alias("at"))
        .groupBy("row", "block")
        .agg(F.collect_list("at").alias("at"))
        .withColumn("held", F.array_sort(F.array_distinct(F.col("at.word"))))
    )

    def stands(words: str, place: Column) -> Column:
        return F.forall(
            words, lambda w: F.array_contains("at", F.struct((place + w["step"]).alias("place"), w["word"].alias("word")))
        )

    left = lambda size, position: size - position - 1
    matches = (
        blocks.select("row", "block", "at", "held", F.posexplode("held").alias("held_position", "word"))
        .join(table, "word")
        .where(F.size("held") >= F.col("needed"))
        .where(
            F.least(left(F.size("held"), F.col("held_position")), left(F.size("ordered"), F.col("position"))) + 1
            >= F.col("needed")
        )
        .where(~F.arrays_overlap(F.slice("held", F.lit(1), F.col("held_position")), "ordered"))
        .withColumn("shared", F.size(F.array_intersect("held", "ordered")))
        .where(F.col("shared") >= F.col("needed"))
        .where(F.exists(F.col("at.place"), lambda p: stands("together", p)))
    )

    starts = F.filter(F.col("at.place"), lambda p: (F.expr(f"block * {step}") <= p) & (p < F.expr(f"(block + 1) * {step}")) & stands("in_a_row", p))
    phrase = F.col("in_a_row").isNotNull()
    seen = (
        matches.withColumn("starts", F.when(phrase, starts))
        .where(~phrase | (F.size("starts") > 0))
        .groupBy("row")
        .agg(
            F.sum(F.when(phrase, F.size("starts"))).alias("n_places"),
            F.min(F.array_min("starts")).cast("long").alias("first_word"),
            F.max(F.array_max("starts")).cast("long").alias("last_word"),
            F.array_join(F.array_sort(F.collect_set(F.when(phrase, F.col("label")))), ",").alias("phrase_labels"),
            F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
            F.max(F.col("shared") / F.size("ordered")).alias("score"),
        )
    )
    return texts.join(seen, "row", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("n_places", F.lit(0)).cast("long").alias("n_places"),
        "first_word",
        "last_word",
        F.coalesce("phrase_labels", F.lit("")).alias("phrase_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences stated in the ``documents`` table; ``n_base`` and ``base_labels`` count the plain phrases."""
    return scan_licenses(read_table(spark, tables_dir, "documents")).withColumnsRenamed(
        {"n_places": "n_base", "phrase_labels": "base_labels"}
    )
