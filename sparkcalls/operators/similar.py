"""Pairs of texts within two edits, found without comparing all.

A text is cut into three pieces. Two edits leave at least one of them as it
was, moved by at most two places. So every text of one side is looked up by its
pieces among the parts that the other side's texts have near those places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2


def similar_texts(left: DataFrame, right: DataFrame) -> DataFrame:
    """All pairs of a ``left`` and a ``right`` text within two edits: ``left``, ``right`` and ``edits``.

    Both tables have one column ``text``. An edit inserts, deletes or replaces
    one code point. NULLs are near nothing; repeated texts count once.
    """
    pieces, size = MOST_EDITS + 1, F.char_length("text")
    start = lambda length, i: F.floor(length * i / pieces).cast("int")
    held = right.where("text IS NOT NULL").distinct().select(
        F.col("text").alias("right"), size.alias("length"), F.posexplode(F.array(*[
            F.substring("text", start(size, i) + 1, start(size, i + 1) - start(size, i)) for i in range(pieces)
        ])).alias("piece", "part")
    )
    nearby = F.sequence(F.greatest(size - MOST_EDITS, F.lit(0)), size + MOST_EDITS)
    asked = (
        left.where("text IS NOT NULL").distinct()
        .select("text", F.explode(nearby).alias("length"))
        .select("text", "length", F.explode(F.array(*[F.lit(i) for i in range(pieces)])).alias("piece"))
        .withColumns({"from": start(F.col("length"), F.col("piece")), "to": start(F.col("length"), F.col("piece") + 1)})
        .withColumn("at", F.explode(F.sequence(F.greatest(F.col("from") - MOST_EDITS, F.lit(0)), F.col("from") + MOST_EDITS)))
        .select(F.col("text").alias("left"), "length", "piece", F.substring("text", F.col("at") + 1, F.col("to") - F.col("from")).alias("part"))
        .distinct()
    )
    return (
        asked.join(held, ["length", "piece", "part"])
        .select("left", "right")
        .distinct()
        .withColumn("edits", F.levenshtein("left", "right", MOST_EDITS))
        .where("edits >= 0")
    )
