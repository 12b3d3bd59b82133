"""Rows that no other row of their group beats in three measures together.

Comparing every row with every other would grow with the square of the table.
Here rows drop out in three steps, each over fewer rows than the one before:

1. one row for each group and pair of the first two measures, with the most of
   the third (combined before the shuffle);
2. within each value of the second measure, the rows that those with a lower
   first measure don't beat;
3. the rest are numbered by the first measure and halved again and again. Rows
   of each lower half can beat rows of the upper half beside it, and any two
   rows meet in exactly one such pair of halves. There, a running maximum over
   the values of the second measure tells which rows are beaten.

A window holds at most one row for each different value of a measure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkcalls.operators.ranking import number_in_groups
from sparkcalls.operators.sinks import write_table
from sparkcalls.session import new_work_dir


def unbeaten(rows: DataFrame, group: str, low: str, high: str, most: str) -> DataFrame:
    """The ``rows`` that no other of the same ``group`` beats.

    A row beats another if its ``low`` is no higher and its ``high`` and
    ``most`` are no lower, and one of them is strictly better. Rows equal in all
    three stay or go together. Rows with a NULL or NaN among the three, or no
    group, neither stay nor beat others. ``rows`` is read twice.
    """
    spark = rows.sparkSession
    measured = rows.where(F.col(group).isNotNull())
    for name in (low, high, most):
        measured = measured.where(F.col(name).isNotNull() & ~F.isnan(F.col(name).cast("double")))
    best = measured.groupBy(F.col(group).alias("kind"), F.col(low).alias("low"), F.col(high).alias("high")).agg(F.max(most).alias("most"))

    lower = Window.partitionBy("kind", "high").orderBy("low").rowsBetween(Window.unboundedPreceding, -1)
    ahead = best.withColumn("before", F.max("most").over(lower)).where("before IS NULL OR most > before").drop("before")

    # Of two rows with the same low, the one with more of high comes first, so a row can only be beaten by earlier ones.
    placed = number_in_groups(ahead.withColumn("down", -F.col("high")), "kind", ["low", "down"], "at").drop("down")
    placed = write_table(placed, new_work_dir(spark, "unbeaten"))
    halvings = (placed.agg(F.max("at")).first()[0] or 1).bit_length()
    halves = placed.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(halvings - 1)))).withColumns(
        {"pair": F.expr("shiftright(at, level + 1)"), "upper": F.expr("shiftright(at, level) % 2 = 1")}
    )
    meet = ["kind", "level", "pair"]
    no_less = Window.partitionBy(*meet).orderBy(F.desc("high")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rivals = halves.groupBy(*meet, "high").agg(F.max(F.when(~F.col("upper"), F.col("most"))).alias("rival"))
    rivals = rivals.withColumn("rival", F.max("rival").over(no_less))
    beaten = halves.where("upper").join(rivals, [*meet, "high"]).where("rival >= most").select("kind", "at").distinct()

    left = placed.join(beaten, ["kind", "at"], "left_anti")
    same = [measured[a] == left[b] for a, b in ((group, "kind"), (low, "low"), (high, "high"), (most, "most"))]
    return measured.join(left, same[0] & same[1] & same[2] & same[3], "left_semi")
