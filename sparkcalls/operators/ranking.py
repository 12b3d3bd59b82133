"""Top-k and ranking.

``top_k`` over a whole table is a ``TakeOrderedAndProject``: each task keeps
its own k best rows and only those reach one final task, so the global sort
never happens. Per-group ranking uses a window partitioned by the group; with
a row limit Spark adds a ``WindowGroupLimit`` below the shuffle so each task
already drops rows beyond the k-th of every group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkcalls.operators.sinks import write_table
from sparkcalls.session import new_work_dir


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_column: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (give a total order), numbered 1..k.

    Only k rows are left after the limit, so numbering them in one partition
    costs nothing.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_column, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_column: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_column, F.row_number().over(w).cast("int")).where(F.col(rank_column) <= k)


def best_by(df: DataFrame, measure: str, tie_break: str, k: int = 1) -> DataFrame:
    """The ``k`` rows with the greatest non-NULL ``measure``; ties go to the smallest ``tie_break``."""
    ranked = df.where(F.col(measure).isNotNull())
    return ranked.orderBy(F.col(measure).desc(), F.col(tie_break).asc()).limit(k)


def rank_by_counting(df: DataFrame, group: Sequence[str], measure: str, rank_column: str = "rank") -> DataFrame:
    """Shared descending ranks of ``measure`` within each group, NULLs last.

    Equal to ``rank() OVER (PARTITION BY group ORDER BY measure DESC NULLS
    LAST)``, but the window runs over one row per distinct (group, measure)
    value with its row count, not over the rows themselves: a rank is 1 plus
    the rows of the group with a strictly greater value. A large group with
    few distinct values is never sorted row by row in one task.
    """
    group = list(group)
    keys = [*group, measure]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = counts.select(
        *[F.col(k).alias(f"_rk{i}") for i, k in enumerate(keys)],
        (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(rank_column),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_rk{i}")) for i, k in enumerate(keys)]
    joined = df.join(ranks, cond, "inner")
    return joined.drop(*[f"_rk{i}" for i in range(len(keys))])


def number_in_groups(rows: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """``rows`` with their place in their group, from 1, in the ascending ``order``.

    No task holds a whole group: rows are dealt into ranges of (group, order),
    numbered within each range, and moved on by the sizes of the group's
    earlier ranges. The ranges are stored, because their bounds are sampled
    and must not change between the two steps. NULLs come first.
    """
    spark = rows.sparkSession
    dealt = write_table(
        rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()),
        new_work_dir(spark, "ranges"),
    )
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(group, "_range").count().select(
        F.col(group).alias("_group"), F.col("_range").alias("_of"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")
    )
    own = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order))
    return (
        dealt.withColumn("_own", own)
        .join(sizes, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_of")))
        .select(*rows.columns, (F.col("_own") + F.col("_before")).alias(name))
    )
