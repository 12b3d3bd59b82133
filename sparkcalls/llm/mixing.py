"""Sources mixed to target weights by Poisson replication.

A source's rate says how often each of its documents is wanted on average.
Every document draws its own count from the Poisson distribution of that mean:
a hash of the document and a seed is its place between 0 and 1, and the count
is the first whose cumulated probability reaches it. So the mixture needs no
state, and the same seed gives the same one. Copies are then shuffled over all
partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcalls.sources.tables import read_table


#: Rates are sent to all executors if they take no more room than this; else they are joined by source.
BROADCAST_BYTES = 32 << 20


def _most_steps(rate: float) -> float:
    """At least as many steps as ``poisson_steps`` makes for ``rate``."""
    return rate + 12 * rate**0.5 + 30


def poisson_steps(rate: Column) -> Column:
    """Cumulated probabilities of 0, 1, 2, ... for a mean of ``rate``, up to where they reach 1."""
    counts = F.sequence(F.lit(1), F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int"))
    first = F.exp(-rate)
    start = F.struct(F.array(first).alias("steps"), (-rate).alias("log"), first.alias("sum"))

    def add(so_far: Column, k: Column) -> Column:
        log = so_far["log"] + F.log(rate) - F.log(k.cast("double"))
        total = so_far["sum"] + F.exp(log)
        return F.struct(F.array_append(so_far["steps"], total).alias("steps"), log.alias("log"), total.alias("sum"))

    return F.when(rate > 0, F.aggregate(counts, start, add)["steps"]).otherwise(F.array(F.lit(1.0)))


def mix_sources(
    docs: DataFrame, weight: Column, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text", total: int | None = None, seed: int = 1
) -> DataFrame:
    """``docs`` replicated so that sources have their target weights, in random order.

    ``weight`` is computed for each source from the columns ``source`` and
    ``n`` (its rows); weights are relative, and a NULL or negative one counts
    as 0. The result has ``total`` rows on average, as many as ``docs`` by
    default, with the columns of ``docs`` and ``copy``, which counts a row's
    copies from 1 and replaces a column of that name. Rows with a NULL source
    are a source of their own. Rows that are equal in id and text get equal
    counts. An empty table gives an empty result.
    """
    sources = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n"))
    weighed = sources.withColumn("weight", F.greatest(F.coalesce(weight.cast("double"), F.lit(0.0)), F.lit(0.0)))
    weights, n, names, number, highest = weighed.agg(
        F.sum("weight"),
        F.sum("n"),
        F.sum(F.octet_length(F.col("source").cast("string"))),
        F.count("*"),
        F.max(F.col("weight") / F.col("n")),
    ).first()
    scale = (n if total is None else total) / weights if weights else 0.0
    steps = weighed.select("source", poisson_steps(F.col("weight") / F.col("n") * scale).alias("steps"))
    if (names or 0) + number * 8 * _most_steps((highest or 0.0) * scale) <= BROADCAST_BYTES:
        steps = F.broadcast(steps)

    rows = docs.select(
        F.struct("*").alias("doc"),
        F.col(source_col).alias("source"),
        F.xxhash64(F.lit(seed), id_col, text_col).alias("mark"),
    )
    place = F.shiftrightunsigned("mark", 11) * F.lit(2.0**-53)
    count = F.size(F.filter("steps", lambda step: step < place))
    order = F.xxhash64("mark", "copy")
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() != "copy"]
    return (
        rows.join(steps, rows["source"].eqNullSafe(steps["source"]))
        .select("doc", "mark", count.alias("count"))
        .where(F.col("count") > 0)
        .select("doc", "mark", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"))
        .withColumn("order", order)
        .repartition("order")
        .sortWithinPartitions("order")
        .select(*kept, "copy")
    )


def balanced_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table with sources weighed by the square root of their size.

    Large sources give way to small ones, while the order of sizes stays.
    """
    return mix_sources(read_table(spark, tables_dir, "documents"), weight=F.sqrt("n"))
