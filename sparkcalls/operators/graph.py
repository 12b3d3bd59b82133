"""Follow links between rows: parent chains to their roots, and longest chains.

``resolve_roots`` works by pointer jumping.

Each node starts pointing at its parent. In every round a node that has not
reached a root replaces its pointer by its pointer's pointer and adds the two
distances, so the distance a pointer covers doubles per round: a chain of
depth D resolves in about log2(D) rounds of one join each. Nodes on or
leading into a cycle never reach a root. A node at depth d resolves in the
round where the doubled distance first reaches d, and its chain holds a node
at every smaller depth, so while any chain is unresolved each round resolves
at least one node. A round that resolves nothing therefore shows that every
node left is cycle-bound, and the loop stops there.
The state is checkpointed every round, so lineage stays one round long and a
lost executor only repeats the current round.

``longest_chains`` is for nodes with several parents. It joins the chains known
so far end to end, which doubles their length per round as well.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcalls.session import checkpoint_root


def resolve_roots(
    nodes: DataFrame,
    id_col: str,
    parent_col: str,
    root_col: str = "root",
    depth_col: str = "depth",
) -> DataFrame:
    """One row per node: its root and the number of parent steps to reach it.

    A node is a root when its parent is NULL or names no node. Nodes whose
    parent chain revisits a node get NULL root and depth. ``nodes`` must have
    one row per id.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    edges = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"))
    known = edges.select(F.col("id").alias("_known"))
    fed = edges.where(F.col("parent").isNotNull())
    fed = fed.join(known, fed["parent"] == known["_known"], "left").select("id", F.col("_known").alias("parent"))
    edges = edges.where(F.col("parent").isNull()).union(fed)
    state = edges.select(
        "id",
        F.coalesce("parent", "id").alias("hop"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        F.col("parent").isNull().alias("done"),
    ).checkpoint(eager=True)

    pending = state.where(~F.col("done")).count()
    rounds = 0
    max_rounds = math.ceil(math.log2(pending)) + 2 if pending > 0 else 0
    while pending > 0 and rounds < max_rounds:
        before = pending
        todo = state.where(~F.col("done")).alias("s")
        look = state.alias("t")
        step = todo.join(look, F.col("s.hop") == F.col("t.id"), "inner").select(
            F.col("s.id").alias("id"),
            F.col("t.hop").alias("hop"),
            (F.col("s.dist") + F.col("t.dist")).alias("dist"),
            F.col("t.done").alias("done"),
        )
        state = state.where(F.col("done")).unionByName(step).checkpoint(eager=True)
        pending = state.where(~F.col("done")).count()
        rounds += 1
        if pending == before:
            break

    return state.select(
        F.col("id").alias(id_col),
        F.when(F.col("done"), F.col("hop")).alias(root_col),
        F.when(F.col("done"), F.col("dist")).cast("int").alias(depth_col),
    )


def longest_chains(links: DataFrame, start: str, end: str, length: str = "length") -> DataFrame:
    """Every ``start`` and ``end`` that a chain of links joins, with the links in the longest such chain.

    ``length`` is NULL where chains can pass through a cycle and so have no
    end. A chain that visits no node twice has fewer links than there are
    nodes, so lengths are counted up to the number of nodes, and whatever gets
    there is endless. Links with a NULL end are left out. The result has a row
    for each pair, which suits graphs of definitions, not of data rows.
    """
    checkpoint_root(links.sparkSession)
    known = links.select(F.col(start).alias("a"), F.col(end).alias("b")).dropna().distinct()
    known = known.withColumn("n", F.lit(1).cast("bigint")).checkpoint(eager=True)
    nodes = known.select("a").union(known.select("b")).distinct().count()
    size = lambda chains: chains.agg(F.count("*"), F.sum("n")).first()
    before, now = None, size(known)
    while before != now:
        onward = known.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("more"))
        joined = known.join(onward, "b").select("a", F.col("c").alias("b"), F.least(F.col("n") + F.col("more"), F.lit(nodes)).alias("n"))
        known = known.union(joined).groupBy("a", "b").agg(F.max("n").alias("n")).checkpoint(eager=True)
        before, now = now, size(known)
    return known.select(F.col("a").alias(start), F.col("b").alias(end), F.when(F.col("n") < nodes, F.col("n")).cast("int").alias(length))
