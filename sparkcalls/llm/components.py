"""Connected components of a graph given as a table of links.

Alternating star steps: every node hands its larger neighbours to the
smallest node it knows, then its smaller ones, until each node points at the
smallest node of its component. The table never holds more links than the
input, and the number of rounds grows with the logarithm of the graph's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcalls.llm.storage import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links ``(a, b)``: one row ``(node, smallest)`` for every linked node.

    Links have no direction; repeated ones, links of a node with itself and
    links with a NULL end are allowed and add nothing. An empty table gives
    an empty result.
    """
    pairs = stored(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.hash("a", "b")), F.bit_xor(F.xxhash64("a", "b")))
        state = tuple(state.first())
        if state == before or state[0] == 0:
            break
        before = state
        pairs = stored(_hand_down(_hand_up(pairs)), "links")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("smallest")).union(
        pairs.select("b", "b").distinct()
    )


def _hand_up(pairs: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    both = pairs.select("a", "b").union(pairs.select("b", "a"))
    around = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return (
        both.where(F.col("b") > F.col("a"))
        .join(around, "a")
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .distinct()
    )


def _hand_down(pairs: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    around = pairs.groupBy("a").agg(F.min("b").alias("low"))
    moved = (
        pairs.join(around, "a")
        .where(F.col("b") != F.col("low"))
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
    )
    return moved.union(around).distinct()
