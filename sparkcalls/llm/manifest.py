"""A manifest of a table as a tree of digests, with a proof for every row.

Every row has a digest, its leaf. The leaves of a group stand in order, and
every ``FAN_OUT`` in a row are hashed together, level by level, until one node
is left: the group's subroot. The subroots give the table's root in the same
way. A row's path holds the digests beside it on every level. Whoever has the
row, its path and the root can tell whether the row is the one that was listed.

Each level is one window over its nodes in order. ``lag`` and ``lead`` at
fixed offsets supply the siblings; a node's slot in its run tells which of them
belong to the run, and where the run ends early the leads are missing. The
first node of a run hashes the parent. A window covers a stretch of whole runs,
never a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkcalls.llm.storage import stored
from sparkcalls.operators.ranking import number_in_groups

FAN_OUT = 8
#: So many nodes stand in one window; a multiple of FAN_OUT.
STRETCH = FAN_OUT**4


def row_digest(*values: Column) -> Column:
    """SHA-256 in hexadecimal over values, each with its length in bytes before it, or ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    parts = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*[F.coalesce(p, F.lit("-")) for p in parts]), 256)


def path_digest(path: Column) -> Column:
    """One digest over all siblings on a path, from the leaf's to the root's children."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def root_from(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to over a path; the table's own root if the leaf is genuine."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` (``part``, ``place`` from 0, ``digest``) and all levels above them, with their siblings.

    ``alone`` marks a group's last node: where there are more, the first has a right sibling.
    """
    levels = []
    slot = F.col("place") % FAN_OUT
    run = Window.partitionBy("part", F.floor(F.col("place") / STRETCH)).orderBy("place")
    left = [F.when(slot >= k, F.lag("digest", k).over(run)) for k in range(FAN_OUT - 1, 0, -1)]
    right = [F.when(slot + k < FAN_OUT, F.lead("digest", k).over(run)) for k in range(1, FAN_OUT)]
    while True:
        beside = nodes.withColumns({"left": F.concat_ws("", *left), "right": F.concat_ws("", *right)})
        level = stored(beside.withColumn("alone", (F.col("place") == 0) & (F.col("right") == "")), "digests")
        levels.append(level)
        nodes = level.where((slot == 0) & ~F.col("alone")).select(
            "part",
            F.floor(F.col("place") / FAN_OUT).alias("place"),
            F.sha2(F.concat("digest", "right"), 256).alias("digest"),
        )
        if nodes.isEmpty():
            return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of every group: ``part`` and ``digest``."""
    tops = [level.where("alone").select("part", "digest") for level in levels]
    for more in tops[1:]:
        tops[0] = tops[0].union(more)
    return tops[0]


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest level with the columns of ``tops``; ``path`` is longer by the siblings on the way there."""
    facts = [c for c in tops.columns if c not in ("part", "path")]
    same_part = F.col("node.part").eqNullSafe(F.col("above.part"))
    parents = None
    for level in reversed(levels):
        own = [f"node.{c}" for c in level.columns]
        rows = (
            level.where("alone").alias("node").join(tops.alias("above"), same_part)
            .select(*own, "above.path", *[f"above.{c}" for c in facts])
        )
        if parents is not None:
            beside = F.array(F.struct("node.left", "node.right"))
            below = same_part & (F.floor(F.col("node.place") / FAN_OUT) == F.col("above.place"))
            rows = rows.union(
                level.where("NOT alone").alias("node").join(parents.alias("above"), below)
                .select(*own, F.concat(beside, "above.path").alias("path"), *[f"above.{c}" for c in facts])
            )
        parents = rows
    return parents


def with_proofs(rows: DataFrame, group_col: str, order_col: str, leaf_col: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``.

    ``leaf_col`` holds the rows' digests. Groups stand in the order of their
    names and rows in the order of ``order_col``, NULL first in both; rows of
    equal ``order_col`` follow their digests, so the order of the input plays no
    part. ``path`` is an array of structs ``left`` and ``right``, each the
    joined digests beside the row or its ancestor. All rows without a group
    form one. Repeated rows are leaves of their own. Columns named like the
    added ones are replaced. An empty table gives no rows.
    """
    leaves = rows.select(
        F.col(group_col).alias("part"), F.col(order_col).alias("key"), F.col(leaf_col).alias("digest"), F.struct("*").alias("row")
    )
    numbered = number_in_groups(leaves, "part", ["key", "digest"], "place").drop("key")
    levels = _levels(numbered.withColumn("place", F.col("place") - 1))
    subroots = _tops(levels).select(F.lit(0).alias("part"), F.col("part").alias("name"), "digest")
    numbered = number_in_groups(subroots, "part", ["name"], "place")
    upper = _levels(numbered.withColumn("place", F.col("place") - 1))
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    root = _tops(upper).select("part", no_path.alias("path"), F.col("digest").alias("root"))
    groups = _with_paths(upper, root).select(F.col("name").alias("part"), F.col("digest").alias("subroot"), "root", "path")
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c.lower() not in ("subroot", "root", "path")]
    return _with_paths(levels, stored(groups, "subroots")).select(*kept, "subroot", "root", "path")
