"""Exact best matches by inner product, with a table of distances to pivots.

With one more coordinate that brings every row to the same norm, the largest
inner product belongs to the smallest distance. Distances to a few pivots are
computed once for every vector; by the triangle inequality, the largest
difference between a query's and a row's distances to a pivot is a lower bound
of the distance between the two. Rows are evaluated in the order of that
bound, until it shows that no other row can reach the best ones found.

Rows are dealt to cells around some of them, and cells to blocks that a task can
hold. A query first meets one block of the cell it lies nearest to. The last of
its best scores there goes with it: cells whose distances to the pivots show
that no row can reach it are left out, and other blocks return only rows that do.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkcalls.llm.storage import stored
from sparkcalls.llm.vectors import by_length, is_finite, matrix
from sparkcalls.sources.tables import read_table

PIVOTS = 16
#: Pivots and the centres of cells are taken from so many rows.
SAMPLE = 1024
#: Rows that a task holds at once, about.
BLOCK = 8192
_STEP = 512


def spread_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Of ``sample``, rows far from each other: each the farthest from those before it."""
    chosen = [int(np.argmax((sample**2).sum(1)))]
    away = ((sample - sample[chosen[0]]) ** 2).sum(1)
    while len(chosen) < min(count, len(sample)) and away.max() > 0:
        chosen.append(int(np.argmax(away)))
        away = np.minimum(away, ((sample - sample[chosen[-1]]) ** 2).sum(1))
    return sample[chosen]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray, norm2: float, query: bool) -> np.ndarray:
    """Distances to pivots once rows (and pivots) are brought to the squared norm ``norm2``."""
    own, other = (vectors**2).sum(1), (pivots**2).sum(1)
    more = np.zeros(len(own)) if query else np.sqrt(np.maximum(norm2 - own, 0))
    square = own[:, None] + other - 2 * vectors @ pivots.T
    square += (more[:, None] - np.sqrt(np.maximum(norm2 - other, 0))) ** 2
    return np.sqrt(np.maximum(square, 0))


def highest_product(square: float, bound: np.ndarray, norm2: float) -> np.ndarray:
    """The highest inner product at distances of ``bound`` or more from a query of squared norm ``square``."""
    return (square + norm2 - bound**2) / 2 + 1e-6 * (norm2 + 1)


def best_in_block(
    query: np.ndarray,
    query_away: np.ndarray,
    rows: np.ndarray,
    rows_away: np.ndarray,
    ids: np.ndarray,
    k: int,
    norm2: float,
    least: float = -np.inf,
) -> tuple[np.ndarray, np.ndarray]:
    """Places and inner products of a block's ``k`` best rows that reach ``least``, ties to the smaller id."""
    reach = highest_product(query @ query, np.abs(rows_away - query_away).max(1, initial=0), norm2)
    order = np.argsort(-reach)
    places, scores = order[:0], np.zeros(0)
    for start in range(0, len(order), _STEP):
        if reach[order[start]] < (max(least, scores[-1]) if len(scores) >= k else least):
            break
        more = order[start : start + _STEP]
        places, scores = np.concatenate([places, more]), np.concatenate([scores, rows[more] @ query])
        best = np.lexsort((ids[places], -scores))[:k]
        places, scores = places[best], scores[best]
    return places[scores >= least], scores[scores >= least]


def _share(parts: str) -> Column:
    """Which of ``parts`` equal parts a row belongs to."""
    return F.pmod(F.xxhash64("row"), parts).cast("int")


def matches_by_block(vectors: DataFrame, k: int, is_query: str, id_col: str, vector_col: str) -> DataFrame:
    """For every query, rows that hold its ``k`` best: those of each block that reach the scores it brings along."""
    finite = vectors.where(is_finite(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(F.expr(is_query), F.lit(False)).alias("query"),
        F.size(vector_col).alias("length"),
    )
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n, asking, norm2 = finite.agg(F.count("*"), F.count_if("query"), F.max(square)).first()
    norm2 = norm2 or 0.0
    sample = by_length([r[0] for r in finite.orderBy(F.xxhash64("vector")).limit(SAMPLE).select("vector").collect()])
    pivots = {length: spread_pivots(some, PIVOTS) for length, some in sample.items()}
    centres = {length: some[: max(1, n // BLOCK)] for length, some in sample.items()}

    @F.pandas_udf("away array<double>, cell int")
    def placed(vector: pd.Series, query: pd.Series) -> pd.DataFrame:
        """Distances to the pivots, and the nearest centre."""
        away, cell = np.empty(len(vector), object), np.zeros(len(vector), int)
        for (length, asks), places in vector.groupby([vector.map(len), query]).indices.items():
            these, none = matrix(vector.iloc[places]), np.zeros((0, length))
            away[places] = list(pivot_distances(these, pivots.get(length, none), norm2, asks))
            if length in centres:
                cell[places] = pivot_distances(these, centres[length], norm2, asks).argmin(1)
        return pd.DataFrame({"away": away, "cell": cell})

    rows = stored(
        finite.withColumn("place", placed("vector", F.lit(False))).select("*", "place.*").drop("place"), "pivot-table"
    )
    in_blocks = F.ceil(F.count("*") / BLOCK).cast("int")
    nearest, farthest = ([f(F.get("away", F.lit(i))) for i in range(PIVOTS)] for f in (F.min, F.max))
    cells = stored(
        rows.groupBy("length", "cell").agg(
            in_blocks.alias("blocks"), F.array(*nearest).alias("nearest"), F.array(*farthest).alias("farthest")
        ),
        "cells",
    )
    blocks = cells.select("length", "cell", "blocks")
    spans = {
        length: (some["cell"].to_numpy(), *(matrix(some[side])[:, : len(pivots[length])] for side in ("nearest", "farthest")))
        for length, some in cells.where(F.col("length").isin(list(centres))).toPandas().groupby("length")
    }

    @F.pandas_udf("array<int>")
    def cells_in_reach(length: pd.Series, away: pd.Series, square: pd.Series, least: pd.Series) -> pd.Series:
        found = []
        for m, distances, own, score in zip(length, away, square, least.fillna(-np.inf)):
            cell, low, high = spans.get(m, (np.zeros(1, int), np.zeros((1, 0)), np.zeros((1, 0))))
            gap = np.maximum(low - distances, distances - high).max(1, initial=0)
            found.append(cell[highest_product(own, gap, norm2) >= score])
        return pd.Series(found)

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        asked, others = block[block["query"]], block[~block["query"]]
        found = []
        if len(asked) and len(others):
            data, data_away = matrix(others["vector"]), matrix(others["away"])
            rows_, ids = others["row"].to_numpy(), others["id"].to_numpy()
            sides = matrix(asked["vector"]), matrix(asked["away"]), asked["least"].fillna(-np.inf)
            for row, id_, q, away, least in zip(asked["row"], asked["id"], *sides):
                places, scores = best_in_block(q, away, data, data_away, ids, k + 1, norm2, least)
                kept = np.flatnonzero(rows_[places] != row)[:k]
                found.append(
                    pd.DataFrame({"row": row, "query_id": id_, "id": ids[places[kept]], "score": scores[kept]})
                )
        return pd.concat(found) if found else pd.DataFrame(columns=["row", "query_id", "id", "score"])

    meeting = ["length", "cell", "block", "chunk"]
    columns = [*meeting, "row", "id", "vector", "away", "query", "least"]
    in_cells = rows.join(blocks, ["length", "cell"]).withColumns(
        {"block": _share("blocks"), "query": F.lit(False), "least": F.lit(None).cast("double")}
    )

    def matches(sent: DataFrame) -> DataFrame:
        """The best rows for queries in the blocks they are sent to."""
        met = in_cells.join(sent.select(meeting).distinct(), meeting[:3]).select(columns).union(sent.select(columns))
        return met.groupBy(meeting).applyInPandas(compare, "row long, query_id long, id long, score double")

    asked = rows.where("query").drop("away", "cell").withColumn("place", placed("vector", F.lit(True)))
    asked = asked.select("*", "place.away", F.col("place.cell").alias("home"))
    chunks = asked.groupBy("length", "home").agg(in_blocks.alias("chunks"))
    # Rows are copied to every chunk of queries, so small homes share one.
    shared = F.pmod("home", F.lit(max(1, -(-asking // BLOCK))))
    chunk = F.shiftleft(shared.cast("long"), 32) + _share("chunks")
    queries = stored(asked.join(chunks, ["length", "home"]).withColumn("chunk", chunk).drop("place", "chunks"), "queries")

    at_home = queries.withColumn("cell", F.col("home")).join(blocks, ["length", "cell"])
    first = matches(at_home.withColumns({"block": _share("blocks"), "least": F.lit(None).cast("double")}))
    reached = first.groupBy("row").agg(F.count("*").alias("found"), F.min("score").alias("least"))
    bounded = queries.join(stored(reached.where(F.col("found") == k).drop("found"), "scores-to-reach"), "row", "left")
    sent = (
        bounded.withColumn("cell", F.explode(cells_in_reach("length", "away", square, "least")))
        .join(blocks, ["length", "cell"])
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    return matches(sent)


def top_matches(
    vectors: DataFrame, k: int, is_query: str, id_col: str = "vec_id", vector_col: str = "vector"
) -> DataFrame:
    """For every row where the SQL condition ``is_query`` holds, its ``k`` best other rows.

    Vectors hold whole numbers, whose inner products are exact up to 2^53.
    Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score``; equal
    scores go to the smaller id. A query has fewer rows if there are fewer
    others. Rows with a NULL id, a NULL or empty vector or non-finite
    components take no part; vectors are compared with those of their own
    length. A repeated row is a row of its own, also as a query.
    """
    best = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    return (
        matches_by_block(vectors, k, is_query, id_col, vector_col)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), F.col("score").cast("long").alias("score"))
    )


def embedding_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches of every 50th row of ``embeddings``, by components in steps of 1/256."""
    vectors = read_table(spark, tables_dir, "embeddings").where(is_finite(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return top_matches(vectors.select("vec_id", steps.alias("vector")), k=5, is_query="vec_id % 50 = 0")
