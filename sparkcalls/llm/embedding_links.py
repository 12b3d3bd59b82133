"""Near-duplicate vectors: binary codes decide which pairs are computed exactly.

Equal vectors are one, with a count. Each different one is scaled to length 1
and rotated at random, always in the same way. What is stored of it is small:

* its code, one bit for the sign of every component;
* a correction factor, the product of the vector and its code's direction;
* its components in steps of one byte, for the role of the other vector.

A code's product with another vector, divided by the code's factor, is an
unbiased estimate of the product of the two vectors. It is off by more than
``CERTAINTY`` standard deviations about once in a billion pairs. Only pairs
whose estimate comes within that of the threshold are computed exactly, in
double precision, from vectors that are fetched for them.

Codes meet block by block. Vectors are dealt to the nearest of some centres, and
blocks are not compared if their centres lie too far apart for any link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcalls.llm.components import smallest_reachable
from sparkcalls.llm.storage import stored
from sparkcalls.llm.vectors import by_length, is_finite, matrix
from sparkcalls.sources.tables import read_table

#: So many vectors are held against so many others at once.
BLOCK = 1024
#: Components that one side of a task's comparison holds at most, about.
MOST_COMPONENTS = 4_000_000
#: Standard deviations by which an estimate may miss a product.
CERTAINTY = 6.0
#: More than what steps of one byte and single precision add to that.
ROUNDING = 0.01
#: Centres are some of so many sampled vectors: one for every 65,536 different vectors, 256 at most.
SAMPLE, PER_CENTRE, MOST_CENTRES = 4096, 65_536, 256


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotation(length: int) -> np.ndarray:
    """A random rotation, the same one every time."""
    return np.linalg.qr(np.random.default_rng(7).standard_normal((length, length)))[0]


def encode(vectors: np.ndarray, centres: np.ndarray) -> pd.DataFrame:
    """What is stored of vectors of one length: ``code``, ``factor``, ``steps``, ``step``, ``cell`` and ``away``.

    ``cell`` is the nearest of ``centres`` and ``away`` the angle to it.
    """
    vectors = unit(vectors)
    turned = vectors @ rotation(vectors.shape[1])
    step = np.abs(turned).max(1) / 127
    near = vectors @ centres.T if len(centres) else np.full((len(vectors), 1), -1.0)
    return pd.DataFrame(
        {
            "code": [row.tobytes() for row in np.packbits(turned > 0, axis=1)],
            "factor": np.abs(turned).sum(1) / np.sqrt(turned.shape[1]),
            "steps": [row.tobytes() for row in np.rint(turned / step[:, None]).astype(np.int8)],
            "step": step,
            "cell": near.argmax(1),
            "away": np.arccos(np.clip(near.max(1), -1, 1)),
        }
    )


def possible_links(a: pd.DataFrame, b: pd.DataFrame, length: int, threshold: float) -> np.ndarray:
    """Which pairs of encoded vectors may have a product of ``threshold`` or more, by ``b``'s codes."""
    steps = np.frombuffer(b"".join(a["steps"]), np.int8).reshape(len(a), length).astype(np.float32)
    bits = np.frombuffer(b"".join(b["code"]), np.uint8).reshape(len(b), -1)
    signs = np.unpackbits(bits, axis=1, count=length).astype(np.float32) * 2 - 1
    factor = b["factor"].to_numpy()
    estimate = (steps * a["step"].to_numpy(np.float32)[:, None]) @ (signs / (np.sqrt(length) * factor)[:, None].astype(np.float32)).T
    spread = np.sqrt(np.maximum(1 - factor**2, 0)) / factor * np.sqrt(max(0.0, 1 - threshold**2))
    return estimate >= threshold - ROUNDING / factor - spread * min(1.0, CERTAINTY / np.sqrt(max(1, length - 1)))


def links_between(x: np.ndarray, y: np.ndarray, possible: np.ndarray, threshold: float) -> np.ndarray:
    """Which of the ``possible`` pairs of rows of ``x`` and ``y`` have a product of ``threshold`` or more."""
    if np.count_nonzero(possible) > possible.size // 50:
        return possible & (x @ y.T >= threshold)
    i, j = np.nonzero(possible)
    linked = np.zeros_like(possible)
    linked[i, j] = np.einsum("ij,ij->i", x[i], y[j]) >= threshold
    return linked


def _smallest_linked(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first row that each row is connected with."""
    label = np.arange(len(linked))
    while True:
        lower = np.minimum(label, np.where(linked, label, len(label)).min(1, initial=len(label)))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def linked_vectors(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: its links, its component and whether it is kept.

    Vectors with a cosine of ``threshold`` or more are linked. ``n_links``
    counts the other rows linked with a row directly, ``component_id`` is the
    smallest id reachable over links, and ``kept`` is true for that row.
    Vectors that are NULL, empty, zero or hold NULL or non-finite components
    have no links. Vectors are compared with those of their own length. Rows
    that repeat an id are linked like others; a component whose ids are all
    NULL has a NULL ``component_id`` and is kept.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(
        F.col(id_col).alias("id"),
        F.when(is_finite(F.col(vector_col)) & F.exists(F.col(vector_col), lambda x: x != 0), vector).alias("vector"),
    )
    alike = stored(
        rows.where(F.col("vector").isNotNull())
        .groupBy("vector")
        .agg(F.count("*").alias("n"), F.min("id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id()),
        "different-vectors",
    )
    different = alike.count()
    sample = alike.orderBy(F.xxhash64("vector")).limit(SAMPLE).select("vector").collect() if different > PER_CENTRE else []
    centres = {n: unit(v[: min(MOST_CENTRES, different // PER_CENTRE)]) for n, v in by_length([r[0] for r in sample]).items()}

    @F.pandas_udf("code binary, factor double, steps binary, step double, cell int, away double")
    def codes(batch: pd.Series) -> pd.DataFrame:
        parts = []
        for length, places in batch.groupby(batch.map(len)).indices.items():
            part = encode(matrix(batch.iloc[places]), centres.get(length, np.zeros((0, length))))
            parts.append(part.set_index(places))
        return pd.concat(parts).sort_index()

    encoded = stored(
        alike.select("node", F.size("vector").alias("length"), codes("vector").alias("code")).select("node", "length", "code.*"),
        "vector-codes",
    )
    n, spread = F.count("*"), BLOCK * max([1, *map(len, centres.values())])
    cells = encoded.groupBy("length", "cell").agg(
        F.max("away").alias("away"), F.ceil(F.greatest(F.sqrt(n / spread), n * F.col("length") / MOST_COMPONENTS)).cast("int").alias("parts")
    )

    @F.pandas_udf("boolean")
    def within_reach(length: pd.Series, i: pd.Series, j: pd.Series, away: pd.Series) -> pd.Series:
        between = [centres[m][a] @ centres[m][b] if m in centres else 1.0 for m, a, b in zip(length, i, j)]
        return np.arccos(np.clip(between, -1, 1)) - away <= np.arccos(np.clip(threshold, -1, 1)) + 1e-6

    one, two = (cells.select("length", *[F.col(c).alias(f"{c}_{side}") for c in ("cell", "away", "parts")]) for side in "ij")
    part = lambda side: F.explode(F.sequence(F.lit(0), F.col(f"parts_{side}") - 1))
    pairs = (
        one.join(two, "length")
        .where("cell_i <= cell_j")
        .where(within_reach("length", "cell_i", "cell_j", F.col("away_i") + F.col("away_j")))
        .withColumn("part_i", part("i"))
        .withColumn("part_j", part("j"))
        .where("cell_i < cell_j OR part_i <= part_j")
        .withColumn("same", F.expr("cell_i = cell_j AND part_i = part_j"))
    )
    pairs = stored(pairs.withColumn("pair", F.monotonically_increasing_id()), "block-pairs")
    block = lambda side: pairs.select("length", F.col(f"cell_{side}").alias("cell"), F.col(f"part_{side}").alias("part"), "pair", "same", F.lit(side == "j").alias("second"))
    dealt = encoded.join(cells.select("length", "cell", "parts"), ["length", "cell"]).withColumn(
        "part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    )
    met = dealt.join(block("i").union(block("j").where("NOT same")), ["length", "cell", "part"])

    def sides(group: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
        first = group[~group["second"]]
        return first, first if group["same"].iloc[0] else group[group["second"]]

    def squares(a: pd.DataFrame, b: pd.DataFrame) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """The pairs that may be links, by blocks that hold any."""
        for s in range(0, len(a), BLOCK):
            for t in range(s if a is b else 0, len(b), BLOCK):
                rows, others = slice(s, s + BLOCK), slice(t, t + BLOCK)
                possible = possible_links(a.iloc[rows], b.iloc[others], int(a["length"].iloc[0]), threshold)
                if a is b and s == t:
                    possible = np.triu(possible, 1)
                if possible.any():
                    yield rows, others, possible

    def candidates(group: pd.DataFrame) -> pd.DataFrame:
        a, b = sides(group)
        hit_a, hit_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        for rows, others, possible in squares(a, b):
            hit_a[rows] |= possible.any(1)
            hit_b[others] |= possible.any(0)
        return a[hit_a | hit_b] if a is b else pd.concat([a[hit_a], b[hit_b]])

    kept = "pair long, same boolean, second boolean, length int, node long, code binary, factor double, steps binary, step double"
    names = [c.split()[0] for c in kept.split(", ")]
    close = stored(met.select(names).groupBy("pair").applyInPandas(candidates, kept), "close-codes")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        a, b = sides(group)
        found = [pd.DataFrame({"node": [], "links": [], "joined": []}, dtype="int64")]
        if not len(a) or not len(b):
            return found[0]
        x, y = unit(matrix(a["vector"])), unit(matrix(b["vector"]))
        nodes_a, nodes_b, n_a, n_b = (side[c].to_numpy() for c in ("node", "n") for side in (a, b))
        for rows, others, possible in squares(a, b):
            linked = links_between(x[rows], y[others], possible, threshold)
            some_a, some_b = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
            if not len(some_a):
                continue
            linked = linked[np.ix_(some_a, some_b)]
            links = np.concatenate([linked @ n_b[others][some_b], n_a[rows][some_a] @ linked])
            known, at = np.unique(np.concatenate([nodes_a[rows][some_a], nodes_b[others][some_b]]), return_inverse=True)
            near = np.zeros((len(known), len(known)), bool)
            near[np.ix_(at[: len(some_a)], at[len(some_a) :])] = linked
            joined = known[_smallest_linked(near | near.T)]
            links = np.bincount(at, links, len(known)).astype("int64")
            found.append(pd.DataFrame({"node": known, "links": links, "joined": joined}))
        return pd.concat(found)

    found = stored(
        close.join(alike.select("node", "n", "vector"), "node")
        .groupBy("pair")
        .applyInPandas(compare, "node long, links long, joined long"),
        "vector-links",
    )
    reach = smallest_reachable(found.select(F.col("node").alias("a"), F.col("joined").alias("b")))
    groups = (
        alike.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(reach, "node", "left")
        .withColumn("group", F.coalesce("smallest", "node"))
    )
    named = groups.groupBy("group").agg(F.min("first_id").alias("component_id"))
    facts = groups.join(named, "group").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id"
    )
    component = F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return rows.join(facts, "vector", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates of the ``embeddings`` table."""
    return linked_vectors(read_table(spark, tables_dir, "embeddings"))
