"""Lines that spread over many sites, removed from all documents but one.

Every line has a HyperLogLog sketch of the sites that show it. Sketches are
merged by line, so a line on millions of pages costs as little as a rare one.
Where the estimate is close to the threshold, distinct sites are counted.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcalls.llm.storage import stored
from sparkcalls.sources.tables import read_table

MIN_SITES = 10
#: log2 of the sketch's size; its standard error is about 1.6 %.
SKETCH_SIZE = 12
_MARGIN = 0.08


def drop_lines(text: str, places: list[int]) -> str:
    dropped = set(places)
    return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in dropped)


def remove_boilerplate(
    docs: DataFrame, min_sites: int = MIN_SITES, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source"
) -> DataFrame:
    """``docs`` without the lines that at least ``min_sites`` sites show.

    Lines are compared without white space at their ends; blank ones stay. The
    document with the smallest id keeps its boilerplate lines, so that every
    line stays in the corpus once and the first of many copies stays whole.
    Adds ``lines_removed`` and replaces a column of that name. A NULL site
    counts as none, a NULL text stays NULL; documents that are equal in id and
    text are treated alike.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("mark"),
        F.col(site_col).cast("string").alias("site"),
        F.posexplode(F.split(text_col, "\n")).alias("place", "line"),
    ).withColumn("line", F.trim(F.regexp_replace("line", r"[\t\r]", " ")))
    lines = rows.where(F.col("line") != "").withColumn("line", F.unhex(F.md5("line")))
    spread = stored(
        lines.groupBy("line")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_SIZE)).alias("sites"),
            F.min(F.struct("id", "mark")).alias("first"),
        )
        .where(F.col("sites") >= min_sites * (1 - _MARGIN) - 1),
        "spread-lines",
    )
    unsure = spread.where(F.col("sites") <= min_sites * (1 + _MARGIN) + 1).select("line")
    counted = lines.join(unsure, "line", "left_semi").groupBy("line").agg(F.count_distinct("site").alias("counted"))
    common = stored(
        spread.join(counted, "line", "left")
        .where(F.coalesce("counted", "sites") >= min_sites)
        .select("line", "first"),
        "common-lines",
    )
    removed = (
        lines.join(common, "line")
        .where(~F.struct("id", "mark").eqNullSafe(F.col("first")))
        .groupBy("id", "mark")
        .agg(F.collect_set("place").alias("places"))
    )

    @F.pandas_udf("string")
    def without(texts: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([None if p is None else drop_lines(t, p) for t, p in zip(texts, places)], dtype=object)

    marked = docs.select(F.struct("*").alias("doc"), F.xxhash64(text_col).alias("mark"))
    own = F.col("doc")[text_col]
    shorter = without(F.when(F.col("places").isNotNull(), own), "places")
    kept = [
        (F.coalesce("shorter", own) if c == text_col else F.col("doc")[c]).alias(c)
        for c in docs.columns
        if c.lower() != "lines_removed"
    ]
    return (
        marked.join(removed, F.col("doc")[id_col].eqNullSafe(removed["id"]) & (marked["mark"] == removed["mark"]), "left")
        .select("doc", "places", shorter.alias("shorter"))
        .select(*kept, F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).cast("long").alias("lines_removed"))
    )


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table without lines that ten or more sources show."""
    return remove_boilerplate(read_table(spark, tables_dir, "documents"))
