"""Spellings of neighbourhoods, in the listings and in what callers ask for."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkcalls.operators.similar import similar_texts
from sparkcalls.operators.sinks import write_table
from sparkcalls.plans.calls import CALL_ARGUMENT_DECODE_SQL, decode_calls
from sparkcalls.plans.listings import AREA
from sparkcalls.session import new_work_dir
from sparkcalls.sources.tables import listings as read_listings
from sparkcalls.sources.tables import tool_calls as read_calls


def composed(text: Column) -> Column:
    """``text`` with every letter and its accents as one character where Unicode has one (NFC)."""

    @F.pandas_udf("string")
    def compose(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")

    return compose(text)


def plain_spelling(text: Column) -> Column:
    """``text`` without differences in accent encoding, case and white space."""
    return F.trim(F.regexp_replace(F.lower(composed(text)), r"(?U)\s+", " "))


def area_spelling_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usual spelling of every neighbourhood text found in listings or calls.

    Spellings are alike when only accent encoding, case or white space differ;
    the one with the most listings rows is the usual one, the first by code
    point among equals. It is NULL when no listings row has an alike spelling.
    Rows are counted per text first, so only distinct texts reach Python.
    """
    calls = read_calls(spark, tables_dir).select("call_id", "function_name", "arguments")
    none = F.lit(0).cast("bigint")
    listed = read_listings(spark, tables_dir).groupBy(F.col(AREA).alias("spelling")).agg(F.count("*").alias("listing_rows"))
    asked = decode_calls(calls).groupBy(F.col("area").alias("spelling")).agg(F.count("*").alias("calls"))
    counted = (
        listed.withColumn("calls", none)
        .unionByName(asked.withColumn("listing_rows", none))
        .where(F.col("spelling").isNotNull())
        .groupBy("spelling")
        .agg(F.sum("listing_rows").alias("listing_rows"), F.sum("calls").alias("calls"))
        .withColumn("plain", plain_spelling(F.col("spelling")))
    )
    usual = (
        counted.where(F.col("listing_rows") > 0)
        .groupBy("plain")
        .agg(F.min_by("spelling", F.struct(-F.col("listing_rows"), "spelling")).alias("usual"))
    )
    return counted.join(usual, "plain", "left").select("spelling", "usual", "listing_rows", "calls")


def misspelt_area_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The neighbourhoods that callers may have meant: those within two edits of what they asked for.

    Accent encoding, case and white space make no difference. ``best`` marks
    one neighbourhood for every asked text: the one with the fewest edits, then
    the most listings rows, then the first by code point.
    """
    texts = area_spelling_map(spark, tables_dir).withColumn("plain", plain_spelling(F.col("spelling")))
    texts = write_table(texts, new_work_dir(spark, "spellings"))
    asked = texts.where("calls > 0").select("plain", F.col("spelling").alias("asked"), "calls")
    known = texts.where("usual IS NOT NULL").groupBy("usual", "plain").agg(F.sum("listing_rows").alias("listing_rows"))
    near = similar_texts(asked.select(F.col("plain").alias("text")), known.select(F.col("plain").alias("text")))
    first = Window.partitionBy("asked").orderBy("edits", F.desc("listing_rows"), "candidate")
    return (
        asked.join(near, asked["plain"] == near["left"])
        .join(known.select(F.col("plain").alias("right"), F.col("usual").alias("candidate"), "listing_rows"), "right")
        .withColumn("best", F.row_number().over(first) == 1)
        .select("asked", "candidate", "edits", "best", "calls")
    )


AREA_SPELLING_MAP_SQL = rf"""
WITH counted AS (
  SELECT spelling, CAST(sum(l) AS BIGINT) AS listing_rows, CAST(sum(c) AS BIGINT) AS calls,
         trim(regexp_replace(lower(nfc_normalize(spelling)), '[\s\x0b\x{{85}}\p{{Z}}]+', ' ', 'g'), ' ') AS plain
  FROM (SELECT neighbourhood_cleansed AS spelling, 1 AS l, 0 AS c FROM listings
        UNION ALL SELECT area, 0, 1 FROM ({CALL_ARGUMENT_DECODE_SQL}))
  WHERE spelling IS NOT NULL GROUP BY spelling)
SELECT spelling,
       (SELECT first(u.spelling ORDER BY u.listing_rows DESC, u.spelling) FROM counted u
        WHERE u.plain = counted.plain AND u.listing_rows > 0) AS usual,
       listing_rows, calls
FROM counted"""
