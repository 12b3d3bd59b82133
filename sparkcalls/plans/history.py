"""Answers that calls would have got when they were made, and which of them were no news.

Facts and calls are events in time, under the key that a call asks about. A
call's answer is a running total over the events of its key. So that a much
asked key does not pass through one task, its events are split by hour, and
each hour starts from the totals of all hours before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkcalls.functions import columns as C
from sparkcalls.operators.sequence import hour_bucket, previous_value
from sparkcalls.operators.sinks import write_table
from sparkcalls.plans.calls import _VALIDATED_CALLS_SQL, decoded_arguments, validated_calls
from sparkcalls.plans.listings import _PRICE_VALUE_SQL, AREA, KIND, with_price_value
from sparkcalls.plans.pages import _PAGE_FIELDS_SQL, FETCHED, PAGE_KEY, with_page_fields
from sparkcalls.plans.trips import ZIP
from sparkcalls.session import new_work_dir
from sparkcalls.sources.tables import listing_pages, listings, tool_calls, trips

KEY = ["function", "key", "kind"]
LAST_PAGE = "struct<at: timestamp, summary: string>"
CALL = "struct<call_id: bigint, function_name: string, error: string, fare: double>"


def _facts(rows: DataFrame, function: str, key: str, at: str, kind: str | None = None, value: str | None = None, page: Column | None = None) -> DataFrame:
    """Rows as events that add to what ``function`` answers for ``key``."""
    named = rows.select(
        F.lit(function).alias("function"),
        F.col(key).cast("string").alias("key"),
        (F.col(kind) if kind else F.lit("")).alias("kind"),
        F.col(at).alias("at"),
        (F.col(value) if value else F.lit(None)).cast("double").alias("total"),
        (F.col(value).isNotNull() if value else F.lit(True)).cast("bigint").alias("n"),
        (page if page is not None else F.lit(None)).cast(LAST_PAGE).alias("page"),
        F.lit(None).cast(CALL).alias("call"),
    )
    return named.where(F.col("key").isNotNull() & F.col("kind").isNotNull() & F.col("at").isNotNull())


def _questions(calls: DataFrame) -> DataFrame:
    """Calls as events that add nothing; one that needs no facts gets a key of its own.

    ``question`` is the same text for calls of one function with equal arguments.
    """
    checked = validated_calls(calls).select("call_id", "function_name", "called_at", "error", *decoded_arguments())
    name = F.col("function_name")
    key = (
        F.when(name.isin("mean_price", "listing_count"), F.col("area"))
        .when(name == "mean_distance", F.col("zip_code").cast("string"))
        .when(name == "page_summary", F.col("listing_id").cast("string"))
    )
    kind = F.when(name == "listing_count", F.col("kind")).otherwise("")
    asks = F.col("error").isNull() & key.isNotNull() & kind.isNotNull()
    fare = F.when(F.col("error").isNull() & (name == "estimate_fare"), C.estimate_fare("miles", "minutes"))
    # Adding zero makes -0.0 and 0.0 the same text.
    number = lambda given: (F.col(given) + F.lit(0.0)).alias(given)
    question = F.to_json(F.struct("function_name", "area", "kind", "zip_code", number("miles"), number("minutes"), "listing_id"))
    return checked.select(
        F.when(asks, name).otherwise("").alias("function"),
        F.when(asks, key).otherwise(F.col("call_id").cast("string")).alias("key"),
        F.when(asks, kind).otherwise("").alias("kind"),
        F.col("called_at").alias("at"),
        F.lit(None).cast("double").alias("total"),
        F.lit(0).cast("bigint").alias("n"),
        F.lit(None).cast(LAST_PAGE).alias("page"),
        F.struct("call_id", "function_name", "error", fare.alias("fare")).cast(CALL).alias("call"),
        question.alias("question"),
    )


def running_totals(events: DataFrame) -> DataFrame:
    """``events`` with ``total``, ``n`` and ``page`` of all events of their key up to their time."""
    sums = {"total": F.sum("total"), "n": F.sum("n"), "page": F.max("page")}
    hours = events.groupBy(*KEY, "hour").agg(*[v.alias(c) for c, v in sums.items()])
    earlier = Window.partitionBy(*KEY).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    # What was known when an hour began is an event without a time, which sorts first.
    known = hours.select(
        *KEY, "hour", F.lit(None).cast("timestamp").alias("at"), *[v.over(earlier).alias(c) for c, v in sums.items()]
    )
    until = Window.partitionBy(*KEY, "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return events.unionByName(known, allowMissingColumns=True).withColumns({c: v.over(until) for c, v in sums.items()})


def call_answer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every call's answer from the rows dated at or before the time it was made.

    Rows without a date never count. The events are stored once, without page
    bodies, since both passes over them need them.
    """
    priced = with_price_value(listings(spark, tables_dir).select(AREA, KIND, "last_scraped", "price"))
    pages = with_page_fields(listing_pages(spark, tables_dir))
    events = (
        _questions(tool_calls(spark, tables_dir).select("call_id", "function_name", "arguments", "called_at"))
        .drop("question")
        .unionByName(_facts(priced, "mean_price", AREA, "last_scraped", value="price_value"))
        .unionByName(_facts(priced, "listing_count", AREA, "last_scraped", kind=KIND))
        .unionByName(_facts(trips(spark, tables_dir), "mean_distance", ZIP, "tpep_pickup_datetime", value="trip_distance"))
        .unionByName(_facts(pages, "page_summary", PAGE_KEY, FETCHED, page=F.struct(F.col(FETCHED), F.col("summary"))))
        .withColumn("hour", F.floor(F.unix_seconds("at") / 3600))
    )
    known = running_totals(write_table(events, new_work_dir(spark, "call_answer_history"))).where(F.col("call").isNotNull())
    name, ok = F.col("call.function_name"), F.col("call.error").isNull()
    mean = F.when(ok & name.isin("mean_price", "mean_distance"), F.try_divide("total", "n"))
    summary = F.when(F.col("page").isNull(), F.lit(C.NO_PAGE_SUMMARY)).otherwise(F.col("page.summary"))
    return known.select(
        "call.call_id",
        "call.function_name",
        F.col("at").alias("called_at"),
        "call.error",
        F.coalesce(mean, "call.fare").alias("value_double"),
        F.when(ok & (name == "listing_count"), F.col("n")).alias("value_count"),
        F.when(ok & (name == "page_summary"), summary).alias("value_text"),
    )


def reusable_call_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which valid calls could have reused the answer to the last call that asked the same.

    An answer can be reused if as many rows that it depends on were known at
    both calls: rows are only ever added, so an equal number means no new ones.
    Fares, and calls that leave an argument NULL, depend on no rows.
    """
    rows = listings(spark, tables_dir)
    facts = (
        _facts(rows, "mean_price", AREA, "last_scraped")
        .unionByName(_facts(rows, "listing_count", AREA, "last_scraped", kind=KIND))
        .unionByName(_facts(trips(spark, tables_dir), "mean_distance", ZIP, "tpep_pickup_datetime"))
        .unionByName(_facts(listing_pages(spark, tables_dir), "page_summary", PAGE_KEY, FETCHED))
    )
    asked = _questions(tool_calls(spark, tables_dir).select("call_id", "function_name", "arguments", "called_at"))
    events = asked.where("call.error IS NULL").unionByName(facts, allowMissingColumns=True).withColumn("hour", hour_bucket("at"))
    known = running_totals(write_table(events, new_work_dir(spark, "call_facts"))).where("call IS NOT NULL")
    calls = known.select(
        "call.call_id", "call.function_name", "question", "at", F.struct("at", "call.call_id").alias("turn"), F.struct("call.call_id", "n").alias("asked")
    )
    calls = write_table(calls, new_work_dir(spark, "asked_calls"))
    return previous_value(calls, ["question"], "turn", "asked", "last", bucket=hour_bucket("at")).select(
        "call_id",
        "function_name",
        F.col("last.call_id").alias("previous_call_id"),
        F.coalesce(F.col("last.n") == F.col("asked.n"), F.lit(False)).alias("reusable"),
    )


_TIMED_CALLS_SQL = f"""
WITH v AS (SELECT *, CASE WHEN error IS NULL THEN arguments END AS a FROM ({_VALIDATED_CALLS_SQL})),
d AS (SELECT call_id, function_name, called_at, error,
             json_extract_string(a, '$.area') AS area, json_extract_string(a, '$.kind') AS kind,
             TRY_CAST(json_extract_string(a, '$.zip_code') AS INTEGER) AS zip_code,
             TRY_CAST(json_extract_string(a, '$.miles') AS DOUBLE) AS miles,
             TRY_CAST(json_extract_string(a, '$.minutes') AS DOUBLE) AS minutes,
             TRY_CAST(json_extract_string(a, '$.listing_id') AS BIGINT) AS listing_id
      FROM v)"""

CALL_ANSWER_HISTORY_SQL = f"""{_TIMED_CALLS_SQL},
price AS (SELECT call_id, avg(price_value) AS x
          FROM d JOIN (SELECT *, {_PRICE_VALUE_SQL} AS price_value FROM listings) l
            ON l.neighbourhood_cleansed = d.area AND l.last_scraped <= d.called_at
          WHERE function_name = 'mean_price' GROUP BY call_id),
cnt AS (SELECT call_id, count(*) AS x
        FROM d JOIN listings l ON l.neighbourhood_cleansed = d.area AND l.room_type = d.kind AND l.last_scraped <= d.called_at
        WHERE function_name = 'listing_count' GROUP BY call_id),
dist AS (SELECT call_id, avg(trip_distance) AS x
         FROM d JOIN trips t ON t.pickup_zip = d.zip_code AND t.tpep_pickup_datetime <= d.called_at
         WHERE function_name = 'mean_distance' GROUP BY call_id),
page AS (SELECT call_id, first(summary ORDER BY fetched_at DESC) AS x
         FROM d JOIN ({_PAGE_FIELDS_SQL}) p ON p.listing_id = d.listing_id AND p.fetched_at <= d.called_at
         WHERE function_name = 'page_summary' GROUP BY call_id)
SELECT d.call_id, function_name, called_at, error,
       CASE WHEN error IS NOT NULL THEN NULL WHEN function_name = 'estimate_fare' THEN 3.0 + miles * 2.5 + minutes * 0.5
            ELSE coalesce(price.x, dist.x) END AS value_double,
       CASE WHEN error IS NULL AND function_name = 'listing_count' THEN coalesce(cnt.x, 0) END AS value_count,
       CASE WHEN error IS NULL AND function_name = 'page_summary'
            THEN CASE WHEN page.call_id IS NULL THEN 'Request failed with status code: 404' ELSE page.x END END AS value_text
FROM d LEFT JOIN price USING (call_id) LEFT JOIN cnt USING (call_id) LEFT JOIN dist USING (call_id)
LEFT JOIN page USING (call_id)"""

REUSABLE_CALL_ANSWERS_SQL = f"""{_TIMED_CALLS_SQL},
p AS (SELECT *, lag(call_id) OVER same AS previous_call_id, lag(called_at) OVER same AS since
      FROM d WHERE error IS NULL
      WINDOW same AS (PARTITION BY function_name, area, kind, zip_code, miles, minutes, listing_id ORDER BY called_at, call_id)),
news AS (SELECT call_id FROM p JOIN listings l ON l.neighbourhood_cleansed = p.area AND last_scraped > since AND last_scraped <= called_at
         WHERE function_name = 'mean_price' OR function_name = 'listing_count' AND l.room_type = p.kind
         UNION SELECT call_id FROM p JOIN trips ON pickup_zip = zip_code AND tpep_pickup_datetime > since AND tpep_pickup_datetime <= called_at
         UNION SELECT call_id FROM p JOIN listing_pages l ON l.listing_id = p.listing_id AND fetched_at > since AND fetched_at <= called_at)
SELECT call_id, function_name, previous_call_id, previous_call_id IS NOT NULL AND call_id NOT IN (SELECT call_id FROM news) AS reusable
FROM p"""
