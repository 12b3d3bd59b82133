"""Which listing pages to fetch, when each web host allows it, and the stored result."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcalls.functions import columns as C
from sparkcalls.operators.latest import drop_redelivered, latest_per_key
from sparkcalls.operators.ranking import number_in_groups
from sparkcalls.operators.sinks import write_table
from sparkcalls.plans.pages import FETCHED, PAGE_KEY, with_found_texts, with_summary
from sparkcalls.session import new_work_dir
from sparkcalls.sources.fetch import Transport, fetch_paced, fetch_pages
from sparkcalls.sources.tables import listing_pages, listings, read_table


def pages_to_fetch(ids: DataFrame, pages: DataFrame) -> DataFrame:
    """Listings without a page or whose latest fetch failed, with the time of that fetch."""
    latest = latest_per_key(pages.select(PAGE_KEY, FETCHED, "status_code", "error"), [PAGE_KEY], FETCHED)
    known = ids.select(F.col("id").alias(PAGE_KEY)).where(F.col(PAGE_KEY).isNotNull()).distinct()
    ok = F.coalesce(C.is_success("status_code", "error"), F.lit(False))
    return (
        known.join(latest.where(F.col(PAGE_KEY).isNotNull()), PAGE_KEY, "full")
        .where(F.col(FETCHED).isNull() | ~ok)
        .select(PAGE_KEY, F.col(FETCHED).alias("last_fetched_at"))
    )


def listing_fetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every missing or failed listing page, in batches that each take its host one minute.

    Pages never fetched come first, then those that failed longest ago. A host
    without a limit has one batch. ``batch`` is NULL where the host is unknown
    or allows no fetches.
    """
    hosts = read_table(spark, tables_dir, "page_hosts").dropDuplicates([PAGE_KEY])
    limits = read_table(spark, tables_dir, "host_limits").dropDuplicates(["host"])
    due = (
        pages_to_fetch(listings(spark, tables_dir), listing_pages(spark, tables_dir))
        .join(hosts, PAGE_KEY, "left")
        .join(limits, "host", "left")
    )
    numbered = number_in_groups(due, "host", ["last_fetched_at", PAGE_KEY], "place")
    limit = F.col("per_minute")
    batch = F.when(limit.isNull(), 1).when(limit >= 1, F.floor((F.col("place") - 1) / limit) + 1)
    return numbered.select(
        PAGE_KEY, "host", "last_fetched_at", F.when(F.col("host").isNotNull(), batch).cast("bigint").alias("batch")
    )


def refresh_pages(
    spark: SparkSession, table: str, ids: DataFrame, url: str | Column, transport: Transport | None = None, partitions: int = 8
) -> DataFrame:
    """Fetch the missing and failed pages, append them to ``table`` and report every listing's state.

    ``ids`` has a column ``id`` and what ``url`` needs. Each page is fetched
    once, with a timeout of ten seconds; failures are appended like successes.
    A fetch is dated after the listing's stored ones even if clocks disagree.
    ``attempts`` counts fetches recorded twice once.
    """
    due = pages_to_fetch(ids, spark.table(table))
    todo = due.join(ids, F.col(PAGE_KEY) == F.col("id"), "left").drop("id")
    before = due.select(F.col(PAGE_KEY).alias("_id"), "last_fetched_at")
    fetched = write_table(fetch_pages(todo, PAGE_KEY, url, transport, partitions), new_work_dir(spark, "fetched"))
    after = F.col("last_fetched_at") + F.expr("INTERVAL 1 MICROSECOND")
    new = fetched.join(before, F.col(PAGE_KEY) == F.col("_id")).withColumn(FETCHED, F.greatest(FETCHED, after))
    # Fixed before the append, which changes what ``due`` is read from.
    new = write_table(new.select(*fetched.columns), new_work_dir(spark, "appended"))
    new.select(*spark.table(table).columns).write.insertInto(table)

    attempts = drop_redelivered(with_found_texts(spark.table(table)), [PAGE_KEY, FETCHED])
    last = F.struct("status_code", "error", "description", "reviews", "rating")
    states = attempts.groupBy(PAGE_KEY).agg(F.count("*").alias("attempts"), F.max_by(last, FETCHED).alias("last"))
    return (
        with_summary(states.select(PAGE_KEY, "attempts", "last.*"))
        .join(new.select(PAGE_KEY, F.lit(True).alias("refetched")), PAGE_KEY, "left")
        .select(PAGE_KEY, F.coalesce("refetched", F.lit(False)).alias("refetched"), "attempts", "status_code", "error", "summary")
    )


#: Pages of hosts without a limit that one task asks for.
PAGES_PER_TASK = 10_000


def fetch_at_hosts_pace(
    spark: SparkSession,
    table: str,
    ids: DataFrame,
    url: Column,
    hosts: DataFrame,
    limits: DataFrame,
    transport: Transport | None = None,
    clock: Any = None,
) -> DataFrame:
    """Fetch the missing and failed pages at the pace of their hosts, append all answers to ``table`` and list the requests.

    ``ids`` has a column ``id`` and what ``url`` needs; ``hosts`` names each
    listing's host and ``limits`` how often one may be asked in a minute. Every
    host with a limit is served by one task, and hosts without one by as many
    as their pages need. Failures that pass are asked for again until another
    answer comes, so no page is lost. A listing whose host is unknown or bars
    all requests has one row, with request 0. Answers are dated after the
    listing's stored pages even if clocks disagree.
    """
    due = (
        pages_to_fetch(ids, spark.table(table))
        .join(ids.dropDuplicates(["id"]), F.col(PAGE_KEY) == F.col("id"), "left")
        .join(hosts.dropDuplicates([PAGE_KEY]), PAGE_KEY, "left")
        .join(limits.dropDuplicates(["host"]), "host", "left")
        .select(PAGE_KEY, "last_fetched_at", url.alias("url"), "host", F.col("per_minute").cast("int").alias("per_minute"))
    )
    due = write_table(due, new_work_dir(spark, "pages-to-fetch"))
    barred = F.col("host").isNull() | (F.coalesce("per_minute", F.lit(1)) < 1)
    free, slow = due.where(~barred).agg(F.count_if(F.col("per_minute").isNull()), F.count_distinct(F.when(F.col("per_minute").isNotNull(), F.col("host")))).first()
    lanes = -(-free // PAGES_PER_TASK)
    lane = F.when(F.col("per_minute").isNull(), F.pmod(F.xxhash64(PAGE_KEY), F.lit(max(1, lanes)))).otherwise(0)
    asked = fetch_paced(due.where(~barred).withColumn("lane", lane), max(1, slow + lanes), transport, clock)
    asked = write_table(asked, new_work_dir(spark, "requests"))
    after = F.timestamp_micros(F.unix_micros("last_fetched_at") + F.col("request"))
    new = asked.join(due.select(PAGE_KEY, "last_fetched_at"), PAGE_KEY).withColumn(FETCHED, F.greatest(FETCHED, after))
    new.select(*spark.table(table).columns).write.insertInto(table)
    never = due.where(barred).select(
        PAGE_KEY, F.lit(0).alias("request"), "host", *[F.lit(None).cast(t).alias(c) for c, t in (("minute", "bigint"), ("status_code", "int"), ("error", "string"))]
    )
    return asked.select(never.columns).union(never)


LISTING_FETCH_PLAN_SQL = """
WITH latest AS (SELECT listing_id, max(fetched_at) AS last_fetched_at,
                       arg_max(coalesce(status_code = 200, false) AND error IS NULL, fetched_at) AS ok
                FROM listing_pages GROUP BY listing_id),
due AS (SELECT listing_id, last_fetched_at
        FROM (SELECT id AS listing_id FROM listings UNION SELECT listing_id FROM listing_pages) LEFT JOIN latest USING (listing_id)
        WHERE ok IS NULL OR NOT ok),
placed AS (SELECT listing_id, host, last_fetched_at, per_minute,
                  row_number() OVER (PARTITION BY host ORDER BY last_fetched_at NULLS FIRST, listing_id) AS place
           FROM due LEFT JOIN (SELECT DISTINCT * FROM page_hosts) USING (listing_id)
           LEFT JOIN (SELECT DISTINCT * FROM host_limits) USING (host))
SELECT listing_id, host, last_fetched_at,
       CASE WHEN host IS NULL OR per_minute < 1 THEN NULL WHEN per_minute IS NULL THEN 1
            ELSE (place - 1) // per_minute + 1 END AS batch
FROM placed"""
