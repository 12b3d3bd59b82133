"""Each neighbourhood's listing count and mean price, kept up to date from what changed.

Two logs are stored, one batch for every refresh. ``states`` holds the new state
of each listing that changed, with what it counted for before and after.
``counts`` holds the resulting changes in how many listings a neighbourhood has
at each price. Whole numbers add up without rounding, so a sum over the batches
equals a full count, however often prices came and went.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcalls.operators.latest import latest_per_key
from sparkcalls.plans.listings import _PRICE_VALUE_SQL, AREA, with_price_value
from sparkcalls.session import new_work_dir
from sparkcalls.sources.tables import listing_pages
from sparkcalls.sources.tables import listings as read_listings
from sparkcalls.streaming.common import BATCH_COLUMN, batch_writer, read_batches, written_rows

_LISTING = "struct<scraped:timestamp,area:string,price:double>"
_PAGE = "struct<fetched:timestamp,status:int>"
_STATES = f"id bigint, listing {_LISTING}, page {_PAGE}, before struct<area:string,price:double>, after struct<area:string,price:double>, {BATCH_COLUMN} bigint"
_COUNTS = f"area string, price double, n bigint, {BATCH_COLUMN} bigint"


def _micros(at: dt.datetime) -> int:
    return round(at.timestamp()) * 1_000_000


def _log(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    return written_rows(spark, lambda: read_batches(spark, f"{store}/{name}"), schema)


def refresh_area_counts(spark: SparkSession, store: str, listings: DataFrame, pages: DataFrame, as_of: dt.datetime) -> bool:
    """Take in the rows dated since the last refresh and before ``as_of``; False if that was done already.

    A listing counts with its latest scrape, unless its latest page fetch is
    later and found it gone (status 404). ``as_of`` is in whole seconds. A
    refresh that was interrupted can be run again.
    """
    until = _micros(as_of)
    done = _log(spark, store, "counts", _COUNTS).agg(F.max(BATCH_COLUMN)).first()[0]
    if done is not None and done >= until:
        return False
    new = lambda column: (F.col(column) < F.timestamp_micros(F.lit(until))) & (F.lit(True) if done is None else F.col(column) >= F.timestamp_micros(F.lit(done)))
    scraped = with_price_value(listings.where(new("last_scraped"))).select("id", F.struct(F.col("last_scraped").alias("scraped"), F.col(AREA).alias("area"), F.col("price_value").alias("price")).alias("listing"))
    fetched = pages.where(new("fetched_at")).select(F.col("listing_id").alias("id"), F.struct(F.col("fetched_at").alias("fetched"), F.col("status_code").cast("int").alias("status")).alias("page"))
    changed = scraped.groupBy("id").agg(F.max_by("listing", "listing.scraped").alias("listing")).join(
        fetched.groupBy("id").agg(F.max_by("page", "page.fetched").alias("page")), "id", "full"
    )
    states = _log(spark, store, "states", _STATES).where(F.col(BATCH_COLUMN) < until)
    old = latest_per_key(states.join(changed.select("id"), "id", "left_semi").select("id", "listing", "page", BATCH_COLUMN), ["id"], BATCH_COLUMN)

    def counted(listing: str, page: str):
        gone = (F.col(f"{page}.status") == 404) & (F.col(f"{page}.fetched") > F.col(f"{listing}.scraped"))
        stands = F.col(f"{listing}.area").isNotNull() & ~F.coalesce(gone, F.lit(False))
        return F.when(stands, F.struct(F.col(f"{listing}.area").alias("area"), F.col(f"{listing}.price").alias("price")))

    now = (
        changed.join(old.select("id", F.col("listing").alias("listing_before"), F.col("page").alias("page_before")), "id", "left")
        .withColumns({"listing": F.coalesce("listing", "listing_before"), "page": F.coalesce("page", "page_before")})
        .select("id", "listing", "page", counted("listing_before", "page_before").alias("before"), counted("listing", "page").alias("after"))
    )
    batch_writer(f"{store}/states")(now, until)
    moved = _log(spark, store, "states", _STATES).where(F.col(BATCH_COLUMN) == until)
    one = lambda side, n: F.struct(F.col(f"{side}.area").alias("area"), F.col(f"{side}.price").alias("price"), F.lit(n).alias("n"))
    counts = (
        moved.select(F.explode(F.array(one("before", -1), one("after", 1))).alias("change"))
        .where("change.area IS NOT NULL")
        .groupBy("change.area", "change.price")
        .agg(F.sum("change.n").alias("n"))
        .where("n <> 0")
    )
    batch_writer(f"{store}/counts")(counts, until)
    return True


def area_counts(spark: SparkSession, store: str, moments: list[dt.datetime]) -> DataFrame:
    """Listings, priced ones and their mean price for each neighbourhood, as of refreshes that were stored."""
    every = F.array(*[F.lit(_micros(m)) for m in moments])
    counts = _log(spark, store, "counts", _COUNTS).select(
        "area", "price", "n", F.explode(F.filter(every, lambda m: m >= F.col(BATCH_COLUMN))).alias("moment")
    )
    held = counts.groupBy("moment", "area", "price").agg(F.sum("n").alias("n")).where("n > 0")
    priced = F.coalesce(F.sum(F.when(F.col("price").isNotNull(), F.col("n"))), F.lit(0))
    return (
        held.groupBy("moment", "area")
        .agg(F.sum("n").alias("listings"), priced.alias("priced"), F.sum(F.col("price") * F.col("n")).alias("total"))
        .select(
            F.timestamp_micros("moment").alias("as_of"), F.col("area").alias(AREA), "listings", "priced",
            F.when(F.col("priced") > 0, F.col("total") / F.col("priced")).alias("mean_price"),
        )
    )


def area_metrics_refresh(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Refresh at the start of every month from February 2026 to January 2027, and all twelve results."""
    store = store or new_work_dir(spark, "area-counts")
    months = [dt.datetime(2026 + m // 12, m % 12 + 1, 1, tzinfo=dt.timezone.utc) for m in range(1, 13)]
    listings, pages = read_listings(spark, tables_dir), listing_pages(spark, tables_dir)
    for month in months:
        refresh_area_counts(spark, store, listings, pages, month)
    return area_counts(spark, store, months)


AREA_METRICS_REFRESH_SQL = f"""
WITH moments AS (SELECT unnest(generate_series(TIMESTAMP '2026-02-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH)) AT TIME ZONE 'UTC' AS as_of),
stands AS (SELECT as_of, id, max(last_scraped) AS scraped, arg_max(struct_pack(a := neighbourhood_cleansed, p := {_PRICE_VALUE_SQL}), last_scraped) AS v
           FROM moments JOIN listings ON last_scraped < as_of GROUP BY ALL),
seen AS (SELECT as_of, listing_id AS id, max(fetched_at) AS fetched, arg_max(struct_pack(s := status_code), fetched_at) AS v
         FROM moments JOIN listing_pages ON fetched_at < as_of GROUP BY ALL)
SELECT as_of, stands.v.a AS neighbourhood_cleansed, count(*) AS listings, count(stands.v.p) AS priced, avg(stands.v.p) AS mean_price
FROM stands LEFT JOIN seen USING (as_of, id)
WHERE stands.v.a IS NOT NULL AND NOT coalesce(seen.v.s = 404 AND fetched > scraped, false) GROUP BY ALL"""
