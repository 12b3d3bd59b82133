"""Jobs over fetched listing pages: summaries, latest fetches, rankings and health.

Pages are fetched once and stored (``listing_pages``); every job here reads the
stored pages and extracts fields with native regular expressions, so no job
needs a Python worker or the network. A listing may be fetched many times, so
"latest fetch per listing" is an aggregation (``max_by``) that combines on the
map side instead of a window that would sort a hot listing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcalls.functions import columns as C
from sparkcalls.functions.sql import Param, define_sql, in_schema
from sparkcalls.operators.latest import drop_redelivered, latest_per_key
from sparkcalls.operators.metrics import metrics_by
from sparkcalls.operators.ranking import best_by, rank_by_counting, top_k_per_group
from sparkcalls.operators.sequence import previous_value
from sparkcalls.plans.listings import AREA, latest_listings, with_price_value
from sparkcalls.sources.catalog import expose
from sparkcalls.sources.tables import listing_pages as read_pages
from sparkcalls.sources.tables import listings as read_listings

PAGE_KEY = "listing_id"
FETCHED = "fetched_at"
PAGE_LATEST_VIEW = "listing_page_latest"
# The name that stands before each field in a page.
MARKERS = {"description": C.DESCRIPTION_MARKER, "reviews": C.REVIEWS_MARKER, "rating": C.RATING_MARKER}


def with_found_texts(pages: DataFrame, markers: dict[str, str] = MARKERS) -> DataFrame:
    """``pages`` with the texts found in successful pages instead of the page bodies.

    Bodies are large and the texts short, so this comes before any shuffle. A
    text that a page lacks is empty, as is a field without a marker.
    """
    ok = C.is_success("status_code", "error")
    find = {
        "description": C.find_text_field,
        "reviews": C.find_number_field,
        "rating": lambda html, marker: C.find_number_field(html, marker, decimal=True),
    }
    found = {field: F.when(ok, read("html", markers[field]) if field in markers else F.lit("")) for field, read in find.items()}
    return pages.withColumns(found).drop("html")


def with_page_fields(pages: DataFrame) -> DataFrame:
    """``pages`` with ``description``, ``reviews``, ``rating`` and ``summary`` instead of ``html``.

    The three fields are set only for a successful fetch (no error, status
    200). The summary is the page summary for a success, else the transport
    error or the failing status.
    """
    return with_summary(with_found_texts(pages))


def with_summary(found: DataFrame) -> DataFrame:
    """The shown fields and the summary, from the texts found in pages."""
    ok = C.is_success("status_code", "error")
    held = {c: F.nullif(F.col(c), F.lit("")) for c in ("description", "reviews", "rating")}
    described = found.withColumns(
        {
            "description": F.when(ok, C.shown_description(held["description"])),
            "reviews": F.when(ok, C.default_missing(held["reviews"], C.NUMBER_MISSING)),
            "rating": F.when(ok, C.default_missing(held["rating"], C.NUMBER_MISSING)),
        }
    )
    summary = C.format_summary("description", "reviews", "rating")
    return described.withColumn("summary", C.status_message("status_code", "error", summary))


def with_page_values(df: DataFrame) -> DataFrame:
    """Numeric ``rating_value`` and ``reviews_value`` from the summary's texts.

    A rating is read when it is ASCII digits with at most one dot, a review
    count when it is ASCII digits; other texts (``N/A``, other scripts' digits,
    ``4.8.1``) give NULL.
    """
    return df.withColumns(
        {"rating_value": C.parse_plain_decimal("rating"), "reviews_value": C.parse_plain_integer("reviews")}
    )


def page_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Description, review count, rating and summary text of every fetch."""
    pages = read_pages(spark, tables_dir)
    return with_page_fields(pages).select(PAGE_KEY, FETCHED, "description", "reviews", "rating", "summary")


def latest_pages(pages: DataFrame) -> DataFrame:
    """The latest fetch of every listing, whatever its outcome, with its page fields."""
    cols = [PAGE_KEY, FETCHED, "status_code", "error", "html"]
    return with_summary(latest_per_key(with_found_texts(pages.select(*cols)), [PAGE_KEY], FETCHED))


def listing_page_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent fetch attempt of every listing page, with its summary."""
    latest = latest_pages(read_pages(spark, tables_dir))
    return latest.select(PAGE_KEY, FETCHED, "status_code", "error", "summary")


def register_page_function(
    spark: SparkSession, pages: DataFrame, schema: str | None = None, location: str | None = None
) -> None:
    """Register ``page_summary(listing_id BIGINT) RETURNS STRING`` over the stored pages."""
    latest = expose(latest_pages(pages).select(PAGE_KEY, "summary"), PAGE_LATEST_VIEW, schema, location)
    define_sql(
        spark,
        in_schema("page_summary", schema),
        [Param("listing_id", "BIGINT", "Listing id")],
        "STRING",
        f"SELECT CASE WHEN count(*) = 0 THEN '{C.NO_PAGE_SUMMARY}' ELSE first(summary) END "
        f"FROM {latest} WHERE {PAGE_KEY} = page_summary.listing_id",
        comment="Summary of a listing's latest stored page: description, reviews and rating",
        temporary=schema is None,
    )


def stored_or_missing(page_id, summary):
    """The stored summary when a page row was found, else the not-found summary."""
    return F.when(page_id.isNull(), F.lit(C.NO_PAGE_SUMMARY)).otherwise(summary)


def summaries_for(ids: DataFrame, id_column: str, pages: DataFrame) -> DataFrame:
    """Every row of ``ids`` with the summary of its listing's latest page.

    An id with no stored page gets the not-found summary, as a fetch answering
    404 would.
    """
    latest = latest_pages(pages).select(F.col(PAGE_KEY).alias("_page_id"), F.col("summary").alias("_summary"))
    joined = ids.join(latest, ids[id_column] == latest["_page_id"], "left")
    return joined.withColumn("summary", stored_or_missing(F.col("_page_id"), F.col("_summary"))).drop(
        "_page_id", "_summary"
    )


def page_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest page summary of every listing id; registers ``page_summary(listing_id)``."""
    pages = read_pages(spark, tables_dir)
    register_page_function(spark, pages)
    ids = read_listings(spark, tables_dir).select("id").distinct()
    return summaries_for(ids, "id", pages).select("id", "summary")


# --------------------------------------------------- listings with pages


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest scrape of every listing joined with its latest page.

    Both sides are one row per listing id, aggregated on that key, so the
    join reuses their hash partitioning.
    """
    listing_cols = ["id", "last_scraped", AREA, "room_type", "price"]
    snapshot = latest_listings(read_listings(spark, tables_dir).select(*listing_cols))
    latest = with_page_values(latest_pages(read_pages(spark, tables_dir)))
    latest = latest.select(
        F.col(PAGE_KEY).alias("_page_id"),
        C.is_success("status_code", "error").alias("page_ok"),
        "rating_value",
        "reviews_value",
        F.col("summary").alias("page_summary"),
    )
    joined = snapshot.join(latest, snapshot["id"] == latest["_page_id"], "left")
    return joined.withColumn("page_found", F.col("_page_id").isNotNull()).drop("_page_id")


def listing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest scrape, parsed price and latest page facts of every listing."""
    prof = with_price_value(_profiles(spark, tables_dir))
    ok = F.coalesce(F.col("page_ok"), F.lit(False))
    return prof.select(
        "id",
        AREA,
        "room_type",
        "price_value",
        F.when(ok, F.col("rating_value")).alias("rating"),
        F.when(ok, F.col("reviews_value")).alias("reviews"),
        F.when(F.col("page_found"), F.col("page_summary")).otherwise(F.lit(C.NO_PAGE_SUMMARY)).alias("summary"),
    )


def _rated_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    prof = _profiles(spark, tables_dir)
    return prof.where(F.col(AREA).isNotNull() & F.coalesce(F.col("page_ok"), F.lit(False)))


def best_listing_by_area(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` best rated listings of every neighbourhood."""
    cands = _rated_candidates(spark, tables_dir).where(F.col("rating_value").isNotNull())
    order = [F.col("rating_value").desc(), F.col("reviews_value").desc_nulls_last(), F.col("id").asc()]
    top = top_k_per_group(cands, [AREA], order, k)
    return top.select(
        AREA, "rank", "id", F.col("rating_value").alias("rating"), F.col("reviews_value").alias("reviews")
    )


def compare_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing with a successful latest page, ranked by rating within its neighbourhood."""
    cands = _rated_candidates(spark, tables_dir).select(
        AREA, "id", F.col("rating_value").alias("rating"), F.col("reviews_value").alias("reviews")
    )
    return rank_by_counting(cands, [AREA], "rating").select(AREA, "id", "rating", "reviews", "rank")


def area_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings, rated listings, mean rating and total reviews per neighbourhood."""
    prof = _profiles(spark, tables_dir)
    ok = F.coalesce(F.col("page_ok"), F.lit(False))
    rated = ok & F.col("rating_value").isNotNull()
    return metrics_by(
        prof,
        [AREA],
        {
            "listings": F.count(F.lit(1)),
            "rated": F.count(F.when(rated, F.lit(1))),
            "mean_rating": F.avg(F.when(rated, F.col("rating_value"))),
            "total_reviews": F.sum(F.when(ok, F.col("reviews_value"))),
        },
    )


def best_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best listing by rating and the best by number of reviews, from latest pages."""
    latest = with_page_values(latest_pages(read_pages(spark, tables_dir)))
    cands = latest.where(C.is_success("status_code", "error"))
    by_rating = best_by(cands, "rating_value", PAGE_KEY).select(
        F.lit("rating").alias("measure"), PAGE_KEY, F.col("rating_value").cast("double").alias("value")
    )
    by_reviews = best_by(cands, "reviews_value", PAGE_KEY).select(
        F.lit("reviews").alias("measure"), PAGE_KEY, F.col("reviews_value").cast("double").alias("value")
    )
    return by_rating.unionByName(by_reviews)


# ------------------------------------------------------ fetch history


def _attempts(pages: DataFrame) -> DataFrame:
    """Fetch attempts without recorded-twice copies."""
    cols = [PAGE_KEY, FETCHED, "status_code", "error"]
    return drop_redelivered(pages.select(*cols), [PAGE_KEY, FETCHED])


def page_refetch_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose latest fetch failed, with the number of failures in a row.

    One aggregation finds each listing's latest attempt and last success;
    failed listings are joined back to their attempts after that success and
    counted. No step sorts all attempts of one listing in one task.
    """
    att = _attempts(read_pages(spark, tables_dir)).withColumn("ok", C.is_success("status_code", "error"))
    per = att.groupBy(PAGE_KEY).agg(
        F.max_by(F.struct(FETCHED, "status_code", "error", "ok"), F.col(FETCHED)).alias("last"),
        F.max(F.when(F.col("ok"), F.col(FETCHED))).alias("last_ok_at"),
    )
    failed = per.where(~F.col("last.ok")).select(
        F.col(PAGE_KEY).alias("_id"),
        F.col(f"last.{FETCHED}").alias("last_fetched_at"),
        F.col("last.status_code").alias("status_code"),
        F.col("last.error").alias("error"),
        "last_ok_at",
    )
    after = att.where(~F.col("ok")).select(PAGE_KEY, FETCHED)
    joined = failed.join(
        after,
        (failed["_id"] == after[PAGE_KEY])
        & (failed["last_ok_at"].isNull() | (after[FETCHED] > failed["last_ok_at"])),
        "inner",
    )
    streaks = joined.groupBy("_id", "last_fetched_at", "status_code", "error").agg(
        F.count(F.lit(1)).alias("failed_streak")
    )
    return streaks.select(
        F.col("_id").alias(PAGE_KEY), "last_fetched_at", "status_code", "error", "failed_streak"
    )


def rating_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of displayed rating between successive successful fetches."""
    pages = read_pages(spark, tables_dir)
    ok = pages.where(C.is_success("status_code", "error"))
    rated = drop_redelivered(
        ok.select(PAGE_KEY, FETCHED, C.page_rating("html").alias("rating")), [PAGE_KEY, FETCHED]
    )
    with_prev = previous_value(rated, [PAGE_KEY], FETCHED, "rating", out="previous_rating")
    changed = with_prev.where(F.col("previous_rating").isNotNull() & (F.col("previous_rating") != F.col("rating")))
    return changed.select(PAGE_KEY, FETCHED, "previous_rating", "rating")


def page_fetch_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, successes, HTTP failures, transport errors and listings per UTC day."""
    att = _attempts(read_pages(spark, tables_dir)).withColumn("fetch_date", C.utc_date(FETCHED))
    return metrics_by(
        att,
        ["fetch_date"],
        {
            "attempts": F.count(F.lit(1)),
            "ok": F.count(F.when(C.is_success("status_code", "error"), F.lit(1))),
            "http_failures": F.count(
                F.when(F.col("status_code").isNotNull() & (F.col("status_code") != 200), F.lit(1))
            ),
            "transport_errors": F.count(F.when(F.col("error").isNotNull(), F.lit(1))),
            "listings": F.countDistinct(PAGE_KEY),
        },
    )


# ------------------------------------------- the same results in SQL (DuckDB)

_PAGE_FIELDS_SQL = r"""
WITH raw AS (
  SELECT listing_id, fetched_at, status_code, error,
         (error IS NULL AND coalesce(status_code, -1) = 200) AS ok,
         nullif(regexp_extract(html, '"metaDescription":"([^"]+)"', 1), '') AS d,
         nullif(regexp_extract(html, '"reviewCount":(\p{Nd}+)', 1), '') AS r,
         nullif(regexp_extract(html, '"starRating":([\p{Nd}.]+)', 1), '') AS s
  FROM listing_pages),
parts AS (SELECT *, string_split(replace(d, '\n', ' '), ' · ') AS p FROM raw),
fields AS (
  SELECT listing_id, fetched_at, status_code, error,
         CASE WHEN ok THEN coalesce(CASE WHEN len(p) > 2 THEN array_to_string(list_slice(p, 3, len(p)), ' · ')
                                        ELSE replace(d, '\n', ' ') END, 'Description not found') END AS description,
         CASE WHEN ok THEN coalesce(r, 'N/A') END AS reviews,
         CASE WHEN ok THEN coalesce(s, 'N/A') END AS rating
  FROM parts)
SELECT listing_id, fetched_at, status_code, error, description, reviews, rating,
       CASE WHEN error IS NOT NULL THEN 'Request error: ' || error
            WHEN status_code IS NULL OR status_code <> 200
              THEN 'Request failed with status code: ' || CAST(status_code AS VARCHAR)
            ELSE 'Description: ' || description || chr(10) || chr(10) || 'Reviews: ' || reviews
                 || chr(10) || 'Rating: ' || rating || ' stars' END AS summary
FROM fields"""

PAGE_SUMMARY_SQL = f"""
SELECT listing_id, fetched_at, description, reviews, rating, summary FROM ({_PAGE_FIELDS_SQL})"""

LISTING_PAGE_LATEST_SQL = f"""
SELECT listing_id, fetched_at, status_code, error, summary FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY fetched_at DESC) AS rn
  FROM ({_PAGE_FIELDS_SQL}))
WHERE rn = 1"""

PAGE_FETCH_HEALTH_DAILY_SQL = """
SELECT CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS fetch_date, count(*) AS attempts,
       count(*) FILTER (WHERE error IS NULL AND status_code = 200) AS ok,
       count(*) FILTER (WHERE status_code IS NOT NULL AND status_code <> 200) AS http_failures,
       count(*) FILTER (WHERE error IS NOT NULL) AS transport_errors,
       count(DISTINCT listing_id) AS listings
FROM (SELECT DISTINCT ON (listing_id, fetched_at) * FROM listing_pages)
GROUP BY 1"""

_LATEST_PAGES_SQL = f"""
SELECT *, (error IS NULL AND coalesce(status_code, -1) = 200) AS ok,
       CASE WHEN regexp_full_match(rating, '[0-9]+\\.?[0-9]*|\\.[0-9]+') THEN CAST(rating AS DOUBLE) END AS rating_value,
       CASE WHEN regexp_full_match(reviews, '[0-9]+') THEN TRY_CAST(reviews AS BIGINT) END AS reviews_value
FROM (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY fetched_at DESC) AS rn
      FROM ({_PAGE_FIELDS_SQL}))
WHERE rn = 1"""

_PROFILES_SQL = f"""
SELECT s.id, s.neighbourhood_cleansed, s.room_type, s.price, p.listing_id AS page_id, p.ok, p.rating_value,
       p.reviews_value, p.summary
FROM (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) AS rn FROM listings)
      WHERE rn = 1) s
LEFT JOIN ({_LATEST_PAGES_SQL}) p ON p.listing_id = s.id"""

BEST_LISTING_SQL = f"""
WITH c AS (SELECT * FROM ({_LATEST_PAGES_SQL}) WHERE ok)
(SELECT 'rating' AS measure, listing_id, rating_value AS value FROM c WHERE rating_value IS NOT NULL
 ORDER BY rating_value DESC, listing_id LIMIT 1)
UNION ALL
(SELECT 'reviews' AS measure, listing_id, CAST(reviews_value AS DOUBLE) AS value FROM c
 WHERE reviews_value IS NOT NULL ORDER BY reviews_value DESC, listing_id LIMIT 1)"""

BEST_LISTING_BY_AREA_SQL = f"""
SELECT neighbourhood_cleansed, CAST(rank AS INTEGER) AS rank, id, rating, reviews FROM (
  SELECT neighbourhood_cleansed, id, rating_value AS rating, reviews_value AS reviews,
         row_number() OVER (PARTITION BY neighbourhood_cleansed
                            ORDER BY rating_value DESC, reviews_value DESC NULLS LAST, id) AS rank
  FROM ({_PROFILES_SQL})
  WHERE neighbourhood_cleansed IS NOT NULL AND ok AND rating_value IS NOT NULL)
WHERE rank <= 3"""

COMPARE_LISTINGS_SQL = f"""
SELECT neighbourhood_cleansed, id, rating_value AS rating, reviews_value AS reviews,
       CAST(rank() OVER (PARTITION BY neighbourhood_cleansed ORDER BY rating_value DESC NULLS LAST) AS INTEGER) AS rank
FROM ({_PROFILES_SQL})
WHERE neighbourhood_cleansed IS NOT NULL AND ok"""

AREA_RATING_SUMMARY_SQL = f"""
SELECT neighbourhood_cleansed, count(*) AS listings,
       count(*) FILTER (WHERE ok AND rating_value IS NOT NULL) AS rated,
       avg(rating_value) FILTER (WHERE ok AND rating_value IS NOT NULL) AS mean_rating,
       CAST(sum(reviews_value) FILTER (WHERE ok) AS BIGINT) AS total_reviews
FROM ({_PROFILES_SQL})
WHERE neighbourhood_cleansed IS NOT NULL
GROUP BY neighbourhood_cleansed"""

LISTING_PROFILE_SQL = f"""
SELECT id, neighbourhood_cleansed, room_type,
       CASE WHEN regexp_full_match(regexp_replace(price, '[^0-9.]', '', 'g'), '[0-9]+\\.?[0-9]*|\\.[0-9]+')
            THEN CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) END AS price_value,
       CASE WHEN ok THEN rating_value END AS rating,
       CASE WHEN ok THEN reviews_value END AS reviews,
       CASE WHEN page_id IS NULL THEN 'Request failed with status code: 404' ELSE summary END AS summary
FROM ({_PROFILES_SQL})"""

PAGE_LOOKUP_SQL = f"""
SELECT i.id, CASE WHEN p.listing_id IS NULL THEN 'Request failed with status code: 404' ELSE p.summary END AS summary
FROM (SELECT DISTINCT id FROM listings) i
LEFT JOIN ({_LATEST_PAGES_SQL}) p ON p.listing_id = i.id"""

PAGE_REFETCH_CANDIDATES_SQL = """
WITH a AS (SELECT listing_id, fetched_at, status_code, error, (error IS NULL AND coalesce(status_code, -1) = 200) AS ok
           FROM (SELECT DISTINCT ON (listing_id, fetched_at) * FROM listing_pages)),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY fetched_at DESC) AS rn FROM a)
         WHERE rn = 1 AND NOT ok),
last_ok AS (SELECT listing_id, max(fetched_at) AS ok_at FROM a WHERE ok GROUP BY listing_id)
SELECT l.listing_id, l.fetched_at AS last_fetched_at, l.status_code, l.error,
       (SELECT count(*) FROM a WHERE a.listing_id = l.listing_id AND NOT a.ok
          AND (o.ok_at IS NULL OR a.fetched_at > o.ok_at)) AS failed_streak
FROM last l LEFT JOIN last_ok o ON o.listing_id = l.listing_id"""

RATING_CHANGE_LOG_SQL = f"""
SELECT listing_id, fetched_at, previous_rating, rating FROM (
  SELECT listing_id, fetched_at, rating,
         lag(rating) OVER (PARTITION BY listing_id ORDER BY fetched_at) AS previous_rating
  FROM (SELECT DISTINCT ON (listing_id, fetched_at) * FROM ({_PAGE_FIELDS_SQL}))
  WHERE error IS NULL AND status_code = 200)
WHERE previous_rating IS NOT NULL AND previous_rating <> rating"""


def page_fetch_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose page should be fetched: never fetched, or latest fetch failed.

    One row per listing id of the listings table that has no stored page
    (``never_fetched``) or whose latest attempt failed (``last_failed``, with
    the failure streak from ``page_refetch_candidates``). Both inputs are one
    row per id before they are joined.
    """
    ids = read_listings(spark, tables_dir).select("id").distinct()
    fetched = read_pages(spark, tables_dir).select(F.col(PAGE_KEY).alias("_fetched_id")).distinct()
    failed = page_refetch_candidates(spark, tables_dir).withColumnRenamed(PAGE_KEY, "_failed_id")
    joined = ids.join(fetched, ids["id"] == fetched["_fetched_id"], "left").join(
        failed, ids["id"] == failed["_failed_id"], "left"
    )
    reason = F.when(F.col("_fetched_id").isNull(), F.lit("never_fetched")).when(
        F.col("_failed_id").isNotNull(), F.lit("last_failed")
    )
    return joined.select(
        "id", reason.alias("reason"), "last_fetched_at", "status_code", "error", "failed_streak"
    ).where(F.col("reason").isNotNull())
