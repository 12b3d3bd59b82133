"""Jobs over the ``listings`` table: prices, counts and reports by neighbourhood.

Neighbourhoods and room types are compared as exact text: variants in case,
spacing or Unicode form are different keys. Every row counts, repeated scrapes
and exported-twice rows included, unless a job says it keeps the latest scrape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkcalls.functions import columns as C
from sparkcalls.functions.sql import Param, define_sql, in_schema
from sparkcalls.operators.latest import latest_per_key
from sparkcalls.operators.metrics import metric_where, metrics_by
from sparkcalls.sources.catalog import expose
from sparkcalls.sources.tables import listings as read_listings

AREA = "neighbourhood_cleansed"
KIND = "room_type"
LISTING_PRICES_VIEW = "listing_prices"


def with_price_value(df: DataFrame) -> DataFrame:
    """``df`` plus ``price_value`` (the parsed price) and ``usable`` (something is left after cleaning)."""
    return df.withColumns(
        {
            "price_value": C.parse_amount("price"),
            "usable": F.col("price").isNotNull() & C.has_numeric_text("price"),
        }
    )


def listing_price_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listings row's price text and the number the price metrics use."""
    df = read_listings(spark, tables_dir).select("id", "last_scraped", "price")
    return with_price_value(df).select("id", "last_scraped", "price", "price_value", "usable")


# -------------------------------------------------------- SQL functions


def register_listing_functions(
    spark: SparkSession, listings: DataFrame, schema: str | None = None, location: str | None = None
) -> None:
    """Register ``mean_price(area)`` and ``listing_count(area, kind)`` over ``listings``.

    Both read the ``listing_prices`` view, which carries the parsed price, so
    the SQL functions and the DataFrame jobs share one definition of a price.
    With ``schema`` they are functions of that schema over a saved table.
    """
    prices = expose(with_price_value(listings), LISTING_PRICES_VIEW, schema, location)
    define_sql(
        spark,
        in_schema("mean_price", schema),
        [Param("area", "STRING", "Neighbourhood to average over, matched as exact text")],
        "DOUBLE",
        f"SELECT avg(price_value) FROM {prices} "
        f"WHERE {AREA} = mean_price.area AND price_value IS NOT NULL",
        comment="Mean nightly price of the listings rows in one neighbourhood; NULL when none has a usable price",
        temporary=schema is None,
    )
    define_sql(
        spark,
        in_schema("listing_count", schema),
        [
            Param("area", "STRING", "Neighbourhood, matched as exact text"),
            Param("kind", "STRING", "Room type, matched as exact text"),
        ],
        "BIGINT",
        f"SELECT count(*) FROM {prices} "
        f"WHERE {AREA} = listing_count.area AND {KIND} = listing_count.kind",
        comment="Number of listings rows with one neighbourhood and room type, whatever their price",
        temporary=schema is None,
    )


def mean_price(listings: DataFrame, area: object) -> DataFrame:
    """One row: the mean parsed price of the rows whose neighbourhood equals ``area``."""
    return metric_where(
        with_price_value(listings).where(F.col("price_value").isNotNull()),
        {AREA: area},
        {"mean_price": F.avg("price_value")},
    )


def listing_count(listings: DataFrame, area: object, kind: object) -> DataFrame:
    """One row: the number of rows with neighbourhood ``area`` and room type ``kind``."""
    return metric_where(listings, {AREA: area, KIND: kind}, {"n": F.count(F.lit(1))})


def mean_price_for_area(spark: SparkSession, tables_dir: str, area: str = "Harbor Flats") -> DataFrame:
    """Mean listing price in one neighbourhood; also registers ``mean_price(area)``."""
    df = read_listings(spark, tables_dir)
    register_listing_functions(spark, df)
    return mean_price(df, area)


def listing_count_for_area_kind(
    spark: SparkSession, tables_dir: str, area: str = "Harbor Flats", kind: str = "Private room"
) -> DataFrame:
    """Rows with one neighbourhood and room type; also registers ``listing_count(area, kind)``."""
    df = read_listings(spark, tables_dir)
    register_listing_functions(spark, df)
    return listing_count(df, area, kind)


# ---------------------------------------------------------- all keys


def mean_price_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean parsed price for every neighbourhood in one aggregation."""
    df = with_price_value(read_listings(spark, tables_dir).select(AREA, "price"))
    return metrics_by(df, [AREA], {"mean_price": F.avg("price_value")})


def listing_count_by_area_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per neighbourhood and room type pair."""
    df = read_listings(spark, tables_dir).select(AREA, KIND)
    return metrics_by(df, [AREA, KIND], {"n": F.count(F.lit(1))})


def room_type_share_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each room type's share of its neighbourhood's rows with a room type.

    The window runs over the per-pair counts, one row per pair, not over the
    listings rows.
    """
    counts = listing_count_by_area_kind(spark, tables_dir)
    total = F.sum("n").over(Window.partitionBy(AREA))
    return counts.withColumn("share", F.col("n") / total)


def area_listing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct listings and price statistics per neighbourhood."""
    df = with_price_value(read_listings(spark, tables_dir).select(AREA, "id", "price"))
    return metrics_by(
        df,
        [AREA],
        {
            "rows": F.count(F.lit(1)),
            "listings": F.countDistinct("id"),
            "priced_rows": F.count("price_value"),
            "mean_price": F.avg("price_value"),
            "min_price": F.min("price_value"),
            "max_price": F.max("price_value"),
        },
    )


def price_text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How price texts fail or pass cleaning, per neighbourhood (NULL is its own row)."""
    df = with_price_value(read_listings(spark, tables_dir).select(AREA, "price"))
    null_price = F.col("price").isNull()
    no_digits = ~null_price & ~C.has_numeric_text("price")
    usable = F.col("price_value").isNotNull()
    unparseable = ~null_price & ~no_digits & ~usable

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return metrics_by(
        df,
        [AREA],
        {
            "rows": F.count(F.lit(1)),
            "null_price": n(null_price),
            "no_digits": n(no_digits),
            "unparseable": n(unparseable),
            "usable": n(usable),
        },
        drop_null_keys=False,
    )


def approx_median_price_by_area(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median price per neighbourhood in one bounded-memory pass.

    ``percentile_approx`` keeps a quantile summary of fixed size per group, so
    memory does not grow with the group; its rank error is at most
    ``n / accuracy`` and the answer is always one of the group's values.
    """
    df = with_price_value(read_listings(spark, tables_dir).select(AREA, "price"))
    df = df.where(F.col("price_value").isNotNull())
    return metrics_by(
        df,
        [AREA],
        {
            "median_price": F.percentile_approx("price_value", 0.5, accuracy),
            "priced_rows": F.count(F.lit(1)),
        },
    )


def approx_distinct_listings_by_area(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct listings per neighbourhood with a HyperLogLog++ sketch.

    The sketch has a fixed size per group (about 16k registers at 1% relative
    standard deviation) and counts small groups almost exactly.
    """
    df = read_listings(spark, tables_dir).select(AREA, "id")
    return metrics_by(
        df,
        [AREA],
        {"listings_estimate": F.approx_count_distinct("id", rsd), "rows": F.count(F.lit(1))},
    )


# ------------------------------------------------------------- table views


def listing_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of listings rows."""
    return read_listings(spark, tables_dir).agg(F.count(F.lit(1)).alias("n"))


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """``n`` rows; with ``order_by`` the choice is repeatable (a top-n sort, not a full sort)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def listing_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five listings rows by id, then last_scraped."""
    return preview(read_listings(spark, tables_dir), 5, ["id", "last_scraped"])


def latest_listings(listings: DataFrame) -> DataFrame:
    """The most recent scrape of every listing, all columns as stored."""
    return latest_per_key(listings, ["id"], "last_scraped")


def listing_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent scrape of every listing."""
    return latest_listings(read_listings(spark, tables_dir))


# ------------------------------------------- the same results in SQL (DuckDB)
# Plain SQL statements of what the jobs above compute, over views named after
# the tables; the tests run them in DuckDB and compare with the Spark jobs.

_PRICE_VALUE_SQL = r"""CASE WHEN regexp_full_match(regexp_replace(price, '[^0-9.]', '', 'g'), '[0-9]+\.?[0-9]*|\.[0-9]+')
     THEN CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) END"""

LISTING_ROW_COUNT_SQL = "SELECT count(*) AS n FROM listings"

LISTING_PRICE_PARSE_SQL = f"""
SELECT id, last_scraped, price, {_PRICE_VALUE_SQL} AS price_value,
       (price IS NOT NULL AND regexp_replace(price, '[^0-9.]', '', 'g') <> '') AS usable
FROM listings"""

MEAN_PRICE_FOR_AREA_SQL = f"""
SELECT avg(price_value) AS mean_price
FROM (SELECT {_PRICE_VALUE_SQL} AS price_value FROM listings WHERE neighbourhood_cleansed = 'Harbor Flats')
WHERE price_value IS NOT NULL"""

LISTING_COUNT_FOR_AREA_KIND_SQL = """
SELECT count(*) AS n FROM listings
WHERE neighbourhood_cleansed = 'Harbor Flats' AND room_type = 'Private room'"""

MEAN_PRICE_BY_AREA_SQL = f"""
SELECT neighbourhood_cleansed, avg(price_value) AS mean_price
FROM (SELECT neighbourhood_cleansed, {_PRICE_VALUE_SQL} AS price_value FROM listings
      WHERE neighbourhood_cleansed IS NOT NULL)
GROUP BY neighbourhood_cleansed"""

LISTING_COUNT_BY_AREA_KIND_SQL = """
SELECT neighbourhood_cleansed, room_type, count(*) AS n FROM listings
WHERE neighbourhood_cleansed IS NOT NULL AND room_type IS NOT NULL
GROUP BY neighbourhood_cleansed, room_type"""

ROOM_TYPE_SHARE_BY_AREA_SQL = f"""
SELECT neighbourhood_cleansed, room_type, n,
       n / sum(n) OVER (PARTITION BY neighbourhood_cleansed) AS share
FROM ({LISTING_COUNT_BY_AREA_KIND_SQL})"""

AREA_LISTING_REPORT_SQL = f"""
SELECT neighbourhood_cleansed, count(*) AS rows, count(DISTINCT id) AS listings,
       count(price_value) AS priced_rows, avg(price_value) AS mean_price,
       min(price_value) AS min_price, max(price_value) AS max_price
FROM (SELECT neighbourhood_cleansed, id, {_PRICE_VALUE_SQL} AS price_value FROM listings
      WHERE neighbourhood_cleansed IS NOT NULL)
GROUP BY neighbourhood_cleansed"""

PRICE_TEXT_QUALITY_SQL = f"""
SELECT neighbourhood_cleansed, count(*) AS rows,
       count(*) FILTER (WHERE price IS NULL) AS null_price,
       count(*) FILTER (WHERE price IS NOT NULL AND regexp_replace(price, '[^0-9.]', '', 'g') = '') AS no_digits,
       count(*) FILTER (WHERE price IS NOT NULL AND regexp_replace(price, '[^0-9.]', '', 'g') <> ''
                        AND price_value IS NULL) AS unparseable,
       count(*) FILTER (WHERE price_value IS NOT NULL) AS usable
FROM (SELECT neighbourhood_cleansed, price, {_PRICE_VALUE_SQL} AS price_value FROM listings)
GROUP BY neighbourhood_cleansed"""

LISTING_LATEST_SNAPSHOT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) AS rn FROM listings)
WHERE rn = 1"""

LISTING_PREVIEW_SQL = "SELECT * FROM listings ORDER BY id, last_scraped LIMIT 5"


def price_outliers(spark: SparkSession, tables_dir: str, fence: float = 3.0, accuracy: int = 10_000) -> DataFrame:
    """Listings rows whose parsed price lies far outside their neighbourhood's usual range.

    Per neighbourhood, the quartiles of the parsed prices come from one
    bounded-memory quantile summary; a row is an outlier when its price is
    below ``q1 - fence * iqr`` or above ``q3 + fence * iqr``. Such rows are
    typically texts the cleaning misreads (``1.234,50``, ``1e3``) or entry
    errors. The per-neighbourhood fences are one row each, so joining them
    back to the listings does not shuffle the listings by a hot neighbourhood
    when adaptive execution broadcasts them.
    """
    priced = with_price_value(read_listings(spark, tables_dir).select("id", "last_scraped", AREA, "price"))
    priced = priced.where(F.col(AREA).isNotNull() & F.col("price_value").isNotNull())
    q = metrics_by(priced, [AREA], {"_q": F.percentile_approx("price_value", [0.25, 0.75], accuracy)})
    iqr = F.col("_q")[1] - F.col("_q")[0]
    fences = q.select(
        F.col(AREA).alias("_area"),
        (F.col("_q")[0] - F.lit(fence) * iqr).alias("low_fence"),
        (F.col("_q")[1] + F.lit(fence) * iqr).alias("high_fence"),
    )
    joined = priced.join(fences, priced[AREA] == fences["_area"], "inner")
    out = joined.where((F.col("price_value") < F.col("low_fence")) | (F.col("price_value") > F.col("high_fence")))
    return out.select("id", "last_scraped", AREA, "price", "price_value", "low_fence", "high_fence")


def host_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings, neighbourhoods and mean price per host, from each listing's latest scrape.

    One host can own a large share of all listings; the aggregation combines
    per task before the shuffle, so that host costs one row per task.
    """
    snap = latest_listings(read_listings(spark, tables_dir).select("id", "last_scraped", "host_id", AREA, "price"))
    snap = with_price_value(snap).where(F.col("host_id").isNotNull())
    return metrics_by(
        snap,
        ["host_id"],
        {
            "listings": F.count(F.lit(1)),
            "neighbourhoods": F.countDistinct(AREA),
            "mean_price": F.avg("price_value"),
        },
    )

LISTINGS_AS_STORED_SQL = "SELECT * FROM listings"

HOST_PORTFOLIO_SQL = f"""
SELECT host_id, count(*) AS listings, count(DISTINCT neighbourhood_cleansed) AS neighbourhoods,
       avg(price_value) AS mean_price
FROM (SELECT host_id, neighbourhood_cleansed, {_PRICE_VALUE_SQL} AS price_value
      FROM ({LISTING_LATEST_SNAPSHOT_SQL}) WHERE host_id IS NOT NULL)
GROUP BY host_id"""
