"""Listings compared with those around them, and those that none beats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcalls.operators.nearest import nearest_neighbours
from sparkcalls.operators.sinks import write_table
from sparkcalls.operators.unbeaten import unbeaten
from sparkcalls.plans.listings import _PRICE_VALUE_SQL, KIND, LISTING_LATEST_SNAPSHOT_SQL, latest_listings, with_price_value
from sparkcalls.plans.pages import LISTING_PROFILE_SQL, listing_profile
from sparkcalls.session import new_work_dir
from sparkcalls.sources.tables import listings as read_listings


def nearby_price_comparison(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each listing's price beside the median price of the ``k`` nearest listings of its room type.

    Only the latest scrape of a listing counts, and only with a room type, a
    place on the globe and a price. ``farthest_km`` tells how far the
    comparison reaches. Neighbourhood names play no part.
    """
    rows = with_price_value(latest_listings(read_listings(spark, tables_dir)))
    points = rows.where(
        F.col(KIND).isNotNull() & F.col("price_value").isNotNull() & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    )
    near = nearest_neighbours(points, k, KIND, "id", "latitude", "longitude", "price_value")
    n = F.size("near")
    prices = F.array_sort(F.col("near")["value"])
    return near.select(
        "id",
        "price_value",
        n.alias("neighbours"),
        ((F.get(prices, F.floor((n - 1) / 2).cast("int")) + F.get(prices, F.floor(n / 2).cast("int"))) / 2).alias("median_price"),
        F.array_max(F.col("near")["km"]).alias("farthest_km"),
    )


def unbeaten_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listings worth comparing: no other of their room type beats them on price, rating and reviews together.

    Only listings with a room type and all three facts take part. Every listing
    left out is beaten by at least one in the result. The facts are stored
    once, so that pages are read once.
    """
    facts = listing_profile(spark, tables_dir).select("id", KIND, "price_value", "rating", "reviews")
    facts = write_table(facts.dropna(), new_work_dir(spark, "listing_facts"))
    return unbeaten(facts, KIND, "price_value", "rating", "reviews")


NEARBY_PRICE_COMPARISON_SQL = f"""
WITH p AS (SELECT id, room_type, latitude AS lat, longitude AS lon, price_value
           FROM (SELECT *, {_PRICE_VALUE_SQL} AS price_value FROM ({LISTING_LATEST_SNAPSHOT_SQL}))
           WHERE room_type IS NOT NULL AND price_value IS NOT NULL
             AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
d AS (SELECT a.id, b.price_value AS other, b.id AS other_id,
             2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS km
      FROM p a JOIN p b ON a.room_type = b.room_type AND a.id <> b.id),
n AS (SELECT id, count(*) AS neighbours, median(other) AS median_price, max(km) AS farthest_km
      FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY km, other_id) AS place FROM d) WHERE place <= 10 GROUP BY id)
SELECT id, price_value, coalesce(neighbours, 0)::INT AS neighbours, median_price, farthest_km FROM p LEFT JOIN n USING (id)"""

UNBEATEN_LISTINGS_SQL = f"""
WITH p AS (SELECT id, room_type, price_value, rating, reviews FROM ({LISTING_PROFILE_SQL})
           WHERE room_type IS NOT NULL AND price_value IS NOT NULL AND rating IS NOT NULL AND reviews IS NOT NULL)
SELECT * FROM p WHERE NOT EXISTS (
  SELECT 1 FROM p b
  WHERE b.room_type = p.room_type AND b.price_value <= p.price_value AND b.rating >= p.rating AND b.reviews >= p.reviews
    AND (b.price_value < p.price_value OR b.rating > p.rating OR b.reviews > p.reviews))"""
