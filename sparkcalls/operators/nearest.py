"""The nearest neighbours of every point on a sphere, exactly and without comparing all pairs.

Points are unit vectors, so neither the poles nor the 180th meridian are edges.

1. Points are ordered along a curve through ever smaller cubes. Of the points
   just before and after one on the curve, the k-th nearest gives a distance
   that its k nearest neighbours cannot exceed.
2. Around each point, the cubes that a ball of this radius touches are searched:
   at most eight, of the smallest size that is twice the radius or more.

However many points share one place, only the first few by id can be neighbours
of others, and the place is searched once. Cubes that hold very many points are
searched in parts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkcalls.operators.ranking import number_in_groups
from sparkcalls.operators.sinks import write_table
from sparkcalls.session import new_work_dir

EARTH_KM = 6371.0
#: A cube of each level is a quarter as wide as one of the level before. The first holds the sphere, the last is 1.5 m wide.
LEVELS = 13
#: Points that are ordered together to find the first distances.
STRETCH = 4096
#: Points of one cube that are searched together.
PART = 5000
#: Cubes in parts up to this number are sent to every executor; more are joined by a shuffle.
MOST_BROADCAST = 100_000


def _side(level: Column) -> Column:
    return F.pow(F.lit(4.0), 1 - level)


def _cube(point: list[Column], level: Column) -> Column:
    return F.struct(level.cast("int").alias("level"), *[F.floor((v + 1) / _side(level)).alias(n) for n, v in zip("ijk", point)])


def great_circle_km(lat: Column, lon: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on the sphere between two places in degrees (haversine)."""
    a, b = F.radians(lat), F.radians(lat2)
    h = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon2) - F.radians(lon)) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest_neighbours(points: DataFrame, k: int, group: str, id_col: str, lat: str, lon: str, value: str) -> DataFrame:
    """``id_col``, ``value`` and ``near``: the ``k`` other points of the same ``group`` that lie nearest.

    ``near`` is an array of structs ``km``, ``id`` and ``value`` by distance,
    ties by id; it holds all others where there are fewer than ``k``. Ids must
    be unique, and latitudes and longitudes in range.
    """
    spark = points.sparkSession
    store = lambda rows, name: write_table(rows, new_work_dir(spark, name))
    every = store(
        points.select(
            F.col(group).alias("kind"), F.col(id_col).alias("id"), F.col(value).alias("value"),
            F.col(lat).cast("double").alias("lat"), F.col(lon).cast("double").alias("lon"),
        ),
        "points",
    )
    here = Window.partitionBy("kind", "lat", "lon").orderBy("id")
    a, b = F.radians("lat"), F.radians("lon")
    candidates = (
        every.withColumn("nth", F.row_number().over(here))
        .where(F.col("nth") <= k + 1)
        .withColumns({"x": F.cos(a) * F.cos(b), "y": F.cos(a) * F.sin(b), "z": F.sin(a)})
    )
    xyz = [F.col("x"), F.col("y"), F.col("z")]
    digit = lambda v, level: F.floor((v + 1) / 4.0 ** (1 - level)) % 4
    curve = [F.char(48 + 16 * digit(xyz[0], n) + 4 * digit(xyz[1], n) + digit(xyz[2], n)) for n in range(1, LEVELS)]
    ordered = number_in_groups(candidates.withColumn("curve", F.concat(*curve)), "kind", ["curve", "id"], "at").drop("curve")

    around = Window.partitionBy("kind", F.floor(F.col("at") / STRETCH)).orderBy("at").rowsBetween(-k - 1, k + 1)
    square = lambda p: sum(F.pow(p[n] - F.col(n), 2) for n in "xyz")
    reach = F.sqrt(F.get(F.array_sort(F.transform("some", square)), F.lit(k))) * (1 + 1e-9) + 1e-12
    known = store(
        ordered.withColumn("some", F.collect_list(F.struct("x", "y", "z")).over(around))
        .withColumn("reach", F.coalesce(reach, F.lit(2.0)))
        .drop("some", "at"),
        "reach",
    )
    level = F.floor(1 - F.log(2 * F.col("reach")) / math.log(4))
    level = F.least(F.greatest(level, F.lit(0)), F.lit(LEVELS - 1))
    corners = [[v + s * F.col("reach") for v, s in zip(xyz, (i, j, m))] for i in (-1, 1) for j in (-1, 1) for m in (-1, 1)]
    asked = known.where("nth = 1").select(
        "kind", "lat", "lon", F.explode(F.array_distinct(F.array(*[_cube(c, level) for c in corners]))).alias("cube")
    )
    levels = [r["level"] for r in asked.select("cube.level").distinct().collect()]
    held = known.select(
        F.col("kind"), F.explode(F.array(*[_cube(xyz, F.lit(n)) for n in levels]) if levels else F.array(_cube(xyz, F.lit(0)))).alias("cube"),
        "id", "value", F.col("lat").alias("lat2"), F.col("lon").alias("lon2"),
    )
    crowded = store(
        held.groupBy("kind", "cube").count().where(F.col("count") > PART)
        .select("kind", "cube", F.ceil(F.col("count") / PART).cast("int").alias("parts")),
        "crowded",
    )
    crowded = F.broadcast(crowded) if crowded.count() <= MOST_BROADCAST else crowded
    parts = F.coalesce("parts", F.lit(1))
    searched = asked.join(crowded, ["kind", "cube"], "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    dealt = held.join(crowded, ["kind", "cube"], "left").withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int")).drop("parts")
    best = Window.partitionBy("kind", "lat", "lon").orderBy("km", "id")
    found = (
        searched.join(dealt, ["kind", "cube", "part"])
        .withColumn("km", great_circle_km(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2")))
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= k + 1)
        .groupBy("kind", "lat", "lon")
        .agg(F.array_sort(F.collect_list(F.struct("km", "id", "value"))).alias("near"))
    )
    others = F.slice(F.filter("near", lambda p: p["id"] != F.col("id")), 1, k)
    return every.join(found, ["kind", "lat", "lon"]).select(F.col("id").alias(id_col), F.col("value").alias(value), others.alias("near"))
