"""Jobs over the ``trips`` table: distances and fares by pickup zip.

Zip 10001 holds about a tenth of all trips, so every per-zip job aggregates
with partial (map-side) aggregation before its shuffle, and windows run only
over the already aggregated per-zip-per-day rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkcalls.functions import columns as C
from sparkcalls.functions.sql import Param, define_sql, in_schema
from sparkcalls.operators.filters import validate
from sparkcalls.operators.metrics import metric_where, metrics_by
from sparkcalls.operators.ranking import top_k
from sparkcalls.operators.sinks import write_split
from sparkcalls.session import new_work_dir
from sparkcalls.sources.catalog import expose
from sparkcalls.sources.tables import trips as read_trips

ZIP = "pickup_zip"
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
TRIPS_VIEW = "trip_distances"
TRIP_COLUMNS = [PICKUP, DROPOFF, "trip_distance", "fare_amount", ZIP, "dropoff_zip"]


# -------------------------------------------------------- SQL functions


def register_fare_function(spark: SparkSession, schema: str | None = None) -> None:
    """Register ``estimate_fare(miles DOUBLE, minutes DOUBLE) RETURNS DOUBLE``.

    The body is a plain expression, so it folds and inlines like any other
    native expression and can be called with named arguments.
    """
    define_sql(
        spark,
        in_schema("estimate_fare", schema),
        [
            Param("miles", "DOUBLE", "Trip distance in miles"),
            Param("minutes", "DOUBLE", "Trip duration in minutes"),
        ],
        "DOUBLE",
        f"CAST({C.FARE_BASE} AS DOUBLE) + estimate_fare.miles * CAST({C.FARE_PER_MILE} AS DOUBLE)"
        f" + estimate_fare.minutes * CAST({C.FARE_PER_MINUTE} AS DOUBLE)",
        comment="Taxi fare estimate: base fare plus a rate per mile and a rate per minute",
        temporary=schema is None,
    )


def register_distance_function(
    spark: SparkSession, trips: DataFrame, schema: str | None = None, location: str | None = None
) -> None:
    """Register ``mean_distance(zip_code INT) RETURNS DOUBLE`` over ``trips``."""
    distances = expose(trips.select(ZIP, "trip_distance"), TRIPS_VIEW, schema, location)
    define_sql(
        spark,
        in_schema("mean_distance", schema),
        [Param("zip_code", "INT", "Pickup zip code")],
        "DOUBLE",
        f"SELECT avg(trip_distance) FROM {distances} "
        f"WHERE {ZIP} = mean_distance.zip_code AND trip_distance IS NOT NULL",
        comment="Mean trip distance in miles of the trips picked up in one zip code",
        temporary=schema is None,
    )


# ------------------------------------------------------------ distances


def mean_distance(trips: DataFrame, zip_code: object) -> DataFrame:
    """One row: the mean non-NULL distance of the trips picked up in ``zip_code``."""
    return metric_where(
        trips.where(F.col("trip_distance").isNotNull()),
        {ZIP: zip_code},
        {"mean_distance": F.avg("trip_distance")},
    )


def mean_distance_for_zip(spark: SparkSession, tables_dir: str, zip_code: int = 10001) -> DataFrame:
    """Mean trip distance for one pickup zip; also registers ``mean_distance(zip_code)``."""
    df = read_trips(spark, tables_dir)
    register_distance_function(spark, df)
    return mean_distance(df, zip_code)


def distance_by_zip(trips: DataFrame) -> DataFrame:
    """Trips and mean distance for every pickup zip, in one aggregation."""
    return metrics_by(
        trips.select(ZIP, "trip_distance"),
        [ZIP],
        {"trips": F.count(F.lit(1)), "mean_distance": F.avg("trip_distance")},
    )


def mean_distance_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip count and mean distance for every pickup zip."""
    return distance_by_zip(read_trips(spark, tables_dir))


def zip_daily_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip count and mean distance per pickup zip and UTC pickup date."""
    df = read_trips(spark, tables_dir).select(ZIP, PICKUP, "trip_distance")
    df = df.withColumn("pickup_date", C.utc_date(PICKUP))
    return metrics_by(
        df,
        [ZIP, "pickup_date"],
        {"trips": F.count(F.lit(1)), "mean_distance": F.avg("trip_distance")},
    )


def zip_distance_rolling_7d(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Trailing ``days``-day trip count and row-weighted mean distance per zip and date.

    Trips are first reduced to one row per zip and day (count, sum and count
    of distances); the range window then runs over those daily rows, at most
    one per day per zip, so a busy zip costs no more than a quiet one.
    """
    df = read_trips(spark, tables_dir).select(ZIP, PICKUP, "trip_distance")
    df = df.withColumn("pickup_date", C.utc_date(PICKUP))
    daily = metrics_by(
        df,
        [ZIP, "pickup_date"],
        {
            "trips": F.count(F.lit(1)),
            "distance_sum": F.sum("trip_distance"),
            "distance_n": F.count("trip_distance"),
        },
    )
    day = F.unix_date("pickup_date")
    w = Window.partitionBy(ZIP).orderBy(day).rangeBetween(-(days - 1), 0)
    n = F.sum("distance_n").over(w)
    return daily.select(
        ZIP,
        "pickup_date",
        F.sum("trips").over(w).alias("rolling_trips"),
        F.when(n > 0, F.sum("distance_sum").over(w) / n).alias("rolling_mean_distance"),
    )


def approx_distance_quantiles_by_zip(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile distance per zip in one bounded-memory pass."""
    df = read_trips(spark, tables_dir).select(ZIP, "trip_distance").where(F.col("trip_distance").isNotNull())
    q = metrics_by(
        df,
        [ZIP],
        {
            "trips": F.count(F.lit(1)),
            "_q": F.percentile_approx("trip_distance", [0.5, 0.9], accuracy),
        },
    )
    return q.select(ZIP, "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def top_pickup_zips(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zips; ties go to the smaller zip."""
    counts = metrics_by(read_trips(spark, tables_dir).select(ZIP), [ZIP], {"trips": F.count(F.lit(1))})
    return top_k(counts, [F.col("trips").desc(), F.col(ZIP).asc()], k).select("rank", ZIP, "trips")


def top_zip_pairs(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent pickup and dropoff zip pairs."""
    counts = metrics_by(
        read_trips(spark, tables_dir).select(ZIP, "dropoff_zip"),
        [ZIP, "dropoff_zip"],
        {"trips": F.count(F.lit(1))},
    )
    order = [F.col("trips").desc(), F.col(ZIP).asc(), F.col("dropoff_zip").asc()]
    return top_k(counts, order, k).select("rank", ZIP, "dropoff_zip", "trips")


# ---------------------------------------------------------------- fares


def with_fare_estimate(trips: DataFrame) -> DataFrame:
    """``trips`` plus ``minutes`` (trip duration) and ``estimated_fare``."""
    return trips.withColumn("minutes", C.duration_minutes(PICKUP, DROPOFF)).withColumn(
        "estimated_fare", C.estimate_fare("trip_distance", "minutes")
    )


def trip_fare_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with its duration and fare estimate; also registers ``estimate_fare``."""
    register_fare_function(spark)
    df = read_trips(spark, tables_dir).select(*TRIP_COLUMNS)
    return with_fare_estimate(df)


def fare_by_zip(spark: SparkSession, tables_dir: str, minutes: float = 20.0) -> DataFrame:
    """Each zip's mean distance chained into the fare formula for ``minutes``."""
    per_zip = distance_by_zip(read_trips(spark, tables_dir))
    return per_zip.select(
        ZIP, "mean_distance", C.estimate_fare("mean_distance", F.lit(float(minutes))).alias("estimated_fare")
    )


def fare_estimate_error_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and mean absolute gap between charged fare and the estimate, per zip."""
    df = with_fare_estimate(read_trips(spark, tables_dir).select(*TRIP_COLUMNS))
    df = df.where(
        F.col("trip_distance").isNotNull() & F.col("fare_amount").isNotNull() & F.col(DROPOFF).isNotNull()
    ).withColumn("diff", F.col("fare_amount") - F.col("estimated_fare"))
    return metrics_by(
        df,
        [ZIP],
        {"trips": F.count(F.lit(1)), "mean_diff": F.avg("diff"), "mean_abs_diff": F.avg(F.abs("diff"))},
    )


def fare_rate_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares base, per-mile and per-minute rates fitted to charged fares.

    One aggregation pass collects means, variances and covariances (Spark's
    numerically stable ``var_pop``/``covar_pop``); the two slopes solve the
    2x2 centred normal equations, the intercept follows from the means, and
    the mean squared residual is ``var(y) - b'c``. Nothing leaves the cluster
    but the one result row.
    """
    df = with_fare_estimate(read_trips(spark, tables_dir).select(*TRIP_COLUMNS))
    df = df.where(
        (F.col("trip_distance") >= 0) & F.col("fare_amount").isNotNull() & (F.col("minutes") >= 0)
    ).select(F.col("trip_distance").alias("x1"), F.col("minutes").alias("x2"), F.col("fare_amount").alias("y"))
    s = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("x1").alias("m1"),
        F.avg("x2").alias("m2"),
        F.avg("y").alias("my"),
        F.var_pop("x1").alias("v11"),
        F.var_pop("x2").alias("v22"),
        F.covar_pop("x1", "x2").alias("v12"),
        F.covar_pop("x1", "y").alias("c1"),
        F.covar_pop("x2", "y").alias("c2"),
        F.var_pop("y").alias("vy"),
    )
    det = F.col("v11") * F.col("v22") - F.col("v12") * F.col("v12")
    b1 = F.try_divide(F.col("c1") * F.col("v22") - F.col("c2") * F.col("v12"), det)
    b2 = F.try_divide(F.col("c2") * F.col("v11") - F.col("c1") * F.col("v12"), det)
    fitted = s.select(
        "rows", "my", "m1", "m2", "vy", "c1", "c2", b1.alias("per_mile"), b2.alias("per_minute")
    )
    mse = F.col("vy") - (F.col("per_mile") * F.col("c1") + F.col("per_minute") * F.col("c2"))
    return fitted.select(
        "rows",
        (F.col("my") - F.col("per_mile") * F.col("m1") - F.col("per_minute") * F.col("m2")).alias("base"),
        "per_mile",
        "per_minute",
        F.sqrt(F.greatest(mse, F.lit(0.0))).alias("rmse"),
    )


# ----------------------------------------------------------- validation

def trip_rules() -> list:
    """The fare formula's input rules, in the order they are checked."""
    return [
        (F.col("trip_distance").isNull(), "missing_distance"),
        (F.col("trip_distance") < 0, "negative_distance"),
        (F.col(DROPOFF).isNull(), "missing_dropoff"),
        (F.col(DROPOFF) < F.col(PICKUP), "negative_duration"),
    ]


def label_trips(trips: DataFrame) -> DataFrame:
    """Every trip plus ``error``: the first fare-input rule it breaks, or NULL."""
    return validate(trips.select(*TRIP_COLUMNS), trip_rules())


def trip_validation(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split trips into a clean and a quarantine table; returns all labelled rows.

    Both tables are written in one pass, under ``output_dir`` (a fresh folder
    under the checkpoint root by default).
    """
    out = output_dir or new_work_dir(spark, "trip_validation")
    split = write_split(label_trips(read_trips(spark, tables_dir)), out)
    return split.all_rows(spark)


# ------------------------------------------- the same results in SQL (DuckDB)

_MINUTES_SQL = "(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 / 60.0"
_PICKUP_DATE_SQL = "CAST(make_timestamp(epoch_us(tpep_pickup_datetime)) AS DATE)"

MEAN_DISTANCE_FOR_ZIP_SQL = """
SELECT avg(trip_distance) AS mean_distance FROM trips
WHERE pickup_zip = 10001 AND trip_distance IS NOT NULL"""

MEAN_DISTANCE_BY_ZIP_SQL = """
SELECT pickup_zip, count(*) AS trips, avg(trip_distance) AS mean_distance
FROM trips WHERE pickup_zip IS NOT NULL GROUP BY pickup_zip"""

FARE_BY_ZIP_SQL = """
SELECT pickup_zip, avg(trip_distance) AS mean_distance,
       3.0::DOUBLE + avg(trip_distance) * 2.5 + 20 * 0.5 AS estimated_fare
FROM trips WHERE pickup_zip IS NOT NULL GROUP BY pickup_zip"""

TRIP_FARE_ESTIMATE_SQL = f"""
SELECT *, 3.0::DOUBLE + trip_distance * 2.5 + minutes * 0.5 AS estimated_fare
FROM (SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, pickup_zip,
             dropoff_zip, {_MINUTES_SQL} AS minutes FROM trips)"""

FARE_ESTIMATE_ERROR_BY_ZIP_SQL = f"""
SELECT pickup_zip, count(*) AS trips, avg(diff) AS mean_diff, avg(abs(diff)) AS mean_abs_diff
FROM (SELECT pickup_zip,
             fare_amount - (3.0::DOUBLE + trip_distance * 2.5 + {_MINUTES_SQL} * 0.5) AS diff
      FROM trips
      WHERE pickup_zip IS NOT NULL AND trip_distance IS NOT NULL AND fare_amount IS NOT NULL
        AND tpep_dropoff_datetime IS NOT NULL)
GROUP BY pickup_zip"""

TRIP_VALIDATION_SQL = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, pickup_zip, dropoff_zip,
       CASE WHEN trip_distance IS NULL THEN 'missing_distance'
            WHEN trip_distance < 0 THEN 'negative_distance'
            WHEN tpep_dropoff_datetime IS NULL THEN 'missing_dropoff'
            WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'negative_duration' END AS error
FROM trips"""

ZIP_DAILY_DISTANCE_SQL = f"""
SELECT pickup_zip, {_PICKUP_DATE_SQL} AS pickup_date, count(*) AS trips, avg(trip_distance) AS mean_distance
FROM trips WHERE pickup_zip IS NOT NULL GROUP BY 1, 2"""

ZIP_DISTANCE_ROLLING_7D_SQL = f"""
WITH daily AS (
  SELECT pickup_zip, {_PICKUP_DATE_SQL} AS pickup_date, count(*) AS trips,
         sum(trip_distance) AS s, count(trip_distance) AS c
  FROM trips WHERE pickup_zip IS NOT NULL GROUP BY 1, 2)
SELECT pickup_zip, pickup_date,
       CAST(sum(trips) OVER w AS BIGINT) AS rolling_trips,
       CASE WHEN sum(c) OVER w > 0 THEN sum(s) OVER w / sum(c) OVER w END AS rolling_mean_distance
FROM daily
WINDOW w AS (PARTITION BY pickup_zip ORDER BY pickup_date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

TOP_PICKUP_ZIPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_zip) AS INTEGER) AS rank, pickup_zip, trips
FROM (SELECT pickup_zip, count(*) AS trips FROM trips WHERE pickup_zip IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 10"""

TOP_ZIP_PAIRS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_zip, dropoff_zip) AS INTEGER) AS rank,
       pickup_zip, dropoff_zip, trips
FROM (SELECT pickup_zip, dropoff_zip, count(*) AS trips FROM trips
      WHERE pickup_zip IS NOT NULL AND dropoff_zip IS NOT NULL GROUP BY 1, 2)
ORDER BY rank LIMIT 20"""

HOURLY_TRIP_COUNTS_SQL = """
SELECT pickup_zip, to_timestamp((epoch_us(tpep_pickup_datetime) // 3600000000) * 3600) AS window_start,
       count(*) AS trips
FROM trips WHERE pickup_zip IS NOT NULL GROUP BY 1, 2"""

FARE_RATE_FIT_SQL = f"""
WITH t AS (SELECT trip_distance AS x1, {_MINUTES_SQL} AS x2, fare_amount AS y FROM trips
           WHERE trip_distance >= 0 AND fare_amount IS NOT NULL AND {_MINUTES_SQL} >= 0),
s AS (SELECT count(*) AS n, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my, var_pop(x1) AS v11, var_pop(x2) AS v22,
             covar_pop(x1, x2) AS v12, covar_pop(x1, y) AS c1, covar_pop(x2, y) AS c2, var_pop(y) AS vy FROM t),
b AS (SELECT *, (c1 * v22 - c2 * v12) / (v11 * v22 - v12 * v12) AS b1,
             (c2 * v11 - c1 * v12) / (v11 * v22 - v12 * v12) AS b2 FROM s)
SELECT n AS rows, my - b1 * m1 - b2 * m2 AS base, b1 AS per_mile, b2 AS per_minute,
       sqrt(greatest(vy - (b1 * c1 + b2 * c2), 0)) AS rmse
FROM b"""
