"""All callable functions, registered with one call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkcalls.functions.sql import quote_ident
from sparkcalls.plans.listings import LISTING_COUNT_FOR_AREA_KIND_SQL, MEAN_PRICE_FOR_AREA_SQL, register_listing_functions
from sparkcalls.plans.pages import LISTING_PAGE_LATEST_SQL, register_page_function
from sparkcalls.plans.trips import register_distance_function, register_fare_function
from sparkcalls.session import new_work_dir
from sparkcalls.sources.catalog import create_namespace
from sparkcalls.sources.tables import listing_pages, listings, trips


def register_functions(
    spark: SparkSession, tables_dir: str, schema: str | None = None, location: str | None = None
) -> None:
    """Register ``mean_price``, ``listing_count``, ``mean_distance``, ``estimate_fare`` and ``page_summary``.

    They answer from the tables in ``tables_dir``. Without ``schema`` they are
    temporary functions of the session. With it, they are functions of that
    schema in the catalog, which other sessions can call, and what they read is
    saved as tables under ``location`` (by default a new folder in the
    checkpoint folder).
    """
    if schema:
        create_namespace(spark, schema)
        location = location or new_work_dir(spark, "functions")
    register_listing_functions(spark, listings(spark, tables_dir), schema, location)
    register_distance_function(spark, trips(spark, tables_dir), schema, location)
    register_fare_function(spark, schema)
    register_page_function(spark, listing_pages(spark, tables_dir), schema, location)


def function_library_install(spark: SparkSession, tables_dir: str, schema: str = "function_library") -> DataFrame:
    """Install all functions in ``schema`` over saved tables and answer six sample questions by name.

    The page asked about is the one with the smallest listing id.
    """
    register_functions(spark, tables_dir, schema)
    inside = quote_ident(schema)
    questions = [
        ("mean_price", "value_double", f"{inside}.mean_price('Harbor Flats')"),
        ("listing_count", "value_count", f"{inside}.listing_count('Harbor Flats', 'Private room')"),
        ("mean_distance", "value_double", f"{inside}.mean_distance(10001)"),
        ("estimate_fare", "value_double", f"{inside}.estimate_fare(minutes => 20, miles => 7)"),
        ("page_summary", "value_text", f"{inside}.page_summary(listing_id)"),
        ("estimate_fare", "value_double", f"{inside}.estimate_fare(miles => {inside}.mean_distance(10001), minutes => 20)"),
    ]
    types = {"value_double": "DOUBLE", "value_count": "BIGINT", "value_text": "STRING"}
    first_page = f"(SELECT min(listing_id) AS listing_id FROM {inside}.listing_page_latest)"
    return spark.sql(
        " UNION ALL ".join(
            f"SELECT {number} AS question, '{name}' AS function_name, "
            + ", ".join(f"CAST({call if column == answer else 'NULL'} AS {kind}) AS {column}" for column, kind in types.items())
            + (f" FROM {first_page}" if name == "page_summary" else "")
            for number, (name, answer, call) in enumerate(questions, 1)
        )
    )


FUNCTION_LIBRARY_INSTALL_SQL = f"""
WITH distance AS (SELECT avg(trip_distance) AS miles FROM trips WHERE pickup_zip = 10001)
SELECT 1 AS question, 'mean_price' AS function_name, mean_price AS value_double, CAST(NULL AS BIGINT) AS value_count,
       CAST(NULL AS VARCHAR) AS value_text FROM ({MEAN_PRICE_FOR_AREA_SQL})
UNION ALL SELECT 2, 'listing_count', NULL, n, NULL FROM ({LISTING_COUNT_FOR_AREA_KIND_SQL})
UNION ALL SELECT 3, 'mean_distance', miles, NULL, NULL FROM distance
UNION ALL SELECT 4, 'estimate_fare', 30.5, NULL, NULL
UNION ALL SELECT 5, 'page_summary', NULL, NULL, (SELECT first(summary ORDER BY listing_id) FROM ({LISTING_PAGE_LATEST_SQL}))
UNION ALL SELECT 6, 'estimate_fare', 3.0 + 2.5 * miles + 0.5 * 20, NULL, NULL FROM distance"""
