"""Read the project's tables from a folder of Parquet datasets.

Each table lives at ``<tables_dir>/<name>.parquet``. Reads are lazy, so the
filters and column selections of the jobs reach the Parquet scan
(``PushedFilters`` and a pruned ``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings")


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trips")


def listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_pages")


def payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payments")


def tool_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tool_calls")


def function_defs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "function_defs")
