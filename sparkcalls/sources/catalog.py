"""Schemas and named tables in Spark's catalog.

Names are always quoted, so a schema or table name is never read as SQL.
Tables are written with an explicit location, so they can live on shared
storage and be found again by path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkcalls.functions.sql import quote_ident, sql_string


def create_namespace(spark: SparkSession, schema: str, location: str | None = None, catalog: str | None = None) -> str:
    """Create ``schema`` if it does not exist; returns its qualified name."""
    qualified = f"{catalog}.{schema}" if catalog else schema
    ddl = f"CREATE SCHEMA IF NOT EXISTS {quote_ident(qualified)}"
    if location:
        ddl += f" LOCATION {sql_string(location)}"
    spark.sql(ddl)
    return qualified


def use_namespace(spark: SparkSession, schema: str, catalog: str | None = None, location: str | None = None) -> str:
    """Create ``schema`` if needed and make it current; returns the previous current schema."""
    previous = spark.catalog.currentDatabase()
    if catalog:
        spark.sql(f"SET CATALOG {quote_ident(catalog)}")
    create_namespace(spark, schema, location)
    spark.catalog.setCurrentDatabase(schema)
    return previous


def save_table(df: DataFrame, name: str, location: str, format: str = "parquet") -> DataFrame:
    """Save ``df`` as the table ``name``, replacing its contents.

    The rows are written to a new folder under ``location``; only when that
    write has finished is the table switched to it, so readers never see a
    half-written table and nothing already stored is deleted. Returns the
    saved table.
    """
    version = f"{location.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    df.write.format(format).mode("errorifexists").save(version)
    return point_table(df.sparkSession, name, version, format)


def expose(rows: DataFrame, name: str, schema: str | None = None, location: str | None = None) -> str:
    """Make ``rows`` readable from SQL functions; returns the name to read them by.

    Without ``schema`` that is a temporary view. With it, ``rows`` are saved as
    a table of that schema under ``location``, for functions kept in the catalog.
    """
    if schema is None:
        rows.createOrReplaceTempView(name)
        return quote_ident(name)
    save_table(rows, f"{schema}.{name}", f"{location.rstrip('/')}/{name}")
    return quote_ident(f"{schema}.{name}")


def point_table(spark: SparkSession, name: str, location: str, format: str = "parquet") -> DataFrame:
    """Make the table ``name`` read the files at ``location``, creating it if needed.

    Switching the location is one catalog update, so readers see either the
    old files or the new ones, never a mix. If columns or format differ, the
    table's entry is made anew; the old files stay. A table whose files the
    catalog manages is refused, since replacing its entry would delete them.
    """
    exists = spark.catalog.tableExists(name)
    if exists and not _reads_alike(spark, name, location, format):
        _drop_entry(spark, name)
        exists = False
    if exists:
        spark.sql(f"ALTER TABLE {quote_ident(name)} SET LOCATION {sql_string(location)}")
        spark.sql(f"REFRESH TABLE {quote_ident(name)}")
    else:
        spark.sql(f"CREATE TABLE {quote_ident(name)} USING {format} LOCATION {sql_string(location)}")
    return spark.table(name)


def create_parted_table(
    spark: SparkSession, name: str, schema: StructType, part: str, location: str, properties: dict[str, str]
) -> None:
    """Make the table ``name`` of Parquet files at ``location``, with one folder per value of ``part``.

    An earlier entry of that name is made anew; its files stay.
    """
    if spark.catalog.tableExists(name):
        _drop_entry(spark, name)
    kept = ", ".join(f"{sql_string(key)} = {sql_string(value)}" for key, value in properties.items())
    spark.sql(
        f"CREATE TABLE {quote_ident(name)} ({schema.toDDL()}) USING parquet PARTITIONED BY ({quote_ident(part)})"
        f" LOCATION {sql_string(location)} TBLPROPERTIES ({kept})"
    )
    spark.sql(f"ALTER TABLE {quote_ident(name)} RECOVER PARTITIONS")


def point_parts(spark: SparkSession, name: str, part: str, locations: dict[int, str]) -> None:
    """Make parts of the table ``name`` read the files at new locations, one by one; others stay as they are."""
    known = {row[0] for row in spark.sql(f"SHOW PARTITIONS {quote_ident(name)}").collect()}
    for value, location in locations.items():
        spec, place = f"PARTITION ({quote_ident(part)} = {value})", sql_string(location)
        if f"{part}={value}" in known:
            spark.sql(f"ALTER TABLE {quote_ident(name)} {spec} SET LOCATION {place}")
        else:
            spark.sql(f"ALTER TABLE {quote_ident(name)} ADD {spec} LOCATION {place}")
    spark.sql(f"REFRESH TABLE {quote_ident(name)}")


def table_property(spark: SparkSession, name: str, key: str) -> str:
    """The value that the table ``name`` keeps under ``key``."""
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quote_ident(name)}").collect()}
    if key not in found:
        raise ValueError(f"{name} has no property {key}")
    return found[key]


def _drop_entry(spark: SparkSession, name: str) -> None:
    """Remove a table's entry from the catalog; refused where that would delete its files."""
    if spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table; its files would be deleted")
    spark.sql(f"DROP TABLE {quote_ident(name)}")


def _reads_alike(spark: SparkSession, name: str, location: str, format: str) -> bool:
    """Whether the table ``name`` has the columns and format of the files at ``location``."""
    facts = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_ident(name)}").where("col_name = 'Provider'").first()
    columns = [(f.name, f.dataType) for f in spark.table(name).schema]
    stored = [(f.name, f.dataType) for f in spark.read.format(format).load(location).schema]
    return columns == stored and facts is not None and facts["data_type"].lower() == format.lower()
