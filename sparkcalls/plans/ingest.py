"""Ingest and maintain the listings table.

``ingest_csv`` reads a CSV export once, saves it as a named table (replacing
old contents, so a rerun leaves the same rows), then profiles and returns the
saved table rather than the file. ``store_snapshot`` and ``merge_latest`` keep
one row per listing id under newer scrapes. The table is cut into parts by a
hash of the id; a merge writes new versions of the parts that change to a fresh
folder and then switches the table to them, part by part. An id lives in one
part, so a merge stopped midway leaves every id whole, and running it again
writes only the parts still missing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkcalls.operators.latest import latest_per_key
from sparkcalls.sources.catalog import (
    create_namespace,
    create_parted_table,
    point_parts,
    save_table,
    table_property,
)
from sparkcalls.sources.csv import infer_csv_types, read_csv

PART = "id_part"


def ingest_csv(
    spark: SparkSession,
    path: str,
    schema_name: str,
    table: str,
    location: str,
    schema: StructType | str | None = None,
    show: bool = True,
) -> DataFrame:
    """Read a multi-line CSV export, save it as ``schema_name.table`` and profile it.

    With ``schema`` the file is read with those column types; without it,
    types are inferred. The inferred column types, the row count and a
    five-row preview are printed when ``show`` is set. Returns the saved table.
    """
    create_namespace(spark, schema_name, f"{location}/_schema")
    df = read_csv(spark, path, schema=schema, infer_schema=schema is None)
    if show:
        print("Inferred column types:")
        infer_csv_types(spark, path).orderBy("position").show(200, truncate=False)
        df.printSchema()
    name = f"{schema_name}.{table}"
    saved = save_table(df, name, f"{location}/{table}")
    if show:
        print(f"Rows in {name}: {saved.count()}")
        saved.show(5)
    return saved


def _new_version(root: str) -> str:
    return f"{root}/v-{uuid.uuid4().hex[:12]}"


def _part(parts: int) -> Column:
    """The part of the table that a listing id belongs to."""
    return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")


def _write_parts(rows: DataFrame, version: str) -> None:
    """Write ``rows`` with one folder for each part, in files of even size."""
    rows.hint("rebalance", PART).write.mode("errorifexists").partitionBy(PART).parquet(version)


def store_snapshot(
    spark: SparkSession, rows: DataFrame, table: str, root: str, parts: int | None = None
) -> DataFrame:
    """Store the latest row per listing id of ``rows`` as the table ``table``.

    ``parts`` is the number of parts that merges can rewrite one by one: by
    default, as many as a shuffle has partitions. The table keeps it.
    """
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    version = _new_version(root)
    latest = latest_per_key(rows, ["id"], "last_scraped").withColumn(PART, _part(parts))
    _write_parts(latest, version)
    create_parted_table(spark, table, latest.schema, PART, version, {"parts": str(parts)})
    return spark.table(table).drop(PART)


def parts_to_rewrite(stored: DataFrame, updates: DataFrame, parts: int) -> list[int]:
    """The parts where some update is new or newer than the stored row of its id."""
    newest = updates.groupBy("id").agg(F.max("last_scraped").alias("newest")).withColumn(PART, _part(parts))
    held = stored.select(F.col("id").alias("held_id"), F.col("last_scraped").alias("held"), F.lit(True).alias("known"))
    older = F.col("held") < F.col("newest")
    dated = F.col("held").isNull() & F.col("newest").isNotNull()
    changed = newest.join(held, F.col("id").eqNullSafe(F.col("held_id")), "left").where(
        F.col("known").isNull() | older | dated
    )
    return sorted(r[0] for r in changed.select(PART).distinct().collect())


def merge_latest(spark: SparkSession, table: str, updates: DataFrame, root: str) -> DataFrame:
    """Merge newer scrapes into ``table``, as stored by ``store_snapshot``, by id.

    For each id the newest update replaces the stored row when it is newer;
    new ids are inserted and ids without updates stay. Parts where no row
    changes keep their files. Applying the same updates again writes nothing.
    """
    stored = spark.table(table)
    parts = int(table_property(spark, table, "parts"))
    changed = parts_to_rewrite(stored, updates, parts)
    if changed:
        both = stored.unionByName(updates.withColumn(PART, _part(parts)).select(*stored.columns))
        version = _new_version(root)
        _write_parts(latest_per_key(both.where(F.col(PART).isin(changed)), ["id", PART], "last_scraped"), version)
        point_parts(spark, table, PART, {part: f"{version}/{PART}={part}" for part in changed})
    return spark.table(table).drop(PART)
