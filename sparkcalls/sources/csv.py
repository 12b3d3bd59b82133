"""CSV exports: read them exactly, report their schema, infer column types.

Exports have a header row, quote fields with ``"``, double embedded quotes and
keep line breaks inside quoted fields, so they are read with ``multiLine``.
An unquoted empty field is NULL and a quoted empty field ``""`` is the empty
string; Spark's reader tells them apart when ``nullValue`` is a text that
never occurs in the data and ``emptyValue`` is the empty string.

A multi-line CSV file cannot be split between tasks (a record may span any
number of lines), so one file is read by one task. Large exports should come
as many files, and be converted to Parquet once by the ingest job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Stands for "no value" in the reader; the NUL character does not occur in text exports.
NULL_SENTINEL = "\u0000"
# Casts also read texts like 12d or 10:30, which are no plain numbers or dates.
NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
FULL_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def csv_reader(spark: SparkSession, mode: str = "PERMISSIVE"):
    """A reader configured for quoted, multi-line CSV exports."""
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_SENTINEL)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("mode", mode)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    infer_schema: bool = False,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Read a CSV export. Without ``schema`` every column is text unless ``infer_schema``.

    Inference reads the data once more; give a schema when it is known.
    """
    reader = csv_reader(spark, mode)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_schema:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def schema_report(df: DataFrame) -> DataFrame:
    """``(position, name, type)`` for every column of ``df``; reads no data."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, name string, type string")


def infer_csv_types(spark: SparkSession, path: str) -> DataFrame:
    """The narrowest of int, bigint, double, timestamp and string that reads every value.

    Empty fields are ignored, and a column with no non-empty value is string.
    One aggregation pass over all rows computes, per column, whether every
    non-empty value reads as each type; the per-column checks are turned
    into rows with ``inline``, so nothing but the report leaves the executors.
    """
    raw = read_csv(spark, path)
    names = raw.columns
    aggs = []
    for i, name in enumerate(names):
        c = F.col(f"`{name}`")
        present = c.isNotNull() & (c != F.lit(""))
        integral = c.rlike(r"^[+-]?[0-9]+$")
        checks = {
            "int": integral & c.try_cast("int").isNotNull(),
            "bigint": integral & c.try_cast("bigint").isNotNull(),
            "double": c.rlike(NUMBER) & c.try_cast("double").isNotNull(),
            "timestamp": c.rlike(FULL_DATE) & c.try_cast("timestamp").isNotNull(),
        }
        aggs.append(F.count(F.when(present, F.lit(1))).alias(f"n{i}"))
        for t, ok in checks.items():
            aggs.append(F.bool_and(F.when(present, ok)).alias(f"{t}{i}"))
    checks = raw.agg(*aggs)

    def type_of(i: int):
        t = F.lit("string")
        for kind in ["timestamp", "double", "bigint", "int"]:
            t = F.when((F.col(f"n{i}") > 0) & F.coalesce(F.col(f"{kind}{i}"), F.lit(False)), F.lit(kind)).otherwise(t)
        return t

    rows = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("name"), type_of(i).alias("type"))
        for i, name in enumerate(names)
    ]
    return checks.select(F.inline(F.array(*rows)))
