"""Writing job results as tables.

``write_split`` routes labelled rows to a clean and a quarantine table in one
pass over the input: the rows are written once, partitioned by their route, so
no row can be lost or land in both tables, and the source is not recomputed
for a second write.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ROUTE_COLUMN = "route"
CLEAN = "clean"
QUARANTINE = "quarantine"


@dataclass(frozen=True)
class SplitTables:
    """Locations of a clean/quarantine split written by ``write_split``."""

    root: str
    schema: StructType | None = None

    @property
    def clean_path(self) -> str:
        return f"{self.root}/{ROUTE_COLUMN}={CLEAN}"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/{ROUTE_COLUMN}={QUARANTINE}"

    def _read(self, spark: SparkSession) -> DataFrame:
        """All rows; without a known schema, at least one must have been written."""
        reader = spark.read.schema(self.schema) if self.schema else spark.read
        return reader.parquet(self.root)

    def clean(self, spark: SparkSession) -> DataFrame:
        return self._read(spark).where(F.col(ROUTE_COLUMN) == CLEAN).drop(ROUTE_COLUMN)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return self._read(spark).where(F.col(ROUTE_COLUMN) == QUARANTINE).drop(ROUTE_COLUMN)

    def all_rows(self, spark: SparkSession) -> DataFrame:
        return self._read(spark).drop(ROUTE_COLUMN)


def write_split(df: DataFrame, path: str, error_column: str = "error") -> SplitTables:
    """Write rows with NULL ``error_column`` to the clean table, the rest to quarantine."""
    routed = df.withColumn(
        ROUTE_COLUMN,
        F.when(F.col(error_column).isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE)),
    )
    routed.write.mode("errorifexists").partitionBy(ROUTE_COLUMN).parquet(path)
    return SplitTables(path, routed.schema)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, which must not exist yet, and return the stored table."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
