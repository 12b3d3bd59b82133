"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkcalls.session import new_work_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as Parquet under the checkpoint folder and read back.

    What follows reads files instead of repeating the work, also after an
    executor is lost, and sees the same values however often it reads them.
    """
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
