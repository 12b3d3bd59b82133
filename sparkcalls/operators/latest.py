"""Latest row per key and removal of redelivered rows.

Both are written as aggregations rather than windows. ``max_by`` and the
``first`` aggregate behind ``dropDuplicates`` combine partially on the map side,
so a key that holds a third of all rows is reduced inside every input task
before the shuffle instead of being sorted whole in one task, as a
``row_number()`` window partitioned by that key would do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str | Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_by`` value.

    ``order_by`` may be several columns, compared in turn. Rows tied on the
    ordering must be identical for the choice to be fixed. Rows whose ordering
    is NULL are never chosen over a row with a value.
    """
    keys = list(keys)
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in others]), ordering).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns])


def drop_redelivered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per ``keys``, for tables whose rows equal on ``keys`` are copies."""
    return df.dropDuplicates(list(keys))
