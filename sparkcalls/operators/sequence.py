"""Previous value per key in time order, without sorting a whole key in one task.

A plain ``lag()`` window partitioned by the key sends every row of a key to
one task; when one key holds a third of all rows that task does a third of
the work. ``previous_value`` splits each key by a coarse time bucket:

1. ``lag`` inside each (key, bucket), ordered by time;
2. one summary row per (key, bucket): its last value (a partial aggregate);
3. ``lag`` over the summaries of each key, which has at most one row per
   bucket, to find the last value of the preceding non-empty bucket;
4. the first row of every bucket takes that value.

The result equals ``lag(value) OVER (PARTITION BY key ORDER BY time)`` for
rows unique in (key, time).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkcalls.functions.columns import MICROS_PER_HOUR


def hour_bucket(ts: str) -> Column:
    """The UTC hour a timestamp falls in, as a whole number of hours since 1970."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(MICROS_PER_HOUR))


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str = "previous",
    bucket: Column | None = None,
) -> DataFrame:
    """``df`` plus ``out``: the ``value`` of the row just before, per ``keys``, by ``order``.

    Rows must be unique in (keys, order). ``bucket`` groups times into coarse
    slices (UTC hours by default); it must not decrease as ``order`` grows.
    """
    keys = list(keys)
    b = "_bucket"
    rows = df.withColumn(b, bucket if bucket is not None else hour_bucket(order))
    within = Window.partitionBy(*keys, b).orderBy(order)
    rows = rows.withColumn("_prev_in_bucket", F.lag(value).over(within)).withColumn(
        "_first_in_bucket", F.row_number().over(within) == 1
    )
    last = rows.groupBy(*keys, b).agg(F.max_by(F.col(value), F.col(order)).alias("_last"))
    across = Window.partitionBy(*keys).orderBy(b)
    carry = last.withColumn("_carry", F.lag("_last").over(across)).drop("_last")
    joined = rows.join(carry, [*keys, b], "left")
    return joined.withColumn(
        out, F.when(F.col("_first_in_bucket"), F.col("_carry")).otherwise(F.col("_prev_in_bucket"))
    ).drop(b, "_prev_in_bucket", "_first_in_bucket", "_carry")
