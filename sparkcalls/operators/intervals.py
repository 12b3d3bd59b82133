"""Find, for each event, the interval of its key that contains its time.

Spark has no as-of join. Partitioning a union of events and intervals by the
key alone would put all events of a key (here: one of five function names)
in one task. Instead each interval is listed once per coarse time bucket it
touches, and events join on (key, bucket) plus the exact range condition.
Intervals of one key do not overlap, so the listed rows number at most the
intervals plus keys times buckets; the join is an equi-join on many keys
that adaptive execution can broadcast, or split when one bucket is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkcalls.functions.columns import MICROS_PER_DAY


def _bucket(ts: Column, micros: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(micros))


def interval_lookup(
    events: DataFrame,
    event_key: str,
    event_time: str,
    intervals: DataFrame,
    interval_key: str,
    start: str,
    end: str,
    bucket_micros: int = MICROS_PER_DAY,
) -> DataFrame:
    """Every event row plus the columns of the interval ``[start, end)`` holding its time.

    ``end`` NULL means open-ended. Interval columns are NULL for events that no
    interval holds (left join). Interval column names must not clash with
    event column names, apart from ``interval_key``, which is dropped.
    """
    ev = events.withColumn("_ev_bucket", _bucket(F.col(event_time), bucket_micros))
    # Open-ended intervals are listed up to the last bucket any event falls in;
    # that bound is one scalar aggregate over the event times.
    last = ev.agg(F.max("_ev_bucket")).first()[0]
    first_b = _bucket(F.col(start), bucket_micros)
    closed_b = _bucket(F.col(end) - F.expr("INTERVAL 1 MICROSECOND"), bucket_micros)
    last_b = F.coalesce(closed_b, F.lit(last).cast("long"), first_b)
    iv = intervals.withColumn("_iv_bucket", F.explode(F.sequence(first_b, F.greatest(first_b, last_b))))
    cond = (
        (ev[event_key] == iv[interval_key])
        & (ev["_ev_bucket"] == iv["_iv_bucket"])
        & (ev[event_time] >= iv[start])
        & (iv[end].isNull() | (ev[event_time] < iv[end]))
    )
    return ev.join(iv, cond, "left").drop("_ev_bucket", "_iv_bucket", iv[interval_key])
