"""Keyed metrics: one key, every key in one pass, or a table of requested keys.

``metrics_by`` is a single hash aggregation (partial aggregation in every
input task, one shuffle of at most one row per key and task), so a hot key
costs no more than a cold one. ``attach_metric`` aggregates the facts first
and only then joins the requests to one row per key; Spark's adaptive
execution broadcasts that side when its measured size is under the broadcast
threshold and falls back to a sort-merge join when it is not.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkcalls.operators.filters import equality_predicate


def metric_where(df: DataFrame, where: Mapping[str, object], metrics: Mapping[str, Column]) -> DataFrame:
    """One row of ``metrics`` over the rows matching every equality in ``where``."""
    return df.where(equality_predicate(where)).agg(*[c.alias(n) for n, c in metrics.items()])


def metrics_by(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Mapping[str, Column],
    drop_null_keys: bool = True,
) -> DataFrame:
    """``metrics`` for every distinct ``keys`` value in one aggregation.

    Rows with a NULL key are left out unless ``drop_null_keys`` is False,
    since a NULL key answers no equality question.
    """
    keys = list(keys)
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    return df.groupBy(*keys).agg(*[c.alias(n) for n, c in metrics.items()])


def attach_metric(
    requests: DataFrame,
    facts: DataFrame,
    request_keys: Sequence[str],
    fact_keys: Sequence[str],
    metrics: Mapping[str, Column],
    zero_fill: Sequence[str] = (),
) -> DataFrame:
    """Every request row with ``metrics`` of the facts whose keys equal its keys.

    Keys match with plain ``=``, so a NULL or unknown key finds nothing: its
    metrics are NULL, or 0 for the names in ``zero_fill`` (counts).
    """
    request_keys, fact_keys = list(request_keys), list(fact_keys)
    renamed = [f"_fact_key_{i}" for i in range(len(fact_keys))]
    per_key = metrics_by(facts, fact_keys, metrics)
    for old, new in zip(fact_keys, renamed):
        per_key = per_key.withColumnRenamed(old, new)
    cond = [requests[r] == per_key[n] for r, n in zip(request_keys, renamed)]
    joined = requests.join(per_key, cond, "left").drop(*renamed)
    for name in zero_fill:
        joined = joined.withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("bigint")))
    return joined
