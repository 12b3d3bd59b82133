"""Row filters and rule-based row validation.

``where_equal`` compares keys with plain ``=``: no trimming, case folding or
Unicode normalisation, and a NULL argument matches nothing. With literal
arguments the comparisons reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def equality_predicate(where: Mapping[str, object]) -> Column:
    """The conjunction ``c1 = v1 AND c2 = v2 ...``; NULL values match nothing."""
    predicate: Column = F.lit(True)
    for name, value in where.items():
        term = F.col(name) == (value if isinstance(value, Column) else F.lit(value))
        predicate = predicate & term
    return predicate


def where_equal(df: DataFrame, where: Mapping[str, object]) -> DataFrame:
    """Rows whose columns equal every value in ``where``."""
    return df.where(equality_predicate(where))


def first_broken_rule(rules: Sequence[tuple[Column, str]]) -> Column:
    """The message of the first rule whose predicate is true, else NULL.

    Each rule is ``(broken, message)``; a NULL predicate counts as not broken,
    so rules should say explicitly how they treat NULL inputs.
    """
    label: Column | None = None
    for broken, message in rules:
        cond = F.coalesce(broken, F.lit(False))
        label = F.when(cond, F.lit(message)) if label is None else label.when(cond, F.lit(message))
    return label if label is not None else F.lit(None).cast("string")


def validate(
    df: DataFrame,
    rules: Sequence[tuple[Column, str]],
    error_column: str = "error",
    strict: bool = False,
) -> DataFrame:
    """``df`` plus ``error_column``: the first rule each row breaks, or NULL.

    With ``strict=True`` the job fails at the first invalid row instead, with
    the broken rule in the message.
    """
    label = first_broken_rule(rules)
    if strict:
        label = F.when(
            label.isNotNull(), F.raise_error(F.concat(F.lit("invalid row: "), label))
        ).otherwise(F.lit(None).cast("string"))
    return df.withColumn(error_column, label)
