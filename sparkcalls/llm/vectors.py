"""Helpers for vector columns."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers; false for NULL."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as the rows of a matrix in double precision."""
    return np.stack(vectors.to_numpy()).astype(np.float64)


def by_length(vectors: list) -> dict[int, np.ndarray]:
    """Vectors as one matrix for each length."""
    lengths = sorted({len(v) for v in vectors})
    return {n: np.array([v for v in vectors if len(v) == n], np.float64) for n in lengths}
