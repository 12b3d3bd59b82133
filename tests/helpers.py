"""Comparison helpers for the job tests."""

from __future__ import annotations

import math


def same(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def none_if_nan(v):
    if v is None:
        return None
    try:
        if isinstance(v, float) and math.isnan(v):
            return None
    except TypeError:
        pass
    return v


def by_key(rows, key_cols):
    out = {}
    for r in rows:
        d = r.asDict()
        k = tuple(d[c] for c in key_cols)
        assert k not in out, f"duplicate key {k}"
        out[k] = d
    return out


def assert_rows_match(got: dict, want: dict, cols):
    assert set(got) == set(want), (sorted(set(got) ^ set(want), key=str)[:5])
    for k, w in want.items():
        g = got[k]
        for c in cols:
            assert same(g[c], w[c]), (k, c, g[c], w[c])
