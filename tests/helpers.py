"""Helpers for comparing DataFrames with expected rows."""

from __future__ import annotations

import math


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def bag(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(got, expected) -> None:
    """Same bag of rows, columns matched by name, floats rounded."""
    cols = sorted(expected.columns)
    assert sorted(got.columns) == cols
    a, b = rows_of(got.select(*cols)), rows_of(expected.select(*cols))
    assert len(a) == len(b)
    assert a == b
