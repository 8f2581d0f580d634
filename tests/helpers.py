"""Comparison helpers for tests."""

from __future__ import annotations

import math
from decimal import Decimal


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def canonical(rows, keep=None):
    """Rows as a sorted list of tuples, floats rounded, optionally keeping only some positions."""
    out = []
    for row in rows:
        values = tuple(row)
        if keep is not None:
            values = tuple(values[i] for i in keep)
        out.append(tuple(_norm(v) for v in values))
    return sorted(out, key=_key)
