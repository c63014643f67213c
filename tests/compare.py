"""Comparing Spark results with independently computed rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def norm(v, digits: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return norm(v.item(), digits)
    return v


def as_multiset(rows, digits: int = 9) -> Counter:
    return Counter(tuple(norm(x, digits) for x in r) for r in rows)


def assert_same_rows(actual, expected, digits: int = 9, show: int = 5):
    a, e = as_multiset(actual, digits), as_multiset(expected, digits)
    if a != e:
        missing = list((e - a).elements())[:show]
        extra = list((a - e).elements())[:show]
        raise AssertionError(f"{sum((e - a).values())} expected rows missing, e.g. {missing}; "
                             f"{sum((a - e).values())} unexpected rows, e.g. {extra}")
