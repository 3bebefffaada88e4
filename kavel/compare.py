"""Order-insensitive comparison of query results, used to cross-check jobs.

Rows are normalised (floats rounded to a relative precision, maps and lists
made hashable, dates and times kept as values) and compared as multisets.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return _norm(float(v), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v) if abs(v) < 2 ** 53 else v
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in rows)


def diff(left_rows, right_rows, digits: int = 9, show: int = 5) -> str | None:
    """None when equal as multisets, else a short description of the difference."""
    a, b = normalise(left_rows, digits), normalise(right_rows, digits)
    if a == b:
        return None
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (f"{sum(a.values())} vs {sum(b.values())} rows; "
            f"only left: {only_a}; only right: {only_b}")
