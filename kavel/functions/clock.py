"""Time bucketing of timestamps without time zone.

``date_trunc`` works on zoned timestamps, so applying it to a timestamp
without zone passes through the session's time zone and can move a
wall-clock time that falls in a daylight-saving gap.  These buckets are
built from the value's own fields instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_ntz(ts, unit: str) -> Column:
    """``ts`` (timestamp without zone) cut down to the start of its ``unit``.

    ``unit`` is ``day``, ``hour`` or ``minute``.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    zero = F.lit(0)
    hour = F.hour(c) if unit in ("hour", "minute") else zero
    minute = F.minute(c) if unit == "minute" else zero
    if unit not in ("day", "hour", "minute"):
        raise ValueError(f"unsupported unit: {unit}")
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), hour, minute, zero)
