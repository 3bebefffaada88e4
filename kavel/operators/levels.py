"""Periods of steady monthly sales.

A city's series of months is split where its level changes.  The cheapest split
is found exactly: for every month, the best way to split all months up to it
extends the best way for an earlier one.
"""

from __future__ import annotations

from itertools import accumulate
from math import log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs that differ by less, as a share of the largest one, are equal.
SAME = 1e-9


def best_split(counts: list[int], shortest: int = 6) -> list[int]:
    """Where the periods of the cheapest split begin.

    A period costs the squared differences from its mean and a price that grows
    with the series' length and its month-to-month noise.  Of equally cheap
    splits the one with fewer periods counts, then the one whose first differing
    border is earlier.
    """
    size = len(counts)
    if size < 2 * shortest:
        return [0]
    noise = sum((b - a) ** 2 for a, b in zip(counts, counts[1:])) / (size - 1) / 2
    price = 2 * log(size) * noise
    sums, squares = [0, *accumulate(counts)], [0, *accumulate(c * c for c in counts)]

    def spread(a: int, b: int) -> float:
        return ((squares[b] - squares[a]) * (b - a) - (sums[b] - sums[a]) ** 2) / (b - a)

    margin = SAME * max(1.0, spread(0, size) + price)
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for end in range(shortest, size + 1):
        options = [(cost + spread(a, end) + price, [*starts, a]) for a, (cost, starts) in best.items() if end - a >= shortest]
        least = min(cost for cost, _ in options)
        best[end] = min((o for o in options if o[0] <= least + margin), key=lambda o: (len(o[1]), o[1]))
    return best[size][1]


def sales_level_shifts(monthly: DataFrame, shortest: int = 6) -> DataFrame:
    """Periods of steady level in the ``n`` sales per ``sell_month`` of each ``city``.

    Months without sales between the first and the last one count as 0.  A task
    gets one row for each month of a city, however many homes were sold.
    """

    def split(city: pd.DataFrame) -> pd.DataFrame:
        sold = {(d.year * 12 + d.month - 1): int(n) for d, n in zip(city["sell_month"], city["n"])}
        first = min(sold)
        counts = [sold.get(m, 0) for m in range(first, max(sold) + 1)]
        starts = best_split(counts, shortest)
        day = lambda at: pd.Timestamp((first + at) // 12, (first + at) % 12 + 1, 1).date()
        return pd.DataFrame([(city["city"].iloc[0], day(a), day(b - 1), b - a, sum(counts[a:b]) / (b - a))
                             for a, b in zip(starts, [*starts[1:], len(counts)])],
                            columns=["city", "start_month", "end_month", "n_months", "mean_sales"])

    return monthly.select("city", "sell_month", F.col("n").cast("long").alias("n")).groupBy("city").applyInPandas(
        split, "city string, start_month date, end_month date, n_months long, mean_sales double")
