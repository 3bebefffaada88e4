"""Asking-price index of constant quality per city and quarter.

The logarithm of the price is the sum of an effect of the city and quarter, one
of the property type, and one common multiple of the logarithm of the area.
Spark reduces the listings to one row of sums for each (city, quarter, type);
these rows give exactly the least-squares fit over all listings, and their
number depends on calendar and types only, not on how many listings there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from kavel.functions.text import simplified_type

#: Singular values below this share of the largest one count as zero.
PRECISION = 1e-9


def period_effects(cells: list[Row]) -> tuple[dict[tuple, int], np.ndarray, np.ndarray]:
    """The fit over the cells: place of each (city, quarter), all effects, and a base of the determined directions.

    A difference of effects has one value in all equally good fits only if it
    lies within those directions.
    """
    periods = {p: i for i, p in enumerate(sorted({(c.city, c.quarter) for c in cells}))}
    types = {t: len(periods) + i for i, t in enumerate(sorted({c.type for c in cells}))}
    n = np.array([c.n for c in cells], float)
    area = np.array([c.area for c in cells])
    design = np.zeros((len(cells) + 1, len(periods) + len(types) + 1))
    rows = np.arange(len(cells))
    design[rows, [periods[c.city, c.quarter] for c in cells]] = 1
    design[rows, [types[c.type] for c in cells]] = 1
    design[rows, -1] = area - np.average(area, weights=n)
    design[rows] *= np.sqrt(n)[:, None]
    price = np.append(np.sqrt(n) * [c.price for c in cells], 0.0)
    # Differences within the cells bear on the area only; one row holds them all.
    spread = sum(c.area_spread for c in cells)
    if spread > PRECISION ** 2 * n.sum():
        design[-1, -1] = np.sqrt(spread)
        price[-1] = sum(c.joint_spread for c in cells) / np.sqrt(spread)
    left, sizes, right = np.linalg.svd(design, full_matrices=False)
    known = sizes > PRECISION * sizes[0]
    return periods, right[known].T @ (left[:, known].T @ price / sizes[known]), right[known]


def price_index(periods: DataFrame) -> DataFrame:
    """``city, quarter, n, price_index``; a city's quarter with most sales (the earliest on ties) has index 100.

    Listings without a type or with a price or area of 0 are left out.  The
    index is null where the listings do not determine it, as for a quarter
    whose types were sold in no other one.
    """
    area, price = F.ln("surface_area"), F.ln("last_asking_price")
    priced = periods.where((F.col("last_asking_price") > 0) & (F.col("surface_area") > 0)
                           & F.col("listing_type").isNotNull())
    cells = priced.groupBy(
        "city", F.trunc("sell_date", "quarter").alias("quarter"), simplified_type("listing_type").alias("type")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(area).alias("area"), F.avg(price).alias("price"),
        F.regr_sxx(price, area).alias("area_spread"), F.regr_sxy(price, area).alias("joint_spread")).collect()
    rows = []
    if cells:
        places, effects, known = period_effects(cells)
        sales = dict.fromkeys(places, 0)
        for c in cells:
            sales[c.city, c.quarter] += c.n
        base: dict[str, tuple] = {}
        for city, quarter in places:  # in order of time
            if city not in base or sales[city, quarter] > sales[base[city]]:
                base[city] = (city, quarter)
        for (city, quarter), place in places.items():
            difference = np.zeros(len(effects))
            difference[place] += 1
            difference[places[base[city]]] -= 1
            determined = np.allclose(known.T @ (known @ difference), difference, atol=1e-6)
            rows.append((city, quarter, sales[city, quarter],
                         float(100 * np.exp(difference @ effects)) if determined else None))
    return periods.sparkSession.createDataFrame(rows, "city string, quarter date, n long, price_index double")
