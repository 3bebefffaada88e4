"""Comparable sales against a plain search, with one neighbourhood that holds most homes."""

import random
from datetime import date, timedelta

from kavel.operators.comparables import comparable_sales

SCHEMA = "funda_id string, city string, neighborhood string, surface_area long, last_asking_price int, " \
         "sell_date date, offer_since date"


def plain(homes, k):
    found = []
    for h in homes:
        near = sorted((abs(s[3] - h[3]), -s[5].toordinal(), s[0], s[4], s[3] - h[3]) for s in homes
                      if s[1:3] == h[1:3] and h[2] is not None and s[5] < h[6] and s[0] != h[0])
        found += [(h[0], i, n[2], n[3], n[4]) for i, n in enumerate(near[:k], 1)]
    return sorted(found)


def test_equals_a_plain_search(spark):
    rng, start = random.Random(8), date(2023, 1, 1)
    homes = []
    for i in range(700):
        sold = start + timedelta(rng.randrange(200))
        homes.append((str(i), "Tilburg", rng.choice(["Centrum"] * 6 + ["Noord", None]), rng.randrange(60, 100), i,
                      sold, sold - timedelta(rng.randrange(-20, 90))))
    df = spark.createDataFrame(homes, SCHEMA)
    for k in (1, 5):
        assert sorted(map(tuple, comparable_sales(df, k).collect())) == plain(homes, k)


def test_no_homes(spark):
    assert comparable_sales(spark.createDataFrame([], SCHEMA)).count() == 0
