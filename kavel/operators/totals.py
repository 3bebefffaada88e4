"""Report totals that are kept from load to load.

Counts and sums of any two sets of listings add up, so a load only has to add those
of its new listings; the means follow from them.  One pass gives all reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kavel.functions.text import simplified_type

#: The column that each report groups by besides the city.
REPORTS = {"month": "sell_month", "city": None, "type": "type", "neighborhood": "neighborhood"}
KEYS = ["report", "city", "item"]
SUMS = ["n", "price_sum", "days_sum"]


def report_totals(periods: DataFrame) -> DataFrame:
    """``n``, ``price_sum`` and ``days_sum`` of every group of every report."""
    rows = periods.select("city", F.col("sell_month").cast("string").alias("sell_month"), "neighborhood",
                          simplified_type("listing_type").alias("type"), "last_asking_price", "sell_duration")
    items = [name for name in REPORTS.values() if name]
    grouped = rows.groupingSets([["city", *([name] if name else [])] for name in REPORTS.values()], "city", *items).agg(
        F.count("*").alias("n"), F.sum("last_asking_price").alias("price_sum"), F.sum("sell_duration").alias("days_sum"),
        *(F.grouping(name).alias(f"without_{name}") for name in items))
    named = [(report, F.col(f"without_{name}") == 0, F.col(name)) for report, name in REPORTS.items() if name]
    report, item = F.lit("city"), F.lit("")
    for label, here, value in named:
        report, item = F.when(here, label).otherwise(report), F.when(here, value).otherwise(item)
    return grouped.select(report.alias("report"), "city", item.alias("item"), *SUMS)


def added(totals: DataFrame, more: DataFrame) -> DataFrame:
    return totals.unionByName(more).groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in SUMS))


def means(totals: DataFrame) -> DataFrame:
    return totals.select(*KEYS, "n", (F.col("price_sum") / F.col("n")).alias("avg_price"),
                         (F.col("days_sum") / F.col("n")).alias("avg_days"))
