"""Forecast of monthly sales and prices per city.

Monthly numbers of one city are small and noisy, so a single month of last year
says little.  The forecast is a mean of all known months in which older ones count
less; it is the same for every month ahead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sales_forecast(periods: DataFrame, start: dt.date = dt.date(2024, 1, 1), months: int = 6,
                   fading: float = 0.93) -> DataFrame:
    """Expected sales and mean asking price per city for each of the ``months`` from ``start`` on.

    Only sales before ``start`` are used.  A month counts ``fading`` times as
    much as the one after it.
    """
    age = F.months_between(F.lit(start), "sell_month").cast("int")  # 1 for the last known month
    weight = F.pow(F.lit(fading), F.col("age") - 1)
    known = periods.where(F.col("sell_date") < F.lit(start)).groupBy("city", age.alias("age")).agg(
        F.count("*").alias("n"), F.sum("last_asking_price").alias("price"))
    # Months without sales since the first known one count too.
    all_months = (1 - F.pow(F.lit(fading), F.max("age"))) / (1 - fading)
    cities = known.groupBy("city").agg((F.sum(weight * F.col("n")) / all_months).alias("predicted_sales"),
                                       (F.sum(weight * F.col("price")) / F.sum(weight * F.col("n"))).alias("predicted_price"))
    ahead = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months(F.lit(start), i)))
    return cities.select(ahead.alias("month"), "city", "predicted_sales", "predicted_price")
