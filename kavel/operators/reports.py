"""Market reports over the stored listings.

``market_base`` keeps complete listings of the searched cities and the ten
columns the reports read; ``market_periods`` adds the derived periods.  Every
report is one aggregation (partial aggregation before the shuffle) or one
projection over that base; ``city_filter`` resolves the chosen city against
the fixed city list first, so the filter stays an ``IN`` on the raw column and
reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kavel.functions.text import simplified_type

# The seven searched cities as the cleaning step names them; ``Den`` covers
# both Den Haag and Den Bosch.
SEARCHED_CITIES = ["Amsterdam", "Rotterdam", "Den", "Groningen", "Tilburg", "Eindhoven", "Utrecht"]

# Energy labels in rank order 1..11, lower case.
ENERGY_LABELS = ["a++++", "a+++", "a++", "a+", "a", "b", "c", "d", "e", "f", "g"]

BASE_COLUMNS = ["funda_id", "last_asking_price", "surface_area", "bedrooms", "listing_type",
                "sell_date", "neighborhood", "offer_since", "sell_duration", "city",
                "energy_label"]

COMPLETE = ["last_asking_price", "surface_area", "sell_duration", "sell_date", "offer_since",
            "city", "energy_label"]

ALL_CITIES = "Alle"


def qualifies(listings: DataFrame, cities=SEARCHED_CITIES) -> DataFrame:
    """Listings with every report field present, in one of ``cities`` (exact match)."""
    cond = F.col("city").isin(list(cities))
    for c in COMPLETE:
        cond = cond & F.col(c).isNotNull()
    return listings.where(cond)


def market_base(listings: DataFrame, cities=SEARCHED_CITIES) -> DataFrame:
    """The report base: all qualifying rows."""
    return qualifies(listings, cities).select(*BASE_COLUMNS)


def add_periods(base: DataFrame) -> DataFrame:
    """Duration in seconds and days (doubles) and the sale month."""
    return base.select(
        "*",
        (F.col("sell_duration").cast("double") * 86400.0).alias("sell_duration_seconds"),
        F.col("sell_duration").cast("double").alias("sell_duration_days"),
        F.trunc("sell_date", "month").alias("sell_month"),
    )


def market_periods(listings: DataFrame, cities=SEARCHED_CITIES) -> DataFrame:
    return add_periods(market_base(listings, cities))


def city_filter(periods: DataFrame, city: str | None = ALL_CITIES,
                cities=SEARCHED_CITIES) -> DataFrame:
    """Rows of one city, compared without case; ``Alle`` (or None) keeps all.

    The base holds only ``cities``, so the choice is resolved against that
    list and applied as ``city IN (...)`` on the stored values.
    """
    if city is None or city == ALL_CITIES:
        return periods
    matches = [c for c in cities if c.lower() == city.lower()]
    if not matches:
        return periods.where(F.lower("city") == F.lit(city.lower()))
    return periods.where(F.col("city").isin(matches))


def price_trend(periods: DataFrame) -> DataFrame:
    return periods.groupBy("sell_month", "city").agg(
        F.avg("last_asking_price").alias("avg_price"))


def duration_trend(periods: DataFrame) -> DataFrame:
    return periods.groupBy("sell_month", "city").agg(
        F.avg("sell_duration_days").alias("avg_days"))


def monthly_sales(periods: DataFrame) -> DataFrame:
    return periods.groupBy("sell_month", "city").agg(F.count(F.lit(1)).alias("n"))


def city_month_summary(periods: DataFrame) -> DataFrame:
    return periods.groupBy("sell_month", "city").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("last_asking_price").alias("avg_price"),
        F.avg("sell_duration_days").alias("avg_days"),
        F.avg("surface_area").alias("avg_area"),
    )


def price_by_city(periods: DataFrame) -> DataFrame:
    return periods.groupBy("city").agg(F.avg("last_asking_price").alias("avg_price")) \
        .orderBy(F.desc("avg_price"), "city")


def price_vs_area(selected: DataFrame) -> DataFrame:
    return selected.select("funda_id", "surface_area", "last_asking_price", "city",
                           "listing_type", "bedrooms")


def price_vs_duration(selected: DataFrame) -> DataFrame:
    return selected.select("funda_id", "sell_duration_days", "last_asking_price", "city",
                           "listing_type", "bedrooms")


def duration_histogram(selected: DataFrame, bins: int = 200) -> DataFrame:
    """Counts per (bin, city) over ``bins`` equal day bins shared by all cities.

    The bounds are one global min/max, evaluated as a scalar subquery; the
    width is ``ceil((hi - lo + 1) / bins)`` days starting at the minimum.
    """
    bounds = selected.select(
        F.struct(F.min("sell_duration").alias("lo"), F.max("sell_duration").alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    width = F.ceil((hi - lo + F.lit(1)) / F.lit(bins)).cast("int")
    counted = selected.groupBy(
        F.floor((F.col("sell_duration") - lo) / width).cast("int").alias("bin"), "city"
    ).agg(F.count(F.lit(1)).alias("n"))
    start = (lo + F.col("bin") * width).cast("int")
    return counted.select("bin", start.alias("bin_start"), (start + width).alias("bin_end"),
                          "city", "n")


def _label_rank():
    ranks = F.create_map(*[x for i, lab in enumerate(ENERGY_LABELS, 1)
                           for x in (F.lit(lab), F.lit(i))])
    return ranks[F.lower("energy_label")]


def energy_label_distribution(selected: DataFrame) -> DataFrame:
    """Counts per (label, city) for the eleven labels, zero cells included.

    One aggregation per city counts every label at once; the eleven counts
    are then unpivoted, so no label-by-city cross product is built.
    """
    low = F.lower("energy_label")
    per_city = selected.groupBy("city").agg(*[
        F.count_if(low == F.lit(lab)).alias(f"n{i}") for i, lab in enumerate(ENERGY_LABELS, 1)])
    cells = F.array(*[
        F.struct(F.lit(lab).alias("energy_label"), F.lit(i).alias("label_rank"),
                 F.col(f"n{i}").alias("n"))
        for i, lab in enumerate(ENERGY_LABELS, 1)])
    return per_city.select("city", F.inline(cells)) \
        .select("energy_label", "label_rank", "city", "n")


def energy_label_price(periods: DataFrame) -> DataFrame:
    ranked = periods.withColumn("label_rank", _label_rank()).where(F.col("label_rank").isNotNull())
    return ranked.groupBy("city", F.lower("energy_label").alias("energy_label")).agg(
        F.first("label_rank").alias("label_rank"),
        F.count(F.lit(1)).alias("n"),
        F.avg("last_asking_price").alias("avg_price"))


def _typed(periods: DataFrame) -> DataFrame:
    return periods.where(F.col("listing_type").isNotNull()) \
        .withColumn("listing_type_clean", simplified_type("listing_type"))


def price_by_type(selected: DataFrame) -> DataFrame:
    return _typed(selected).groupBy("listing_type_clean").agg(
        F.avg("last_asking_price").alias("avg_price")).orderBy(F.desc("avg_price"),
                                                               "listing_type_clean")


def price_by_type_per_city(periods: DataFrame) -> DataFrame:
    return _typed(periods).groupBy("city", "listing_type_clean").agg(
        F.avg("last_asking_price").alias("avg_price"))


def listing_type_mix_by_city(periods: DataFrame) -> DataFrame:
    counts = _typed(periods).groupBy("city", "listing_type_clean").agg(
        F.count(F.lit(1)).alias("n"))
    # The window runs over the aggregated (city, type) rows, not the listings.
    city_total = F.sum("n").over(Window.partitionBy("city"))
    return counts.select("city", "listing_type_clean", "n", (F.col("n") / city_total).alias("share"))


def price_by_neighborhood(selected: DataFrame) -> DataFrame:
    return selected.where(F.col("neighborhood").isNotNull()).groupBy("neighborhood").agg(
        F.avg("last_asking_price").alias("avg_price")).orderBy(F.desc("avg_price"), "neighborhood")


def price_by_neighborhood_per_city(periods: DataFrame) -> DataFrame:
    return periods.where(F.col("neighborhood").isNotNull()).groupBy("city", "neighborhood").agg(
        F.count(F.lit(1)).alias("n"), F.avg("last_asking_price").alias("avg_price"))


def trend_axis_ceiling(periods: DataFrame) -> DataFrame:
    """1.1 times the largest monthly mean price and mean duration, in one pass."""
    trend = periods.groupBy("sell_month", "city").agg(
        F.avg("last_asking_price").alias("avg_price"),
        F.avg("sell_duration_days").alias("avg_days"))
    return trend.agg((F.max("avg_price") * 1.1).alias("price_ceiling"),
                     (F.max("avg_days") * 1.1).alias("duration_ceiling"))


def price_per_m2_by_city_month(periods: DataFrame) -> DataFrame:
    return periods.where(F.col("surface_area") > 0).groupBy("sell_month", "city").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("last_asking_price") / F.col("surface_area")).alias("avg_price_per_m2"))


def price_by_building_decade(listings: DataFrame) -> DataFrame:
    rows = qualifies(listings).where(F.col("building_year").isNotNull())
    year = F.year("building_year")
    decade = (year - F.pmod(year, F.lit(10))).cast("int")
    return rows.groupBy("city", decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("last_asking_price").alias("avg_price"))


def approx_median_price(periods: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median price per (month, city) within 1/accuracy rank error."""
    return periods.groupBy("sell_month", "city").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("last_asking_price", 0.5, accuracy).cast("int").alias("median_price"))


def approx_duration_quantiles(periods: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("sell_duration", [0.1, 0.5, 0.9], accuracy)
    agg = periods.groupBy("city").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("city", "n", *[F.col("q")[i].cast("int").alias(n)
                                     for i, n in enumerate(["p10", "p50", "p90"])])


def market_stock_monthly(periods: DataFrame) -> DataFrame:
    """Homes on the market at the start of each month, and those offered and sold in it, per city.

    Every month from a city's first offer to its last sale has a row.  The
    listings are counted per city and month first; the running stock and the
    months without any move come from those few rows.
    """
    one, none = F.lit(1), F.lit(0)
    moves = periods.where(F.col("sell_date") >= F.col("offer_since")).select("city", F.inline(F.array(
        F.struct(F.trunc("offer_since", "month").alias("moved"), one.alias("offered"), none.alias("sold")),
        F.struct(F.col("sell_month").alias("moved"), none.alias("offered"), one.alias("sold")))))
    counts = moves.groupBy("city", "moved").agg(F.sum("offered").alias("offered"), F.sum("sold").alias("sold"))
    by_month = Window.partitionBy("city").orderBy("moved")
    left = counts.select(
        "*", F.sum(F.col("offered") - F.col("sold")).over(by_month).alias("left"),
        F.coalesce(F.add_months(F.lead("moved").over(by_month), -1), F.col("moved")).alias("until"))
    months = left.select("*", F.explode(F.sequence("moved", "until", F.expr("interval 1 month"))).alias("month"))
    moving = F.col("month") == F.col("moved")
    offered, sold = (F.when(moving, F.col(c)).otherwise(0) for c in ("offered", "sold"))
    return months.select("month", "city", (F.col("left") - offered + sold).alias("stock"),
                         offered.alias("offered"), sold.alias("sold"))


def days_on_market_by_type(periods: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Days on the market per city and simplified property type.

    ``n``, the mean and an approximate median (rank error 1/accuracy) of the
    days; the median is a mergeable sketch, so a large group is never
    gathered in one task.
    """
    return _typed(periods).groupBy("city", "listing_type_clean").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("sell_duration_days").alias("avg_days"),
        F.percentile_approx("sell_duration", 0.5, accuracy).cast("int").alias("median_days"))
