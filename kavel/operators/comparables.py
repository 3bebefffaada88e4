"""Comparable sales: the earlier sales of a neighbourhood that are closest in size to a home.

Comparing all homes of a neighbourhood with each other would grow with the square
of its size.  Here its sales are numbered by date, so the sales before a home was
offered are the first ``m``.  They are cut into blocks whose lengths are powers of
two, one for each binary digit of ``m``; every sale is in few blocks, and in a
block all sales are early enough.  There the sales are numbered by size, and a
home looks up the next ones on either side of its own size by their number.

Every step groups or joins by a neighbourhood together with a date, a size or a
number, so a neighbourhood with a large part of all homes is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLACE = ["city", "neighborhood"]
BLOCK = [*PLACE, "level", "block"]


def places(sales: DataFrame, homes: DataFrame, keys: list[str], value: str) -> DataFrame:
    """For each ``value`` of either side: how many sales of its group lie ``below`` it and are ``equal`` to it.

    ``total`` counts the sales of the group.  The windows run over one row for
    each different value.
    """
    both = sales.select(*keys, value, F.lit(1).alias("n")).unionByName(homes.select(*keys, value, F.lit(0).alias("n")))
    counts = both.groupBy(*keys, value).agg(F.sum("n").alias("equal"))
    group = Window.partitionBy(*keys)
    before = group.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(*keys, value, "equal", F.coalesce(F.sum("equal").over(before), F.lit(0)).alias("below"),
                         F.sum("equal").over(group).alias("total"))


def comparable_sales(periods: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` earlier sales closest in area to each home of the report base.

    Candidates have the city and neighbourhood of the home and were sold before
    it was offered.  Of equally close ones the later sale comes first, then the
    smaller id.  Homes with fewer candidates have fewer rows, and those in no
    named neighbourhood have none.
    """
    named = periods.where(F.col("neighborhood").isNotNull())
    sales = named.select(*PLACE, "funda_id", "surface_area", "last_asking_price", F.col("sell_date").alias("date"))
    homes = named.select(*PLACE, "funda_id", "surface_area", F.col("offer_since").alias("date"))

    by_date = places(sales, homes, PLACE, "date")
    same_day = Window.partitionBy(*PLACE, "date").orderBy("funda_id")
    numbered = sales.withColumn("n", F.row_number().over(same_day)).join(by_date, [*PLACE, "date"]).withColumn(
        "n", F.col("below") + F.col("n") - 1)
    # Homes only ask for the even blocks of a level.
    blocks = numbered.withColumn("level", F.explode(F.expr(
        "filter(sequence(0, int(log2(total))), l -> shiftright(n, l) % 2 = 0)"))).selectExpr(
        *PLACE, "level", "shiftright(n, level) AS block", "funda_id", "surface_area", "last_asking_price", "date")
    asked = homes.join(by_date, [*PLACE, "date"]).where("below > 0").withColumn("level", F.explode(F.expr(
        "filter(sequence(0, int(log2(below))), l -> shiftright(below, l) % 2 = 1)"))).selectExpr(
        *PLACE, "level", "shiftright(below, level) - 1 AS block", "funda_id AS home", "surface_area")

    by_area = places(blocks, asked, BLOCK, "surface_area")
    same_area = Window.partitionBy(*BLOCK, "surface_area").orderBy(F.desc("date"), "funda_id")
    sized = blocks.withColumn("i", F.row_number().over(same_area)).join(by_area, [*BLOCK, "surface_area"])
    # Numbered upwards for homes of this size or smaller and downwards for larger ones, the best of equals first.
    sides = F.array(F.struct(F.lit(1).alias("side"), (F.col("below") + F.col("i") - 1).alias("number")),
                    F.struct(F.lit(-1).alias("side"), (F.col("below") + F.col("equal") - F.col("i")).alias("number")))
    offered = sized.select(*BLOCK, F.inline(sides), "funda_id", "last_asking_price", "date",
                           F.col("surface_area").alias("area"))
    # One more than k on each side, since a home may find itself.
    looked_up = asked.join(by_area, [*BLOCK, "surface_area"]).select(*BLOCK, "home", "surface_area", F.inline(F.expr(
        f"transform(sequence(0, {2 * k + 1}), j -> IF(j <= {k}, struct(1 AS side, below + j AS number), "
        f"struct(-1 AS side, below + {k} - j AS number)))")))
    difference = F.col("area") - F.col("surface_area")
    found = looked_up.join(offered, [*BLOCK, "side", "number"]).where("home != funda_id").select("home", F.struct(
        F.abs(difference).alias("distance"), F.datediff(F.lit("1970-01-01"), "date").alias("age"),
        F.col("funda_id").alias("comparable_id"), F.col("last_asking_price").alias("comparable_price"),
        difference.alias("area_difference")).alias("sale"))
    # A home has at most 2 * (k + 1) of these for each binary digit of the number of sales.
    best = found.groupBy("home").agg(F.slice(F.array_sort(F.collect_list("sale")), 1, k).alias("sales"))
    return best.select(F.col("home").alias("funda_id"), F.posexplode("sales").alias("rank", "sale")).select(
        "funda_id", (F.col("rank") + 1).alias("rank"), "sale.comparable_id", "sale.comparable_price", "sale.area_difference")
