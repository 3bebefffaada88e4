"""Page labels that go missing together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = sorted(["title", "price_text", "area_text", "rooms_text", "listing_type", "sell_text", "offer_text",
                 "neighborhood", "energy_label", "building_year_text"])


def missing_label_sets(records: DataFrame, labels: list[str] = LABELS) -> DataFrame:
    """The closed sets of missing ``labels``: those to which none can be added without losing records.

    ``n_records`` lack all labels of the set and ``n_exact`` no others.  A set
    is a number with one bit for each label, so after the first count there are
    at most ``2 ** len(labels)`` rows, whatever the number of records.
    """
    bits = [F.when(F.col(name).isNull(), 1 << i).otherwise(0) for i, name in enumerate(labels)]
    exact = records.groupBy(sum(bits[1:], bits[0]).alias("lacking")).agg(F.count("*").alias("n")).where("lacking > 0")
    # Every part of a set is lacking too; what all records that lack a part have in common is its closed set.
    parts = exact.select("lacking", "n", F.explode(F.expr(
        f"filter(sequence(1, {(1 << len(labels)) - 1}), part -> part & ~lacking = 0)")).alias("part"))
    sets = parts.groupBy("part").agg(F.sum("n").alias("n_records"), F.bit_and("lacking").alias("common"),
                                     F.sum(F.when(F.col("part") == F.col("lacking"), F.col("n")).otherwise(0)).alias("n_exact"))
    names = F.array_compact(F.array(*(F.when(F.col("part").bitwiseAND(F.lit(1 << i)) > 0, name)
                                      for i, name in enumerate(labels))))
    return sets.where("common = part").select(F.array_join(names, ",").alias("labels"), "n_records", "n_exact")
