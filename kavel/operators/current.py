"""The newest usable value of every column of each listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kavel.operators.clean import REQUIRED_OUTPUT
from kavel.schemas import LISTING_COLUMNS

COLUMNS = [c for c in LISTING_COLUMNS if c != "id"]
#: Taken from the newest source that has them; the duration follows from the dates.
OWN = [c for c in COLUMNS if c not in ("funda_id", "sell_duration")]


def current_listings(typed: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per listing that is complete when each column comes from its newest source.

    ``typed`` are parsed messages, valid or not; those with their required
    labels and a scrape time count.  ``stored`` are listings with ``misc_data``
    as a map.  Of equally new sources messages come first, then the greater text.
    """
    usable = typed.where(F.col("input_passed") & F.col("record").isNotNull() & F.col("scraped_at").isNotNull())
    sources = usable.select("funda_id", *OWN, F.struct("scraped_at", F.lit(1).alias("queued"), "value").alias("rank")).unionByName(
        stored.select("funda_id", *OWN, F.struct("scraped_at", F.lit(0).alias("queued"), F.lit("").alias("value")).alias("rank")))
    # Both are combined within each task first, so a listing that is queued endlessly does not gather in one.
    newest = sources.groupBy("funda_id").agg(*(
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col("rank"))).alias(c) for c in OWN))
    merged = newest.withColumn("sell_duration", F.datediff("sell_date", "offer_since"))
    return merged.dropna(subset=REQUIRED_OUTPUT).select(*COLUMNS)
