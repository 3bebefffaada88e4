"""Pipeline health counters from page captures and the load log.

Each counter is one grouped aggregation with conditional counts, so every
table is scanned once and combined on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HTTP statuses that are counted; other codes and empty responses are not.
COUNTED_STATUSES = [200, 403, 429]


def status_code_counts(captures: DataFrame) -> DataFrame:
    return captures.where(F.col("status").isin(COUNTED_STATUSES)) \
        .groupBy("worker", F.col("status").alias("code")).agg(F.count(F.lit(1)).alias("n"))


def page_counts(flagged: DataFrame) -> DataFrame:
    """Per worker: detail pages processed, captcha pages, outage pages."""
    return flagged.groupBy("worker").agg(
        F.count_if(F.col("kind") == "detail").alias("scraped"),
        F.count_if("is_captcha").alias("captchas"),
        F.count_if("is_outage").alias("outages"),
    )


def discovery_counts(frontier: DataFrame) -> DataFrame:
    """New links per (sender, first page) and per sender in total."""
    rolled = frontier.rollup("sender", "first_capture_id").agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_level"))
    return rolled.where(F.col("_level") < 3).select(
        "sender", F.col("first_capture_id").alias("capture_id"), "n")


def distinct_batches(batches: DataFrame) -> DataFrame:
    """One row per logged batch; exactly repeated log lines count once."""
    return batches.groupBy("worker", "outcome", "batch_id").agg(F.max("n_rows").alias("n_rows"))


def load_batch_counts(batches: DataFrame) -> DataFrame:
    return distinct_batches(batches).groupBy("worker", "outcome").agg(
        F.count(F.lit(1)).alias("n_batches"), F.sum("n_rows").cast("bigint").alias("n_rows"))


def worker_health(flagged: DataFrame, batches: DataFrame) -> DataFrame:
    """Per worker: pages, blocked pages, counted HTTP codes, load batches.

    Captures and distinct batches are unioned into one counter layout and
    summed in a single aggregation, so no join between the two is needed.
    """
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")

    def flag(cond):
        return F.when(cond, one).otherwise(zero)

    pages = flagged.select(
        "worker", one.alias("pages"), flag(F.col("is_captcha")).alias("captchas"),
        flag(F.col("is_outage")).alias("outages"),
        flag(F.col("status") == 200).alias("status_200"),
        flag(F.col("status") == 403).alias("status_403"),
        flag(F.col("status") == 429).alias("status_429"),
        zero.alias("batches_ok"), zero.alias("batches_failed"))
    loads = distinct_batches(batches).select(
        "worker", *[zero.alias(c) for c in
                    ("pages", "captchas", "outages", "status_200", "status_403", "status_429")],
        flag(F.col("outcome") == "success").alias("batches_ok"),
        flag(F.col("outcome") == "failure").alias("batches_failed"))
    counters = ["pages", "captchas", "outages", "status_200", "status_403", "status_429",
                "batches_ok", "batches_failed"]
    return pages.unionByName(loads).groupBy("worker").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in counters])


def blocked_page_rate_daily(flagged: DataFrame) -> DataFrame:
    daily = flagged.groupBy(F.to_date("fetched_at").alias("day"), "kind").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if("is_captcha").alias("captchas"),
        F.count_if("is_outage").alias("outages"),
        F.count_if(F.col("status") == 403).alias("status_403"),
        F.count_if(F.col("status") == 429).alias("status_429"),
        F.count_if(F.col("status").isNull()).alias("no_response"),
    )
    return daily.withColumn("captcha_share", F.col("captchas") / F.col("pages"))
