"""What was last known at a moment: as-of joins and runs of events.

A worker or listing with a large part of all rows is cut into days.  Each day is
searched on its own; what earlier days leave comes from one row for each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kavel.operators.discover import absolute
from kavel.operators.health import COUNTED_STATUSES
from kavel.operators.profile import seconds_between

#: Statuses with which the site turns a fetch away.
TURNED_AWAY = [s for s in COUNTED_STATUSES if s >= 400]


def latest(rows: DataFrame, keys: list[str], value: Column, name: str, before: bool = False) -> DataFrame:
    """``rows`` with the greatest ``value`` of their keys up to their ``time``, that of their own time included.

    ``value`` is a time, or a struct that begins with one; where it is null, a
    row has nothing to tell.  With ``before``, the row's own value doesn't
    count; then no two rows may share a time.
    """
    rows = rows.select("*", F.to_date("time").alias("_day"), value.alias("_value"))
    so_far = Window.partitionBy(*keys, "_day").orderBy("time")
    if before:
        so_far = so_far.rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*keys, "_day").agg(F.max("_value").alias("_last"))
    days = days.select(*keys, "_day", F.max("_last").over(earlier).alias("_earlier"))
    found = rows.withColumn("_own", F.max("_value").over(so_far)).join(days, [*keys, "_day"])
    return found.withColumn(name, F.coalesce("_own", "_earlier")).drop("_day", "_value", "_own", "_earlier")


def blocking_episodes(flagged: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Runs of blocked fetches of each worker that lie at most ``gap_minutes`` apart.

    ``flagged`` are captures with ``is_captcha`` and ``has_html``.  A fetch is
    blocked by a captcha, by status 403 or 429, or when it brought no page.
    Fetches that succeed in between do not end an episode; they count in ``n_pages``.
    """
    blocked = F.col("is_captcha") | F.coalesce(F.col("status").isin(TURNED_AWAY), F.lit(False)) | ~F.col("has_html")
    times = flagged.groupBy("worker", F.col("fetched_at").alias("time")).agg(
        F.count("*").alias("n"), F.count_if(blocked).alias("n_blocked"))
    hit = F.when(F.col("n_blocked") > 0, F.col("time"))
    known = latest(times, ["worker"], hit, "last_hit", before=True)
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    begins = hit.isNotNull() & (F.col("last_hit").isNull() | (F.col("time") > F.col("last_hit") + gap))
    placed = latest(known, ["worker"], F.when(begins, F.col("time")), "started_at").where("started_at IS NOT NULL")
    ends = placed.groupBy("worker", "started_at").agg(F.max(hit).alias("ended_at"))
    return placed.join(ends, ["worker", "started_at"]).where("time <= ended_at").groupBy(
        "worker", "started_at", "ended_at").agg(F.sum("n_blocked").alias("n_blocked"), F.sum("n").alias("n_pages")).select(
        "worker", "started_at", "ended_at", seconds_between("started_at", "ended_at").alias("seconds"), "n_blocked", "n_pages")


def known_at_sighting(links: DataFrame, valid: DataFrame, listings: DataFrame) -> DataFrame:
    """For each detail link on a search page, the version of its listing that was in force then.

    ``links`` has ``capture_id``, ``href`` and ``fetched_at``.  Versions are
    valid records of the queue and stored listings, by ``scraped_at``; of
    equally old ones records come first, then the smaller id.
    """
    sightings = links.select(absolute("href").alias("url"), F.col("fetched_at").alias("time"), "capture_id", "href")
    # In the order of this struct the latest version is the greatest.
    queued = F.struct(F.col("scraped_at").alias("since"), F.lit(1).alias("queued"), (-F.col("msg_id")).alias("place"),
                      F.col("last_asking_price").alias("price"))
    stored = F.struct(F.col("scraped_at").alias("since"), F.lit(0).alias("queued"), (-F.col("id")).alias("place"),
                      F.col("last_asking_price").alias("price"))
    asked = sightings.select("url").distinct()
    versions = valid.select("url", F.col("scraped_at").alias("time"), queued.alias("version")).unionByName(
        listings.select("url", F.col("scraped_at").alias("time"), stored.alias("version"))).join(asked, "url", "left_semi")
    both = sightings.unionByName(versions, allowMissingColumns=True)
    found = latest(both, ["url"], F.col("version"), "known").where("capture_id IS NOT NULL")
    from_queue = F.col("known.queued") == 1
    return found.select(
        "capture_id", "href",
        F.when(from_queue, "queue").when(F.col("known").isNotNull(), "stored").otherwise("none").alias("source"),
        F.when(from_queue, -F.col("known.place")).alias("msg_id"), F.col("known.price").alias("last_asking_price"),
        seconds_between("known.since", "time").alias("age_seconds"))
