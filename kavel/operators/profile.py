"""Data-quality profiles of the queues, captures and stored listings.

These follow the open schema, re-scrapes and blocking across the pipeline.
A single listing may hold a large share of all queue messages, so every
per-listing step aggregates before it shuffles (``count``, ``min``,
``min_by``/``max_by`` are all combined on the map side) and no window is
partitioned by the listing id alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kavel.functions.clock import truncate_ntz
from kavel.operators.discover import SITE_ORIGIN, absolute
from kavel.operators.extract import DETAIL_PREFIX


def with_funda_id(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("record").isNotNull()) \
        .withColumn("funda_id", F.col("record")["funda_id"]) \
        .where(F.col("funda_id").isNotNull())


def rescrape_duplicates(decoded: DataFrame) -> DataFrame:
    rows = with_funda_id(decoded)
    per_id = rows.groupBy("funda_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct(F.sha2("value", 256)).alias("n_distinct_values"),
        F.count_distinct(F.col("record")["Laatste vraagprijs"]).alias("n_distinct_prices"),
        F.min("enqueued_at").alias("first_enqueued_at"),
        F.max("enqueued_at").alias("last_enqueued_at"),
    )
    return per_id.where(F.col("n_messages") >= 2)


def capture_record_reconcile(captures: DataFrame, decoded: DataFrame) -> DataFrame:
    """Per url: detail captures and decodable records, zero when absent.

    Both sides are projected to ``(url, 1, 0)`` / ``(url, 0, 1)`` and summed
    in one aggregation, which replaces a full outer join.
    """
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    caps = captures.where(F.col("kind") == "detail").select(
        "url", one.alias("c"), zero.alias("r"))
    recs = decoded.where(F.col("record").isNotNull()).select(
        F.col("record")["url"].alias("url"), zero.alias("c"), one.alias("r")) \
        .where(F.col("url").isNotNull())
    return caps.unionByName(recs).groupBy("url").agg(
        F.sum("c").alias("n_captures"), F.sum("r").alias("n_records"))


def frontier_backlog(links: DataFrame, captures: DataFrame, listings: DataFrame,
                     origin: str = SITE_ORIGIN) -> DataFrame:
    per_url = links.where("valid").groupBy("url").agg(
        F.count(F.lit(1)).alias("n_messages"), F.min("enqueued_at").alias("first_enqueued_at"))
    keyed = per_url.withColumn("_abs", absolute("url", origin))
    # The probe sides repeat urls (re-fetches), so they are de-duplicated
    # first: partial aggregation collapses a hot url before the shuffle, and
    # the aggregation's partitioning is reused by the anti-join.
    fetched = captures.where(F.col("kind") == "detail").select(F.col("url").alias("_abs")).distinct()
    stored = listings.select(F.col("url").alias("_abs")).distinct()
    return keyed.join(fetched, "_abs", "left_anti").join(stored, "_abs", "left_anti") \
        .select("url", "n_messages", "first_enqueued_at")


def misc_feature_keys(listings: DataFrame) -> DataFrame:
    entries = listings.where(F.col("misc_data").isNotNull()).select(
        F.explode("misc_data").alias("key", "value"))
    return entries.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count_distinct(F.sha2("value", 256)).alias("n_distinct_values"),
    )


def conflicting_rescrapes(listings: DataFrame, valid: DataFrame) -> DataFrame:
    """Stored listings whose valid re-scrapes carry another price.

    Clean records are first reduced to one row per (id, price), so the join
    with the stored table sees a handful of rows even for a hot id.
    """
    per_price = valid.groupBy("funda_id", "last_asking_price").agg(F.count(F.lit(1)).alias("k"))
    stored = listings.select("funda_id", F.col("last_asking_price").alias("stored_price"))
    joined = per_price.join(stored, "funda_id")
    differs = F.col("last_asking_price") != F.col("stored_price")
    out = joined.groupBy("funda_id", "stored_price").agg(
        F.sum("k").alias("n_valid"),
        F.sum(F.when(differs, F.col("k")).otherwise(0)).alias("n_differing"),
        F.min("last_asking_price").alias("min_price"),
        F.max("last_asking_price").alias("max_price"),
    )
    return out.where(F.col("n_differing") > 0).select(
        "funda_id", "stored_price", F.col("n_valid").cast("bigint"),
        F.col("n_differing").cast("bigint"), "min_price", "max_price")


def record_label_fill_rates(decoded: DataFrame) -> DataFrame:
    """Records that carry each label, and those where it is filled.

    Every record also gives one entry without a label, so the number of records
    comes from the same pass over the queue.
    """
    entry = F.transform(F.map_entries("record"), lambda e: F.struct(
        e["key"].alias("key"), e["value"].isNotNull().alias("filled")))
    record = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(False).alias("filled")))
    counts = decoded.where(F.col("record").isNotNull()).select(F.inline(F.concat(record, entry))) \
        .groupBy("key", "filled").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum(F.when(F.col("key").isNull(), F.col("n")))).scalar()
    labels = counts.groupBy("key").agg(
        F.sum("n").alias("n_present"), F.sum(F.when(F.col("filled"), F.col("n")).otherwise(0)).alias("n_non_null"),
        F.count_if(F.col("key").isNull()).alias("_records"))
    # Not a filter on the key: that would move below the counts, which then would not be shared.
    return labels.where(F.col("_records") == 0).select(
        "key", "n_present", "n_non_null", (F.col("n_present") / total).alias("share_present"))


def seconds_between(start, end):
    """``end - start`` in seconds, microseconds as the fraction, without time zones."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(1e6)


def late_record_counts(typed: DataFrame) -> DataFrame:
    rows = typed.where(F.col("record").isNotNull() & F.col("scraped_at").isNotNull())
    late = rows.select(F.to_date("enqueued_at").alias("day"),
                       seconds_between("scraped_at", "enqueued_at").alias("lateness"))
    return late.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("lateness") > 3600).alias("n_late_1h"),
        F.max("lateness").alias("max_lateness"),
    )


def price_history(valid: DataFrame, bucket: str = "minute", stage=lambda steps: steps) -> DataFrame:
    """Price changes per listing across its valid re-scrapes.

    Rows are ordered per ``funda_id`` by (scraped_at, url, value, msg_id).
    Without a window over a whole (possibly huge) listing:

    1. redelivered messages (same scraped_at, url, value) collapse into
       their first message, since they repeat one price;
    2. the previous price is taken inside windows of (funda_id, time bucket);
    3. the first row of a bucket takes the last price of the listing's
       previous non-empty bucket, from the first rows of all buckets.

    Step 3 reads the narrow rows of step 2 twice; ``stage`` may write them out
    and return what it reads back.
    """
    collapsed = valid.groupBy("funda_id", "scraped_at", "url", "value").agg(
        F.min("msg_id").alias("msg_id"), F.first("last_asking_price").alias("price"))
    inner = Window.partitionBy("funda_id", "_b").orderBy("scraped_at", "url", "value", "msg_id")
    whole = inner.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    steps = stage(collapsed.withColumn("_b", truncate_ntz("scraped_at", bucket)).select(
        "funda_id", "msg_id", "scraped_at", "_b", F.col("price").alias("last_asking_price"),
        F.lag("price").over(inner).alias("previous_price"), F.last("price").over(whole).alias("_last"),
        (F.row_number().over(inner) == 1).alias("_first")))
    chain = Window.partitionBy("funda_id").orderBy("_b")
    firsts = steps.where("_first").withColumn("previous_price", F.lag("_last").over(chain))
    return steps.where("NOT _first").unionByName(firsts).where(
        F.col("previous_price").isNull() | (F.col("previous_price") != F.col("last_asking_price"))).select(
        "funda_id", "msg_id", "scraped_at", "last_asking_price", "previous_price")


def scrape_lag(links: DataFrame, captures: DataFrame, origin: str = SITE_ORIGIN) -> DataFrame:
    firsts = links.where("valid").groupBy("url").agg(F.min("enqueued_at").alias("first_enqueued_at"))
    keyed = firsts.withColumn("_abs", absolute("url", origin))
    fetches = captures.where(F.col("kind") == "detail").select(
        F.col("url").alias("_abs"), "fetched_at")
    joined = keyed.join(fetches, "_abs").where(F.col("fetched_at") >= F.col("first_enqueued_at"))
    lag = joined.groupBy("url", "first_enqueued_at").agg(F.min("fetched_at").alias("first_fetched_at"))
    return lag.withColumn("lag_seconds", seconds_between("first_enqueued_at", "first_fetched_at"))


def lost_blocked_urls(flagged: DataFrame, listings: DataFrame, valid: DataFrame) -> DataFrame:
    """Detail urls every fetch of which was blocked and that never loaded."""
    details = flagged.where(F.col("kind") == "detail")
    blocked = F.coalesce(F.col("is_captcha"), F.lit(False)) | \
        F.coalesce(F.col("status").isin(403, 429), F.lit(False)) | ~F.col("has_html")
    per_url = details.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_captures"),
        F.bool_and(blocked).alias("_all_blocked"),
        F.max("fetched_at").alias("last_fetched_at"))
    lost = per_url.where("_all_blocked")
    # A listing re-queued very often repeats its url in ``valid``; the probe
    # sides are de-duplicated (map-side) before the anti-joins.
    return lost.join(listings.select("url").distinct(), "url", "left_anti") \
        .join(valid.select("url").distinct(), "url", "left_anti") \
        .select("url", "n_captures", "last_fetched_at")


def lost_links(seen: DataFrame, links: DataFrame, captures: DataFrame, typed: DataFrame,
               listings: DataFrame, origin: str = SITE_ORIGIN) -> DataFrame:
    """Known detail links that never became a valid record, with the last stage each one reached.

    All inputs are counted by page url in one aggregation, so a page that was
    fetched or queued very often is combined before the shuffle.
    """
    known = seen.select("url").unionByName(links.where("valid").select("url")).where(
        F.col("url").startswith(DETAIL_PREFIX))

    def counted(rows: DataFrame, page, **counts) -> DataFrame:
        return rows.select(page.alias("page"), *[
            counts.get(c, F.lit(0)).cast("bigint").alias(c) for c in ("known", "fetches", "records", "loaded")])

    one, page = F.lit(1), F.col("url")
    pages = counted(known, absolute("url", origin), known=one) \
        .unionByName(counted(captures.where(F.col("kind") == "detail"), page, fetches=one)) \
        .unionByName(counted(typed.where(F.col("record").isNotNull()), page, records=one,
                             loaded=F.col("stage").isNull())) \
        .unionByName(counted(listings, page, loaded=one)) \
        .groupBy("page").agg(*[F.sum(c).alias(c) for c in ("known", "fetches", "records", "loaded")])
    reached = F.when(F.col("records") > 0, "record").when(F.col("fetches") > 0, "page").otherwise("link")
    return pages.where((F.col("known") > 0) & (F.col("loaded") == 0)).select(
        F.substring("page", len(origin) + 1, 2 ** 31 - 1).alias("url"), reached.alias("lost_at"),
        F.col("fetches").alias("n_fetches"), F.col("records").alias("n_records"))


def approx_distinct_listings_daily(decoded: DataFrame, rsd: float = 0.005) -> DataFrame:
    rows = with_funda_id(decoded)
    return rows.groupBy(F.to_date("enqueued_at").alias("day")).agg(
        F.approx_count_distinct("funda_id", rsd).alias("n_listings"),
        F.count(F.lit(1)).alias("n_messages"))


def approx_top_rescraped(decoded: DataFrame, share: float = 0.01) -> DataFrame:
    """Ids holding at least ``share`` of all messages with an id.

    Counts are exact (a map-side combined count per id); the threshold is a
    scalar subquery over these counts.
    """
    counts = with_funda_id(decoded).groupBy("funda_id").agg(F.count(F.lit(1)).alias("n_messages"))
    total = counts.agg(F.sum("n_messages")).scalar()
    return counts.where(F.col("n_messages") >= F.lit(share) * total)


def rescrape_price_drift(valid: DataFrame) -> DataFrame:
    """Per city: listings scraped validly more than once, and how many changed price.

    A listing's city is that of its first valid record.  Distinct prices
    are counted per listing with a two-level aggregation (id and price
    first), so a listing re-scraped very often is combined map-side.
    """
    first = F.struct("scraped_at", "url", "value", "msg_id")
    per_id = valid.groupBy("funda_id").agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.count_distinct("last_asking_price").alias("n_prices"),
        F.min_by("city", first).alias("city"))
    rescraped = per_id.where(F.col("n_valid") >= 2)
    out = rescraped.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_rescraped"),
        F.count_if(F.col("n_prices") >= 2).alias("n_price_changed"))
    return out.withColumn("share_changed", F.col("n_price_changed") / F.col("n_rescraped"))


def queue_throughput_hourly(typed: DataFrame) -> DataFrame:
    """Messages per arrival hour and scraper, split by cleaning outcome."""
    stage = F.col("stage")
    return typed.groupBy(truncate_ntz("enqueued_at", "hour").alias("hour"), "worker").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(stage.isNull()).alias("n_accepted"),
        F.count_if(stage == "decode").alias("n_undecodable"),
        F.count_if(stage == "input").alias("n_incomplete"),
        F.count_if(stage.isin("transform", "output")).alias("n_unparsed"))
