"""Link discovery: search-page URLs, the frontier of new detail links.

A discovered link is dropped when its absolute URL is already a stored
listing or when it is in the seen set; each remaining link is emitted once,
attributed to the earliest page that carried it.  The earliest page is picked
with ``min_by`` over ``(fetched_at, capture_id)``, an aggregation that is
combined on the map side, so a link found on very many pages does not gather
all of its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kavel.operators.extract import DETAIL_PREFIX

# Origin of the listing site; relative detail paths are appended to it.
SITE_ORIGIN = "https://www.woonsite.example"
SEARCH_PATH = "/zoeken/koop"
SEARCH_PAGES = 166


def search_page_urls(areas: DataFrame, n: int = SEARCH_PAGES, origin: str = SITE_ORIGIN,
                     spark=None) -> DataFrame:
    """Result-page URLs 1..n of the one search over all selected areas.

    The area list is one short string built by an aggregation over the
    (small, fixed) area table and joined to the page range as a scalar.
    """
    slugs = areas.where(F.col("selected")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("area_id", "slug"))),
                                 lambda s: F.concat(F.lit('"'), s["slug"], F.lit('"'))),
                     ",").alias("slugs"))
    prefix = F.concat(F.lit(f"{origin}{SEARCH_PATH}?selected_area=["), slugs.scalar(),
                      F.lit(']&availability=["unavailable"]&search_result='))
    session = spark or areas.sparkSession
    pages = session.range(1, n + 1, numPartitions=1).select(F.col("id").cast("int").alias("page"))
    return pages.select("page", F.concat(prefix, F.col("page").cast("string")).alias("url"))


def absolute(col: str, origin: str = SITE_ORIGIN):
    return F.concat(F.lit(origin), F.col(col))


def drop_stored_links(links: DataFrame, listings: DataFrame, origin: str = SITE_ORIGIN) -> DataFrame:
    """Links whose absolute URL is not the url of a stored listing."""
    stored = listings.select(F.col("url").alias("_stored_url")).distinct()
    return links.join(stored, absolute("href", origin) == F.col("_stored_url"), "left_anti")


def drop_seen(links: DataFrame, seen: DataFrame, col: str = "href") -> DataFrame:
    known = seen.select(F.col("url").alias("_seen")).distinct()
    return links.join(known, F.col(col) == F.col("_seen"), "left_anti")


def first_carrier(links: DataFrame, carried=("capture_id", "fetched_at", "worker", "area")) -> DataFrame:
    """One row per href with the columns of its earliest page by (fetched_at, capture_id)."""
    order = F.struct("fetched_at", "capture_id")
    first = F.min_by(F.struct(*carried), order).alias("_first")
    return links.groupBy("href").agg(first).select("href", "_first.*")


def drop_seen_links(links: DataFrame, seen: DataFrame) -> DataFrame:
    """Distinct hrefs outside the seen set with their earliest carrying page."""
    fresh = drop_seen(links, seen)
    return first_carrier(fresh, ("capture_id",)).withColumnRenamed("capture_id", "first_capture_id")


def slug_area(col: str = "area"):
    """Area name as a slug: lower case, spaces as hyphens."""
    return F.replace(F.lower(F.col(col)), F.lit(" "), F.lit("-"))


def frontier(page_links: DataFrame, listings: DataFrame, seen: DataFrame,
             origin: str = SITE_ORIGIN) -> DataFrame:
    """New link messages from detail hrefs of search pages.

    ``page_links`` holds ``href`` with its page's ``capture_id``, ``fetched_at``,
    ``worker`` and ``area``.  Hrefs are de-duplicated first (map-side), then
    probed against stored listings and the seen set.
    """
    firsts = first_carrier(page_links)
    fresh = drop_seen(drop_stored_links(firsts, listings, origin), seen)
    return fresh.select(
        F.col("href").alias("url"),
        F.col("worker").alias("sender"),
        slug_area("area").alias("area"),
        F.col("capture_id").alias("first_capture_id"),
        F.col("fetched_at").alias("first_seen_at"),
    )


# Relative paths of estate-agent pages start with this.
AGENT_PREFIX = "/makelaar/"


def agent_listing_counts(result_links: DataFrame) -> DataFrame:
    """Listings and pages per estate agent and city slug, from search pages.

    ``result_links`` holds the result-block hrefs of each page with their
    position.  A result lists its detail links and then its agent link, so
    an agent link belongs to the latest detail link before it on the page;
    the window runs over one page's links only.
    """
    page = Window.partitionBy("capture_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    detail = F.when(F.col("href").startswith(DETAIL_PREFIX), F.col("href"))
    tagged = result_links.select(
        "capture_id", "href", F.last(detail, ignorenulls=True).over(page).alias("listing"))
    agents = tagged.where(F.col("href").startswith(AGENT_PREFIX) & F.col("listing").isNotNull())
    agent_id = F.regexp_extract("href", r"^/makelaar/([^/]+)", 1)
    city_slug = F.try_element_at(F.split("listing", "/"), F.lit(4))
    return agents.groupBy(agent_id.alias("agent_id"), city_slug.alias("city_slug")).agg(
        F.count_distinct("listing").alias("n_listings"),
        F.count_distinct("capture_id").alias("n_pages"))
