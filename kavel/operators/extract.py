"""Page extraction: titles and block flags, result links, detail records.

Only the columns a step needs are selected before the page reader runs, and
each step reads a page once.  The record of a detail page is assembled with
native map functions: the parts are concatenated as ordered entries and the
last value per key wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kavel.functions.html import DEFAULT_LAYOUT, PageLayout, content, read_parts, title_element
from kavel.functions.text import url_id

# Title text of a captcha page (case-sensitive substring).
CAPTCHA_TITLE = "Je bent bijna op de pagina die"
# Title text of an outage page (case-sensitive substring, search pages only).
OUTAGE_TITLE = "Storing"
# Relative paths of listing detail pages start with this.
DETAIL_PREFIX = "/detail/"


def page_titles(captures: DataFrame, keep=("capture_id", "kind")) -> DataFrame:
    """``keep`` columns plus the first ``<title>`` text of each page."""
    return read_parts(captures.select(*keep, title_element().alias("html")), ["title"])


def flags(title: str = "title", kind: str = "kind"):
    is_captcha = F.coalesce(F.col(title).contains(CAPTCHA_TITLE), F.lit(False))
    is_outage = F.coalesce((F.col(kind) == "search") & F.col(title).contains(OUTAGE_TITLE),
                           F.lit(False))
    return is_captcha.alias("is_captcha"), is_outage.alias("is_outage")


def flag_blocked_pages(captures: DataFrame, keep=("capture_id", "kind")) -> DataFrame:
    """Each capture with its title and captcha/outage flags."""
    titled = page_titles(captures, keep)
    return titled.select(*keep, "title", *flags())


def extract_result_links(captures: DataFrame, layout: PageLayout = DEFAULT_LAYOUT,
                         keep=("capture_id",)) -> DataFrame:
    """One row per anchor href inside the result block of each search page."""
    pages = captures.where((F.col("kind") == "search") & F.col("html").isNotNull())
    read = read_parts(pages.select(*keep, content().alias("html")), ["hrefs"], layout)
    return read.select(*keep, F.posexplode("hrefs").alias("pos", "href"))


def page_detail_links(captures: DataFrame, layout: PageLayout = DEFAULT_LAYOUT,
                      keep=("capture_id",)) -> DataFrame:
    """Detail hrefs of each search page, de-duplicated within the page.

    The de-duplication runs inside the page's own row (``array_distinct``),
    so no shuffle is needed.
    """
    pages = captures.where((F.col("kind") == "search") & F.col("html").isNotNull())
    read = read_parts(pages.select(*keep, content().alias("html")), ["hrefs"], layout)
    detail = F.array_distinct(F.filter("hrefs", lambda h: h.startswith(DETAIL_PREFIX)))
    return read.select(*keep, F.explode(detail).alias("href"))


def identify_listings(captures: DataFrame) -> DataFrame:
    """Listing id, absolute url and scrape time text of each detail capture."""
    details = captures.where(F.col("kind") == "detail")
    return details.select(
        "capture_id",
        url_id("url").alias("funda_id"),
        "url",
        F.substring(F.col("fetched_at").cast("string"), 1, 19).alias("scraped_at"),
    )


def _detail_pages(captures: DataFrame, parts, keep=("capture_id",)) -> DataFrame:
    pages = captures.where((F.col("kind") == "detail") & F.col("html").isNotNull())
    return read_parts(pages.select(*keep, content().alias("html")), parts)


def extract_about_box(captures: DataFrame) -> DataFrame:
    return _detail_pages(captures, ["Titel", "Postcode", "Buurt"]) \
        .select("capture_id", "Titel", "Postcode", "Buurt")


def _pairs(captures: DataFrame, part: str) -> DataFrame:
    read = _detail_pages(captures, [part])
    return read.select("capture_id", F.posexplode(part).alias("pos", "pair")) \
        .select("capture_id", F.col("pos").cast("int").alias("pos"),
                F.col("pair.key").alias("key"), F.col("pair.value").alias("value"))


def extract_sale_history(captures: DataFrame) -> DataFrame:
    return _pairs(captures, "history")


def extract_features(captures: DataFrame, all_pairs: bool = False) -> DataFrame:
    """Feature pairs; only the first pair of each list unless ``all_pairs``."""
    return _pairs(captures, "features_all" if all_pairs else "features")


def _entry(key, value):
    return F.struct(F.lit(key).alias("key") if isinstance(key, str) else key.alias("key"),
                    value.alias("value"))


def last_value_map(entries) -> "F.Column":
    """A map of ordered ``(key, value)`` entries where the last value per key wins.

    Each entry is tagged with its position; ``map_from_entries`` over the
    entries sorted by key and then reversed position, with only the first of
    every key kept, gives every key its latest value (nulls included).
    """
    tagged = F.transform(entries, lambda e, i: F.struct(e["key"].alias("key"),
                                                        (-i).alias("neg_pos"),
                                                        e["value"].alias("value")))
    ordered = F.array_sort(tagged)
    firsts = F.filter(ordered, lambda e, i: F.when(i == 0, F.lit(True))
                      .otherwise(e["key"] != F.get(ordered, i - 1)["key"]))
    return F.map_from_entries(F.transform(firsts, lambda e: F.struct(e["key"], e["value"])))


def assemble_records(captures: DataFrame, all_pairs: bool = False) -> DataFrame:
    """One open-schema raw record per detail page with HTML.

    Keys are set in this order, a later one replacing an earlier one even
    with null: ``funda_id``, ``url``, ``scraped_at``; ``Titel``, ``Postcode``,
    ``Buurt``; the sale-history pairs; the feature pairs.
    """
    pages = captures.where((F.col("kind") == "detail") & F.col("html").isNotNull())
    ident = pages.select(
        "capture_id", "url", content().alias("html"),
        url_id("url").alias("_fid"),
        F.substring(F.col("fetched_at").cast("string"), 1, 19).alias("_at"),
    )
    features = "features_all" if all_pairs else "features"
    read = read_parts(ident, ["Titel", "Postcode", "Buurt", "history", features])
    head = F.array(
        _entry("funda_id", F.col("_fid")), _entry("url", F.col("url")),
        _entry("scraped_at", F.col("_at")), _entry("Titel", F.col("Titel")),
        _entry("Postcode", F.col("Postcode")), _entry("Buurt", F.col("Buurt")),
    )
    entries = F.concat(head, F.col("history"), F.col(features))
    return read.select("capture_id", last_value_map(entries).alias("record"))


def scrape_records(captures: DataFrame, all_pairs: bool = False) -> DataFrame:
    records = assemble_records(captures, all_pairs)
    return records.select("capture_id", F.col("record")["funda_id"].alias("funda_id"), "record")
