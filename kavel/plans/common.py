"""Shared inputs of the jobs, built once per call from a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavel.operators import clean, extract
from kavel.operators.load import ListingsTable
from kavel.operators.reports import market_periods
from kavel.session import configure
from kavel.sources import tables
from kavel.sources.partitions import spread
from kavel.sources.messages import decode_link_messages, decode_record_messages


def session(spark: SparkSession) -> SparkSession:
    return configure(spark)


def captures(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(session(spark), base, "captures")


def flagged_captures(spark: SparkSession, base: str) -> DataFrame:
    """Every capture with its title and block flags (one title read per page)."""
    caps = captures(spark, base).select(
        "capture_id", "url", "kind", "worker", "status", "fetched_at",
        F.col("html").isNotNull().alias("has_html"), "html")
    keep = ("capture_id", "url", "kind", "worker", "status", "fetched_at", "has_html")
    return extract.flag_blocked_pages(caps, keep)


def decoded_records(spark: SparkSession, base: str) -> DataFrame:
    return decode_record_messages(spread(tables.read_table(session(spark), base, "record_queue")))


def typed_records(spark: SparkSession, base: str) -> DataFrame:
    return clean.typed_records(decoded_records(spark, base))


def valid_records(spark: SparkSession, base: str, extra=("value",)) -> DataFrame:
    return clean.valid_records(typed_records(spark, base), extra)


def decoded_links(spark: SparkSession, base: str) -> DataFrame:
    return decode_link_messages(tables.read_table(session(spark), base, "link_queue"))


def listings(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_listings(session(spark), base)


#: Session setting that names a folder of appended loads (``<out_dir>/table`` of the
#: writer jobs); reports, discovery and backlog then read them with the stored table.
LOADS_CONF = "kavel.listings.loads"


def stored_listings(spark: SparkSession, base: str) -> DataFrame:
    loads = session(spark).conf.get(LOADS_CONF, None)
    if not loads:
        return tables.read_table(spark, base, "listings")
    return ListingsTable(spark, tables.table_path(base, "listings"), loads).read_stored()


def periods(spark: SparkSession, base: str) -> DataFrame:
    return market_periods(stored_listings(spark, base))


def search_links(spark: SparkSession, base: str) -> DataFrame:
    """Detail hrefs of every search page with the page's identity columns."""
    caps = captures(spark, base).select("capture_id", "kind", "fetched_at", "worker", "area", "html")
    return extract.page_detail_links(caps, keep=("capture_id", "fetched_at", "worker", "area"))
