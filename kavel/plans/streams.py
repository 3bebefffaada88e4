"""Stream jobs over a folder of tables, each run until it has read all input.

The capture and queue tables are read as streams of Parquet files; the jobs
return the final state of their sinks.  ``out_dir`` holds the checkpoint and
the sinks; running a job again with the same ``out_dir`` resumes from the
checkpoint and changes nothing when there is no new input.
"""

from __future__ import annotations

from kavel.plans import common as C
from kavel.session import new_work_dir
from kavel.sources import tables
from kavel.streaming.crawler import run_crawler
from kavel.streaming.live import Tables, run_workers
from kavel.streaming.scraper import run_scraper
from kavel.streaming.windowed import run_status_counts
from kavel.streaming.writer import latest_monthly_sales, run_writer


def _out(spark, name, out_dir):
    return out_dir.rstrip("/") if out_dir else new_work_dir(spark, name)


def crawl_frontier_stream(spark, base, out_dir=None, max_files_per_trigger=None):
    out = _out(spark, "crawl_frontier_stream", out_dir)
    C.session(spark)
    return run_crawler(spark, tables.table_path(base, "captures"),
                       C.stored_listings(spark, base),
                       tables.read_table(spark, base, "seen_links"), out, max_files_per_trigger)


def scrape_records_stream(spark, base, out_dir=None, max_files_per_trigger=None):
    out = _out(spark, "scrape_records_stream", out_dir)
    C.session(spark)
    return run_scraper(spark, tables.table_path(base, "captures"), out, max_files_per_trigger)


def write_listings_stream(spark, base, out_dir=None, max_files_per_trigger=None):
    out = _out(spark, "write_listings_stream", out_dir)
    C.session(spark)
    table = run_writer(spark, tables.table_path(base, "record_queue"),
                       tables.table_path(base, "listings"), out,
                       max_files_per_trigger=max_files_per_trigger)
    return table.read()


def monthly_sales_stream(spark, base, out_dir=None, max_files_per_trigger=None):
    out = _out(spark, "monthly_sales_stream", out_dir)
    C.session(spark)
    run_writer(spark, tables.table_path(base, "record_queue"), tables.table_path(base, "listings"),
               out, max_files_per_trigger=max_files_per_trigger, with_sales=True)
    return latest_monthly_sales(spark, out, tables.table_path(base, "listings"))


def status_counts_windowed(spark, base, out_dir=None, max_files_per_trigger=None):
    out = _out(spark, "status_counts_windowed", out_dir)
    C.session(spark)
    return run_status_counts(spark, tables.table_path(base, "captures"), out, max_files_per_trigger)


def live_workers(spark, base, out_dir=None, max_files_per_trigger=None):
    """Crawler, scraper and writer side by side over everything in the tables; the listings that result."""
    out = _out(spark, "live_workers", out_dir)
    C.session(spark)
    inputs = Tables(*(tables.table_path(base, name) for name in Tables.__dataclass_fields__))
    return run_workers(spark, inputs, out, max_files_per_trigger).read()
