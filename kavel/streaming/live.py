"""Crawler, scraper and writer running side by side, each fed by the one before.

The crawler turns search pages into link messages.  The scraper reads them and
the link queue, and pairs each link with the fetched pages of its url, whichever
comes first.  The writer loads the scraped records and the record queue.  Every
worker is a streaming query with its own checkpoint and may be stopped and
started again at any time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kavel.operators import discover, extract, load
from kavel.schemas import CAPTURES, LINK_QUEUE, RECORD_QUEUE
from kavel.sources.messages import decode_link_messages, encode_record_messages
from kavel.streaming.common import start, stream_files
from kavel.streaming.crawler import start_crawler
from kavel.streaming.writer import start_writer

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class Tables:
    """Where the input tables of the workers lie."""

    captures: str
    link_queue: str
    record_queue: str
    seen_links: str
    listings: str


def link_messages(spark: SparkSession, tables: Tables, out_dir: str, max_files: int | None) -> DataFrame:
    """``url``, absolute and once each, of all valid links of the queue and of the crawler."""
    queued = stream_files(spark, tables.link_queue, LINK_QUEUE, max_files)
    # A crawler that repeats a batch replaces its files; the new ones hold the same links.
    crawled = spark.readStream.option("recursiveFileLookup", "true").option("ignoreMissingFiles", "true").text(
        f"{out_dir}/crawler/messages").select(F.lit(None).cast("timestamp_ntz").alias("enqueued_at"), "value")
    links = decode_link_messages(queued.select("enqueued_at", "value").unionByName(crawled)).where("valid")
    return links.select(discover.absolute("url").alias("url")).dropDuplicates(["url"])


def scraped_records(captures: DataFrame, links: DataFrame, worker: str) -> DataFrame:
    """Record messages, in the layout of the record queue, of the pages whose url is linked.

    A join of two streams: each side's rows stay in the state store until the
    other side has their url.  Pages wait there as records, which are far smaller.
    """
    records = extract.scrape_records(captures)
    messages = encode_record_messages(records.withColumn("url", F.col("record")["url"]), ("capture_id", "url"))
    return messages.join(links, "url").select(
        F.col("capture_id").alias("msg_id"), F.localtimestamp().alias("enqueued_at"), F.lit(worker).alias("worker"), "value")


def start_link_scraper(spark: SparkSession, tables: Tables, out_dir: str, processing_time: str,
                       max_files: int | None = None, worker: str = "Scraper-live") -> StreamingQuery:
    """Scrape linked pages as links and pages arrive."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    records = scraped_records(stream_files(spark, tables.captures, CAPTURES, max_files),
                              link_messages(spark, tables, out_dir, max_files), worker)
    sink = records.writeStream.format("parquet").option("path", f"{out_dir}/scraper/records").outputMode("append")
    return start(sink, f"{out_dir}/scraper/checkpoint", processing_time)


def starters(spark: SparkSession, tables: Tables, out_dir: str, processing_time: str = "20 seconds",
             max_files: int | None = None) -> dict:
    """A function for each worker, in the order of the flow, that starts it or takes it up where it stopped."""
    for folder in ("crawler/messages", "scraper/records"):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out_dir}/{folder}")
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    return {
        "crawler": partial(start_crawler, spark, tables.captures, spark.read.parquet(tables.listings),
                           spark.read.parquet(tables.seen_links), f"{out_dir}/crawler", processing_time, max_files),
        "scraper": partial(start_link_scraper, spark, tables, out_dir, processing_time, max_files),
        "writer": partial(start_writer, spark, tables.record_queue, tables.listings, f"{out_dir}/writer", processing_time,
                          max_files_per_trigger=max_files, with_sales=False, more_records=f"{out_dir}/scraper/records"),
    }


def run_workers(spark: SparkSession, tables: Tables, out_dir: str, max_files: int | None = None) -> load.ListingsTable:
    """Run all three workers side by side until none has anything left to do; the table that they leave."""
    running = [begin() for begin in starters(spark, tables, out_dir, "1 second", max_files).values()]
    try:
        for query in running:  # a worker is done once those before it are
            query.processAllAvailable()
    finally:
        for query in running:
            query.stop()
    return load.ListingsTable(spark, tables.listings, f"{out_dir}/writer/table")
