"""The crawler as a stream: search pages in, new link messages out.

The seen state is unbounded (a link is never re-emitted), so it is kept on
disk rather than in memory: a table (``known_keys``) of the stored listings' urls
and the seen set as they are when the stream first starts, and of the links that
it emits.  Batch ``n`` probes what batches before ``n`` left; a replay after a
restart overwrites its own folders and so emits exactly the same links again,
never twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavel.operators import discover, extract
from kavel.schemas import CAPTURES
from kavel.sources.messages import encode_link_messages
from kavel.streaming.common import batch_path, read_batches, run_to_end, start, stream_files
from kavel.streaming.known_keys import KnownKeys

EMITTED = "emitted"


def _emitted_schema():
    from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType
    return StructType([StructField("url", StringType()), StructField("sender", StringType()),
                       StructField("area", StringType()),
                       StructField("first_capture_id", LongType()),
                       StructField("first_seen_at", TimestampNTZType())])


def frontier_batch(pages: DataFrame, batch_id: int, listings: DataFrame, seen: DataFrame,
                   out_dir: str) -> None:
    """Emit the new links of one micro-batch of captures."""
    spark = pages.sparkSession
    links = extract.page_detail_links(
        pages.select("capture_id", "kind", "fetched_at", "worker", "area", "html"),
        keep=("capture_id", "fetched_at", "worker", "area"))
    found_path = batch_path(out_dir, "found", batch_id)
    firsts = discover.first_carrier(links)
    firsts.write.mode("overwrite").parquet(found_path)  # the pages are read once
    found = spark.read.schema(firsts.schema).parquet(found_path)

    def known_before() -> DataFrame:
        urls = listings.select("url").unionByName(seen.select("url"))
        earlier = read_batches(spark, out_dir, EMITTED, _emitted_schema(), before_batch=batch_id)
        return urls if earlier is None else urls.unionByName(earlier.select("url"))

    handled = KnownKeys(spark, f"{out_dir}/known_urls", known_before)
    # Listings are stored under absolute urls, links are seen as relative ones.
    asked = found.select("href").union(found.select(discover.absolute("href")))
    known = handled.known(asked, batch_id).withColumnRenamed("key", "url")
    rows = discover.frontier(found, known, known)
    path = batch_path(out_dir, EMITTED, batch_id)
    rows.write.mode("overwrite").parquet(path)
    emitted = spark.read.schema(_emitted_schema()).parquet(path)
    encode_link_messages(emitted).select("value").write.mode("overwrite") \
        .text(batch_path(out_dir, "messages", batch_id))
    emitted.select("url").write.mode("overwrite").parquet(batch_path(out_dir, "seen_appended", batch_id))
    handled.add(emitted.select("url"), batch_id)


def _crawler(spark, captures_path, listings, seen, out_dir, max_files_per_trigger):
    source = stream_files(spark, captures_path, CAPTURES, max_files_per_trigger)
    pages = source.where((F.col("kind") == "search") & F.col("html").isNotNull())
    return pages.writeStream.foreachBatch(
        lambda df, bid: frontier_batch(df, bid, listings, seen, out_dir))


def start_crawler(spark: SparkSession, captures_path: str, listings: DataFrame, seen: DataFrame,
                  out_dir: str, processing_time: str = "1 minute",
                  max_files_per_trigger: int | None = None):
    """Start the crawler as a continuous query; returns the ``StreamingQuery``."""
    writer = _crawler(spark, captures_path, listings, seen, out_dir, max_files_per_trigger)
    return start(writer, f"{out_dir}/checkpoint", processing_time)


def run_crawler(spark: SparkSession, captures_path: str, listings: DataFrame, seen: DataFrame,
                out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the crawler stream over everything at ``captures_path``; return all emitted links."""
    writer = _crawler(spark, captures_path, listings, seen, out_dir, max_files_per_trigger)
    run_to_end(writer, f"{out_dir}/checkpoint")
    emitted = read_batches(spark, out_dir, EMITTED, _emitted_schema())
    if emitted is None:
        return spark.createDataFrame([], _emitted_schema())
    return emitted.drop("batch_id")
