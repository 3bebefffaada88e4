"""The scraper as a stateless stream: detail pages in, raw records out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from kavel.operators.extract import scrape_records
from kavel.schemas import CAPTURES, RAW_MAP
from kavel.streaming.common import run_to_end, start, stream_files

RECORD_ROW = StructType([StructField("capture_id", LongType()),
                         StructField("funda_id", StringType()),
                         StructField("record", RAW_MAP)])


def scrape_stream(captures: DataFrame) -> DataFrame:
    """Records of arriving detail pages (same rows as the batch scraper)."""
    return scrape_records(captures)


def _sink(spark: SparkSession, captures_path: str, out_dir: str, max_files_per_trigger: int | None):
    records = scrape_stream(stream_files(spark, captures_path, CAPTURES, max_files_per_trigger))
    return records.writeStream.format("json").option("ignoreNullFields", "false") \
        .option("path", f"{out_dir}/records").outputMode("append")


def start_scraper(spark: SparkSession, captures_path: str, out_dir: str, processing_time: str = "20 seconds",
                  max_files_per_trigger: int | None = None):
    """Scrape pages as they arrive, until the returned query is stopped."""
    return start(_sink(spark, captures_path, out_dir, max_files_per_trigger), f"{out_dir}/checkpoint", processing_time)


def run_scraper(spark: SparkSession, captures_path: str, out_dir: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the scraper stream over everything at ``captures_path``.

    Records are appended as JSON lines (nulls kept) through the file sink,
    whose commit log makes each batch land exactly once, also across a
    restart from ``<out_dir>/checkpoint``.  Returns the records written.
    """
    run_to_end(_sink(spark, captures_path, out_dir, max_files_per_trigger), f"{out_dir}/checkpoint")
    return spark.read.schema(RECORD_ROW).json(f"{out_dir}/records")
