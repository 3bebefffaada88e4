"""Hourly HTTP status counts per worker as an event-time stream.

Late fetches are counted in their own hour and never dropped, so the
aggregation runs without a watermark: its state holds one counter per
(hour, worker, code), which grows with time and workers, not with rows.
Updated counters are written per batch; the final count of a key is its
value in the latest batch that updated it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kavel.operators.health import COUNTED_STATUSES
from kavel.schemas import CAPTURES
from kavel.streaming.common import batch_path, read_batches, run_to_end, stream_files

COUNTS_SCHEMA = "window_start timestamp_ntz, worker string, code int, n bigint"


def hourly_status_counts(captures: DataFrame) -> DataFrame:
    counted = captures.where(F.col("status").isin(COUNTED_STATUSES))
    agg = counted.groupBy(F.window("fetched_at", "1 hour").alias("w"), "worker",
                          F.col("status").alias("code")).agg(F.count(F.lit(1)).alias("n"))
    return agg.select(F.col("w.start").alias("window_start"), "worker", "code", "n")


def run_status_counts(spark: SparkSession, captures_path: str, out_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    source = stream_files(spark, captures_path, CAPTURES, max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(out_dir, "updates", batch_id))

    writer = hourly_status_counts(source).writeStream.outputMode("update").foreachBatch(each)
    run_to_end(writer, f"{out_dir}/checkpoint")
    return final_counts(spark, out_dir)


def final_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    updates = read_batches(spark, out_dir, "updates", StructType.fromDDL(COUNTS_SCHEMA))
    if updates is None:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    latest = updates.groupBy("window_start", "worker", "code").agg(
        F.max_by("n", "batch_id").alias("n"))
    return latest
