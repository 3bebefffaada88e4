"""The writer as a stream: record messages in, new listings appended.

Each micro-batch is cleaned and loaded like the batch writer: the ids it
probes are those of the stored base plus the loads of earlier batches, so
stored rows and earlier batches always win.  The probe reads a table of known
ids (``known_keys``), so a small batch does not scan all listings.  Loads, reject
logs and batch-log lines are written per batch id and replace an earlier attempt
of the same batch, so a restart from the checkpoint never loads a row twice.

The monthly sales view is kept up to date per batch: the counts of the rows
a batch appended are added to the previous snapshot, so a batch costs work
in proportion to its own size, not to the table's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavel import schemas
from kavel.operators import clean, load, reports
from kavel.schemas import RECORD_QUEUE
from kavel.sources.messages import decode_record_messages
from kavel.streaming.common import batch_path, run_to_end, start, stream_files
from kavel.streaming.known_keys import KnownKeys

SALES_SCHEMA = "sell_month date, city string, n bigint"


def load_batch(batch: DataFrame, batch_id: int, table: load.ListingsTable, out_dir: str,
               worker: str) -> int:
    """Clean and insert one micro-batch of queue messages; return rows appended."""
    spark = batch.sparkSession
    typed = clean.typed_records(decode_record_messages(batch))
    staged_path = batch_path(out_dir, "typed", batch_id)
    kept = typed.select(*clean.STAGED_COLUMNS)
    kept.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.schema(kept.schema).parquet(staged_path)
    clean.reject_log(staged).write.mode("overwrite").parquet(batch_path(out_dir, "rejects", batch_id))
    clean.quarantine(staged).write.mode("overwrite").parquet(batch_path(out_dir, "quarantine", batch_id))
    valid = clean.valid_records(staged, ("value",))
    handled = KnownKeys(spark, f"{out_dir}/known_ids",
                        lambda: table.read_stored(before_batch=batch_id).select("funda_id"))
    known = handled.known(valid.select("funda_id"), batch_id)
    new = load.insert_new_listings(valid, known.withColumnRenamed("key", "funda_id"))
    log_path = batch_path(out_dir, "load_log", batch_id)
    try:
        n_rows = table.append(new, batch_id)
        appended = spark.read.schema(schemas.LISTINGS).parquet(f"{table.appends_path}/batch_id={batch_id}")
        handled.add(appended.select("funda_id"), batch_id)
    except Exception:
        load.batch_log_line(spark, batch_id, worker, "failure", 0).write.mode("overwrite").parquet(log_path)
        raise
    load.batch_log_line(spark, batch_id, worker, "success", n_rows).write.mode("overwrite").parquet(log_path)
    return n_rows


def update_monthly_sales(spark: SparkSession, batch_id: int, table: load.ListingsTable,
                         out_dir: str) -> None:
    """Snapshot ``batch_id`` of the monthly sales counts after that batch's load."""
    before = batch_path(out_dir, "monthly_sales", batch_id - 1)
    if load._exists(spark, f"{before}/_SUCCESS"):
        previous = spark.read.schema(SALES_SCHEMA).parquet(before)
    else:
        previous = reports.monthly_sales(reports.market_periods(table.read_stored(before_batch=batch_id)))
    added_path = f"{table.appends_path}/batch_id={batch_id}"
    added = spark.read.schema(schemas.LISTINGS).parquet(added_path)
    delta = reports.monthly_sales(reports.market_periods(added))
    snapshot = previous.unionByName(delta).groupBy("sell_month", "city").agg(
        F.sum("n").cast("bigint").alias("n"))
    snapshot.write.mode("overwrite").parquet(batch_path(out_dir, "monthly_sales", batch_id))


def _writer(spark, queue_path, table, out_dir, worker, max_files_per_trigger, with_sales, more_records=None):
    source = stream_files(spark, queue_path, RECORD_QUEUE, max_files_per_trigger)
    if more_records:
        source = source.unionByName(stream_files(spark, more_records, RECORD_QUEUE, max_files_per_trigger))

    def each(batch: DataFrame, batch_id: int) -> None:
        load_batch(batch, batch_id, table, out_dir, worker)
        if with_sales:
            update_monthly_sales(spark, batch_id, table, out_dir)

    return source.writeStream.foreachBatch(each)


def run_writer(spark: SparkSession, queue_path: str, listings_path: str, out_dir: str,
               worker: str = "Writer-stream", max_files_per_trigger: int | None = None,
               with_sales: bool = False) -> load.ListingsTable:
    """Run the writer stream over everything at ``queue_path``."""
    table = load.ListingsTable(spark, listings_path, f"{out_dir}/table")
    writer = _writer(spark, queue_path, table, out_dir, worker, max_files_per_trigger, with_sales)
    run_to_end(writer, f"{out_dir}/checkpoint")
    return table


def start_writer(spark: SparkSession, queue_path: str, listings_path: str, out_dir: str,
                 processing_time: str = "20 seconds", worker: str = "Writer-stream",
                 max_files_per_trigger: int | None = None, with_sales: bool = True,
                 more_records: str | None = None):
    """Start the writer as a continuous query, one micro-batch per ``processing_time``.

    ``more_records`` names a folder of record messages, in the layout of the
    queue, that is read besides it.

    Returns the running ``StreamingQuery``; the table, reject log, batch log
    and monthly sales snapshots are read from ``out_dir`` while it runs.
    """
    table = load.ListingsTable(spark, listings_path, f"{out_dir}/table")
    writer = _writer(spark, queue_path, table, out_dir, worker, max_files_per_trigger, with_sales, more_records)
    return start(writer, f"{out_dir}/checkpoint", processing_time)


def latest_monthly_sales(spark: SparkSession, out_dir: str, base_path: str | None = None) -> DataFrame:
    """The counts after the last load; before any, those of the stored table at ``base_path``."""
    last = load.next_number(spark, f"{out_dir}/monthly_sales", "batch_id") - 1
    if last >= 0:
        return spark.read.schema(SALES_SCHEMA).parquet(batch_path(out_dir, "monthly_sales", last))
    if base_path is None:
        return spark.createDataFrame([], SALES_SCHEMA)
    return reports.monthly_sales(reports.market_periods(spark.read.schema(schemas.LISTINGS).parquet(base_path)))
