"""Stream sources and the per-batch folder layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def stream_files(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming scan of the Parquet files at ``path`` (a folder or one file).

    A single file is read as the one matching file of its folder, so files
    arriving later under other names in that folder are not picked up.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def batch_path(root: str, name: str, batch_id: int) -> str:
    return f"{root}/{name}/batch_id={batch_id}"


def read_batches(spark: SparkSession, root: str, name: str, schema: StructType,
                 before_batch: int | None = None) -> DataFrame | None:
    """All per-batch parts of ``name`` (optionally only earlier batches)."""
    from kavel.operators.load import _exists
    path = f"{root}/{name}"
    if not _exists(spark, path):
        return None
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    df = spark.read.schema(full).option("basePath", path).parquet(path)
    if before_batch is not None:
        df = df.where(F.col("batch_id") < before_batch)
    return df


def start(writer, checkpoint: str, processing_time: str | None = None):
    """Start ``writer`` continuously (a micro-batch every ``processing_time``)."""
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.option("checkpointLocation", checkpoint).start()


def run_to_end(writer, checkpoint: str):
    """Start ``writer`` with ``availableNow`` and wait until it has read everything."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
