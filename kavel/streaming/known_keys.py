"""The keys that a stream has handled, as a Parquet table partitioned by a hash of the key.

A micro-batch reads only the partitions that its own keys fall into.  Rows carry
the number of the batch that added them, and a batch looks at earlier ones only,
so one that is replayed after a restart gives the same result again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A new table has one partition for about this many keys.
KEYS_PER_BUCKET = 2_000_000
SCHEMA = "key string, batch_id long, bucket int"


class KnownKeys:
    """The table below ``root``, begun with the keys of ``base()`` (one string column) if there is none."""

    def __init__(self, spark: SparkSession, root: str, base: Callable[[], DataFrame]):
        self.spark = spark
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/buckets=*/_SUCCESS")
        fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found = [status.getPath().getParent().getName() for status in fs.globStatus(marker) or []]
        if found:
            self.buckets = int(found[0].removeprefix("buckets="))
            self.path = f"{root}/{found[0]}"
            return
        keys = base().toDF("key").where(F.col("key").isNotNull())
        self.buckets = max(1, -(-keys.count() // KEYS_PER_BUCKET))
        self.path = f"{root}/buckets={self.buckets}"
        self._write(keys, -1, "overwrite")

    def _keyed(self, keys: DataFrame) -> DataFrame:
        return keys.select("key", F.pmod(F.xxhash64("key"), F.lit(self.buckets)).cast("int").alias("bucket"))

    def _write(self, keys: DataFrame, batch_id: int, mode: str) -> None:
        self._keyed(keys).withColumn("batch_id", F.lit(batch_id).cast("long")).repartition("bucket").write.mode(
            mode).partitionBy("bucket").parquet(self.path)

    def known(self, keys: DataFrame, batch_id: int) -> DataFrame:
        """Those keys, as ``key``, that were there before ``batch_id`` and share a partition with ``keys``."""
        wanted = [r["bucket"] for r in self._keyed(keys.toDF("key")).select("bucket").distinct().collect()]
        table = self.spark.read.schema(SCHEMA).parquet(self.path)
        return table.where(F.col("bucket").isin(wanted) & (F.col("batch_id") < batch_id)).select("key")

    def add(self, keys: DataFrame, batch_id: int) -> None:
        self._write(keys.toDF("key"), batch_id, "append")
