"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest.  New texts are
reduced to one row per digest before they meet it; a sort-merge anti-join,
for which the index needs no shuffle, finds the digests it lacks, and these
are appended.  A later load into the same index drops what earlier ones kept.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavel.llm.frames import documents, keyed, plain_id, stored
from kavel.session import new_work_dir


#: A bucket of the index is written and joined by one task.
TEXTS_PER_BUCKET, FEWEST_BUCKETS = 1_000_000, 16


class DigestIndex:
    """The digests of all texts kept so far, with the id that each was kept under.

    ``path`` is a shared folder.  A new index gets a bucket for about every
    ``TEXTS_PER_BUCKET`` of the texts ``expected`` in it.  The name of the folder
    within ``path`` tells the number, so an index opened again keeps its own.
    """

    def __init__(self, spark: SparkSession, path: str, expected: int = 0):
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        files = folder(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found = files.globStatus(folder(f"{path}/buckets=*"))
        self.buckets = int(found[0].getPath().getName().removeprefix("buckets=")) if found else max(
            FEWEST_BUCKETS, -(-expected // TEXTS_PER_BUCKET))
        self.spark, self.path = spark, f"{path}/buckets={self.buckets}"
        files.mkdirs(folder(self.path))
        self.table = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{self.path}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, firsts: DataFrame) -> None:
        """Add the ``(digest, keep_id)`` rows whose digest is new."""
        fresh = firsts.select("digest", "keep_id").hint("merge").join(
            self.read().hint("merge"), "digest", "left_anti")
        (fresh.repartition(self.buckets, "digest").write.format("parquet").mode("append")
         .bucketBy(self.buckets, "digest").sortBy("digest").option("path", self.path).saveAsTable(self.table))


def text_digest(text):
    """SHA-256 of a text with each run of ASCII white space read as one space."""
    return F.unhex(F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "), 256))


def deduplicate(docs: DataFrame, index: DigestIndex, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """For each document, the id under which its text is kept; new texts enter the index.

    Returns ``doc_id, keep_id, group_size, kept, digest``.  Of equal texts in
    ``docs`` the smallest id stays, unless the index already holds the text
    from an earlier load; then that load's id stays and every new copy goes.
    ``group_size`` counts the equal texts in ``docs``.  Null texts count as
    empty ones, and a null id as the smallest id.  Rows repeated with their id
    share one verdict.  Other columns are ignored, whatever their names, and an
    empty table gives an empty result and leaves the index as it was.
    """
    digests = stored(keyed(docs, id_column, text_column).select("id", text_digest(F.col("text")).alias("digest")),
                     "digests")
    groups = stored(digests.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size")),
                    "digest_groups")
    index.append(groups)
    # Written out, so that the join below shuffles both sides and Spark can split a hot digest.
    verdicts = stored(groups.drop("keep_id").join(index.read(), "digest"), "digest_verdicts")
    return digests.join(verdicts, "digest").select(
        plain_id(), plain_id("keep_id", "keep_id"), "group_size",
        (F.col("id") == F.col("keep_id")).alias("kept"), "digest")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays, from an index that starts empty."""
    docs = documents(spark, folder)
    verdicts = deduplicate(docs, DigestIndex(spark, new_work_dir(spark, "digest_index"), docs.count()))
    return verdicts.select("doc_id", "keep_id", "group_size", "kept",
                           F.lower(F.hex("digest")).alias("text_sha256"))
