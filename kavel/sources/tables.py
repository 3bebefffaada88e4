"""Table scans with explicit schemas.

A table lives at ``<base>/<name>.parquet`` (a file or a folder of parts).
Every read names its schema, so nothing is inferred and column pruning and
filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavel import schemas
from kavel.schemas import RAW_MAP


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``base`` with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(base, name))


def read_captures(spark: SparkSession, base: str, quarantine_dir: str | None = None) -> DataFrame:
    """All page captures with an ``ok`` flag.

    ``ok`` is true when the page has HTML and its kind is ``search`` or
    ``detail``, the only pages extraction can use.  Rows that are not ok are
    kept in the result and, when ``quarantine_dir`` is given, also written
    there as Parquet so that they can be inspected.
    """
    caps = read_table(spark, base, "captures")
    flagged = caps.withColumn(
        "ok", F.col("html").isNotNull() & F.col("kind").isin("search", "detail"))
    if quarantine_dir:
        flagged.where(~F.col("ok")).write.mode("overwrite").parquet(quarantine_dir)
    return flagged


def parse_misc(col: str = "misc_data"):
    """The stored JSON text of leftover labels as a string map."""
    return F.from_json(F.col(col), RAW_MAP)


def read_listings(spark: SparkSession, base: str) -> DataFrame:
    """The stored listings with ``misc_data`` parsed into a map."""
    stored = read_table(spark, base, "listings")
    return stored.withColumn("misc_data", parse_misc())
