"""Insert-only loading of typed listings.

The listings table is a folder of Parquet parts: the stored base plus one
sub-folder per load, ``batch_id=<n>``.  A load writes only ids that are not
stored yet; its sub-folder is overwritten as a whole when the same batch is
replayed, so a retried or restarted load never adds a row twice.

The first valid record per id wins by ``(scraped_at, url, value, msg_id)``.
It is chosen with ``min_by``, which is combined on the map side, so an id
re-queued millions of times costs one small row per partition in the
shuffle rather than one task holding all of its records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kavel import schemas
from kavel.operators.clean import CLEAN_COLUMNS

FIRST_WINS_ORDER = ("scraped_at", "url", "value", "msg_id")

LISTING_VALUE_COLUMNS = [c for c in CLEAN_COLUMNS if c != "msg_id"]

# Ids of loaded rows are negative so they never meet the positive ids of a
# sequence-numbered stored table.  A canonical numeric funda_id of up to 18
# digits maps to -1 - funda_id; any other id hashes into a disjoint range
# below -10**18.
_NUMERIC_SPAN = 10 ** 18
_HASH_SPAN = 8 * 10 ** 18


def assign_listing_ids(rows: DataFrame) -> DataFrame:
    """Add ``id``, a non-null bigint that depends on ``funda_id`` only."""
    fid = F.col("funda_id")
    canonical = fid.rlike("^(0|[1-9][0-9]{0,17})$")
    numeric = F.lit(-1) - fid.try_cast("bigint")
    hashed = F.lit(-_NUMERIC_SPAN - 1) - F.pmod(F.xxhash64(fid), F.lit(_HASH_SPAN))
    return rows.withColumn("id", F.when(canonical, numeric).otherwise(hashed).cast("bigint"))


def first_valid_per_id(valid: DataFrame, order=FIRST_WINS_ORDER) -> DataFrame:
    """The first valid row of every ``funda_id`` by ``order``."""
    others = [c for c in valid.columns if c != "funda_id"]
    pick = F.min_by(F.struct(*others), F.struct(*order)).alias("_row")
    return valid.groupBy("funda_id").agg(pick).select("funda_id", "_row.*")


def insert_new_listings(valid: DataFrame, stored_ids: DataFrame,
                        order=FIRST_WINS_ORDER) -> DataFrame:
    """Rows to append: the first valid row of each id that is not stored.

    ``valid`` are clean records with the ordering columns; ``stored_ids`` has
    the stored ``funda_id`` values.  Returns listing columns with ``id``.
    """
    firsts = first_valid_per_id(valid.select(*LISTING_VALUE_COLUMNS, *[
        c for c in order if c not in LISTING_VALUE_COLUMNS]), order)
    new = firsts.join(stored_ids.select("funda_id"), "funda_id", "left_anti")
    with_id = assign_listing_ids(new)
    return with_id.select("id", *LISTING_VALUE_COLUMNS)


def to_stored(rows: DataFrame) -> DataFrame:
    """Listing rows in the stored layout (``misc_data`` as JSON text)."""
    return rows.select(*[
        F.to_json("misc_data", {"ignoreNullFields": "false"}).alias("misc_data")
        if c == "misc_data" else F.col(c) for c in schemas.LISTING_COLUMNS])


def to_exposed(stored: DataFrame) -> DataFrame:
    """Stored listing rows with ``misc_data`` parsed into a map."""
    return stored.withColumn("misc_data", F.from_json("misc_data", schemas.RAW_MAP)) \
        .select(*schemas.LISTING_COLUMNS)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def next_number(spark: SparkSession, folder: str, name: str) -> int:
    """The next free number ``n`` of the sub-folders ``<name>=<n>``.

    A sub-folder without Spark's success marker is an attempt that broke off;
    its number is given out again and its content replaced.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return 0
    done = [-1]
    for status in fs.listStatus(root):
        key, _, number = status.getPath().getName().partition("=")
        if key == name and number.isdigit() and _exists(spark, f"{folder}/{key}={number}/_SUCCESS"):
            done.append(int(number))
    return max(done) + 1


class ListingsTable:
    """The insert-only listings table: a stored base plus appended loads."""

    def __init__(self, spark: SparkSession, base_path: str, appends_path: str):
        self.spark = spark
        self.base_path = base_path
        self.appends_path = appends_path.rstrip("/")

    def _appends(self) -> DataFrame | None:
        if not _exists(self.spark, self.appends_path):
            return None
        schema = StructType(schemas.LISTINGS.fields + [StructField("batch_id", LongType())])
        return self.spark.read.schema(schema).option("basePath", self.appends_path) \
            .parquet(self.appends_path)

    def read_stored(self, before_batch: int | None = None) -> DataFrame:
        """All rows in the stored layout, optionally only loads before a batch."""
        base = self.spark.read.schema(schemas.LISTINGS).parquet(self.base_path)
        added = self._appends()
        if added is None:
            return base
        if before_batch is not None:
            added = added.where(F.col("batch_id") < before_batch)
        return base.unionByName(added.drop("batch_id"))

    def next_batch(self) -> int:
        return next_number(self.spark, self.appends_path, "batch_id")

    def read(self, before_batch: int | None = None) -> DataFrame:
        return to_exposed(self.read_stored(before_batch))

    def append(self, rows: DataFrame, batch_id: int) -> int:
        """Write ``rows`` as load ``batch_id`` (replacing an earlier attempt)."""
        path = f"{self.appends_path}/batch_id={batch_id}"
        to_stored(rows).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(schemas.LISTINGS).parquet(path).count()


def batch_log_line(spark: SparkSession, batch_id: int, worker: str, outcome: str,
                   n_rows: int) -> DataFrame:
    """One line of the load log."""
    return spark.createDataFrame(
        [(batch_id, worker, outcome, n_rows)],
        "batch_id long, worker string, outcome string, n_rows int",
    ).select("batch_id", "worker", F.localtimestamp().alias("flushed_at"), "outcome", "n_rows")
