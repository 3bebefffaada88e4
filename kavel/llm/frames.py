"""Shared steps of the corpus operators: document keys, work tables, batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavel.session import configure, new_work_dir

#: Stands for a null document id inside the operators; it sorts before all ids.
NO_ID = -(2 ** 63)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a table folder."""
    return configure(spark).read.parquet(f"{folder}/documents.parquet")


def keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Only ``id`` and ``text``: a null id counts as the smallest one, a null text as empty."""
    return docs.select(F.coalesce(docs[id_column].cast("long"), F.lit(NO_ID)).alias("id"),
                       F.coalesce(docs[text_column], F.lit("")).alias("text"))


def plain_id(name: str = "doc_id", column: str = "id"):
    """The id column as it was given, null where it was null."""
    return F.nullif(F.col(column), F.lit(NO_ID)).alias(name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared work folder and read back."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` takes about ``limit`` bytes at most.

    A batch of one row may be larger: texts are never cut here.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).fill_null(0).to_pylist()
        start = size = 0
        for i, n in enumerate(sizes):
            if size and size + n > limit:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if start < batch.num_rows:
            yield batch.slice(start)
