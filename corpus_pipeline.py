"""From raw documents to clean, encoded training texts.

Each stage takes the documents that the one before kept.  ``run`` writes every
stage to the shared work folder and reads it again, so a failure costs one
stage at most.

Stages tell rows apart by a number of their own, not by ``doc_id``: rows that
share an id, or have none, are judged one by one.  A null text counts as empty,
and an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavel.llm import decontamination, exact_dedup, language_id, sentencepieces, simhash_dedup
from kavel.llm.frames import documents, stored
from kavel.session import configure, new_work_dir

#: Numbers the rows of a stage.
ROW = "row_number_of_stage"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row that follows their order.

    The documents of a stage lie in files, which every step reads in the same
    pieces, so a row has the same number in all of them.
    """
    configure(docs.sparkSession)
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """The numbered ``rows`` that are not among the ``doc_id`` of ``gone``, as documents."""
    gone = gone.select(F.col("doc_id").alias(ROW)).distinct()
    return rows.join(gone, ROW, "left_anti").drop(ROW)


def in_a_language(spark: SparkSession, docs: DataFrame, folder: str, keep: set[str] | None = None) -> DataFrame:
    """Documents in some language, or in one of those in ``keep``; texts without letters go.

    Those without a ``lang`` get the one found.  Where no document is labelled
    there is no language to learn, and every text with a letter stays.
    """
    rows = numbered(docs)
    model = language_id.learn(rows, id_column=ROW)
    if not model.languages:
        return rows.where(rows["text"].rlike(r"\p{L}")).drop(ROW)
    found = language_id.identify(rows, model, id_column=ROW).select(F.col("doc_id").alias(ROW), "lang_pred")
    wanted = F.col("lang_pred").isin(*keep) if keep else F.col("lang_pred") != language_id.UNKNOWN
    return rows.join(found.where(wanted), ROW).withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, the first one."""
    rows = numbered(docs)
    index = exact_dedup.DigestIndex(spark, new_work_dir(spark, "digest_index"), rows.count())
    return without(rows, exact_dedup.deduplicate(rows, index, id_column=ROW).where(~F.col("kept")))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the first one, of each group of near-duplicates."""
    rows = numbered(docs)
    found = simhash_dedup.near_duplicates(rows, shingle=3, max_bits=2, id_column=ROW)
    return without(rows, found.where(F.col("doc_id") != F.col("component_id")))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the ``benchmark`` table of ``folder``."""
    rows = numbered(docs)
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return without(rows, decontamination.find_passages(rows, benchmark, id_column=ROW))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document with their places in its text, and the text they decode to."""
    configure(spark)
    model = sentencepieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return sentencepieces.decode(sentencepieces.encode(docs, model), model)


STAGES = [
    ("language", in_a_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("pieces", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of ``folder`` after all stages."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
