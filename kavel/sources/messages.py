"""Codecs of the two message queues and the text-folder sink.

Link messages are JSON objects ``{sender, url, area}``; record messages are
flat JSON objects whose values are strings or null.  Both are stored one
message per line in text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from kavel.schemas import RAW_MAP


#: Stands behind a message while it is decoded.
END_MARK = "end of message"


def _string_member(doc, name: str):
    """Member ``name`` of a parsed JSON document, kept only if a JSON string."""
    member = F.variant_get(doc, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(member) == "STRING",
                  F.try_variant_get(doc, f"$.{name}", "string")).alias(name)


def decode_link_messages(links: DataFrame) -> DataFrame:
    """Decode ``value`` into ``sender``, ``url``, ``area``.

    Members that are absent, null or not JSON strings become null; text is
    kept exactly.  ``valid`` says the value is a JSON object with a url.
    Every input row is kept, repeated rows included.
    """
    doc = F.try_parse_json("value")
    parsed = links.select("enqueued_at", "value", doc.alias("_doc"))
    is_object = F.coalesce(F.schema_of_variant("_doc").startswith("OBJECT"), F.lit(False)) \
        & json_object("value").isNotNull()
    out = parsed.select(
        "enqueued_at", "value",
        _string_member(F.col("_doc"), "sender"),
        _string_member(F.col("_doc"), "url"),
        _string_member(F.col("_doc"), "area"),
        is_object.alias("_obj"),
    )
    return settled(out.withColumn("valid", F.col("_obj") & F.col("url").isNotNull()).drop("_obj"))


def decode_record_messages(queue: DataFrame) -> DataFrame:
    """Decode each record message into an open-schema string map.

    JSON null values are kept as null map values and absent keys stay
    absent; a value that is not a JSON object gives a null ``record``.
    Later filters on ``record`` read the decoded map instead of decoding the
    message a second time inside the filter.
    """
    decoded = queue.select(
        "msg_id", "enqueued_at", "worker", "value",
        json_object("value").alias("record"),
    )
    return settled(decoded)


def json_object(column: str):
    """The one JSON object that a text holds, as a string map, else null.

    Read as the first of two elements of an array, the second one an end mark:
    text after the object, which a JSON reader would ignore, then hides the mark
    or adds an element.  Single quotes are not accepted.
    """
    whole = F.from_json(F.concat(F.lit("["), F.col(column), F.lit(f',{{"{END_MARK}":null}}]')), ArrayType(RAW_MAP),
                        {"allowSingleQuotes": "false"})
    marked = F.map_contains_key(F.get(whole, 1), END_MARK)
    return F.when((F.size(whole) == 2) & marked, F.get(whole, 0))


def settled(df: DataFrame) -> DataFrame:
    """``df`` with its columns computed before any later filter is applied.

    Catalyst pushes a filter below the projections it reads and inlines
    their expressions into the condition, which would evaluate a costly
    expression (a JSON decode, a full parse) once in the filter and again in
    the projection.  Passing each row through a one-element ``inline`` ends
    the pushdown here, so the filter reads the finished columns.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def encode_link_messages(links: DataFrame) -> DataFrame:
    """``url`` and the JSON link message ``{sender, url, area}``."""
    return links.select(
        "url",
        F.to_json(F.struct("sender", "url", "area"), {"ignoreNullFields": "false"}).alias("value"),
    )


def encode_record_messages(records: DataFrame, keys: tuple[str, ...] = ("capture_id",)) -> DataFrame:
    """One JSON object per record map, null values written as JSON null."""
    return records.select(*keys, F.to_json("record", {"ignoreNullFields": "false"}).alias("value"))


def read_text_messages(spark: SparkSession, path: str) -> DataFrame:
    """``value`` and ``enqueued_at`` (when its file was written) of the messages below ``path``."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    return lines.select("value", F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("enqueued_at"))


def read_link_messages(spark: SparkSession, path: str) -> DataFrame:
    """A folder of link messages in the layout of the link queue."""
    return read_text_messages(spark, path).select("enqueued_at", "value")


def read_record_messages(spark: SparkSession, path: str, worker: str) -> DataFrame:
    """A folder of record messages in the layout of the record queue; a hash of the text is its id."""
    return read_text_messages(spark, path).select(
        F.xxhash64("value").alias("msg_id"), "enqueued_at", F.lit(worker).alias("worker"), "value")


def write_text_messages(messages: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the ``value`` column as text files, one message per line."""
    messages.select("value").write.mode(mode).text(path)


__all__ = [
    "decode_link_messages", "decode_record_messages",
    "encode_link_messages", "encode_record_messages", "write_text_messages",
    "read_link_messages", "read_record_messages",
]
