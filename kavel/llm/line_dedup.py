"""Removal of repeated groups of lines, in DataFrame operations only.

Texts are cut into chunks of a few lines where a rolling hash over the hashes of
their lines says so, so a line added or lost moves the borders near it only.
Chunks that stand earlier in the corpus, compared byte by byte, go whole.  A
repeated passage seldom begins and ends at borders, and a short one may hold no
whole chunk: of what the chunks leave, pairs of neighbouring lines are compared by
128 bits of their SHA-256 digests.  A group of two lines or more stands earlier exactly when each of its
pairs does, so no passage is too short, wherever it stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kavel.llm.frames import documents, keyed, plain_id, stored


def computed(**columns: Column) -> Column:
    """The columns as a one-row table function, so that later expressions read them and don't repeat them."""
    return F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items()))))


def line_hashes(texts: DataFrame) -> DataFrame:
    """``(id, lines, pairs)`` of texts with more than one line: a hash of each line, a digest of each neighbouring pair."""
    split = texts.where(F.contains("text", F.lit("\n"))).select("id", computed(lines=F.split("text", "\n", -1)))
    digest = lambda i: F.substring(F.unhex(F.sha2(F.concat_ws("\n", F.get("lines", i), F.get("lines", i + 1)), 256)), 1, 16)
    return split.select("id", F.transform("lines", lambda x: F.xxhash64(x)).alias("lines"),
                        F.transform(F.sequence(F.lit(0), F.size("lines") - 2), digest).alias("pairs"))


def line_chunks(hashed: DataFrame, mean_lines: int) -> DataFrame:
    """``(id, at, size, hash)`` of content-defined chunks; ``at`` counts lines from 0.

    A cyclic hash over the last two lines puts a border behind one line in
    ``mean_lines``.  Each chunk also holds the first line of the next one, so
    every pair of neighbouring lines stands in exactly one chunk.
    """
    last = F.size("lines") - 1
    before, here = (lambda i: F.get("lines", i - 1)), (lambda i: F.get("lines", i))
    turned = lambda h: F.shiftleft(h, 1).bitwiseOR(F.shiftrightunsigned(h, 63))
    border = lambda i: F.pmod(turned(before(i)).bitwiseXOR(here(i)), F.lit(mean_lines)) == 0
    borders = F.filter(F.sequence(F.lit(0), last), lambda i: (i == 0) | (i == last) | border(i))
    cut = hashed.select("id", "lines", computed(borders=borders))
    chunks = F.transform(F.slice("borders", 1, F.size("borders") - 1), lambda at, k: F.struct(
        at.alias("at"), (F.get("borders", k + 1) - at + 1).alias("size")))
    return cut.select("id", "lines", F.inline(chunks)).select(
        "id", "at", "size", F.xxhash64(F.slice("lines", F.col("at") + 1, F.col("size"))).alias("hash"))


def covered_pairs(groups: DataFrame) -> DataFrame:
    """``(id, covered)``: the first lines of all pairs inside the groups, in order."""
    inside = F.sequence("at", F.col("at") + F.col("size") - 2)
    return groups.groupBy("id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(inside)))).alias("covered"))


def later_chunks(texts: DataFrame, chunks: DataFrame) -> DataFrame:
    """``(id, at, size)`` of the chunks whose lines, byte for byte, are those of an earlier one."""
    chunks = stored(chunks, "line_chunks")
    # Written out, so that the joins below shuffle both sides and Spark can split a hot chunk.
    often = stored(chunks.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "repeated_hashes")
    places = chunks.join(often, "hash").groupBy("id").agg(F.collect_set(F.struct("at", "size", "hash")).alias("places"))
    split = texts.join(places, "id").select("id", "places", computed(lines=F.split("text", "\n", -1)))
    found = stored(split.select("id", "lines", F.inline("places")).select("id", "at", "size", "hash", F.array_join(
        F.slice("lines", F.col("at") + 1, F.col("size")), "\n").alias("lines")), "repeated_chunks")
    firsts = stored(found.groupBy("hash", "lines").agg(F.min(F.struct("id", "at")).alias("first")), "first_chunks")
    return stored(found.join(firsts, ["hash", "lines"]).where(F.struct("id", "at") != F.col("first")).select(
        "id", "at", "size"), "later_chunks")


def later_pairs(hashed: DataFrame, chunks: DataFrame) -> DataFrame:
    """``(id, at, size)`` of the pairs of neighbouring lines outside ``chunks`` that stand earlier too.

    A later copy of a chunk holds the first copy of none of its pairs, so the
    others can do without it.
    """
    places = F.sequence(F.lit(0), F.size("pairs") - 1)
    left = hashed.select("id", "pairs").join(covered_pairs(chunks), "id", "left").select("id", "pairs", F.explode(
        F.when(F.col("covered").isNull(), places).otherwise(F.array_except(places, "covered"))).alias("at"))
    pairs = stored(left.select("id", "at", F.get("pairs", F.col("at")).alias("digest")), "line_pairs")
    firsts = stored(pairs.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct("id", "at")).alias(
        "first")).where("n > 1").select("digest", "first"), "first_pairs")
    return pairs.join(firsts, "digest").where(F.struct("id", "at") != F.col("first")).select(
        "id", "at", F.lit(2).alias("size"))


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          mean_lines: int = 4) -> DataFrame:
    """Each text without the groups of two lines or more that stand earlier in the corpus.

    Returns ``doc_id, n_lines, n_removed, kept``.  The first copy, in the
    smallest id and there at the earliest line, stays; a copy may overlap it, so
    of one line many times in a row the first stays.  Lines are judged on the
    input, not on what is left.  They end with a line feed; what stays is joined
    by line feeds.  A single line between others than before is never removed,
    so a text without a line feed stays whole.  ``mean_lines`` sets the size of
    the chunks compared first and has no effect on the result.  A null text
    counts as empty, one empty line.  A null id counts as the smallest id, rows
    repeated with their id are one document, other columns are ignored, and an
    empty table gives an empty result.
    """
    texts = keyed(docs, id_column, text_column)
    hashed = stored(line_hashes(texts), "line_hashes")
    chunks = later_chunks(texts, line_chunks(hashed, mean_lines))
    pairs = later_pairs(hashed, chunks)
    removed = covered_pairs(chunks.union(pairs)).withColumnRenamed("covered", "at")
    split = texts.join(removed, "id", "left").select("id", computed(
        lines=F.split("text", "\n", -1), at=F.coalesce("at", F.array().cast("array<int>"))))
    # Pairs that overlap make one span; where a span ends, the next lines stay up to the start of another one.
    starts = F.filter("at", lambda x, i: (i == 0) | (x - F.get("at", i - 1) > 1))
    ends = F.filter("at", lambda x, i: (i == F.size("at") - 1) | (F.get("at", i + 1) - x > 1))
    gaps = split.select("id", "lines", computed(gaps=F.arrays_zip(
        F.concat(F.array(F.lit(0)), F.transform(ends, lambda x: x + 2)).alias("lo"),
        F.concat(starts, F.array(F.size("lines"))).alias("hi"))))
    left = gaps.select("id", "lines", computed(kept=F.flatten(F.transform("gaps", lambda g: F.slice(
        "lines", g["lo"] + 1, F.greatest(F.lit(0), g["hi"] - g["lo"]))))))
    return left.select(plain_id(), F.size("lines").cast("long").alias("n_lines"),
                       (F.size("lines") - F.size("kept")).cast("long").alias("n_removed"),
                       F.array_join("kept", "\n").alias("kept"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many lines repeat earlier groups of lines, and a digest of the rest."""
    return remove_repeated_lines(documents(spark, folder)).select(
        "doc_id", "n_lines", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
