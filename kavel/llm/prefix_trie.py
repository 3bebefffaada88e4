"""The prefix trie of conversations, with totals for every subtree.

Conversations that begin with the same turns share trie nodes, one for each
depth.  The totals tell how much text could be stored, encoded or trained on
once instead of once for each conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kavel.llm.contraction import subtree_sums
from kavel.llm.frames import stored
from kavel.session import configure

#: Ids are joined to texts in groups of neighbours that span so many numbers.
ID_BLOCK = 4096
WORD = r"[^\x20\x09-\x0D]+"


def running(rows: DataFrame, total: Callable[[Column], Column], join: Callable[[Column, Column], Column],
            **values: Column) -> DataFrame:
    """``rows`` with running totals of ``values`` within each ``conv``, in ``order``.

    ``part`` cuts a long conversation in pieces that are summed side by side;
    what lies before a piece is added from one row for each piece.
    """
    rows = rows.select("*", *(c.alias(f"_{name}") for name, c in values.items()))
    so_far = Window.partitionBy("conv", "part").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy("conv", "part").agg(*(total(F.col(f"_{v}")).alias(v) for v in values))
    before = pieces.select("conv", "part", *(total(F.col(v)).over(earlier).alias(f"before_{v}") for v in values))
    before = before.where(F.col(f"before_{next(iter(values))}").isNotNull())
    summed = rows.select("*", *(total(F.col(f"_{v}")).over(so_far).alias(v) for v in values))
    return summed.join(before, ["conv", "part"], "left").select(
        *(c for c in rows.columns if c[1:] not in values),
        *(join(F.col(v), F.coalesce(f"before_{v}", F.lit(0))).alias(v) for v in values))


def prefixes(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """``(conv, depth, a, b, last_a, last_b, words)`` of every turn.

    ``a`` and ``b`` are a 128-bit key of the turns up to this one, ``last_a``
    and ``last_b`` that of this turn alone at its depth: without it, the key is
    that of the parent.
    """
    rows = turns.where(turns[conv].isNotNull()).select(
        turns[conv].cast("long").alias("conv"), turns[turn].alias("turn"),
        *(F.coalesce(turns[c], F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))))
    # Ranges of turns, so that a conversation of any length is spread over tasks.
    ordered = rows.repartitionByRange("conv", "turn", "role").sortWithinPartitions("conv", "turn", "role", "text")
    narrow = stored(ordered.select(
        "conv", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("order"),
        F.xxhash64("role", "text").alias("h"), F.xxhash64("text", F.lit(1), "role").alias("g"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words")), "turns")
    numbered = running(narrow, F.sum, lambda x, y: x + y, depth=F.lit(1).cast("long"))
    keyed = numbered.select("*", F.xxhash64("depth", "h").alias("last_a"), F.xxhash64("g", "depth").alias("last_b"))
    found = running(keyed, F.bit_xor, lambda x, y: x.bitwiseXOR(y), a=F.col("last_a"), b=F.col("last_b"))
    return found.select("conv", "depth", "a", "b", "last_a", "last_b", "words")


def id_digests(ends: DataFrame) -> DataFrame:
    """``(a, b, ends_sha256)``: SHA-256 of the ids ``conv`` of each key, in order and joined by commas.

    Neighbouring ids are joined first; a task reads these texts one after the
    other and holds none of them, however many ids a key has.
    """
    blocks = ends.groupBy("a", "b", F.floor(F.col("conv") / ID_BLOCK).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
    schema = pa.schema({"a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()})

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            rows = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == key:
                    state.update(b"," + ids.encode())
                    continue
                if key:
                    rows.append((*key, state.hexdigest()))
                key, state = (a, b), hashlib.sha256(ids.encode())
            yield pa.record_batch([pa.array(c) for c in zip(*rows)] or [[], [], []], schema=schema) if rows else (
                pa.RecordBatch.from_pylist([], schema))
        if key:
            yield pa.record_batch([[key[0]], [key[1]], [state.hexdigest()]], schema=schema)

    return blocks.repartition("a", "b").sortWithinPartitions("a", "b", "block").select("a", "b", "ids").mapInArrow(
        digest, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_column: str = "conv_id",
                turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row for each different beginning of conversations, the empty one at the root included.

    Returns ``conv_id``, the smallest conversation that begins so; ``depth`` in
    turns; ``parent_conv_id``; ``n_convs`` that begin so; ``n_children``;
    ``n_leaves`` and ``saved_tokens`` of the subtree, the words that need not be
    repeated when each node's last text is stored once; and ``ends_sha256``, a
    digest of the ids of the conversations that end there.

    Turns go by their number, null first, and equal numbers by role and text;
    each row is a turn, repeated ones too.  A null role or text is empty.  Rows
    without a conversation id are left out and other columns ignored.
    ``conversations`` names all ids in a column ``conv_column``, so that those
    without turns count too; by default they are those of ``turns``.  Without
    any conversation the result is empty.
    """
    configure(turns.sparkSession)
    found = stored(prefixes(turns, conv_column, turn_column, role_column, text_column), "conversation_prefixes")
    ids = found.select("conv") if conversations is None else conversations.where(
        F.col(conv_column).isNotNull()).select(F.col(conv_column).cast("long").alias("conv")).union(found.select("conv"))
    last = found.groupBy("conv").agg(F.max(F.struct("depth", "a", "b")).alias("last"))
    ends = stored(ids.distinct().join(last, "conv", "left").select(
        "conv", *(F.coalesce(f"last.{c}", F.lit(0)).alias(c) for c in ("a", "b"))), "conversation_ends")

    root = ends.groupBy().agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), *(F.lit(0).cast("long").alias(c) for c in ("a", "b", "up_a", "up_b")),
        "conv", "n_convs", F.lit(0).cast("long").alias("words"))
    shared = found.groupBy("depth", "a", "b").agg(
        F.min(F.col("a").bitwiseXOR(F.col("last_a"))).alias("up_a"),
        F.min(F.col("b").bitwiseXOR(F.col("last_b"))).alias("up_b"),
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.min("words").alias("words"))
    keyed = stored(root.union(shared), "trie_keys")

    above = keyed.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                         F.col("conv").alias("parent_conv"))
    linked = keyed.join(above, ["depth", "up_a", "up_b"], "left").select(
        F.struct("conv", "depth").alias("node"),
        F.when(F.col("depth") > 0, F.struct(F.col("parent_conv").alias("conv"), (F.col("depth") - 1).alias("depth"))
               ).alias("parent"), "depth", "a", "b", "n_convs", "words")
    children = linked.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(linked.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))),
                   "trie_nodes")
    totals = subtree_sums(nodes.select(
        "node", "parent", "depth", "n_children", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    nobody = hashlib.sha256().hexdigest()
    return nodes.join(totals, "node").join(id_digests(ends), ["a", "b"], "left").select(
        F.col("node.conv").alias("conv_id"), "depth", F.col("parent.conv").alias("parent_conv_id"), "n_convs",
        "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256"))
