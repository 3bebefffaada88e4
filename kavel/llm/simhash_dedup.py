"""Near-duplicates by SimHash, found with a self-join of binary tries.

A fingerprint has 64 bits: one bit is set when more than half of the hashes of
a text's word shingles have it.  Fingerprints that differ in at most ``d``
bits are linked.

Fingerprints are the leaves of a binary trie.  Walking it in pairs of nodes,
from the root paired with itself, adds one differing bit whenever the two
sides part, and a pair over the budget of ``d`` bits is dropped with all that
lies below.  To share the work, the bits are cut into ``d + 1`` blocks.  Two
linked fingerprints agree on one block at least, so there is one trie for each
block, with that block's bits first, and only node pairs that have no
differing bit within it are followed.  Each such node is a group of its own;
a hash of the block brings it to one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavel.llm.components import smallest_reachable
from kavel.llm.frames import documents, keyed, plain_id, stored, text_slices

BITS = 64
#: Node pairs that are followed at a time.
FRONT = 1 << 18


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles, letters A-Z in lower case; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    data, ends = b" ".join(words), np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    last = ends[min(shingle, len(words)) - 1:] - 1
    first = np.concatenate(([0], ends))[:len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], 42) for a, b in zip(first.tolist(), last.tolist())),
                         np.uint64, len(last))
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype(">u8")
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``(id, print)`` of ``(id, text)`` rows; ``print`` holds the 64 bits as a signed long."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 8 << 20):
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column("text").cast(pa.binary())),
                                 np.uint64, batch.num_rows)
            yield pa.record_batch({"id": batch.column("id"), "print": prints.view(np.int64)})

    return docs.mapInArrow(each, "id long, print long")


def _rotated(values: np.ndarray, by: int) -> np.ndarray:
    return values if not by else (values << np.uint64(by)) | (values >> np.uint64(BITS - by))


def trie_pairs(values: np.ndarray, width: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of distinct sorted ``values`` that agree on the first ``width`` bits and differ in ``budget`` at most.

    A trie node is the range of values with its prefix; nodes are walked in
    pairs, all pairs of a level at once.
    """
    heads = values >> np.uint64(BITS - width)
    starts = np.flatnonzero(np.concatenate(([True], heads[1:] != heads[:-1])))
    ends = np.concatenate((starts[1:], [len(values)]))
    many = ends - starts > 1
    zero = np.zeros(int(many.sum()), np.int64)
    todo = [(width, starts[many], ends[many], starts[many], ends[many], zero)]
    while todo:
        level, *pairs = todo.pop()
        if len(pairs[0]) > FRONT:
            half = len(pairs[0]) // 2
            todo += [(level, *(p[half:] for p in pairs)), (level, *(p[:half] for p in pairs))]
            continue
        if level == BITS:
            a, b = pairs[0], pairs[2]
            yield values[a[a != b]], values[b[a != b]]
            continue
        a0, a1, b0, b1, spent = pairs
        bit = np.uint64(BITS - 1 - level)
        am, bm = _split(values, a0, a1, bit), _split(values, b0, b1, bit)
        same = a0 == b0
        children = ((a0, am, b0, bm, spent), (am, a1, bm, b1, spent), (a0, am, bm, b1, spent + 1),
                    (am, a1, b0, np.where(same, b0, bm), spent + 1))  # a node's two halves meet once
        grown = [np.concatenate(c) for c in zip(*children)]
        alive = (grown[0] < grown[1]) & (grown[2] < grown[3]) & (grown[4] <= budget)
        alive &= (grown[0] != grown[2]) | (grown[1] - grown[0] > 1)  # a lone value has no partner in itself
        if alive.any():
            todo.append((level + 1, *(g[alive] for g in grown)))


def _split(values: np.ndarray, lo: np.ndarray, hi: np.ndarray, bit: np.uint64) -> np.ndarray:
    """Where, in each node's range of values, the given bit turns from 0 to 1."""
    lo, hi = lo.copy(), hi.copy()
    while (open_ := lo < hi).any():
        mid = (lo + hi) // 2
        one = (values[np.minimum(mid, len(values) - 1)] >> bit) & np.uint64(1) == 1
        hi = np.where(open_ & one, mid, hi)
        lo = np.where(open_ & ~one, mid + 1, lo)
    return lo


def linked_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(a, b)`` pairs of the distinct ``print`` values that differ in ``max_bits`` bits at most."""
    cuts = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    widths = [b - a for a, b in zip(cuts, cuts[1:])]
    blocks = F.array(*(F.struct(
        F.lit(i).alias("block"),
        F.shiftrightunsigned(F.shiftleft("print", cuts[i]), BITS - widths[i]).alias("head"))
        for i in range(max_bits + 1)))
    dealt = (prints.select("print", F.inline(blocks)).repartition("block", "head")
             .sortWithinPartitions("block", "head"))

    def join(block: int, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        turned = np.sort(_rotated(values, cuts[block]))
        for a, b in trie_pairs(turned, widths[block], max_bits):
            a, b = (_rotated(x, (BITS - cuts[block]) % BITS) for x in (a, b))
            new = np.ones(len(a), bool)
            for i in range(block):  # an earlier trie has found the pairs that agree on its block
                new &= ((a ^ b) << np.uint64(cuts[i])) >> np.uint64(BITS - widths[i]) != 0
            yield pa.record_batch({"a": a[new].view(np.int64), "b": b[new].view(np.int64)})

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, np.ndarray]] = []  # the group that the next batch may go on with
        for batch in batches:
            block, head = batch.column("block").to_numpy(), batch.column("head").to_numpy()
            values = batch.column("print").to_numpy().view(np.uint64)
            breaks = np.flatnonzero((np.diff(block) != 0) | (np.diff(head) != 0)) + 1
            tail = int(breaks[-1]) if len(breaks) else 0
            if held and (block[0], head[0]) != held[0][:2]:
                yield from join(held[0][0], np.concatenate([h[2] for h in held]))
                held = []
            if tail:
                first = int(breaks[0]) if held else 0
                if held:
                    yield from join(held[0][0], np.concatenate([*(h[2] for h in held), values[:first]]))
                    held = []
                for b in np.unique(block[first:tail]).tolist():
                    yield from join(b, values[first:tail][block[first:tail] == b])
            held.append((int(block[-1]), int(head[-1]), values[tail:]))
        if held:
            yield from join(held[0][0], np.concatenate([h[2] for h in held]))

    return dealt.mapInArrow(walk, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """The fingerprint of each document and the smallest id that it is linked to.

    Returns ``doc_id, print, component_id``; ``print`` is the fingerprint as a
    signed long.  Documents are linked when their fingerprints differ in
    ``max_bits`` bits at most, and through others.  Texts under ``shingle``
    words are one shingle; null, empty and blank texts have fingerprint 0 and
    are linked like any other.  A null id counts as the smallest id, repeated
    rows get equal results, other columns are ignored, and an empty table gives
    an empty result.
    """
    prints = stored(fingerprints(keyed(docs, id_column, text_column), shingle), "fingerprints")
    firsts = stored(prints.groupBy("print").agg(F.min("id").alias("first")), "distinct_fingerprints")
    pairs = linked_prints(firsts, max_bits)
    left = firsts.select(F.col("print").alias("a"), F.col("first").alias("x"))
    right = firsts.select(F.col("print").alias("b"), F.col("first").alias("y"))
    links = pairs.join(left, "a").join(right, "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
    groups = smallest_reachable(links)
    found = stored(firsts.join(groups, firsts["first"] == groups["id"], "left").select(
        "print", F.coalesce("component", "first").alias("component")), "fingerprint_components")
    return prints.join(found, "print").select(plain_id(), "print", plain_id("component_id", "component"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document: 3-word shingles, 2 bits at most."""
    return near_duplicates(documents(spark, folder)).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
