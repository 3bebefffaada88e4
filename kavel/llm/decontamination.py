"""Benchmark passages in a corpus, by shared q-grams and banded alignment.

A passage of ``n`` characters that stands in a text with ``k`` edits at most
shares ``n - q + 1 - k * q`` of its q-grams with it, on diagonals (place in the
text less place in the passage) that lie within ``k`` of each other.  Shared
q-grams are therefore counted in diagonal bands that overlap by half; only
bands that reach the bound are aligned, and only within the band.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavel.llm.characters import codes, gram_keys
from kavel.llm.frames import documents, keyed, plain_id, stored, text_slices
from kavel.session import configure

#: Bits of the table that tells most characters' q-grams apart from those of the benchmark.
TABLE_BITS = 22
#: Stands between texts; white space that normalised texts never hold.
GAP = "\n"


def normalised(text: str) -> str:
    """Lower case, with each run of white space as one space."""
    return " ".join(text.lower().split())


def edits_within(passage: np.ndarray, text: np.ndarray, low: int, high: int, budget: int) -> tuple[int, int] | None:
    """Least edits that turn ``passage`` into a part of ``text`` on diagonals ``low`` to ``high``, and where it ends.

    None if it takes more than ``budget``.  Row ``i`` of the alignment holds
    one cell for each diagonal.
    """
    diagonals = np.arange(low, high + 1)
    far, steps = budget + 1, np.arange(len(diagonals))
    row = np.where((diagonals >= 0) & (diagonals <= len(text)), 0, far)
    for i, char in enumerate(passage, 1):
        place = diagonals + i
        inside = (place >= 1) & (place <= len(text))
        match = np.full(len(row), False)
        match[inside] = text[place[inside] - 1] == char
        fresh = np.minimum(row + ~match, np.concatenate((row[1:], [far])) + 1)
        fresh[place < 0] = far
        fresh[place > len(text)] = far
        row = np.minimum.accumulate(fresh - steps) + steps  # skipped characters of the text
        if row.min() > budget:
            return None
    best = int(row.argmin())
    return int(row[best]), int(diagonals[best]) + len(passage)


class PassageIndex:
    """The q-grams of a block of benchmark passages with their places."""

    def __init__(self, rows: list[tuple[int, str]], q: int, edits: float):
        self.items, self.texts, self.q = [i for i, _ in rows], [t for _, t in rows], q
        passages = [codes(t) for t in self.texts]
        self.lengths = np.array([len(p) for p in passages])
        self.budgets = (self.lengths * edits).astype(np.int64)
        #: The least q-grams that a passage shares with any match.
        self.bounds = np.maximum(1, self.lengths - q + 1 - self.budgets * q)
        grams = [gram_keys(p, q) for p in passages]
        keys = np.concatenate(grams)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.owners = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.places = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.likely = np.zeros(1 << TABLE_BITS, bool)
        self.likely[keys >> np.uint64(64 - TABLE_BITS)] = True
        #: For passages of similar length, how far a match reaches and how many q-grams it shares at least.
        kind = self.lengths // 20
        self.kinds = [(int((self.lengths + self.budgets)[kind == k].max()), int(self.bounds[kind == k].min()))
                      for k in np.unique(kind)]

    def _dense(self, shared: np.ndarray) -> np.ndarray:
        """The places of shared q-grams that have enough others close by to be part of a match."""
        sums = np.concatenate(([0], np.cumsum(shared, dtype=np.int32)))
        dense = np.zeros(len(shared) + 1, np.int8)
        for reach, bound in self.kinds:
            reach = min(reach, len(shared))
            begins = np.flatnonzero(sums[reach:] - sums[:-reach] >= bound)
            if len(begins):
                cuts = np.flatnonzero(np.diff(begins) > 1)
                for a, b in zip(begins[np.concatenate(([0], cuts + 1))].tolist(),
                                begins[np.concatenate((cuts, [len(begins) - 1]))].tolist()):
                    dense[a:b + reach] = 1
        return np.flatnonzero(shared & (dense[:-1] > 0))

    def matches(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """``(text, item, start, end, edits)`` of each passage found in the texts, once for each place."""
        chars = codes(GAP.join(texts))
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        keys = gram_keys(chars, self.q)
        if not len(keys):
            return
        at = self._dense(self.likely[keys >> np.uint64(64 - TABLE_BITS)])
        lo, hi = np.searchsorted(self.keys, keys[at]), np.searchsorted(self.keys, keys[at], "right")
        counts = hi - lo
        entry = np.repeat(lo - np.cumsum(counts) + counts, counts) + np.arange(int(counts.sum()))
        owner, margin = self.owners[entry], int(self.lengths.max(initial=0))
        # Bands are two budgets wide and start at every budget.
        band = (np.repeat(at, counts) - self.places[entry] + margin) // np.maximum(1, self.budgets)[owner]
        size = len(chars) + margin + 2
        found, n = np.unique(np.concatenate((owner * size + band, owner * size + band - 1)), return_counts=True)
        found = found[n >= self.bounds[found // size]]
        last = None
        for owner, band in zip((found // size).tolist(), (found % size).tolist()):
            budget, length = int(self.budgets[owner]), int(self.lengths[owner])
            low = band * max(1, budget) - margin
            i = min(int(np.searchsorted(begins, max(0, low + length // 2), "right")), len(texts)) - 1
            if (owner, band - 1, i) == last:  # half of this band lay in the last one, which has a match in this text
                last = None
                continue
            low -= int(begins[i])
            if hit := closest(self.texts[owner], texts[i], low, low + 2 * max(1, budget), budget):
                last = (owner, band, i)
                yield i, self.items[owner], max(0, hit[1] - length), hit[1], hit[0]


def closest(passage: str, text: str, low: int, high: int, budget: int) -> tuple[int, int] | None:
    """The edits and the end of the best match whose diagonals start between ``low`` and ``high``."""
    begin = max(0, low - budget)
    part = text[begin:max(0, high + len(passage) + 2 * budget)]
    if (exact := part.find(passage)) >= 0:
        return 0, begin + exact + len(passage)
    hit = edits_within(codes(passage), codes(part), low - budget - begin, high + budget - begin, budget)
    return hit and (hit[0], hit[1] + begin)


class ShortTexts:
    """Benchmark texts that are too short for edits; they only match as they are, between spaces."""

    def __init__(self, rows: list[tuple[int, str]]):
        items: dict[str, list[int]] = {}
        for item, text in rows:
            items.setdefault(f" {text} ", []).append(item)
        self.machine = ahocorasick.Automaton()
        for text, owners in items.items():
            self.machine.add_word(text, (len(text) - 2, owners))
        self.machine.make_automaton()

    def matches(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        for i, text in enumerate(texts):
            for end, (size, owners) in self.machine.iter(f" {text} "):
                yield from ((i, item, end - 1 - size, end - 1, 0) for item in owners)


def passages_of(text: str, length: int) -> list[str]:
    """A normalised benchmark text in passages of ``length`` characters that overlap by half."""
    if len(text) <= length:
        return [text]
    starts = [*range(0, len(text) - length, length // 2), len(text) - length]
    return [text[i:i + length] for i in starts]


def find_passages(docs: DataFrame, benchmark: DataFrame, length: int = 120, shortest: int = 40, edits: float = 0.06,
                  q: int = 10, block_chars: int = 4_000_000, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id") -> DataFrame:
    """Where passages of benchmark texts stand in documents, with ``edits`` times their length in edits at most.

    Returns one row for each document and benchmark item that share a passage:
    ``doc_id, item_id, start, end, edits, n_passages``, with the least edits and
    the outer bounds in characters of the normalised text (lower case, single
    spaces).  Benchmark texts are cut into passages of ``length`` characters
    that overlap by half, so parts of them are found too; those under
    ``shortest`` characters are found only without edits and as whole words.
    Null and empty texts match nothing on either side, a null id is returned as
    null, repeated rows count as one document, other columns are ignored, and
    an empty table on either side gives an empty result.

    The benchmark is compared in blocks of ``block_chars`` characters.  What a
    block finds is written before the next one is read, so the driver and the
    executors hold one block at a time, whatever the size of the benchmark.
    """
    spark = configure(docs.sparkSession)
    texts = keyed(docs, id_column, text_column)

    columns = "id long, item long, start long, end long, edits long"
    parts = [spark.createDataFrame([], columns)]

    def search(index: PassageIndex | ShortTexts) -> None:
        shared = spark.sparkContext.broadcast(index)

        def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, 1 << 20):
                ids = batch.column("id").to_pylist()
                texts = [normalised(t) for t in batch.column("text").to_pylist()]
                rows = [(ids[i], *match) for i, *match in shared.value.matches(texts)]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5,
                                      names=["id", "item", "start", "end", "edits"])

        parts.append(stored(texts.mapInArrow(each, columns), "passages"))
        shared.destroy()

    long: list[tuple[int, str]] = []
    short: list[tuple[int, str]] = []

    def search_held() -> None:
        if long:
            search(PassageIndex(long, q, edits))
        if short:
            search(ShortTexts(short))
        long.clear(), short.clear()

    held = 0
    for row in keyed(benchmark, item_column, text_column).toLocalIterator():
        text = normalised(row["text"])
        if len(text) >= shortest:
            long.extend((row["id"], p) for p in passages_of(text, length))
        elif text:
            short.append((row["id"], text))
        held += 2 * len(text)
        if held >= block_chars:
            search_held()
            held = 0
    search_held()
    found = reduce(DataFrame.union, parts)
    return found.groupBy("id", "item").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("edits").alias("edits"),
        F.countDistinct("start").alias("n_passages")).select(
        plain_id(), plain_id("item_id", "item"), "start", "end", "edits", "n_passages")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold passages of the benchmark, with the items concerned."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return find_passages(documents(spark, folder), benchmark)
