"""Hard negatives for contrastive training.

An anchor's positives are the vectors of its own label that are most like it.
For each positive, its hard negatives are those of other labels that are almost
as much like the anchor.  One-bit codes rule most vectors out; only those whose
bounds leave them in question are scored.

Vectors lie in blocks of bounded size.  A task holds one block and reads the
anchors one batch after the other, so neither side needs to fit in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kavel.llm.frames import stored
from kavel.llm.one_bit_codes import Coded, encode, rotated
from kavel.session import configure

#: Components beyond this, after scaling, could overflow a score.
LARGEST = 2 ** 26


def coded_vectors(vectors: DataFrame, is_anchor: Column, steps: int, id_column: str, vector_column: str,
                  label_column: str) -> DataFrame:
    """``(id, label, anchor, vector, code, align, rest)``: usable rows in whole numbers, with their codes."""
    usable = vectors.select(vectors[id_column].cast("long").alias("id"), vectors[label_column].cast("string").alias("label"),
                            vectors[vector_column].cast("array<double>").alias("vector"), is_anchor.alias("anchor"))
    usable = usable.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) * steps < LARGEST)), F.lit(False)))
    one = usable.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    whole = stored(one.withColumn("vector", F.transform("vector", lambda x: F.floor(x * steps).cast("int"))), "vectors")
    dimensions = whole.agg(F.max(F.size("vector"))).first()[0] or 1

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            sizes = lists.value_lengths().to_numpy()
            table = np.zeros((batch.num_rows, dimensions), np.int32)
            table[np.arange(dimensions) < sizes[:, None]] = lists.flatten().to_numpy()
            codes, align, rest = encode(table)
            yield pa.record_batch({
                **{c: batch.column(c) for c in ("id", "label", "anchor")}, "vector": _bytes(table),
                "code": _bytes(codes), "align": pa.array(align), "rest": pa.array(rest)})

    return stored(whole.mapInArrow(code, "id long, label string, anchor boolean, vector binary, code binary, "
                                         "align double, rest double"), "coded_vectors")


def _bytes(table: np.ndarray) -> pa.Array:
    width = table.shape[1] * table.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(width), len(table), [None, pa.py_buffer(np.ascontiguousarray(table))]).cast(pa.binary())


def _table(column: pa.Array, kind: type) -> np.ndarray:
    rows = len(column)
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(rows, -1)


class Block:
    """Vectors of one block in order of label and id."""

    def __init__(self, batch: pa.Table):
        batch = batch.sort_by([("label", "ascending"), ("id", "ascending")]).combine_chunks()
        self.ids = batch.column("id").to_numpy()
        self.labels = np.array(batch.column("label").to_pylist(), object)
        self.vectors = _table(batch.column("vector"), np.int32)
        self.coded = Coded(_table(batch.column("code"), np.uint64), batch.column("align").to_numpy(),
                           batch.column("rest").to_numpy())

    def own(self, label: str) -> slice:
        return slice(*(int(np.searchsorted(self.labels, label, side)) for side in ("left", "right")))

    def scores(self, at: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        return self.vectors[at].astype(np.int64) @ anchor.astype(np.int64)

    def positives(self, anchor: dict, vector: np.ndarray, turned: np.ndarray, k: int) -> Iterator[tuple[int, int]]:
        """``(id, score)`` of the ``k`` other vectors of the anchor's label with the highest scores."""
        own = self.own(anchor["label"])
        if own.start == own.stop:
            return
        middle, off = self.coded.part(own).products(turned)
        if len(middle) > k + 1:
            likely = own.start + np.argpartition(-middle, k)[:k + 1]
            known = np.sort(self.scores(likely[self.ids[likely] != anchor["id"]], vector))
            at = own.start + np.flatnonzero(middle + off >= known[-k])
        else:
            at = np.arange(own.start, own.stop)
        at = at[self.ids[at] != anchor["id"]]
        scores = self.scores(at, vector)
        for i in np.lexsort((self.ids[at], -scores))[:k].tolist():
            yield int(self.ids[at[i]]), int(scores[i])

    def negatives(self, anchor: dict, vector: np.ndarray, turned: np.ndarray, k: int, low: int,
                  high: int) -> Iterator[tuple[int, int, int, int]]:
        """``(positive, positive score, id, score)`` of the ``k`` best vectors of other labels for each positive."""
        middle, off = self.coded.products(turned)
        own = self.own(anchor["label"])
        middle[own], off[own] = -np.inf, 0.0
        positives = [(p["id"], p["score"]) for p in anchor["positives"]]
        likely = np.argpartition(-middle, min(len(middle) - 1, 8 * k))[:8 * k]
        known = np.sort(self.scores(likely[middle[likely] > -np.inf], vector))[::-1]

        def fits(scores: np.ndarray, positive: int) -> np.ndarray:
            return np.flatnonzero((100 * scores >= low * positive) & (100 * scores <= high * positive))

        least = np.inf  # no vector below this score can be among the best for any positive
        for _, score in positives:
            good = fits(known, score)
            least = min(least, known[good[k - 1]] if len(good) >= k else low * score / 100)
        most = max(high * score / 100 for _, score in positives)
        at = np.flatnonzero((middle + off >= least) & (middle - off <= most) & (middle > -np.inf))
        scores = self.scores(at, vector)
        order = np.lexsort((self.ids[at], -scores))
        at, scores = at[order], scores[order]
        for positive, score in positives:
            for i in fits(scores, score)[:k].tolist():
                yield positive, score, int(self.ids[at[i]]), int(scores[i])


def meet(coded: DataFrame, anchors: DataFrame, blocks: int, names: list[str],
         search: Callable[[Block, dict, np.ndarray, np.ndarray], Iterable[tuple]]) -> DataFrame:
    """What ``search`` finds for every anchor in every block: ``anchor`` and the longs ``names``."""
    rows = coded.select(F.pmod(F.xxhash64("id"), F.lit(blocks).cast("long")).alias("block"), F.lit(0).alias("turn"), "id", "label",
                        "vector", "code", "align", "rest")
    asked = anchors.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
                           F.lit(1).alias("turn"), "id", "label", "vector", "positives")
    both = rows.unionByName(asked, allowMissingColumns=True).repartition(blocks, "block").sortWithinPartitions(
        "block", "turn")
    schema = pa.schema([(n, pa.int64()) for n in ("anchor", *names)])

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        block, number = None, None
        for batch in batches:
            keys = batch.column("block").to_numpy() * 2 + batch.column("turn").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            found: list[tuple] = []
            for a, b in zip(cuts, cuts[1:]):
                part = batch.slice(a, b - a)
                if keys[a] // 2 != number:
                    held, block, number = [], None, keys[a] // 2
                if keys[a] % 2 == 0:
                    held.append(part)
                    continue
                if block is None and held:
                    block, held = Block(pa.Table.from_batches(held)), []
                if block is None:  # no vector fell into this block
                    continue
                vectors = _table(part.column("vector"), np.int32)
                for anchor, vector, turned in zip(part.select(["id", "label", "positives"]).to_pylist(), vectors,
                                                  rotated(vectors)):
                    found += ((anchor["id"], *row) for row in search(block, anchor, vector, turned))
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * len(
                schema), schema=schema)

    return both.mapInArrow(each, ", ".join(f"{n} long" for n in schema.names))


def mine(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5, low: int = 80,
         high: int = 100, steps: int = 256, block_rows: int = 200_000, id_column: str = "vec_id",
         vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the best vectors of other labels.

    Scores are inner products of the components times ``steps``, rounded down.
    The ``n_positives`` other vectors of the anchor's label with the highest
    scores are its positives.  For each of them, the ``n_negatives`` best
    vectors of other labels that reach ``low`` to ``high`` percent of its score
    are returned: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Of equal scores the smaller id comes first.

    Rows without id, label or vector take no part, nor do those with a component
    that is null, not finite or, times ``steps``, at least 2**26.  Of rows with
    the same id, that with the first label and the smallest vector counts.
    Shorter vectors are filled up with zeros; other columns are ignored, and an
    empty table or one label alone gives an empty result.
    """
    spark = configure(vectors.sparkSession)
    coded = coded_vectors(vectors, is_anchor, steps, id_column, vector_column, label_column)
    total = coded.count()
    # Large enough that anchors are copied to few blocks, and blocks enough for all cores.
    size = min(block_rows, max(2_000, total // (2 * spark.sparkContext.defaultParallelism)))
    blocks = max(1, -(-total // size))
    kind = "array<struct<id: long, score: long>>"
    anchors = coded.where("anchor").select("id", "label", "vector", F.lit(None).cast(kind).alias("positives"))

    def ranked(found: DataFrame, keys: list[str], best: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)

    alike = ranked(meet(coded, anchors, blocks, ["id", "score"], lambda block, anchor, vector, turned: block.positives(
        anchor, vector, turned, n_positives)), ["anchor"], n_positives)
    lists = alike.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asked = stored(anchors.drop("positives").join(lists, "id"), "anchors")
    found = meet(coded, asked, blocks, ["positive_id", "positive_score", "id", "score"],
                 lambda block, anchor, vector, turned: block.negatives(anchor, vector, turned, n_negatives, low, high))
    return ranked(found, ["anchor", "positive_id"], n_negatives).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
