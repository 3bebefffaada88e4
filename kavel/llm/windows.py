"""Fixed-length windows of many texts, brought together by their minimiser.

A window is ``k`` consecutive units (words or bytes) of one text.  The
minimiser of a window is the least hash among its runs of ``m`` units.  Equal
windows have equal minimisers, and neighbouring windows mostly share theirs,
so consecutive windows with one minimiser travel as one packed string to the
bucket of that minimiser.  Every window of the corpus starts in exactly one
packed string, and equal windows meet in one bucket.

A frequent phrase in ever new surroundings can be the minimiser of far more
windows than one task can take.  So the buckets are weighed first, over all
texts, and the windows of a bucket that is too full are dealt anew by their
least hash among longer runs, in the end by the hash of the whole window.

A task first looks for packed strings that repeat among its own texts.  Later
copies are settled there and send only their position, so a passage that
stands in millions of documents reaches its bucket once per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kavel.llm.frames import text_slices

_BYTE_VALUES = np.random.default_rng(20).integers(0, 2 ** 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2 ** 64)
_powers: dict[int, np.ndarray] = {}

#: Bytes of text that are hashed at a time, and bytes that a task packs at a time.
PIECE, PACK = 1 << 19, 24 << 20
#: Bytes of packed strings that a bucket is planned for, and how many times that it may hold.
BUCKET, FULL = 6 << 20, 3


@dataclass(frozen=True)
class Windows:
    """What a window is: ``k`` units of words or bytes, ordered by runs of ``m`` units.

    ``repeats_in_text`` says whether a window that starts earlier in the same
    text counts as an earlier copy.
    """

    k: int
    m: int
    words: bool
    repeats_in_text: bool


@dataclass(frozen=True)
class Deal:
    """Which bucket each window goes to.

    Each of ``levels`` is a length of runs, its first bucket and its number of
    buckets.  A window goes to a bucket of the first level by its least hash
    among such runs, and on to the next level from a bucket that is ``full``.
    """

    levels: tuple[tuple[int, int, int], ...]
    full: np.ndarray

    def of(self, units: Units, hashed: SliceHash, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The least hash and the bucket of each window."""
        least = bucket = None
        for m, begin, n in self.levels:
            if bucket is not None and not (on := self.full[bucket]).any():
                break
            here = sliding_min(units.hashes(hashed, m), k - m + 1)
            there = (here % np.uint64(n)).astype(np.int64) + begin
            if bucket is None:
                least, bucket = here, there
            else:
                least, bucket = np.where(on, here, least), np.where(on, there, bucket)
        return least, bucket


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 2 * PIECE), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def _mixed(h: np.ndarray) -> np.ndarray:
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    return h


class SliceHash:
    """64-bit hashes of any slices of one byte string, from one prefix sum."""

    def __init__(self, data: bytes):
        codes = np.frombuffer(data, np.uint8)
        self.prefix = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[codes] * _power(_BASE, len(codes)), out=self.prefix[1:])
        self.shift = _power(_INVERSE, len(codes) + 1)

    def of(self, lo: np.ndarray | slice, hi: np.ndarray | slice) -> np.ndarray:
        return _mixed((self.prefix[hi] - self.prefix[lo]) * self.shift[lo])


class Units:
    """Where the units of a byte string start and end."""

    def __init__(self, data: bytes, words: bool):
        self.data, self.words = data, words
        if words:
            gaps = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
            self.lo = np.concatenate(([0], gaps + 1))
            self.hi = np.concatenate((gaps, [len(data)]))
        self.n = len(self.lo) if words else len(data)

    def hashes(self, hashed: SliceHash, k: int) -> np.ndarray:
        """One hash for each run of ``k`` units."""
        if self.n < k:
            return np.empty(0, np.uint64)
        if self.words:
            return hashed.of(self.lo[:self.n - k + 1], self.hi[k - 1:])
        return hashed.of(slice(0, self.n - k + 1), slice(k, self.n + 1))

    def start(self, i: np.ndarray) -> np.ndarray:
        return self.lo[i] if self.words else i

    def stop(self, i: np.ndarray) -> np.ndarray:
        """Where the unit before unit ``i`` ends."""
        return self.hi[i - 1] if self.words else i


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, by doubling the span."""
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _pieces(text: bytes, spec: Windows) -> Iterator[tuple[int, int, bytes]]:
    """``(first unit, units, bytes)`` of a text; long texts overlap by ``k - 1`` units."""
    if spec.words:
        units = text.split()
        step = PIECE // 6
        for at in range(0, max(1, len(units) - spec.k + 1), step):
            part = units[at:at + step + spec.k - 1]
            yield at, len(part), b" ".join(part)
    else:
        for at in range(0, max(1, len(text) - spec.k + 1), PIECE):
            part = text[at:at + PIECE + spec.k - 1]
            yield at, len(part), part


def _runs(pieces: list[tuple[int, int, int, bytes]], spec: Windows, deal: Deal, out: list) -> None:
    """Append the packed strings of ``(id, first unit, units, bytes)`` pieces to ``out``."""
    sizes = np.array([p[2] for p in pieces])
    begins = np.concatenate(([0], np.cumsum(sizes)))
    data = (b" " if spec.words else b"").join(p[3] for p in pieces)
    units, hashed = Units(data, spec.words), SliceHash(data)
    least, bucket = deal.of(units, hashed, spec.k)
    inside = np.ones(len(least) + 1, bool)
    inside[-1] = False
    for end in begins[1:].tolist():
        inside[max(0, end - spec.k + 1):end] = False
    inside = inside[:len(least)]
    breaks = np.concatenate(([True], (least[1:] != least[:-1]) | (bucket[1:] != bucket[:-1]) | ~inside[:-1], [True]))
    first = np.flatnonzero(inside & breaks[:-1])
    last = np.flatnonzero(inside & (breaks[1:] | ~np.concatenate((inside[1:], [False]))))
    piece = np.searchsorted(begins, first, "right") - 1
    lo, hi = units.start(first), units.stop(last + spec.k)
    out.append((bucket[first], np.array([p[0] for p in pieces])[piece],
                first - begins[piece] + np.array([p[1] for p in pieces])[piece],
                last - first + 1, hashed.of(lo, hi),
                [data[a:b] for a, b in zip(lo.tolist(), hi.tolist())]))


def merged(ids: np.ndarray, lo: np.ndarray, hi: np.ndarray):
    """The same ``[lo, hi)`` spans of each id, in order, with overlapping and touching ones joined."""
    order = np.lexsort((lo, ids))
    ids, lo, hi = ids[order], lo[order], hi[order]
    if not len(ids):
        return ids, lo, hi
    fresh = np.concatenate(([True], ids[1:] != ids[:-1]))
    # Spans of later ids are moved behind all earlier ones, so one running maximum serves all.
    moved = (np.cumsum(fresh) - 1) * (int(hi.max()) + 2)
    reach = np.maximum.accumulate(hi + moved)
    begin = np.concatenate(([True], lo[1:] + moved[1:] > reach[:-1]))
    at = np.flatnonzero(begin)
    ends = np.concatenate((at[1:], [len(ids)])) - 1
    return ids[at], lo[at], reach[ends] - moved[ends]


def _settled(keys: np.ndarray, ids: np.ndarray, starts: np.ndarray, texts: list[bytes],
             spec: Windows) -> np.ndarray:
    """Which packed strings are later copies of another one of this task."""
    later = np.zeros(len(keys), bool)
    order = np.lexsort((starts, ids, keys))
    same = np.concatenate(([False], keys[order][1:] == keys[order][:-1]))
    first = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
    for i, j in zip(order[same].tolist(), first[same].tolist()):
        after = ids[i] > ids[j] or (spec.repeats_in_text and starts[i] > starts[j])
        later[i] = after and texts[i] == texts[j]
    return later


def _weighed(found: list, spec: Windows) -> pa.RecordBatch:
    """How many bytes of packed strings go to each bucket."""
    bucket, ids, starts, _, keys = (np.concatenate(x) for x in list(zip(*found))[:5])
    texts = [t for part in found for t in part[5]]
    sent = ~_settled(keys, ids, starts, texts, spec)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    some, place = np.unique(bucket[sent], return_inverse=True)
    return pa.record_batch({"bucket": some, "size": np.bincount(place, sizes[sent], len(some)).astype(np.int64)})


def _packed(found: list, spec: Windows, buckets: int) -> pa.RecordBatch:
    """One compressed row for each bucket that the packed strings go to."""
    bucket, ids, starts, counts, keys = (np.concatenate(x) for x in list(zip(*found))[:5])
    texts = [t for part in found for t in part[5]]
    later = _settled(keys, ids, starts, texts, spec)
    known = merged(ids[later], starts[later], (starts + counts)[later])
    sent = np.flatnonzero(~later)
    sent = sent[np.argsort(bucket[sent], kind="stable")]
    # A settled span needs no bucket; it goes along to one chosen by its document.
    bucket = np.concatenate((bucket[sent], known[0] % buckets))
    ids, starts = np.concatenate((ids[sent], known[0])), np.concatenate((starts[sent], known[1]))
    counts = np.concatenate((counts[sent], known[2] - known[1]))
    texts = [texts[i] for i in sent.tolist()] + [b""] * len(known[0])
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    order = np.argsort(bucket, kind="stable")
    bounds = np.concatenate((np.flatnonzero(np.diff(bucket[order], prepend=-1)), [len(order)]))
    squeeze = zstandard.ZstdCompressor(level=3).compress
    rows = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        part = order[a:b]
        head = np.stack((np.diff(ids[part], prepend=0), starts[part], counts[part], sizes[part]))
        # Byte by byte place: the high bytes are nearly all zero and take no room.
        rows.append(squeeze(np.int64(len(part)).tobytes() + head.view(np.uint8).reshape(-1, 8).T.tobytes()
                            + b"".join([texts[i] for i in part.tolist()])))
    return pa.record_batch({"bucket": pa.array(bucket[order][bounds[:-1]]), "packed": pa.array(rows, pa.binary())})


def _found(batches: Iterable[pa.RecordBatch], spec: Windows, deal: Deal) -> Iterator[list]:
    """The packed strings of a task, about ``PACK`` bytes at a time."""
    found, pieces, held, size = [], [], 0, 0
    for batch in text_slices(batches, PIECE):
        texts = batch.column("text").cast(pa.binary())
        for key, text in zip(batch.column("id").to_pylist(), texts):
            for at, n, part in _pieces(text.as_py(), spec):
                if n < spec.k:
                    continue
                pieces.append((key, at, n, part))
                size += len(part)
                if size >= PIECE:
                    _runs(pieces, spec, deal, found)
                    held += sum(map(len, found[-1][5]))
                    pieces, size = [], 0
                if held >= PACK:
                    yield found
                    found, held = [], 0
    if pieces:
        _runs(pieces, spec, deal, found)
    if found:
        yield found


def even_deal(docs: DataFrame, spec: Windows) -> Deal:
    """Buckets of about ``BUCKET`` bytes for the windows of the ``(id, text)`` rows.

    Only equal windows can make a bucket hold more than ``FULL`` times that:
    they have to meet, but each task sends those of different documents once.
    """

    def spread(m: int) -> float:
        """Bytes of packed strings for each window."""
        return 1 + 2 * (spec.k - 1) / (spec.k - m + 2)

    def weigh(deal: Deal) -> DataFrame:
        def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for found in _found(batches, spec, deal):
                yield _weighed(found, spec)
        return docs.mapInArrow(each, "bucket long, size long").groupBy("bucket").agg(F.sum("size").alias("size"))

    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, int(total * spread(spec.m) / BUCKET))
    deal = Deal(((spec.m, 0, n),), np.zeros(n, bool))
    for m in sorted({(spec.m + spec.k) // 2, spec.k} - {spec.m}):
        over = weigh(deal).where(F.col("size") > FULL * BUCKET).collect()
        if not over:
            break
        full = deal.full.copy()
        full[[r["bucket"] for r in over]] = True
        n = 1 + int(sum(r["size"] for r in over) * spread(m) / spread(deal.levels[-1][0]) / BUCKET)
        deal = Deal((*deal.levels, (m, len(full), n)), np.concatenate((full, np.zeros(n, bool))))
    return deal


def pack_windows(docs: DataFrame, spec: Windows, deal: Deal) -> DataFrame:
    """``(bucket, packed)`` rows that hold every window of the ``(id, text)`` rows once."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _found(batches, spec, deal):
            yield _packed(found, spec, len(deal.full))

    return docs.mapInArrow(pack, "bucket long, packed binary")


@dataclass
class Bucket:
    """The windows of one bucket, numbered through its packed strings.

    A bucket takes some megabytes, so 32 bits hold the number of any window.

    ``hashes`` has one entry for each window.  Packed string ``i`` has the
    windows from ``first[i]``; it lies at ``begins[i]`` in ``data`` and belongs
    to document ``ids[i]`` from unit ``starts[i]`` on.
    """

    hashes: np.ndarray
    first: np.ndarray
    begins: np.ndarray
    ids: np.ndarray
    starts: np.ndarray
    data: bytes
    lo: np.ndarray | None  # where each window lies in ``data``; None where units are bytes
    hi: np.ndarray | None

    def run(self, windows: np.ndarray) -> np.ndarray:
        """The packed string of each window."""
        return np.searchsorted(self.first, windows, "right").astype(np.int32) - np.int32(1)

    def document_ranks(self) -> np.ndarray:
        """For each packed string the place of its document among all ids of the bucket, in half the room of an id."""
        return np.unique(self.ids, return_inverse=True)[1].astype(np.int32)

    def repeated(self) -> np.ndarray:
        """The windows whose hash occurs more than once, by hash, document and start."""
        ordered = np.sort(self.hashes)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        del ordered
        if not len(twice):
            return np.empty(0, np.int32)
        likely = np.zeros(1 << 20, bool)
        likely[twice >> np.uint64(44)] = True
        found = np.flatnonzero(likely[self.hashes >> np.uint64(44)]).astype(np.int32)
        near = np.searchsorted(twice, self.hashes[found]).astype(np.int32)
        true = twice[np.minimum(near, len(twice) - 1)] == self.hashes[found]
        found, near = found[true], near[true]
        run = self.run(found)
        return found[np.lexsort((self.starts[run] + (found - self.first[run]), self.document_ranks()[run], near))]


def _unpacked(batches: Iterable[pa.RecordBatch], spec: Windows) -> tuple[Bucket, list[np.ndarray]]:
    hashes, heads, places, texts, known, at = [], [], [], [], [], 0
    expand = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for blob in batch.column("packed"):
            raw = expand(blob.as_py())
            n = int(np.frombuffer(raw, np.int64, 1)[0])
            planes = np.frombuffer(raw, np.uint8, 32 * n, 8).reshape(8, 4 * n)
            ids, starts, counts, sizes = np.ascontiguousarray(planes.T).view(np.int64).reshape(4, n)
            ids, told = np.cumsum(ids), sizes == 0
            if told.any():
                known.append(np.stack((ids[told], starts[told], (starts + counts)[told])))
                ids, starts, counts, sizes = (x[~told] for x in (ids, starts, counts, sizes))
            data = raw[8 + 32 * n:]
            if not data:
                continue
            if spec.words:
                cuts = np.concatenate(([0], np.cumsum(sizes))).tolist()
                data = b" ".join([data[a:b] for a, b in zip(cuts[:-1], cuts[1:])]) + b" "
                sizes = sizes + 1
            units = Units(data[:-1] if spec.words else data, spec.words)
            inside = np.ones(units.n, bool)  # all units but the last k - 1 of each string start a window
            ends = np.cumsum(counts + spec.k - 1)
            for i in range(1, spec.k):
                inside[ends - i] = False
            inside = inside[:units.n - spec.k + 1]
            hashes.append(units.hashes(SliceHash(data), spec.k)[inside])
            if spec.words:
                window = np.flatnonzero(inside)
                places.append((units.start(window) + at, units.stop(window + spec.k) + at))
            heads.append((counts, ids, starts, np.cumsum(sizes) - sizes + at))
            texts.append(data)
            at += len(data)
    none = np.empty(0, np.int64)
    counts, ids, starts, begins = (np.concatenate(x) for x in zip(*heads)) if heads else [none] * 4
    lo, hi = (np.concatenate(x) for x in zip(*places)) if places else (None, None)
    return Bucket(np.concatenate(hashes) if hashes else np.empty(0, np.uint64),
                  (np.cumsum(counts) - counts).astype(np.int32), begins, ids, starts, b"".join(texts), lo, hi), known


def repeated_spans(packed: DataFrame, spec: Windows, later: Callable[[Bucket], np.ndarray]) -> DataFrame:
    """``(id, spans)``: the unit spans of each document that later copies of windows cover.

    ``later`` gets the windows of a bucket and returns those that have an earlier copy.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, known = _unpacked(batches, spec)
        hit = np.sort(later(bucket))
        run = bucket.run(hit)
        # Neighbouring windows of one packed string make one span.
        fresh = np.flatnonzero(np.diff(run, prepend=-1).astype(bool) | (np.diff(hit, prepend=-2) != 1))
        size = np.diff(np.append(fresh, len(hit)))
        run, start = run[fresh], hit[fresh]
        start = bucket.starts[run] + start - bucket.first[run]
        ids, lo, hi = merged(*np.concatenate([*known, np.stack((bucket.ids[run], start, start + size))], axis=1))
        yield pa.record_batch({"id": ids, "lo": lo, "hi": hi + spec.k - 1})

    spans = packed.groupBy("bucket").applyInArrow(judge, "id long, lo long, hi long")
    return spans.groupBy("id").agg(F.collect_list(F.struct("lo", "hi")).alias("spans"))


def with_spans(texts: DataFrame, spans: DataFrame, keep: Callable[[bytes, list[tuple[int, int]]], tuple],
               result: pa.Schema, schema: str) -> DataFrame:
    """``id`` and what ``keep`` makes of each text and its spans; texts are compressed on their way."""

    def squeeze(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeezed = zstandard.ZstdCompressor(level=3).compress
        for batch in text_slices(batches, 4 << 20):
            packed = [squeezed(t.as_buffer()) for t in batch.column("text").cast(pa.binary())]
            yield pa.record_batch({"id": batch.column("id"), "text": pa.array(packed, pa.binary())})

    def expand(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expanded = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for part in text_slices([batch], 1 << 20):
                rows = [(key, *keep(expanded(text), joined_spans(own))) for key, text, own in zip(
                    part.column("id").to_pylist(), part.column("text").to_pylist(), part.column("spans").to_pylist())]
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), result)], schema=result)

    return texts.mapInArrow(squeeze, "id long, text binary").join(spans, "id", "left").mapInArrow(expand, schema)


def joined_spans(spans: list[dict] | None) -> list[tuple[int, int]]:
    """The spans of one document in order, overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for lo, hi in sorted((s["lo"], s["hi"]) for s in spans or ()):
        if out and lo <= out[-1][1]:
            out[-1] = (out[-1][0], max(hi, out[-1][1]))
        else:
            out.append((lo, hi))
    return out
