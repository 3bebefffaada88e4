"""Removal of byte strings that stand in an earlier document.

Every 50-byte string reaches one bucket with its equals (see ``windows``).  Each
stretch of strings that may have an earlier copy is judged from its start: the
suffixes that begin alike are put in suffix order, where the nearest entry
before and the nearest one after with a smaller document id are the best earlier
matches.  The longer common prefix of the two is the longest previous factor.
It settles as many strings as it is long; the next string after them is judged
in the next round.  Later copies go, and the first document keeps its bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavel.llm.frames import documents, keyed, plain_id
from kavel.llm.windows import Bucket, Windows, even_deal, pack_windows, repeated_spans, with_spans

#: Suffixes that are put in order at a time, and strings that are judged at a time.
PART, JUDGED = 25_000, 1_000_000


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each place the nearest earlier place with a smaller value, or -1.

    All places jump at once: one whose candidate is not smaller moves on to
    that candidate's own candidate, past values known to be no smaller.
    """
    best = np.arange(-1, len(values) - 1)
    open_ = np.flatnonzero(best >= 0)
    while len(open_):
        open_ = open_[values[best[open_]] >= values[open_]]
        best[open_] = best[best[open_]]
        open_ = open_[best[open_] >= 0]
    return best


def common_prefix(rows: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bytes that the rows ``a`` and ``b`` begin with alike; 0 where ``b`` is -1."""
    differ = rows[a] != rows[b]
    length = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return np.where(b >= 0, length, 0)


def longest_previous_factors(rows: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each suffix, the longest prefix that it shares with one of a smaller id.

    ``rows`` holds the bytes of the suffixes, a multiple of 8 for each, with
    zeros after their ``sizes``.
    """
    order = np.lexsort(rows.view(">u8").T[::-1])
    rows, sizes, ids = rows[order], sizes[order], ids[order]
    place, last = np.arange(len(rows)), len(rows) - 1
    after = previous_smaller(ids[::-1])[::-1]
    longest = np.zeros(len(rows), np.int64)
    for match in (previous_smaller(ids), np.where(after >= 0, last - after, -1)):
        longest = np.maximum(longest, np.minimum(common_prefix(rows, place, match), np.minimum(sizes, sizes[match])))
    factors = np.empty(len(rows), np.int64)
    factors[order] = longest
    return factors


def later_copies(bucket: Bucket, k: int) -> np.ndarray:
    """The ``k``-byte strings that also start in a document with a smaller id."""
    windows = bucket.repeated()
    hashes, later, begin = bucket.hashes[windows], [], 0
    while begin < len(windows):  # equal strings stay together
        end = int(np.searchsorted(hashes, hashes[min(begin + JUDGED, len(windows)) - 1], "right"))
        later.append(judged_copies(bucket, windows[begin:end], k))
        begin = end
    return np.concatenate(later) if later else windows


def judged_copies(bucket: Bucket, windows: np.ndarray, k: int) -> np.ndarray:
    """Those of ``windows``, sorted by hash, document and start, that have an earlier copy among them."""
    run = bucket.run(windows)
    ids = bucket.document_ranks()[run]
    hashes = bucket.hashes[windows]
    fresh = np.concatenate(([True], hashes[1:] != hashes[:-1]))
    del hashes
    group = np.cumsum(fresh, dtype=np.int32) - np.int32(1)
    head = np.flatnonzero(fresh)  # the smallest id of each group
    counts = np.append(bucket.first[1:], len(bucket.hashes)) - bucket.first
    inner = windows - bucket.first[run]
    begin = (bucket.begins[run] + inner).astype(np.int32)
    width = -(-2 * k // 8) * 8  # longer factors are settled in several rounds
    # Bytes up to the end of the packed string.
    size = np.minimum(counts[run] + k - 1 - inner, width).astype(np.int32)
    del inner
    data = np.frombuffer(bucket.data + bytes(width), np.uint8)
    view = np.lib.stride_tricks.sliding_window_view(data, width)
    by_place = np.argsort(windows).astype(np.int32)
    in_place = windows[by_place]
    open_ = ids > ids[head][group]  # strings that may have an earlier copy
    later = np.zeros(len(windows), bool)
    factors = np.zeros(len(windows), np.int32)
    while open_.any():
        todo = by_place[open_[by_place]]
        # A string shortly after another one most likely lies within the factor of that one.
        starts = todo[np.concatenate(([True], (np.diff(windows[todo]) > k // 2) | (np.diff(run[todo]) != 0)))]
        wanted = np.zeros(len(head), bool)
        wanted[group[starts]] = True
        alike = np.flatnonzero(wanted[group]).astype(np.int32)
        # Suffixes that begin alike stay together, so the order can be made part by part.
        for part in np.split(alike, np.searchsorted(group[alike], group[alike][PART::PART])):
            if len(part):
                rows = view[begin[part]]
                rows[np.arange(width) >= size[part][:, None]] = 0
                factors[part] = longest_previous_factors(rows, size[part], ids[part])
        judged = alike[open_[alike]]
        settled = np.maximum(0, factors[judged] - np.int32(k - 1))  # strings within the factor, from its start on
        reach = np.bincount(np.searchsorted(in_place, windows[judged]), minlength=len(windows) + 1)
        reach -= np.bincount(np.searchsorted(in_place, windows[judged] + settled), minlength=len(reach))
        later[by_place] |= np.cumsum(reach, out=reach)[:-1] > 0
        open_[judged] = False
        open_ &= ~later
    return windows[later]


def remove_repeated_bytes(docs: DataFrame, k: int = 50, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Each text, as UTF-8 bytes, without the ``k``-byte strings that start in a smaller id.

    Returns ``doc_id, n_bytes, removed, kept``: ``removed`` holds the maximal
    removed ``[lo, hi)`` spans, ``kept`` the remaining bytes, which may end
    within a character.  Strings are judged on the input, not on what is left,
    and never reach over the end of a text; repeats within one document stay.
    A null text counts as empty; texts under ``k`` bytes stay whole.  A null id
    counts as the smallest id.  Rows repeated with their id are one document.
    Other columns are ignored, and an empty table gives an empty result.
    """
    spec = Windows(k, min(8, k), words=False, repeats_in_text=False)
    texts = keyed(docs, id_column, text_column)
    packed = pack_windows(texts, spec, even_deal(texts, spec))
    spans = repeated_spans(packed, spec, lambda bucket: later_copies(bucket, k))

    def keep(text: bytes, removed: list[tuple[int, int]]) -> tuple[int, list[dict[str, int]], bytes]:
        cuts = [0, *(x for span in removed for x in span), len(text)]
        return (len(text), [{"lo": lo, "hi": hi} for lo, hi in removed],
                b"".join([text[a:b] for a, b in zip(cuts[::2], cuts[1::2])]))

    result = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()),
                        ("removed", pa.list_(pa.struct({"lo": pa.int64(), "hi": pa.int64()}))), ("kept", pa.binary())])
    judged = with_spans(texts, spans, keep, result,
                        "id long, n_bytes long, removed array<struct<lo: long, hi: long>>, kept binary")
    return judged.select(plain_id(), "n_bytes", "removed", "kept")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many bytes repeat 50-byte strings of earlier documents, and a digest of the rest."""
    kept = remove_repeated_bytes(documents(spark, folder))
    return kept.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2(F.col("kept"), 256).alias("kept_sha256"))
