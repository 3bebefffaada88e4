"""Removal of word sequences that stand earlier in the corpus.

Windows of ``k`` words reach the bucket of their minimiser in packed strings
(see ``windows``); there a sort brings equal windows together and every one but
the first is a later copy.  Windows with equal hashes are compared byte by
byte, so only true copies go.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavel.llm.frames import documents, keyed, plain_id
from kavel.llm.windows import Bucket, Windows, even_deal, pack_windows, repeated_spans, with_spans


def later_copies(bucket: Bucket) -> np.ndarray:
    """The windows that equal one which starts earlier: in a smaller id, or before it in the same text."""
    windows = bucket.repeated()
    if not len(windows):
        return windows
    hashes, run = bucket.hashes[windows], bucket.run(windows)
    ids, starts = bucket.ids[run], bucket.starts[run] + windows - bucket.first[run]
    same = np.concatenate(([False], hashes[1:] == hashes[:-1]))
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(windows))))
    data, lo, hi = bucket.data, bucket.lo[windows], bucket.hi[windows]
    equal = np.fromiter((data[a:b] == data[c:d] for a, b, c, d in zip(
        lo.tolist(), hi.tolist(), lo[first].tolist(), hi[first].tolist())), bool, len(windows))
    later = equal & ((ids != ids[first]) | (starts != starts[first]))
    for begin in np.unique(first[~equal]).tolist():  # different windows with one hash
        seen: dict[bytes, tuple[int, int]] = {}
        for i in range(begin, int(np.searchsorted(first, begin, "right"))):
            later[i] = seen.setdefault(data[lo[i]:hi[i]], (ids[i], starts[i])) != (ids[i], starts[i])
    return windows[later]


def remove_repeated_words(docs: DataFrame, k: int = 20, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Each text without the words that a window of ``k`` words covers which starts earlier.

    Words are runs of characters other than ASCII white space.  Returns
    ``doc_id, n_words, n_removed, kept`` with the words that stay joined by one
    space.  Windows are judged on the input, not on what is left.  A null or
    empty text has no words and an empty ``kept``; texts under ``k`` words stay
    whole.  A null id counts as the smallest id.  Rows repeated with their id
    are one document and all keep the same words.  Other columns are ignored,
    whatever their names, and an empty table gives an empty result.
    """
    spec = Windows(k, min(4, k), words=True, repeats_in_text=True)
    texts = keyed(docs, id_column, text_column)
    spans = repeated_spans(pack_windows(texts, spec, even_deal(texts, spec)), spec, later_copies)

    def keep(text: bytes, removed: list[tuple[int, int]]) -> tuple[int, int, str]:
        words, kept, at = text.split(), [], 0
        for lo, hi in removed:
            kept += words[at:lo]
            at = hi
        kept += words[at:]
        return len(words), len(words) - len(kept), b" ".join(kept).decode()

    result = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])
    judged = with_spans(texts, spans, keep, result, "id long, n_words long, n_removed long, kept string")
    return judged.select(plain_id(), "n_words", "n_removed", "kept")


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words repeat earlier 20-word sequences, and a digest of the rest."""
    return remove_repeated_words(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept"), 256).alias("kept_sha256"))
