"""Token counts of whole texts for a byte-level BPE tokenizer.

Texts are cut into pre-tokens where they stand; no pre-token is shuffled.  The
token count of a pre-token comes from a compact table of frequent ones, which
every executor gets, or else from the worker's own cache, which encodes each
new one once.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kavel.llm.frames import documents, keyed, plain_id, text_slices

#: How a byte-level tokenizer splits a text before merging.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pre-tokens that a worker remembers before it starts afresh with the shared table.
REMEMBERED = 600_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenLengths(dict):
    """Token counts by pre-token; a missing one is encoded and remembered."""

    def __init__(self, definition: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent, self.library = frequent, Tokenizer.from_str(definition)
        spec = json.loads(definition)
        self.special = [t["content"] for t in spec["added_tokens"]]
        cut, model = spec.get("pre_tokenizer") or {}, spec["model"]
        #: Whether texts are cut by SPLIT and by nothing else.
        self.plain = (cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut["add_prefix_space"]
                      and not spec.get("normalizer") and model["type"] == "BPE" and not model.get("dropout"))
        self.ranked = None
        if self.plain:
            merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
            made = [model["vocab"]["".join(m)] for m in merges]
            if made == sorted(made):  # ids rank merges, so a rank-based encoder gives the same tokens, faster
                letters = _byte_letters()
                ranks = {bytes(letters[c] for c in t): i for t, i in model["vocab"].items() if t not in self.special}
                self.ranked = tiktoken.Encoding("lengths", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, token: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
            self.update(self.frequent)
        n = len(self.ranked.encode_ordinary(token)) if self.ranked else self.whole(token)
        self[token] = n
        return n

    def whole(self, text: str) -> int:
        return len(self.library.encode(text, add_special_tokens=False))

    def count(self, text: str) -> int:
        """Tokens of a whole text; one with special strings goes to the library as it is."""
        if not self.plain or any(s in text for s in self.special):
            return self.whole(text)
        return sum(map(self.__getitem__, SPLIT.findall(text)))


@lru_cache(1)
def _lengths(definition: str, frequent: tuple[str, bytes]) -> TokenLengths:
    return TokenLengths(definition, dict(zip(frequent[0].split("\0"), frequent[1])))


def frequent_lengths(texts: DataFrame, definition: str, sample: int, size: int) -> tuple[str, bytes]:
    """The most frequent pre-tokens of about ``sample`` short texts, joined, and a byte each for their lengths.

    The texts are taken by a hash of their id from the whole corpus.  Each task
    counts its own and passes on no more than ``size`` pre-tokens.
    """
    share = min(1.0, sample / max(1, texts.count()))
    some = texts.where((F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))
                       & (F.octet_length("text") < 20_000)).select("text")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                seen.update(SPLIT.findall(text))
        told = [(t, n) for t, n in seen.most_common(size) if "\0" not in t]
        yield pa.record_batch({"token": pa.array([t for t, _ in told], pa.string()),
                               "n": pa.array([n for _, n in told], pa.int64())})

    sums = some.mapInArrow(count, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))
    own = TokenLengths(definition, {})
    lengths = [(r["token"], own[r["token"]]) for r in sums.orderBy(F.desc("n"), "token").limit(size).collect()]
    lengths = [(t, n) for t, n in lengths if n < 256]
    return "\0".join(t for t, _ in lengths), bytes(n for _, n in lengths)


def count_tokens(docs: DataFrame, definition: str, sample: int = 2_000, frequent: int = 50_000,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokens of each whole text, without begin, end or other added tokens.

    ``definition`` is the JSON text of the tokenizer.  Returns ``doc_id,
    n_bytes, n_tokens``, with ``n_bytes`` in UTF-8.  The table of frequent
    pre-tokens has ``frequent`` entries at most, from about ``sample`` texts; it
    only saves time and changes no count.  Special strings within a text count
    as the library takes them.  A null text counts as empty, with no tokens.
    Every row gives one row, repeated ones and those with a null id too; other
    columns are ignored, and an empty table gives an empty result.
    """
    texts = keyed(docs, id_column, text_column)
    shared = docs.sparkSession.sparkContext.broadcast(
        (definition, frequent_lengths(texts, definition, sample, frequent)))

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _lengths(*shared.value)
        for batch in text_slices(batches, 4 << 20):
            counts = [lengths.count(t) for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"id": batch.column("id"), "n_tokens": pa.array(counts, pa.int64()),
                                   "n_bytes": pc.binary_length(batch.column("text")).cast(pa.int64())})

    return texts.mapInArrow(each, "id long, n_tokens long, n_bytes long").select(plain_id(), "n_bytes", "n_tokens")


def token_counts(spark: SparkSession, folder: str, tokenizer_path: str | None = None, limit: int = 1024) -> DataFrame:
    """Tokens of every document and whether they exceed a context of ``limit``.

    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the folder that
    TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        counts = count_tokens(documents(spark, folder), file.read())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
