"""SentencePiece encoding that keeps the place of every piece, and decoding.

A text is first normalised as its model asks: at each place the longest rule
of the model's compiled character map is applied, and every normalised
character records the source byte that it came from.  The lengths of the
pieces then give their byte spans in the original text.

Where no piece of the vocabulary reaches from a word into the space before the
next one, words are encoded on their own.  Equal words then cost one call
of the library in each worker, and the ids are those of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from kavel.llm.frames import documents, keyed, plain_id, text_slices

SPACE = "▁"
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED = 400_000


class CharacterMap:
    """Replacement rules of a compiled character map: a double-array trie and its texts."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.texts = compiled[4 + size:]
        heads = (chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000)
        known = "".join(re.escape(c) for c in heads if self.units and self._walk(c.encode(), 0)[1])
        #: Finds the characters that a rule may start with; all others stay as they are.
        self.heads = re.compile(f"[{known}\U00010000-\U0010FFFF]") if self.units else None

    def _walk(self, data: bytes, at: int) -> tuple[tuple[int, int] | None, bool]:
        """The longest rule at ``at`` as (length, place of its text), and whether all of ``data`` fits the trie."""
        units, best = self.units, None
        node = (units[0] >> 10) << ((units[0] & 512) >> 6)
        for i in range(at, len(data)):
            node ^= data[i]
            unit = units[node] if node < len(units) else 0
            if unit & 0x800000FF != data[i]:
                return best, False
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit & 256:
                best = (i + 1 - at, units[node] & 0x7FFFFFFF)
        return best, True

    def longest(self, data: bytes, at: int) -> tuple[int, str] | None:
        """Bytes that the longest rule at ``at`` takes, and what it puts there."""
        best, _ = self._walk(data, at)
        if best is None:
            return None
        return best[0], self.texts[best[1]:self.texts.index(b"\0", best[1])].decode()


def char_starts(text: str) -> np.ndarray:
    """The UTF-8 byte offset of each character, and of the end."""
    if text.isascii():
        return np.arange(len(text) + 1)
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    sizes = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
    return np.concatenate(([0], np.cumsum(sizes)))


class PieceModel:
    """A SentencePiece model with source offsets for every piece."""

    def __init__(self, proto: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=proto)
        model = model_pb2.ModelProto.FromString(proto)
        self.rules, self.map = model.normalizer_spec, CharacterMap(model.normalizer_spec.precompiled_charsmap)
        if model.trainer_spec.treat_whitespace_as_suffix or not self.rules.escape_whitespaces:
            raise ValueError("models that put white space after words or keep it unescaped are not supported")
        pieces = [(p.piece, p.type) for p in model.pieces]
        self.unknown, self.end = self.library.unk_id(), self.library.eos_id()
        # Of the byte pieces of one character the first covers it and the others are empty.
        self.lengths = np.array([(0 if 0x80 <= int(p[3:5], 16) < 0xC0 else 1) if kind == 6 else len(p)
                                 for p, kind in pieces], np.int64)
        plain = (model.trainer_spec.model_type == model_pb2.TrainerSpec.BPE and self.rules.add_dummy_prefix
                 and not self.map.units and not self.rules.remove_extra_whitespaces
                 and not any(kind == 4 or re.search(f"[^{SPACE}]{SPACE}", p) for p, kind in pieces))
        self.known: dict[str, bytes] | None = {} if plain else None

    def normalised(self, text: str) -> tuple[str, np.ndarray]:
        """The text that is cut into pieces, and the source byte of each of its characters and of its end."""
        starts, trim = char_starts(text), self.rules.remove_extra_whitespaces
        if not self.map.units and not trim:
            out, source = text.replace(" ", SPACE), starts
        else:
            data, chars, places, at = text.encode(), [], [], 0
            index = dict(zip(starts.tolist(), range(len(starts))))
            while at < len(text):
                found = self.map.heads.search(text, at) if self.map.heads else None
                stop = found.start() if found else len(text)
                chars += text[at:stop]
                places += starts[at:stop].tolist()
                if found:
                    size, put = self.map.longest(data, int(starts[stop])) or (0, text[stop])
                    chars += put
                    places += [int(starts[stop])] * len(put)
                    stop = index[int(starts[stop]) + size] if size else stop + 1
                at = stop
            if trim:
                keep = [i for i, c in enumerate(chars) if c != " " or (i and chars[i - 1] != " ")]
                if keep and chars[keep[-1]] == " ":
                    keep.pop()
                end = places[keep[-1] + 1] if keep and keep[-1] + 1 < len(places) else len(data)
                chars, places = [chars[i] for i in keep], [places[i] for i in keep]
            else:
                end = len(data)
            out, source = "".join(chars).replace(" ", SPACE), np.array([*places, end], np.int64)
        if out and self.rules.add_dummy_prefix:
            return SPACE + out, np.concatenate((source[:1], source))
        return out, source

    def _word(self, word: str) -> bytes:
        """Ids of one word with the spaces before it."""
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        # The library puts one space before what it gets, so one is taken off here.
        ids = self.library.encode(word[1:]) if len(word) > 1 else [self.library.piece_to_id(SPACE)]
        self.known[word] = out = np.array(ids, np.int32).tobytes()
        return out

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids without an end id, and the source bytes where they start, with the end of the last one."""
        normal, source = self.normalised(text)
        if self.known is None:
            ids = np.array(self.library.encode(text), np.int32)
        else:
            words = re.findall(f"{SPACE}+[^{SPACE}]*", normal) if SPACE * 2 in normal else [
                SPACE + w for w in normal[1:].split(SPACE)] if normal else []
            known, learn = self.known.get, self._word
            ids = np.frombuffer(b"".join([known(w) or learn(w) for w in words]), np.int32)
        lengths = self.lengths[ids]
        if (ids == self.unknown).any():  # an unknown piece is as long as its text
            lengths = np.array([len(p) if i == self.unknown else n for p, i, n in zip(
                self.library.encode(text, out_type=str), ids.tolist(), lengths.tolist())], np.int64)
        return ids, source[np.concatenate(([0], np.cumsum(lengths)))]


@lru_cache(1)
def _model(proto: bytes) -> PieceModel:
    return PieceModel(proto)


def read_model(path: str) -> bytes:
    """The bytes of a model file on this machine; they travel to the executors with the job."""
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes, end_id: bool = True, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """Piece ids of each whole text and where each piece starts in it.

    Returns ``doc_id, ids, offsets``.  Piece ``i`` covers the UTF-8 bytes from
    ``offsets[i]`` up to ``offsets[i + 1]`` of the original text.  ``end_id``
    adds the model's end id, which covers nothing.  Of the byte pieces of one
    character, the first covers it.  A null text counts as empty and has no
    pieces but the end id.  Ids may be null, every row gives one row, repeated
    ones too, other columns are ignored, and an empty table gives an empty
    result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _model(shared.value)
        last = np.array([own.end] if end_id else [], np.int32)
        for batch in text_slices(batches, 2 << 20):
            found = [own.encode(t) for t in batch.column("text").to_pylist()]
            ids = [np.concatenate((i, last)) for i, _ in found]
            offsets = [np.concatenate((o, np.repeat(o[-1:], len(last)))).astype(np.int32) for _, o in found]
            yield pa.record_batch({"id": batch.column("id"), "ids": _lists(ids), "offsets": _lists(offsets)})

    return keyed(docs, id_column, text_column).mapInArrow(
        each, "id long, ids array<int>, offsets array<int>").select(plain_id(), "ids", "offsets")


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(rows))


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """The rows of ``encode`` with ``decoded``, the text that the library makes of ``ids``."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _model(shared.value).library
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = [library.decode(i) if i else "" for i in part.column("ids").to_pylist()]
                yield part.append_column("decoded", pa.array(texts, pa.string()))

    return encoded.mapInArrow(each, "doc_id long, ids array<int>, offsets array<int>, decoded string")


def piece_digests(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Per document: number and digest of its piece ids, digest of the decoded text, and bytes that pieces cover.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names.
    """
    model = read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return decode(encode(documents(spark, folder), model), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.element_at("offsets", -1) - F.element_at("offsets", 1)).cast("long").alias("n_covered_bytes"))
