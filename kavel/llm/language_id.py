"""Language identification of whole texts, with the spans of mixed ones.

Every word gets one score for each language, the log-probability of its letter
trigrams.  The script of a word first narrows the languages that it may belong
to.  The Viterbi path through a text, with a penalty for each change of
language, then labels its words in spans.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kavel.llm.characters import codes, gram_keys
from kavel.llm.frames import documents, keyed, plain_id, text_slices

#: First code point of each script range; letters below and between count as the script named before.
SCRIPTS = ((0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
           (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
           (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
           (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"),
           (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB1D, "hebrew"), (0xFB50, "arabic"),
           (0xFE00, "other"), (0x20000, "han"))
_FIRST = [s[0] for s in SCRIPTS]
#: Words that a worker remembers before it starts afresh, and the least share of a language's words in a script.
REMEMBERED, SCRIPT_SHARE = 400_000, 0.01
UNKNOWN, GRAM = "und", 3


def script(letter: str) -> str:
    return SCRIPTS[bisect_right(_FIRST, ord(letter)) - 1][1]


def letters(word: str) -> str:
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def grams(word: str) -> list[str]:
    padded = f" {word} "
    return [padded[i:i + GRAM] for i in range(len(word))]


@dataclass(frozen=True)
class LanguageModel:
    """Counts of trigrams and of scripts by language, from a bounded sample of labelled texts."""

    languages: tuple[str, ...]
    grams: dict[str, tuple[int, ...]]
    scripts: dict[str, tuple[int, ...]]


def learn(docs: DataFrame, label: str = "lang", per_language: int = 1_500, entries: int = 100_000,
          id_column: str = "doc_id", text_column: str = "text") -> LanguageModel:
    """Learn from about ``per_language`` texts of each language, taken by a hash of their id.

    Rows without a label or text teach nothing.  The model holds the
    ``entries`` most frequent counts of each language at most.
    """
    named = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"), docs[label].alias("label"))
    named = named.where(F.col("label").isNotNull() & F.col("text").isNotNull())
    sizes = {r["label"]: r["n"] for r in named.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel((), {}, {})
    share = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, per_language / n))))
    sample = named.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < F.element_at(share, F.col("label")) * (1 << 20))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[str, str, str]] = Counter()
        for batch in batches:
            for text, name in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                for word, n in Counter(text.lower().split()).items():
                    if word := letters(word):
                        seen[name, "script", script(word[0])] += n
                        for gram in grams(word):
                            seen[name, "gram", gram] += n
        rows = list(zip(*seen)) or [(), (), ()]
        yield pa.record_batch({"label": pa.array(rows[0], pa.string()), "kind": pa.array(rows[1], pa.string()),
                               "value": pa.array(rows[2], pa.string()), "n": pa.array(seen.values(), pa.int64())})

    totals = sample.mapInArrow(count, "label string, kind string, value string, n long").groupBy(
        "label", "kind", "value").agg(F.sum("n").alias("n"))
    languages = tuple(sorted(sizes))
    tables: dict[str, dict[str, list[int]]] = {"gram": {}, "script": {}}
    best = Window.partitionBy("label").orderBy(F.desc("kind"), F.desc("n"), "value")
    for row in totals.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= entries).collect():
        counts = tables[row["kind"]].setdefault(row["value"], [0] * len(languages))
        counts[languages.index(row["label"])] = row["n"]
    return LanguageModel(languages, *({k: tuple(v) for k, v in tables[t].items()} for t in ("gram", "script")))


class WordScores:
    """Scores of the words of a batch; words seen before are not scored again."""

    def __init__(self, model: LanguageModel):
        width = len(model.languages)
        counts = np.array([*model.grams.values()], float).reshape(-1, width)
        keys = gram_keys(codes("".join(model.grams)), GRAM)[::GRAM]
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.uint64(0))  # the last row is for trigrams that were not learnt
        self.gram_scores = np.log((np.concatenate((counts[order], np.zeros((1, width)))) + 1)
                                  / (counts.sum(axis=0) + len(counts) + 1))
        words = np.array([*model.scripts.values()], float).reshape(-1, width).sum(axis=0)
        self.barred = {s: np.where(np.array(n) < SCRIPT_SHARE * words, -50.0, 0.0) for s, n in model.scripts.items()}
        self.rows: dict[str, int] = {}
        self.table = np.zeros((1, width))  # row 0 is for words without letters

    def of(self, texts: list[list[str]]) -> list[np.ndarray]:
        """For the words of each text the rows of ``table`` that hold their scores."""
        if len(self.rows) > REMEMBERED:
            self.rows, self.table = {}, self.table[:1]
        new = set().union(*texts).difference(self.rows)
        lettered = [(w, plain) for w in new if (plain := letters(w))]
        self.rows.update(dict.fromkeys(new, 0))
        self.rows.update(zip((w for w, _ in lettered), range(len(self.table), len(self.table) + len(lettered))))
        if lettered:
            chars = codes(f" {' '.join(plain for _, plain in lettered)} ")
            keys = gram_keys(chars, GRAM)[chars[1:-1] != 32]  # as many for each word as it has letters
            row = np.searchsorted(self.keys[:-1], keys)
            row[self.keys[row] != keys] = len(self.keys) - 1
            begins = np.cumsum([0, *(len(plain) for _, plain in lettered[:-1])])
            scores = np.add.reduceat(self.gram_scores[row], begins)
            first = np.array([script(plain[0]) for _, plain in lettered])
            for name, barred in self.barred.items():
                if barred.any():
                    scores[first == name] += barred
            self.table = np.concatenate((self.table, scores))
        return [np.fromiter(map(self.rows.__getitem__, t), np.int64, len(t)) for t in texts]


def in_one_language(scores: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """For each text the language of a path without changes where that is the best one, else -1.

    Leaving a language pays only if some run of words gains more than the
    penalty in another one.
    """
    begins = np.cumsum(sizes) - sizes
    best = np.add.reduceat(scores, begins).argmax(axis=1)
    gains = scores - scores[np.arange(len(scores)), np.repeat(best, sizes)][:, None]
    sums = np.cumsum(gains, axis=0)
    before = sums - gains
    # Each text lies lower than the one before, so a running minimum starts anew with it.
    drop = np.repeat(np.arange(len(sizes)), sizes)[:, None] * (np.ptp(np.concatenate((sums, before))) + 1)
    most = np.maximum.reduceat(sums - drop - np.minimum.accumulate(before - drop, axis=0), begins).max(axis=1)
    return np.where(most <= penalty, best, -1)


def viterbi(scores: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """The label of every row of ``scores``, whose rows are the words of texts of ``sizes`` in order.

    One Viterbi step serves all texts that are still going on.
    """
    begins = np.cumsum(sizes) - sizes
    order = np.argsort(-sizes, kind="stable")
    begins, sizes = begins[order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(1, int(sizes.max(initial=0)) + 1), "right")
    state = np.zeros((len(sizes), scores.shape[1]))
    moved = np.zeros(scores.shape, bool)  # whether the best way to a label changes language there
    source = np.zeros(len(scores), np.int16)  # and from which label
    for t, k in enumerate(active.tolist()):
        at, now = begins[:k] + t, state[:k]
        top = now.argmax(axis=1)
        change = now[np.arange(k), top][:, None] - penalty
        source[at], moved[at] = top, change > now
        np.maximum(now, change, out=now)
        now += scores[at]
    labels = np.zeros(len(scores), np.int16)
    last = state.argmax(axis=1).astype(np.int16)
    for t in range(len(active) - 1, -1, -1):
        k = active[t]
        at, now = begins[:k] + t, last[:k]
        labels[at] = now
        last[:k] = np.where(moved[at, now], source[at], now)
    return labels


def best_paths(scores: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """The Viterbi labels of all words; texts that never change language need no steps."""
    some = sizes[sizes > 0]
    if not len(some):
        return np.zeros(0, np.int16)
    one = in_one_language(scores, some, penalty)
    labels, mixed = np.repeat(one, some).astype(np.int16), one < 0
    labels[np.repeat(mixed, some)] = viterbi(scores[np.repeat(mixed, some)], some[mixed], penalty)
    return labels


def identify(docs: DataFrame, model: LanguageModel, penalty: float = 12.0, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """The main language of each whole text and the spans of all its languages.

    Returns ``doc_id, lang_pred, score, spans``.  ``score`` is the share of the
    words with letters that are in the main language; of equal shares the first
    name in the alphabet wins.  ``spans`` lists ``lang, first, words`` in order,
    counting words with letters from 0.  Null, empty and letterless texts are
    ``und`` with score 0 and no span, and so is every text when the model has
    no language.  Every row gives one row, repeated ones and those with a null
    id too; other columns are ignored, and an empty table gives an empty result.
    """
    texts = keyed(docs, id_column, text_column)
    result = "id long, lang_pred string, score double, spans array<struct<lang: string, first: int, words: int>>"
    if not model.languages:
        return texts.select(plain_id(), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                            F.array().cast("array<struct<lang: string, first: int, words: int>>").alias("spans"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = np.array(model.languages, object)

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordScores(shared.value)
        for batch in text_slices(batches, 4 << 20):
            rows = known.of([t.lower().split() for t in batch.column("text").to_pylist()])
            rows = [r[r > 0] for r in rows]
            sizes = np.array([len(r) for r in rows])
            labels = best_paths(known.table[np.concatenate(rows)], sizes, penalty)
            preds, scores, spans, at = [], [], [], 0
            for n in sizes.tolist():
                own, at = labels[at:at + n], at + n
                if not n:
                    preds.append(UNKNOWN), scores.append(0.0), spans.append([])
                    continue
                counts = np.bincount(own)
                preds.append(names[counts.argmax()]), scores.append(counts.max() / n)
                cuts = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), n]
                spans.append([{"lang": names[own[a]], "first": a, "words": b - a} for a, b in zip(cuts, cuts[1:])])
            kind = pa.list_(pa.struct({"lang": pa.string(), "first": pa.int32(), "words": pa.int32()}))
            yield pa.record_batch({"id": batch.column("id"), "lang_pred": pa.array(preds, pa.string()),
                                   "score": pa.array(scores, pa.float64()), "spans": pa.array(spans, kind)})

    return texts.mapInArrow(each, result).select(plain_id(), "lang_pred", "score", "spans")


def held_out(doc_id):
    """Whether a document is kept out of learning: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones that are not held out."""
    docs = documents(spark, folder)
    model = learn(docs.where(~held_out(docs["doc_id"])))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score",
                                        F.size("spans").cast("long").alias("n_spans"))
