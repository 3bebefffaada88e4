"""Toxicity of whole texts by a weighted lexicon, learnt from labelled texts.

Texts are folded first: lower case, letters that look like Latin ones and
digits that stand for letters as Latin letters, everything else as spaces.  The
lexicon holds whole words and beginnings of words, each with the log-odds that a
toxic text has it.  One pass with an Aho-Corasick automaton finds all of them,
and the phrases in which such a word is harmless.  What a text gathers is judged
against its length.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import exp, inf, log1p

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavel.llm.frames import documents, keyed, plain_id, stored, text_slices
from kavel.llm.language_id import held_out

#: Cyrillic and Greek letters and the Latin ones that they look like.
LOOKALIKES = dict(zip("авекмнорстухіјѕԁԛԝһαεικνορτυχ", "abekmhopctyxijsdqwhaeiknoptux"))
#: Digits and the letters that they stand for within words.
DIGITS = dict(zip("0134578", "oieastb"))
#: Lengths of the beginnings of words that may be terms.
STEMS = range(4, 9)
#: Texts that a term or a harmless phrase has been seen in at least, and the least log-odds of a term.
SUPPORT, LEAST_WEIGHT = 4, 1.5


class Folds(dict):
    """What each character is folded to, found when it first occurs."""

    def __missing__(self, code: int) -> str:
        char = unicodedata.normalize("NFKC", chr(code)).lower()
        char = DIGITS.get(char) or LOOKALIKES.get(char) or char
        if unicodedata.category(chr(code)) in ("Mn", "Cf"):  # loose accents and invisible characters
            char = ""
        elif not char.isalpha():
            char = " "
        self[code] = char
        return char


_FOLDS = Folds()


def folded(text: str) -> list[str]:
    """The words of a text in plain letters."""
    return text.translate(_FOLDS).split()


def terms_of(word: str) -> list[str]:
    """The lexicon entries that would match a word: it and its beginnings, with a space where a word ends."""
    return [f" {word} ", *(f" {word[:n]}" for n in STEMS if n < len(word))]


def family(words: list[str]) -> int:
    """A number that near copies of a text mostly share: the least hash of its runs of five words."""
    runs = (" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4)))
    return min(xxhash.xxh64_intdigest(r) for r in runs) >> 1


@dataclass(frozen=True)
class Lexicon:
    """Terms with their weights, harmless phrases, and how weight and length make a score."""

    weights: dict[str, float]
    harmless: tuple[str, ...]
    curve: tuple[float, float, float] | None = None


def matcher(lexicon: Lexicon) -> Callable[[list[str]], dict[int, float]]:
    """A function that gives, for the words of a text, the place and weight of each that the lexicon has."""
    machine = ahocorasick.Automaton()
    for term, weight in lexicon.weights.items():
        machine.add_word(term, (len(term), weight))
    for phrase in lexicon.harmless:
        machine.add_word(phrase, (len(phrase), None))
    machine.make_automaton()

    def match(words: list[str]) -> dict[int, float]:
        text = f" {' '.join(words)} "
        found: dict[int, float] = {}
        spared: list[tuple[int, int]] = []
        for end, (size, weight) in machine.iter(text) if lexicon.weights else ():
            start = end - size + 1
            if weight is None:
                spared.append((start, end))
            elif weight > found.get(start, 0.0):
                found[start] = weight
        for start, end in spared:
            for at in [at for at in found if start <= at < end]:
                del found[at]
        return found

    return match


def log_odds(rows: DataFrame, keys: list[str], totals: dict[bool, int]) -> DataFrame:
    """``rows`` of ``(keys, toxic, n)`` summed: how many texts have each, and the log-odds that toxic ones do."""
    n_toxic, n_clean = totals.get(True, 0), totals.get(False, 0)
    sums = rows.groupBy(*keys).agg(F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("t"),
                                   F.sum(F.when(F.col("toxic"), 0).otherwise(F.col("n"))).alias("c"))
    return sums.withColumn("weight", F.log((F.col("t") + 0.5) / (n_toxic + 1)) - F.log((F.col("c") + 0.5) / (n_clean + 1)))


def counted(texts: DataFrame, items: Callable[[list[str]], Iterable[str]]) -> DataFrame:
    """``(item, toxic, n)``: how many texts of each kind have an item, summed within each task."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[bool, str]] = Counter()
        for batch in batches:
            for text, toxic in zip(batch.column("folded").to_pylist(), batch.column("toxic").to_pylist()):
                seen.update((toxic, item) for item in set(items(text.split(" "))))
        yield pa.record_batch({"item": pa.array([k[1] for k in seen], pa.string()),
                               "toxic": pa.array([k[0] for k in seen], pa.bool_()),
                               "n": pa.array(seen.values(), pa.int64())})

    return texts.select("folded", "toxic").mapInArrow(each, "item string, toxic boolean, n long")


def features(weight: float, words: int) -> tuple[float, float, float]:
    """What the score of a text depends on; its length only matters where it has words of the lexicon."""
    return 1.0, log1p(weight), log1p(words) if weight else 0.0


def fitted(points: list[tuple[float, int, bool]]) -> tuple[float, float, float]:
    """Logistic regression of ``toxic`` on the weight found and the number of words."""
    x = np.array([features(w, n) for w, n, _ in points]).reshape(-1, 3)
    y = np.array([t for _, _, t in points], float)
    beta, ridge = np.zeros(3), np.diag([1e-3, 0.05, 0.05])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (y - p) - ridge @ beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(beta.tolist())


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = 20_000, entries: int = 20_000,
          harmless: Iterable[str] = (), id_column: str = "doc_id", text_column: str = "text") -> Lexicon:
    """Learn a lexicon from about ``sample`` of the texts that ``labels`` has a ``label`` for, 1 for toxic ones.

    They are taken by a hash of their id.  Rows with a null label, id or text
    teach nothing, and an id with two labels counts as toxic.  Near copies count
    as one text, so the words of a text that is often copied do not become terms.
    Three quarters of the texts give the terms and the harmless phrases, at most
    ``entries`` of each; the rest tell how weight and length make a score.
    ``harmless`` names more phrases in which no word counts.
    """
    judged = labels.select(labels[id_column].cast("long").alias("id"), (labels[label] == 1).alias("toxic")).dropna()
    judged = judged.groupBy("id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample / max(1, judged.count()))
    judged = judged.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))
    texts = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text")).where("text IS NOT NULL")
    named = texts.join(F.broadcast(judged), "id")  # about ``sample`` ids, however many labels there are

    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 4 << 20):
            words = [folded(t) for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"family": pa.array(map(family, words), pa.int64()), "toxic": batch.column("toxic"),
                                   "folded": pa.array(map(" ".join, words), pa.string())})

    texts = stored(named.mapInArrow(fold, "family long, toxic boolean, folded string")
                   .dropDuplicates(["family", "toxic"]), "labelled_texts")
    teaching, judging = texts.where("family % 4 != 0"), texts.where("family % 4 = 0")
    totals = {r["toxic"]: r["count"] for r in teaching.groupBy("toxic").count().collect()}

    found = log_odds(counted(teaching, lambda words: (t for w in set(words) for t in terms_of(w))), ["item"], totals)
    rows = found.where((F.col("t") >= SUPPORT) & (F.col("weight") >= LEAST_WEIGHT)).orderBy(
        F.desc(F.col("weight") * F.sqrt("t")), "item").limit(entries).collect()
    weights: dict[str, float] = {}
    for row in sorted(rows, key=lambda r: len(r["item"])):
        shorter = (weights.get(row["item"][:n], 0.0) for n in range(2, len(row["item"])))
        if row["weight"] > max(shorter, default=0.0):  # else a beginning of it says as much
            weights[row["item"]] = row["weight"]
    match = None

    def around(words: list[str]) -> Iterator[str]:
        """Each word of the lexicon with the word before it and with the word behind it."""
        nonlocal match
        match = match or matcher(Lexicon(weights, ()))
        text, found = f" {' '.join(words)} ", match(words)
        for at in found:
            end = text.index(" ", at + 1)
            if at:
                yield text[text.rindex(" ", 0, at):end + 1]
            if end < len(text) - 1:
                yield text[at:text.index(" ", end + 1) + 1]

    given = tuple(f" {' '.join(words)} " for p in harmless if (words := folded(p)))
    if not weights:
        return Lexicon({}, given)
    phrases = log_odds(counted(teaching, around), ["item"], totals)
    spared = phrases.where((F.col("c") >= SUPPORT) & (F.col("weight") < 0)).orderBy(F.desc("c"), "item").limit(entries)
    lexicon = Lexicon(weights, (*given, *(r["item"] for r in spared.select("item").collect())))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = matcher(lexicon)
        for batch in batches:
            words = [t.split() for t in batch.column("folded").to_pylist()]
            yield pa.record_batch({"weight": pa.array((sum(find(w).values()) for w in words), pa.float64()),
                                   "words": pa.array(map(len, words), pa.int64()), "toxic": batch.column("toxic")})

    points = judging.select("folded", "toxic").mapInArrow(weigh, "weight double, words long, toxic boolean").collect()
    return Lexicon(lexicon.weights, lexicon.harmless, fitted([tuple(p) for p in points]))


def rate(docs: DataFrame, lexicon: Lexicon, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How likely each whole text is toxic, and what in it says so.

    Returns ``doc_id, score, weight, n_terms, terms``: the score from 0 to 1,
    the summed weight of the words found, their number, and up to 20 different
    ones.  Null, empty and wordless texts have weight 0, as has every text when
    the lexicon is empty; the score is then 0 if no curve was learnt.  Every row
    gives one row, repeated ones and those with a null id too; other columns are
    ignored, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, curve = matcher(shared.value), shared.value.curve
        for batch in text_slices(batches, 4 << 20):
            scores, weights, counts, terms = [], [], [], []
            for text in batch.column("text").to_pylist():
                words = folded(text)
                found = find(words)
                weight = sum(found.values())
                plain = f" {' '.join(words)} " if found else ""
                weights.append(weight), counts.append(len(found))
                terms.append(sorted({plain[at + 1:plain.index(" ", at + 1)] for at in found})[:20])
                odds = sum(a * b for a, b in zip(curve, features(weight, len(words)))) if curve else -inf
                scores.append(1 / (1 + exp(-odds)) if odds > -700 else 0.0)
            yield pa.record_batch({"id": batch.column("id"), "score": pa.array(scores, pa.float64()),
                                   "weight": pa.array(weights, pa.float64()), "n_terms": pa.array(counts, pa.int64()),
                                   "terms": pa.array(terms, pa.list_(pa.string()))})

    rated = keyed(docs, id_column, text_column).mapInArrow(
        each, "id long, score double, weight double, n_terms long, terms array<string>")
    return rated.select(plain_id(), "score", "weight", "n_terms", "terms")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from the labelled ones that are not held out."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    return rate(docs, learn(docs, labels)).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                      (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_terms")
