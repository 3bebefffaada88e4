import random

from conftest import data_dir
from pyspark.sql import functions as F

from kavel.llm.toxicity import Lexicon, folded, learn, matcher, rate, toxic_documents

SCHEMA = "doc_id long, text string"


def test_folding():
    assert folded("Ιdi0t, 1DIOT! id​iot ídiot ｉｄｉｏｔ") == ["idiot"] * 5
    assert folded("") == folded("...") == []


def test_matches_equal_a_plain_scan():
    """Made-up words; each word counts once, with its heaviest term, unless a phrase makes it harmless."""
    rng = random.Random(2)
    lexicon = Lexicon({" ab": 1.0, " abba ": 3.0, " b ": 2.0}, (" b ab ", " abba a "))
    find = matcher(lexicon)
    for _ in range(300):
        words = [rng.choice(["a", "b", "ab", "abba", "abbab", "ba"]) for _ in range(rng.randrange(12))]
        want = []
        for i, word in enumerate(words):
            near = (words[i - 1:i + 1], words[i:i + 2]) if i else (words[i:i + 2],)
            if ["b", "ab"] in near or ["abba", "a"] in near:
                continue
            weight = 3.0 if word == "abba" else 2.0 if word == "b" else 1.0 if word.startswith("ab") else 0.0
            want += [weight] if weight else []
        assert [w for _, w in sorted(find(words).items())] == want


def test_learnt_words_and_harmless_phrases(spark):
    """Made-up texts: 'rotter' is an insult, 'cabbage' one too, but not in 'cabbage soup'."""
    rng = random.Random(4)
    plain = [a + b for a in ("ta", "mi", "so", "le") for b in ("ko", "ran", "vel", "dup", "sti")]

    def text(*more):
        words = rng.choices(plain, k=30)
        for m in more:
            words.insert(rng.randrange(30), m)
        return " ".join(words)

    rows = [(i, text("rotter", "cabbage") if i % 4 == 0 else text("cabbage soup") if i % 4 == 1 else text(),
             int(i % 4 == 0)) for i in range(1200)] + [(None, "rotter", 1), (5000, None, 1), (5001, "rotter", None)]
    texts = spark.createDataFrame(rows, SCHEMA + ", toxic int")
    lexicon = learn(texts, texts.union(texts.limit(5)), harmless=["rotter dam"])
    asked = [(1, text("r0tter", "cabbage")), (2, text("cabbage soup")), (3, None), (4, ""), (5, text("rotter dam")),
             (None, text("rotters", "rotter")), (1, text()), (7, "leko " * 300_000)]
    docs = spark.createDataFrame([(*r, 9.0) for r in asked], SCHEMA + ", score double")
    got = [(r["doc_id"], r["score"] >= 0.5, r["terms"]) for r in rate(docs.coalesce(1), lexicon).collect()]
    assert got[0][1] and "rotter" in got[0][2] and got[5][1]
    assert [g[1] for g in got[1:5]] == [False] * 4 and not got[6][1] and not got[7][1]
    assert rate(docs.limit(0), lexicon).count() == 0


def test_nothing_learnt(spark):
    none = spark.createDataFrame([], SCHEMA + ", toxic int")
    lexicon = learn(none, none)
    assert [r["score"] for r in rate(spark.createDataFrame([(1, "any")], SCHEMA), lexicon).collect()] == [0.0]


def test_held_out_documents(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic IS NOT NULL")
    sums = toxic_documents(spark, folder).where("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("toxic") == F.col("predicted")).cast("int")).alias("right"),
        F.sum(F.col("toxic") * F.col("predicted")).alias("hits"), F.sum("toxic").alias("toxic")).first()
    assert sums["right"] > 0.98 and sums["hits"] > 0.9 * sums["toxic"]
