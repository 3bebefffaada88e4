"""What each stage of the corpus pipeline keeps, on small texts made up for the tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"
RNG = random.Random(6)
PROSE = [" ".join("".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(2, 8))) for _ in range(80)) for _ in range(3)]


def kept(stage, spark, rows, folder=""):
    out = stage(spark, spark.createDataFrame(rows, SCHEMA).coalesce(1), folder)
    assert stage is corpus_pipeline.encoded or out.columns == ["doc_id", "text", "lang"]
    return sorted((r["doc_id"] for r in out.collect()), key=lambda i: (i is None, i))


@pytest.fixture(scope="module")
def benchmark(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, PROSE[0])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_texts_stay_where_no_language_is_labelled(spark):
    rows = [(1, "a plain text", None), (2, None, None), (3, "12 + 34", None), (None, "", None), (5, "漢字", None),
            (5, "漢字", None), (None, "word", None)]
    assert kept(corpus_pipeline.in_a_language, spark, rows) == [1, 5, 5, None]


def test_found_languages_are_noted_and_can_be_chosen(spark):
    english, dutch = "the house was sold with the garden ", "het huis is verkocht met een grote tuin "
    rows = [(i, english * 3, "en") for i in range(5)] + [(i, dutch * 3, "nl") for i in range(5, 10)]
    rows += [(20, english, None), (None, dutch, None), (None, "12 + 34", None), (21, None, "en")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = corpus_pipeline.in_a_language(spark, docs, "")
    assert {(r["doc_id"], r["lang"]) for r in found.where("doc_id IS NULL OR doc_id > 9").collect()} == {(20, "en"), (None, "nl")}
    assert {r["lang"] for r in corpus_pipeline.in_a_language(spark, docs, "", {"nl"}).collect()} == {"nl"}


def test_one_of_equal_texts_stays(spark):
    rows = [(4, "same  text", None), (None, "same text", None), (5, "same text", None), (6, "other", None),
            (6, "other", None), (7, None, None), (None, "", None)]
    assert len(kept(corpus_pipeline.without_copies, spark, rows)) == 3


def test_one_of_near_copies_stays(spark):
    near = PROSE[1].upper()
    rows = [(4, PROSE[1], None), (None, near, None), (5, near, None), (5, near, None), (6, PROSE[2], None), (None, PROSE[0], None)]
    assert kept(corpus_pipeline.without_near_copies, spark, rows) == [4, 6, None]


def test_only_texts_with_benchmark_passages_go(spark, benchmark):
    held = PROSE[2] + " " + PROSE[0][40:300]
    rows = [(1, held, None), (None, held, None), (None, PROSE[2], None), (3, PROSE[1], None), (3, PROSE[1], None), (3, held, None)]
    assert kept(corpus_pipeline.without_benchmark, spark, rows, benchmark) == [3, 3, None]


def test_every_text_is_encoded(spark):
    assert kept(corpus_pipeline.encoded, spark, [(1, "a text", None), (1, "a text", None), (None, None, None)]) == [1, 1, None]


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES])
def test_an_empty_table_stays_empty(spark, benchmark, stage):
    assert kept(stage, spark, [], benchmark) == []
