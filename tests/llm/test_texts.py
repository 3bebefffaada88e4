"""Tokens, languages, benchmark passages and personal data, on texts made up for the tests."""

import os
import random
import re

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kavel.llm import decontamination, language_id, personal_data, sentencepieces, token_counts

TEXTS = ["", " ", "  two  spaces ", "Hello world", "▁ literal ▁▁x", "naïve 漢字 😀 \x00 tab\t\n\n end", "a" * 3000,
         "You're <|endoftext|> here <s>", "1234 5678,90", None]
SCHEMA = "doc_id long, text string, ids string, spans string"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_equal_the_library_and_cover_the_text(spark):
    model = sentencepieces.read_model(tokenizer("piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = sentencepieces.decode(sentencepieces.encode(frame(spark, TEXTS), model), model).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r["doc_id"]] or ""
        assert r["ids"] == library.encode(text, add_eos=True) and r["decoded"] == library.decode(r["ids"])
        data, offsets = text.encode(), r["offsets"]
        assert offsets[0] == 0 and offsets[-1] == len(data) and offsets == sorted(offsets)
        for i, a, b in zip(r["ids"], offsets, offsets[1:]):
            piece = library.id_to_piece(i)
            if a < b and not library.is_byte(i):
                assert piece.replace("▁", " ").lstrip(" ") == data[a:b].decode().replace("▁", " ").lstrip(" ")


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf", "nfkc"])
def test_character_map_equals_the_library(rule):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    spec = sentencepieces.model_pb2.NormalizerSpec.FromString(library.serialized_normalizer_spec())
    rules = sentencepieces.CharacterMap(spec.precompiled_charsmap)
    for text in ("ﬁne", "Ｆｕｌｌ", "éx", "①②", "ｶﾞ", "plain", "㍿"):
        out, at, data = "", 0, text.encode()
        while at < len(data):
            size, put = rules.longest(data, at) or (len(data[at:].decode()[0].encode()), data[at:].decode()[0])
            out, at = out + put, at + size
        assert out == library.normalize(text).removeprefix("▁")


def test_token_counts_equal_the_library(spark):
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(
        frame(spark, TEXTS), definition, sample=3, frequent=5).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False)))
                   for i, t in enumerate(TEXTS)}


def test_languages_of_whole_and_mixed_texts(spark):
    rng = random.Random(2)
    vocabulary = {"aa": ["tharo", "wesh", "ningo", "thew"], "bb": ["éliou", "quaix", "oulé", "queau"],
                  "cc": ["привет", "слово", "текст"]}
    text = lambda lang, n: " ".join(rng.choices(vocabulary[lang], k=n))
    known = spark.createDataFrame([(i, text(g, 30), g) for i, g in enumerate(["aa", "bb", "cc"] * 10)] + [
        (99, None, "aa"), (98, "words", None)], "doc_id long, text string, lang string")
    model = language_id.learn(known)
    assert model.languages == ("aa", "bb", "cc")
    texts = [text("aa", 20), text("bb", 9) + " " + text("aa", 30), text("cc", 3), "12 34 !?", None, ""]
    got = {r["doc_id"]: r for r in language_id.identify(frame(spark, texts), model).collect()}
    assert [got[i]["lang_pred"] for i in range(6)] == ["aa", "aa", "cc", "und", "und", "und"]
    assert [(s["lang"], s["first"], s["words"]) for s in got[1]["spans"]] == [("bb", 0, 9), ("aa", 9, 30)]
    assert got[1]["score"] == pytest.approx(30 / 39) and got[4]["score"] == 0


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_benchmark_passages_with_few_edits(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n))
    items = [prose(25), prose(70), "too short", None]
    edited = items[0][:50] + "X" + items[0][51:90] + items[0][92:]
    texts = [prose(50) + "  " + items[0].upper() + "\n" + prose(9), prose(30) + " " + edited, prose(200),
             items[1][100:330], None, "", items[0][:40] + " " + prose(40), "too short"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for block in (4_000_000, 200):
        found = decontamination.find_passages(frame(spark, texts), benchmark, block_chars=block).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 0), (3, 1), (7, 2)}
        assert {r["doc_id"]: r["edits"] for r in found}[0] == 0
    assert decontamination.find_passages(frame(spark, texts), benchmark.where("false")).count() == 0


def test_base_spans_equal_plain_patterns_and_revealing_terms_are_added(spark):
    # Addresses, numbers and names made up for the test.
    filler = ["green", "river", "stone", "cloud", "paper", "light", "sound", "table"]
    rng = random.Random(6)
    some = lambda: " ".join(rng.sample(filler, 5))
    texts = [f"{some()} Jorven a.b@mail.example {some()}" for _ in range(5)]
    texts += [f"{some()} c{i}@mail.example {some()}" for i in range(5)] + [some() for _ in range(60)]
    texts += ["1.2.3.4 256.1.1.1 a@b.c_d@e.f", "+1 (555) 123-4567 and +12", "4111 1111 1111 1111", None, "1 " * 20000]
    got = {r["doc_id"]: r for r in personal_data.personal_spans(frame(spark, texts)).collect()}
    assert len(got) == len(texts)
    kinds = lambda i: [(s["kind"], texts[i][s["start"]:s["end"]]) for s in got[i]["spans"]]
    assert all(kinds(i) == [("email", "a.b@mail.example"), ("term", "Jorven")] for i in range(5))
    assert all(kinds(i) == [("email", f"c{i - 5}@mail.example")] for i in range(5, 10))
    assert kinds(70) == [("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4")]
    assert kinds(71) == [("phone", "+1 (555) 123-4567")] and kinds(72) == [("card", "4111 1111 1111 1111")]
    assert not got[73]["spans"] and not any(got[i]["spans"] for i in range(10, 70))
    spans = personal_data.personal_spans(frame(spark, texts)).withColumnRenamed("spans", "found")
    masked = frame(spark, texts).join(spans, "doc_id").where("doc_id = 0").select(
        personal_data.masked(F.col("text"), F.col("found"))).first()[0]
    assert "<term> <email>" in masked and not re.search("Jorven|a.b@", masked)


def test_terms_anywhere_in_a_few_documents_reveal_an_entity(spark):
    # Addresses and names made up for the test.
    rng = random.Random(7)
    common = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(50)]
    some = lambda n: " ".join(rng.choices(common, k=n))
    texts = [f"Jorven {some(40)} j@mail.example" for _ in range(2)]  # far away
    texts += [f"Maldis m@mail.example {some(40)}" for _ in range(2)]  # the first word
    texts += [f"Onceling {some(40)} once@mail.example"]  # seen once: no evidence
    copied = f"Copyling {some(40)} copy@mail.example {some(40)}"
    texts += [copied, copied, f"{copied} {some(1)}"] + [some(40) for _ in range(200)]
    got = {r["doc_id"]: r["spans"] for r in personal_data.personal_spans(frame(spark, texts)).collect()}
    terms = [[texts[i][s["start"]:s["end"]] for s in got[i] if s["kind"] == "term"] for i in range(len(texts))]
    assert terms == [["Jorven"]] * 2 + [["Maldis"]] * 2 + [[]] * 204


def test_credentials_and_short_names(spark):
    # Keys, passwords, addresses and names made up for the test.
    rng = random.Random(8)
    common = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(50)]
    some = lambda n: " ".join(rng.choices(common, k=n))
    key, token = "AKIA" + "EXAMPLE7" * 2, "ghp_" + "a1B2" * 9
    texts = [f"{some(9)} {key} {some(9)}", f"x {token}.", "my_password = abc123def; next", "API-KEY: 0123456789",
             "-----BEGIN RSA PRIVATE KEY-----", f"{key}9", "password: unknown to us", "the secret: 12", "tokens=abcdef123456"]
    texts += [f"{some(30)} Amy {some(30)} b.z@mail.example" for _ in range(3)] + [some(40) for _ in range(200)]
    found = personal_data.personal_spans(frame(spark, texts)).collect()
    got = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"]:s["end"]]) for s in r["spans"]] for r in found}
    assert [got[i] for i in range(5)] == [[("secret", x)] for x in (
        key, token, "password = abc123def", "API-KEY: 0123456789", "-----BEGIN RSA PRIVATE KEY-----")]
    assert all(got[i] == [("email", "b.z@mail.example"), ("term", "Amy")] for i in range(9, 12))
    assert not any(got[i] for i in (*range(5, 9), *range(12, 212)))


@pytest.mark.parametrize("job", [
    personal_data.personal_spans,
    lambda d: language_id.identify(d, language_id.LanguageModel((), {}, {})),
    lambda d: sentencepieces.encode(d, sentencepieces.read_model(tokenizer("piece_bpe_32k.model"))),
    lambda d: token_counts.count_tokens(d, open(tokenizer("byte_bpe_50k.json"), encoding="utf-8").read())])
def test_empty_tables(spark, job):
    assert job(frame(spark, ["x"]).where("doc_id < 0")).count() == 0
