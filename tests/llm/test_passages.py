"""Benchmark passages against plain edit distance, on texts made up for the tests."""

import random

from kavel.llm.decontamination import PassageIndex, find_passages, normalised

SCHEMA = "doc_id long, text string"


def least_edits(passage, text):
    """Edits that turn the passage into some part of the text, by the whole table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        fresh = [i]
        for j, b in enumerate(text, 1):
            fresh.append(min(row[j - 1] + (a != b), row[j] + 1, fresh[-1] + 1))
        row = fresh
    return min(row)


def letters(rng, n):
    return "".join(rng.choice("abcdefgh ij") for _ in range(n))


def test_texts_that_end_within_a_passage():
    passage = normalised(letters(random.Random(1), 140))[:120]
    index = PassageIndex([(7, passage)], 10, 0.06)
    for n in range(121):
        found = {i for i, *_ in index.matches(["before", passage[:n]])}
        assert found == ({1} if n >= 113 else set())
        assert {i for i, *_ in index.matches([passage[n:], passage[:n]])} >= ({0} if n == 0 else {1} if n >= 113 else set())


def test_neighbouring_texts_with_a_periodic_passage():
    for unit in ("ab ", "- ", "=", "abc"):
        run = (unit * 200)[:160].strip()
        texts = [f"{run} {k}" for k in range(5)]
        assert {i for i, *_ in PassageIndex([(1, run[:120])], 10, 0.06).matches(texts)} == set(range(5))


def test_equals_plain_edit_distance():
    rng = random.Random(9)
    passages = [normalised(letters(rng, 90)) for _ in range(4)]
    index = PassageIndex(list(enumerate(passages)), 10, 0.06)
    for _ in range(12):
        texts = []
        for _ in range(6):
            held = list(rng.choice(passages))
            for _ in range(rng.randrange(9)):
                at = rng.randrange(len(held))
                held[at:at + rng.randrange(2)] = rng.choice(["", "x", "yz"[:1]])
            texts.append(normalised(letters(rng, rng.randrange(60)) + "".join(held) + letters(rng, rng.randrange(60))))
        want = {(i, p) for i, t in enumerate(texts) for p, passage in enumerate(passages)
                if least_edits(passage, t) <= int(len(passage) * 0.06)}
        assert {(i, p) for i, p, *_ in index.matches(texts)} == want


def test_short_items_match_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "What is  Two plus two?"), (2, "two plus twofold"), (3, None), (None, "two plus two"),
                                  (5, "éa " * 400_000 + "TWO plus two")], SCHEMA)
    items = spark.createDataFrame([(1, "two PLUS two"), (2, "two plus two?"), (3, ""), (4, None), (5, "ab")],
                                  "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_passages(docs, items).collect()}
    assert found == {(1, 2), (None, 1), (5, 1)}
