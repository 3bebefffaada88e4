"""Deduplication operators against brute-force versions, on small texts made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from kavel.llm import exact_dedup, line_dedup, simhash_dedup, substring_dedup, suffix_dedup, windows
from kavel.llm.components import smallest_reachable
from kavel.session import new_work_dir

SCHEMA = "doc_id long, text string, id string, bucket string, kept string"  # extra columns with clashing names


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Texts that share passages, with a null, blanks, a repeated row, a null id and a periodic text."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(60)]
    passages = [" ".join(rng.choices(words, k=40)) for _ in range(4)]
    texts = []
    for i in range(60):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(3)]
        parts.insert(rng.randint(0, 3), rng.choice(passages)[rng.randint(0, 40):])
        texts.append((i, rng.choice([" ", "\n", "\t "]).join(parts)))
    odd = [(100, None), (101, ""), (102, " \n "), (103, "ab" * 400), (104, "ab" * 90), (105, passages[0] + " ok"),
           (106, passages[0] + " ok"), (None, passages[1]), (107, "Word")]
    return texts + odd + texts[:2]


def order(doc_id):
    return -1 if doc_id is None else doc_id


def test_repeated_words_match_brute_force(spark, rows):
    k, first, want = 20, {}, {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - k + 1):
            key, place = tuple(words[i:i + k]), (order(doc_id), i)
            first[key] = min(first.get(key, place), place)
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = {j for i in range(len(words) - k + 1) if first[tuple(words[i:i + k])] < (order(doc_id), i)
                for j in range(i, i + k)}
        want[doc_id] = (len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode())
    got = substring_dedup.remove_repeated_words(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in got} == want
    assert sum(n for _, n, _ in want.values()) > 500


def test_repeated_bytes_match_brute_force(spark, rows):
    k, first, want = 50, {}, {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - k + 1):
            first[data[i:i + k]] = min(first.get(data[i:i + k], order(doc_id)), order(doc_id))
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = {j for i in range(len(data) - k + 1) if first[data[i:i + k]] < order(doc_id) for j in range(i, i + k)}
        want[doc_id] = (len(data), sum(j - 1 not in gone for j in gone),
                        bytes(b for j, b in enumerate(data) if j not in gone))
    got = suffix_dedup.remove_repeated_bytes(frame(spark, rows)).collect()
    assert {r["doc_id"]: (r["n_bytes"], len(r["removed"]), bytes(r["kept"])) for r in got} == want


def test_a_phrase_in_new_surroundings_fills_no_bucket(spark, rows, monkeypatch):
    monkeypatch.setattr(windows, "BUCKET", 10_000)
    rng = random.Random(8)
    new = lambda: "".join(rng.choices("abcdefghijklmnop", k=20))
    texts = [(i, "".join(new() + " as is said in all of them " for _ in range(20))) for i in range(200)]
    docs = spark.createDataFrame(texts, "id long, text string")
    spec = windows.Windows(50, 8, words=False, repeats_in_text=False)
    packed = windows.pack_windows(docs, spec, windows.even_deal(docs, spec))
    sizes = packed.groupBy("bucket").applyInArrow(lambda t: pa.table({"size": [len(
        windows._unpacked(t.to_batches(), spec)[0].data)]}), "size long").collect()
    assert max(r["size"] for r in sizes) <= 3 * 10_000
    # Equal strings still meet.
    monkeypatch.setattr(windows, "BUCKET", 500)
    test_repeated_bytes_match_brute_force(spark, rows + [(i + 1000, t[:400]) for i, t in texts[:40] * 2])
    test_repeated_words_match_brute_force(spark, rows)


def test_longest_previous_factors():
    texts = [b"banana..", b"bananas.", b"bandana.", b"banana.."]
    rows = np.frombuffer(b"".join(texts), np.uint8).reshape(4, 8)
    assert suffix_dedup.longest_previous_factors(rows, np.full(4, 8), np.array([3, 1, 2, 5])).tolist() == [6, 0, 3, 8]


def test_exact_copies_and_later_loads(spark, rows):
    index = exact_dedup.DigestIndex(spark, new_work_dir(spark, "test_index"))
    got = {r["doc_id"]: r for r in exact_dedup.deduplicate(frame(spark, rows), index).collect()}
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    for text, ids in groups.items():
        for doc_id in ids:
            r = got[doc_id]
            assert (r["keep_id"], r["group_size"]) == (min(ids, key=order), len(ids))
            assert r["kept"] == (doc_id == r["keep_id"]) or doc_id is None
            assert bytes(r["digest"]) == hashlib.sha256(text.encode()).digest()
    later = exact_dedup.deduplicate(frame(spark, [(1, rows[5][1]), (2, "all new"), (3, "all new")]), index)
    assert {r["doc_id"]: (r["keep_id"], r["kept"]) for r in later.collect()} == {1: (5, False), 2: (2, True), 3: (2, False)}
    assert index.read().count() == len(groups) + 1


def test_trie_join_finds_all_close_pairs(spark):
    rng = random.Random(9)
    values = {rng.getrandbits(64) for _ in range(300)} | {0, 1, 2 ** 63}
    for value in list(values)[:150]:
        for bits in (1, 2, 3):
            values.add(value ^ sum(1 << b for b in rng.sample(range(64), bits)))
    values = sorted(values)
    want = {(a, b) for i, a in enumerate(values) for b in values[i + 1:] if (a ^ b).bit_count() <= 2}
    prints = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "print long")
    got = [tuple(sorted((r["a"] % 2 ** 64, r["b"] % 2 ** 64)))
           for r in simhash_dedup.linked_prints(prints.repartition(3), 2).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_fingerprint_is_the_majority_of_shingle_hashes(spark):
    text = "One two THREE\tfour  five É"
    words = "one two three four five É".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), seed=42) for i in range(4)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 4)
    assert simhash_dedup.fingerprint(text.encode(), 3) == want
    docs = frame(spark, [(1, text), (2, text), (5, None), (4, " "), (None, "other words")])
    got = {r["doc_id"]: r["component_id"] for r in simhash_dedup.near_duplicates(docs).collect()}
    assert got == {1: 1, 2: 1, 5: 4, 4: 4, None: None}


def test_long_chains_are_one_component(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 200)]
    random.Random(1).shuffle(edges)
    got = {r["id"]: r["component"] for r in smallest_reachable(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 200: 100}


def test_an_added_line_moves_only_near_chunk_borders(spark):
    lines = [f"line {i}" for i in range(400)]
    texts = frame(spark, [(0, "\n".join(lines)), (1, "\n".join(lines[:200] + ["added"] + lines[200:]))])
    hashed = line_dedup.line_hashes(line_dedup.keyed(texts, "doc_id", "text"))
    chunks = {0: {}, 1: {}}
    for r in line_dedup.line_chunks(hashed, 4).collect():
        chunks[r["id"]][r["at"]] = (r["size"], r["hash"])
    for i, n in ((0, 400), (1, 401)):  # each pair of lines stands in one chunk
        assert [at for at, (size, _) in sorted(chunks[i].items()) for at in range(at, at + size - 1)] == list(range(n - 1))
    assert 50 < len(chunks[0]) < 200
    assert len(set(chunks[0].values()) - set(chunks[1].values())) <= 3


def test_repeated_line_groups_match_brute_force(spark):
    rng = random.Random(12)
    passages = [[f"passage {p} line {i}" for i in range(n)] for p, n in enumerate([1, 2, 2, 3, 4, 6, 120])]
    docs = []
    for i in range(60):
        parts = [p for q in rng.sample(passages, 3) for p in ([f"own {i} {rng.random()}"], q[rng.randint(0, 1):])]
        docs.append((i, "\n".join(line for part in parts for line in part)))
    docs += [(70, None), (71, "passage 6 line 1"), (72, "again\n" * 4), (73, "\n\n"), (None, ""), (74, docs[0][1])]
    first, want = {}, {}
    split = {i: (t or "").split("\n") for i, t in docs}
    for i, lines in split.items():
        for at, pair in enumerate(zip(lines, lines[1:])):
            first[pair] = min(first.get(pair, (order(i), at)), (order(i), at))
    for i, lines in split.items():
        gone = {j for at, pair in enumerate(zip(lines, lines[1:])) if first[pair] < (order(i), at) for j in (at, at + 1)}
        want[i] = (len(lines), len(gone), "\n".join(x for j, x in enumerate(lines) if j not in gone))
    got = line_dedup.remove_repeated_lines(frame(spark, docs + docs[:1])).collect()
    assert len(got) == len(docs) + 1
    assert {r["doc_id"]: (r["n_lines"], r["n_removed"], r["kept"]) for r in got} == want


def test_short_passages_go_and_the_first_stays(spark):
    docs = [(i, f"own {i} a\nshared one\nshared two\nown {i} b") for i in range(3)]
    got = {r["doc_id"]: r["kept"] for r in line_dedup.remove_repeated_lines(frame(spark, docs)).collect()}
    assert got == {0: docs[0][1], 1: "own 1 a\nown 1 b", 2: "own 2 a\nown 2 b"}


@pytest.mark.parametrize("job", [
    substring_dedup.remove_repeated_words, suffix_dedup.remove_repeated_bytes, simhash_dedup.near_duplicates,
    line_dedup.remove_repeated_lines,
    lambda d: exact_dedup.deduplicate(d, exact_dedup.DigestIndex(d.sparkSession, new_work_dir(d.sparkSession, "none")))])
def test_empty_tables(spark, job):
    assert job(frame(spark, []).where(F.lit(True))).count() == 0


def test_an_index_keeps_its_number_of_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "TEXTS_PER_BUCKET", 2)
    docs = spark.createDataFrame([(i, f"text {i % 50}") for i in range(80)], "doc_id long, text string")
    index = exact_dedup.DigestIndex(spark, str(tmp_path), 80)
    assert index.buckets == 40 and exact_dedup.deduplicate(docs, index).where("kept").count() == 50
    again = exact_dedup.DigestIndex(spark, str(tmp_path), 10)
    assert again.buckets == 40 and again.read().count() == 50
    later = docs.union(spark.createDataFrame([(900, "new")], docs.schema)).withColumn("doc_id", F.col("doc_id") + 1000)
    assert [r["doc_id"] for r in exact_dedup.deduplicate(later, again).where("kept").collect()] == [1900]
