import random

import pytest
from brute import ordered, trie

from kavel.llm.contraction import subtree_sums
from kavel.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_trie_equals_plain_python(spark):
    """Made-up turns of few words, so that many conversations begin alike; some rows are odd."""
    rng = random.Random(3)
    turns = [(c, t, rng.choice(["user", "assistant"]), rng.choice(["yes", "no no", "", None]))
             for c in range(-20, 60) for t in range(rng.randrange(9))]
    turns += [(7, 3, "user", "again"), (7, 3, "user", "again"), (7, 3, None, "a"), (8, None, "user", "first"),
              (9, 100, "user", "word " * 5000)]
    turns += [(70, t, "user", str(t)) for t in range(60)] + [(71, t, "user", str(t)) for t in range(45)]
    docs = spark.createDataFrame([(*t, "x", 1) for t in turns], SCHEMA + ", depth string, a int").repartition(5)
    ids = spark.createDataFrame([(500,), (501,), (7,), (None,)], "conv_id long")
    assert rows_of(prefix_trie(docs, ids)) == trie(ordered(turns) | {500: [], 501: []})


def test_trie_without_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    assert prefix_trie(spark.createDataFrame([(None, 1, "user", "lost")], SCHEMA)).count() == 0


@pytest.mark.parametrize("shape", ["path", "star", "random"])
def test_subtree_sums(spark, shape):
    rng, n = random.Random(5), 150
    parent = {i: {"path": i - 1, "star": 0, "random": rng.randrange(i)}[shape] for i in range(1, n)}
    depth, sums = {0: 0}, {i: i for i in range(n)}
    for i in range(1, n):
        depth[i] = depth[parent[i]] + 1
    for i in range(n - 1, 0, -1):
        sums[parent[i]] += sums[i]
    children = [sum(p == i for p in parent.values()) for i in range(n)]
    nodes = spark.createDataFrame([(i, parent.get(i), depth[i], children[i], i) for i in range(n)],
                                  "node long, parent long, depth long, n_children long, v long")
    assert {r["node"]: r["v"] for r in subtree_sums(nodes, ["v"]).collect()} == sums
