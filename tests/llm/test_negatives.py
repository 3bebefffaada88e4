import math

import numpy as np
import pytest
from brute import negatives
from pyspark.sql import functions as F

from kavel.llm.hard_negatives import mine
from kavel.llm.one_bit_codes import Coded, encode, rotated

SCHEMA = "vec_id long, embedding array<float>, label int"


def found(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("width", [3, 64, 100])
def test_bounds_hold(width):
    rng = np.random.default_rng(width)
    vectors = rng.integers(-300, 300, (500, width)) * rng.integers(0, 3, (500, 1))
    coded = Coded(*encode(vectors))
    for anchor in vectors[:40]:
        middle, off = coded.products(rotated(anchor[None])[0])
        assert (np.abs(vectors @ anchor - middle) <= off + 1e-3).all()


@pytest.mark.parametrize("block_rows", [70, 200_000])
def test_equals_plain_search(spark, monkeypatch, block_rows):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((4, 20))
    rows = [(i, [float(x) for x in np.float32(centres[i % 4] * (i % 3) + rng.standard_normal(20) * 0.3)], (i * 7 % 11) % 3)
            for i in range(400)]
    rows += [(1000 + i, rows[3][1], i % 2) for i in range(60)]  # ties
    rows += [(2000, [], 1), (2001, [0.5], 2), (2002, [0.0] * 20, 0)]
    bad = [(None, rows[0][1], 1), (3000, None, 1), (3001, [math.nan] * 20, 1), (3002, [math.inf] * 20, 1),
           (3003, [None] * 20, 1), (3004, rows[0][1], None), (3005, [1e30] * 20, 1), rows[5], rows[5]]
    docs = spark.createDataFrame([(*r, "x") for r in rows + bad], SCHEMA + ", score string")
    got = mine(docs, F.col("vec_id") % 10 == 0, block_rows=block_rows)
    assert found(got) == negatives(rows, [r[0] for r in rows if r[0] % 10 == 0])


def test_nothing_to_mine(spark):
    assert found(mine(spark.createDataFrame([], SCHEMA), F.lit(True))) == []
    assert found(mine(spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 1)], SCHEMA), F.lit(True))) == []
