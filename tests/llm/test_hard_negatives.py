"""Hard negatives against a plain search over all pairs."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from vatbook.llm.hard_negatives import mine_hard_negatives, multiply


def plain_search(rows, is_anchor) -> list[tuple]:
    usable = {i: (label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows
              if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector)}
    found = []
    for anchor in filter(is_anchor, usable):
        label, vector = usable[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, (_, other) in usable.items() if i != anchor)
        for positive, i in [(s, i) for s, i in scored if usable[i][0] == label][:5]:
            inside = [(s, n) for s, n in scored if usable[n][0] != label and -30 * positive <= -100 * s <= -90 * positive]
            found += [(anchor, i, rank, n, -positive, -s) for rank, (s, n) in enumerate(inside[:10], 1)]
    return sorted(found)


def test_equals_a_plain_search(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(900, 37)).astype("f4")
    vectors[100:300] = vectors[100]  # many equal vectors, so many ties
    vectors[:, 0] += 1
    rows = [(i, int(label), vector) for i, (label, vector) in enumerate(zip(rng.integers(0, 4, 900), vectors.tolist()))]
    rows += [(900, None, rows[0][2]), (910, 1, None), (920, 1, [None, *rows[0][2][1:]]), (930, 1, [math.nan, *rows[0][2][1:]]),
             (940, 2, [math.inf, *rows[0][2][1:]]), (None, 1, rows[0][2]), (950, 3, [0.0] * 37), (960, 9, rows[1][2]), (970, 1, [])]
    table = spark.createDataFrame(rows + rows[:20], "vec_id long, label int, embedding array<float>").repartition(5)
    expected = plain_search(rows, lambda i: i % 10 == 0)
    result = mine_hard_negatives(table.withColumn("score", F.lit("x")), F.col("vec_id") % 10 == 0)
    assert len(expected) > 1000
    assert sorted(map(tuple, result.collect())) == expected


def test_product_is_exact():
    rng = np.random.default_rng(9)
    for shape in ((1, 1, 1), (33, 65, 40), (130, 131, 257)):
        a, b = rng.integers(-2**27, 2**27, shape[:2]), rng.integers(-2**27, 2**27, shape[1:])
        assert (multiply(a, b) == a @ b).all()


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert mine_hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0
