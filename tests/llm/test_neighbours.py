"""Nearest neighbours against a comparison with every vector."""

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import neighbours

VECTORS = "vec_id long, embedding array<float>, score double"


def table(spark, vectors):
    return spark.createDataFrame([(int(i), None if v is None else [None if x is None else float(x) for x in v], 0.0) for i, v in vectors], VECTORS)


def by_query(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return found


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((3000, 40)).astype(np.float32)
    got = by_query(neighbours.nearest_neighbours(table(spark, enumerate(vectors)), F.col("vec_id") % 50 == 0).collect())
    hits = 0
    for q in range(0, 3000, 50):
        distance = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(1))
        assert len(got[q]) == 10 and [s for _, s in got[q]] == sorted(s for _, s in got[q])
        assert all(i != q and s == distance[i] for i, s in got[q])
        hits += len({i for i, _ in got[q]} & set(np.argsort(distance)[1:11].tolist()))
    assert len(got) == 60 and hits >= 0.9 * 600


def test_copies_ties_and_vectors_that_take_no_part(spark):
    copies = [(i, [3, 4, 0]) for i in range(40)]
    unusable = [(100, None), (200, []), (300, [0, 0, 0]), (400, [1, None, 0]), (500, [float("nan")] * 3), (600, [float("inf"), 0, 0])]
    other_length = [(1000, [1, 2]), (1001, [1, 1])]
    got = by_query(neighbours.nearest_neighbours(table(spark, copies + unusable + other_length), F.col("vec_id") % 20 == 0, k=5).collect())
    assert got == {0: [(i, 0.0) for i in (1, 2, 3, 4, 5)], 20: [(i, 0.0) for i in range(5)], 1000: [(1001, 1.0)]}


def test_few_and_repeated_rows(spark):
    rows = [(0, [1, 0]), (0, [1, 0]), (1, [0, -1]), (2, [-5, 0])]
    got = neighbours.nearest_neighbours(table(spark, rows), F.col("vec_id") == 0).collect()
    assert sorted((r["rank"], r["vec_id"], r["score"]) for r in got) == sorted(2 * [(1, 0, 0.0), (2, 1, 2**0.5), (3, 2, 6.0)])
    assert neighbours.nearest_neighbours(table(spark, []), F.col("vec_id") == 0).count() == 0
    assert neighbours.nearest_neighbours(table(spark, rows[:1]), F.col("vec_id") == 0).count() == 0
