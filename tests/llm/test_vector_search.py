"""Exact search against all products."""

import random

from pyspark.sql import functions as F

import hearth.llm.vector_search as search

SCHEMA = "vec_id long, embedding array<float>, id int, vector string"


def expected(rows, k=5):
    whole = {i: [int((256 * x) // 1) for x in v] for i, v in rows if v is not None and all(x is not None and abs(x) < 1e30 for x in v)}
    out = []
    for q in sorted(whole):
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
            out += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return out


def found(spark, rows):
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA)
    return sorted(map(tuple, search.largest_products(table, F.col("id") % 50 == 0).collect()))


def test_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(search, "BUCKET", 64)
    monkeypatch.setattr(search, "QUERIES", 4)
    rnd = random.Random(4)
    exact = lambda x: round(x * 1024) / 1024
    rows = []
    for i in range(900):
        size = rnd.choice([0.1, 1, 1, 5])
        rows.append((i, [exact(size * rnd.gauss(0, 1)) for _ in range(8)]))
    rows += [(1000 + i, [0.5] * 8) for i in range(300)]  # one vector many times over: ties
    rows += [(2000 + i, [exact(0.5 + rnd.gauss(0, 0.02)) for _ in range(8)]) for i in range(200)]
    rows += [(3000, None), (3001, [1.0, None]), (3050, [float("nan")] * 8), (3051, [float("inf")] * 8), (3100, [0.0] * 8), (3150, [1.0, 2.0]), (3151, [2.0, 2.0]), (3200, [])]
    assert found(spark, rows) == expected(rows)


def test_few_and_no_rows(spark):
    assert found(spark, []) == []
    assert found(spark, [(0, [1.0]), (7, [2.0])]) == [(0, 1, 7, 131072)]
