"""Exact top-k search against all inner products."""

import math
import random

import numpy as np
import pytest

from dualsite.llm import vector_search


def brute_force(vectors, k):
    rows = []
    for q, query in vectors:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in vectors if i != q)
            rows += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(rows)


@pytest.mark.parametrize("spread", [1, 20, 300])
def test_index_stops_only_on_proof(spread):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread + 1, (700, 12))
    vectors[50:90] = vectors[7]
    index = vector_search.ImpactIndex(np.arange(700), vectors)
    rows = []
    for q in range(0, 700, 50):
        ids, scores = index.search(q, vectors[q], 6)
        rows += [(q, rank + 1, int(i), int(s)) for rank, (i, s) in enumerate(zip(ids, scores))]
    assert sorted(rows) == brute_force(list(enumerate(vectors.tolist())), 6)


def test_blocks_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "INDEX_BLOCK", 60)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 2)
    rng = random.Random(9)
    rows = [(i, [rng.gauss(0, 1) for _ in range(rng.choice([8, 8, 5]))], "x") for i in range(400)]
    odd = [(450, None, "x"), (500, [1.0, None], "x"), (501, [math.nan], "x"), (502, [math.inf], "x"),
           (None, [9.0], "x"), (550, [0.0, 0.0], "x"), (551, [], None)]
    schema = "vec_id long, embedding array<float>, rank string"
    vectors = vector_search.integer_vectors(spark.createDataFrame(rows + odd, schema), 256)
    whole = [(r.vec_id, r.vector) for r in vectors.collect()]
    assert len(whole) == 402
    got = vector_search.top_k(vectors, vectors.vec_id % 50 == 0, 5).collect()
    assert sorted(tuple(r) for r in got) == brute_force(whole, 5)
    repeated = vector_search.top_k(vectors.union(vectors.where("vec_id = 50")), vectors.vec_id == 50, 5).collect()
    assert sorted(tuple(r) for r in repeated) == [r for r in brute_force(whole, 5) if r[0] == 50]
    few = spark.createDataFrame(rows[:3], schema)
    assert vector_search.top_k(vector_search.integer_vectors(few, 256), few.vec_id == 0, 5).count() == 2
    assert vector_search.top_k(vectors.limit(0), vectors.vec_id == 0, 5).collect() == []


def test_table(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    whole = [(r.vec_id, [math.floor(256 * x) for x in r.embedding]) for r in table]
    got = vector_search.nearest_vectors(spark, sf001).collect()
    assert sorted(tuple(r) for r in got) == brute_force(whole, 5)
