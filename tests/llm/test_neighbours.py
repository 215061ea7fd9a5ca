"""Nearest vectors against a search of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from kfoodtext.llm.neighbours import chi_square_quantile, nearest_vectors


def brute_force(vectors, query_id, k):
    scored = sorted((-float(np.dot(v, vectors[query_id])), i) for i, v in vectors.items() if i != query_id)
    return [(i, -s) for s, i in scored[:k]]


def test_quantiles():
    assert chi_square_quantile(0.95, 8) == pytest.approx(15.507, abs=1e-3)
    assert chi_square_quantile(0.5, 2) == pytest.approx(1.3863, abs=1e-4)


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(30, 24)) * 3
    vectors = {i: (centres[i % 30] + rng.normal(size=24)).astype(np.float32).astype(float) for i in range(3000)}
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in vectors.items()], "vec_id long, embedding array<float>, rank int")
    got = {}
    for r in nearest_vectors(df, df.where("vec_id % 20 = 0"), shard_rows=700, block_rows=60).orderBy("query_id", "rank").collect():
        assert r.score == pytest.approx(np.dot(vectors[r.query_id], vectors[r.vec_id]), rel=1e-12)
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = [len({i for i, _ in brute_force(vectors, q, 20)} & set(found)) / 20 for q, found in got.items()]
    assert len(got) == 150 and np.mean(hits) >= 0.9


def test_ties_odd_vectors_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(0, [1.0, 0.0]), (5, [2.0, 1.0]), (3, [2.0, 1.0]), (7, [2.0, 5.0]), (8, [-1.0, 0.0]), (9, None), (10, [0.0, 0.0]),
           (11, [nan, 1.0]), (12, [inf, 1.0]), (13, [None, 1.0]), (14, []), (20, [1.0, 2.0, 3.0])]
    df = spark.createDataFrame(odd, "vec_id long, embedding array<float>")
    got = [tuple(r) for r in nearest_vectors(df, df, k=3).where("query_id % 20 = 0").orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 3, 2.0), (0, 2, 5, 2.0), (0, 3, 7, 2.0)]
    same = spark.createDataFrame([(i, [1.0, 1.0]) for i in range(400)], "vec_id long, embedding array<float>")
    found = nearest_vectors(same, same.where("vec_id = 2"), k=4, shard_rows=90).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [0, 1, 3, 4]
    assert nearest_vectors(df.limit(0), df.limit(0)).collect() == []
