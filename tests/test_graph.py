"""Connected components and PageRank on small graphs with known answers."""

from __future__ import annotations

import numpy as np
import pytest

from kfoodtext.operators.graph import connected_components, hub_links, pagerank


def test_components_through_shared_hubs(spark):
    members = [("a", "h1"), ("b", "h1"), ("b", "h2"), ("c", "h2"), ("d", "h3"), ("e", "h3"), ("f", "h4")]
    df = spark.createDataFrame(members, "node string, hub string")
    got = {r.node: r.component for r in connected_components(hub_links(df)).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d"}


def test_components_of_a_long_chain_a_star_and_odd_links(spark):
    n = 300
    chain = [(i * 7 % n, (i + 1) * 7 % n) for i in range(n - 1)]  # neighbours are far apart in order
    star = [(1000, 1000 + i) for i in range(1, 200)]
    odd = [(5000, 5000), (None, 3), (2000, 2001), (2001, 2000), (2000, 2001)]
    df = spark.createDataFrame(chain + star + odd, "a long, b long")
    rows = connected_components(df).collect()
    want = {i: 0 for i in range(n)} | {1000 + i: 1000 for i in range(200)} | {2000: 2000, 2001: 2000}
    assert len(rows) == len(want) and {r.node: r.component for r in rows} == want


def reference_pagerank(edges, nodes, d=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for s, t, w in edges:
        m[idx[t], idx[s]] += w
        out[idx[s]] += w
    for j in range(n):
        if out[j] > 0:
            m[:, j] /= out[j]
        else:
            m[:, j] = 1.0 / n
    r = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    return {k: r[i] for k, i in idx.items()}


def test_pagerank_matches_linear_solve(spark):
    edges = [("a", "b", 2.0), ("b", "a", 2.0), ("b", "c", 1.0), ("c", "b", 1.0), ("a", "c", 0.5), ("c", "a", 0.5)]
    nodes = ["a", "b", "c", "d"]
    want = reference_pagerank(edges, nodes)
    w = spark.createDataFrame(edges, "src string, dst string, w double")
    n = spark.createDataFrame([(x,) for x in nodes], "node string")
    got = {r.node: r["rank"] for r in pagerank(w, n).collect()}
    assert got == pytest.approx(want, rel=1e-6) and sum(got.values()) == pytest.approx(1.0)
    with pytest.raises(RuntimeError, match="settle"):
        pagerank(w, n, max_rounds=5)
    assert pagerank(w.limit(0), n).select("rank").distinct().collect() == [(0.25,)]
