"""Network queries against brute-force union-find and power iteration."""

from __future__ import annotations

import numpy as np

from hostlens.operators import graph
from hostlens.plans import network


def _edges(spark, base):
    return [tuple(r) for r in network._edges(spark, base).collect()]


def test_components_match_union_find(spark, odd_dir):
    edges = _edges(spark, odd_dir)
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for src, dst, _ in edges:
        a, b = find(src), find(dst)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups: dict[int, list[int]] = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    expected = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r.user_id: (r.component_id, r.component_size) for r in network.seller_host_components(spark, odd_dir).collect()}
    assert got == expected


def test_components_on_made_up_graph(spark):
    # A made-up graph: a chain 5-4-3, a repeated edge, and a separate pair.
    df = spark.createDataFrame([(5, 4, 1), (4, 3, 1), (4, 5, 2), (10, 11, 1)], "src long, dst long, weight long")
    got = {r.user_id: (r.component_id, r.component_size) for r in graph.connected_components(df).collect()}
    assert got == {3: (3, 3), 4: (3, 3), 5: (3, 3), 10: (10, 2), 11: (10, 2)}


def test_pagerank_matches_power_iteration(spark, odd_dir):
    edges = _edges(spark, odd_dir)
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for src, dst, weight in edges:
        w[idx[src], idx[dst]] += weight
    out = w.sum(axis=1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = 0.15 / n + 0.85 * (r @ p + r[out == 0].sum() / n)
        if np.abs(nxt - r).sum() < 1e-15:
            r = nxt
            break
        r = nxt
    got = {row.user_id: row.score for row in network.host_influence_rank(spark, odd_dir).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[v] - r[idx[v]]) for v in nodes) < 1e-9


def test_pagerank_settles_in_few_rounds(spark, monkeypatch):
    # A made-up network: 12 users and 4 others who trade among themselves, with one link each way between both groups.
    rows = [(a, b, 1 + a * b % 3) for a in range(12) for b in range(12) if a != b]
    rows += [(a, b, 1) for a in range(12, 16) for b in range(12, 16) if a != b] + [(0, 12, 1), (12, 0, 1)]
    edges = spark.createDataFrame(rows, "src long, dst long, weight long")
    stored, checkpoint = [], type(edges).checkpoint
    monkeypatch.setattr(type(edges), "checkpoint", lambda df, *a: stored.append(1) or checkpoint(df, *a))
    got = {r.user_id: r.score for r in graph.pagerank(edges).collect()}
    p = np.zeros((16, 16))
    for src, dst, weight in rows:
        p[src, dst] += weight
    p /= p.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(np.eye(16) - 0.85 * p.T, np.full(16, 0.15 / 16))
    assert max(abs(got[v] - expected[v]) for v in range(16)) < 1e-9
    assert len(stored) < 50
