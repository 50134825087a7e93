"""Graph, sketch and similarity operators against brute-force versions on small made-up inputs."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from reviewhouse.operators import graph


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


GRAPH = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "e"), ("e", "e"), ("f", "g"), ("g", "h"),
         ("h", "i"), ("i", "j"), ("j", "k"), ("k", "l"), ("l", "m"), ("m", "n"), ("z", "y"),
         ("É", "a"), ("x", "dangling")]


def test_connected_components_against_union_find(spark):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for s, d in GRAPH:
        if s != d:
            a, b = find(s), find(d)
            parent[max(a, b)] = min(a, b)
    nodes = {n for s, d in GRAPH if s != d for n in (s, d)}
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = {n: (min(members[find(n)]), len(members[find(n)])) for n in nodes}
    got = {r.node: (r.component, r.component_size) for r in graph.connected_components(_edges(spark, GRAPH)).collect()}
    assert got == want


def test_pagerank_against_power_iteration(spark):
    rnd = random.Random(3)
    names = [f"n{i}" for i in range(40)]
    pairs = {(rnd.choice(names), rnd.choice(names)) for _ in range(90)}
    pairs |= {("n1", "sink"), ("n2", "sink")}
    edges = sorted((s, d) for s, d in pairs if s != d)
    nodes = sorted({n for e in edges for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = Counter(s for s, _ in edges)
    p = np.full(n, 1.0 / n)
    for _ in range(500):
        nxt = np.zeros(n)
        for s, d in edges:
            nxt[idx[d]] += p[idx[s]] / out[s]
        dangling = sum(p[idx[v]] for v in nodes if out[v] == 0)
        p = 0.15 / n + 0.85 * (nxt + dangling / n)
    got = {r.node: r.rank for r in graph.pagerank(_edges(spark, edges + [("n3", "n3")])).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert got[v] == pytest.approx(p[idx[v]], abs=1e-9)


def _brute_pairs(docs, threshold):
    def sh(t):
        w = t.lower().split()
        return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}
    distinct = sorted(set(docs))
    out = []
    for (g1, e1, t1), (g2, e2, t2) in itertools.combinations(distinct, 2):
        if g1 != g2 or e1 == e2 or len(t1.split()) < 20 or len(t2.split()) < 20:
            continue
        a, b = sh(t1), sh(t2)
        j = len(a & b) / len(a | b)
        if j >= threshold:
            lo, hi = sorted([e1, e2])
            out.append((g1, lo, hi, round(j, 9)))
    return sorted(out)


def test_unfinished_graph_runs_raise(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)], "src long, dst long")
    with pytest.raises(RuntimeError):
        graph.connected_components(edges, max_rounds=1)
    with pytest.raises(RuntimeError):
        graph.pagerank(edges, max_rounds=2)
