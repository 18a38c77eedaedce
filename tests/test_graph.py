"""Graph jobs against brute-force numpy / plain Python on the same edges."""

from collections import Counter, defaultdict, deque
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from trendlink.plans import graph


@pytest.fixture(scope="module")
def edge_list(sf001):
    out = []
    for r in pq.read_table(os.path.join(sf001, "link_rows.parquet")).to_pylist():
        best = {}
        for c in r["cells"]:
            if c["family"] == "links" and (c["qualifier"] not in best
                                           or c["version"] > best[c["qualifier"]]["version"]):
                best[c["qualifier"]] = c
        src = bytes(r["row_key"]).decode("utf-8", "replace")
        for c in best.values():
            t = bytes(c["value"]).decode("utf-8", "replace")
            if t:
                out.append((src, t))
    return out


@pytest.fixture(scope="module")
def index(edge_list):
    nodes = sorted({x for e in edge_list for x in e})
    return nodes, {n: i for i, n in enumerate(nodes)}


def test_pagerank(spark, sf001, edge_list, index):
    nodes, ix = index
    n = len(nodes)
    m = np.zeros((n, n))
    for s, t in edge_list:
        m[ix[t], ix[s]] += 1
    out = m.sum(axis=0)
    dangling = out == 0
    p = np.divide(m, out, out=np.zeros_like(m), where=out > 0)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        r2 = 0.15 / n + 0.85 * (p @ r + r[dangling].sum() / n)
        if np.abs(r2 - r).sum() < 1e-15:
            break
        r = r2
    got = {row.node: row.rank for row in graph.pagerank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-6
    assert max(abs(got[k] - r[ix[k]]) for k in nodes) < 1e-8


def test_hits(spark, sf001, edge_list, index):
    nodes, ix = index
    n = len(nodes)
    a_mat = np.zeros((n, n))
    for s, t in edge_list:
        a_mat[ix[s], ix[t]] += 1
    h = np.ones(n)
    for _ in range(5000):
        a = a_mat.T @ h
        a /= np.linalg.norm(a)
        h2 = a_mat @ a
        h2 /= np.linalg.norm(h2)
        if np.abs(h2 - h).sum() < 1e-15:
            h = h2
            break
        h = h2
    got = {row.node: (row.hub, row.authority) for row in graph.hits_scores(spark, sf001).collect()}
    assert max(abs(got[k][0] - h[ix[k]]) for k in nodes) < 1e-6
    assert max(abs(got[k][1] - a[ix[k]]) for k in nodes) < 1e-6


def test_components(spark, sf001, edge_list, index):
    nodes, _ = index
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, t in edge_list:
        a, b = find(s), find(t)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for x in nodes:
        members[find(x)].append(x)
    want = Counter()
    for group in members.values():
        low = min(group, key=lambda s: s.encode("utf-8"))
        for x in group:
            want[(x, low, len(group))] += 1
    got = Counter(tuple(r) for r in graph.weakly_connected_components(spark, sf001).collect())
    assert got == want


def test_hops(spark, sf001, edge_list):
    into = defaultdict(set)
    for s, t in edge_list:
        into[t].add(s)
    hub = graph.MAIN_HUB
    dist = {hub: 0}
    q = deque([hub])
    while q:
        x = q.popleft()
        for p in into[x]:
            if p not in dist:
                dist[p] = dist[x] + 1
                q.append(p)
    got = {r.node: r.hops for r in graph.hop_distance_to_hub(spark, sf001).collect()}
    assert got == dist
