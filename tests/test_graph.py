"""Graph operators on a diamond with a tail, and breadth-first search against a plain queue search."""

from __future__ import annotations

import random
from collections import deque

import pytest

from kestrel.operators import graph as G
from kestrel.sources import parse_adjacency_lines, parse_name_lines

GRAPH = ["1 2 3", "2 1 4", "3 1 4", "4 2 3", "4  5 ", "5 4", "6"]
NAMES = ['1 "ONE"', '4 "FOUR, THE"']


@pytest.fixture()
def adjacency(spark):
    return parse_adjacency_lines(spark.createDataFrame([(x,) for x in GRAPH], "line string"))


@pytest.fixture()
def names(spark):
    return parse_name_lines(spark.createDataFrame([(x,) for x in NAMES], "line string"))


def test_edges_and_degrees(adjacency):
    assert adjacency.count() == 7
    assert G.adjacency_to_edges(adjacency).count() == 10
    assert dict((r.vertex_id, r.degree) for r in G.vertex_degree(adjacency).collect()) == {
        1: 2, 2: 2, 3: 2, 4: 3, 5: 1, 6: 0}


def test_most_connected_with_name(adjacency, names):
    assert [tuple(r) for r in G.most_connected_vertex(adjacency, names).collect()] == [(4, "FOUR, THE", 3)]
    top = [tuple(r) for r in G.top_connected(adjacency, names, 2).collect()]
    assert top == [(1, 4, "FOUR, THE", 3), (2, 3, None, 2)]


def test_bad_token_fails(spark):
    # A made-up adjacency line with a deliberately non-numeric neighbour.
    bad = spark.createDataFrame([("1 2 x",)], "line string")
    with pytest.raises(Exception):
        parse_adjacency_lines(bad).collect()


def test_bfs_and_separation(adjacency):
    edges = G.adjacency_to_edges(adjacency)
    assert dict(G.bfs_distances(edges, 1).collect()) == {1: 0, 2: 1, 3: 1, 4: 2, 5: 3}
    batch = {(r.source, r.target): (r.distance, r.hits)
             for r in G.degrees_of_separation_batch(edges, [(1, 4), (1, 5), (1, 6), (1, 1)]).collect()}
    assert batch == {(1, 4): (2, 2), (1, 5): (3, 1), (1, 6): (None, 0), (1, 1): (0, 0)}
    assert tuple(G.degrees_of_separation(edges, 1, 5, max_depth=2).first())[2:] == (None, 0)
    stats = [tuple(r) for r in G.bfs_level_stats(edges, 1).collect()]
    assert stats == [(0, 1, 2), (1, 2, 4), (2, 1, 3), (3, 1, 1)]


def test_components(adjacency):
    comps = dict(G.connected_components(G.adjacency_to_edges(adjacency), adjacency.select("vertex_id")).collect())
    assert comps == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 6}


def _queue_search(edges, source, max_depth):
    adj = {}
    for s, d in edges:
        adj.setdefault(s, []).append(d)
    dist = {source: 0}
    q = deque([source])
    while q:
        v = q.popleft()
        if dist[v] == max_depth:
            continue
        for w in adj.get(v, []):
            if w not in dist:
                dist[w] = dist[v] + 1
                q.append(w)
    return dist


def _hits(edges, dist, target):
    if target not in dist:
        return (None, 0)
    d = dist[target]
    if d == 0:
        return (0, 0)
    return (d, sum(1 for s, t in edges if t == target and dist.get(s) == d - 1))


def _components(edges, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {v: find(v) for v in vertices}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_search_matches_queue_search_on_random_graphs(spark, seed):
    rnd = random.Random(seed)
    n = 40
    edges = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(70)]
    edges += edges[:5]  # repeated edge entries
    df = spark.createDataFrame(edges, "src long, dst long")
    for source in (0, 5):
        expected = _queue_search(edges, source, 4)
        assert dict(G.bfs_distances(df, source, max_depth=4).collect()) == expected
    pairs = [(0, t) for t in range(0, n, 3)] + [(5, 7)]
    got = {(r.source, r.target): (r.distance, r.hits) for r in G.degrees_of_separation_batch(df, pairs, 4).collect()}
    for s, t in pairs:
        assert got[(s, t)] == _hits(edges, _queue_search(edges, s, 4), t)
    vertices = sorted({v for e in edges for v in e} | {n + 1})
    vdf = spark.createDataFrame([(v,) for v in vertices], "vertex_id long")
    comps = dict(G.connected_components(df, vdf).collect())
    assert comps == _components(edges, vertices)


def test_graph_quality_report(adjacency, names):
    r = G.graph_quality_report(adjacency, names).first().asDict()
    assert r == {"lines": 7, "vertices": 6, "bare_lines": 1, "self_loop_entries": 0, "repeated_entries": 0,
                 "one_way_edges": 0, "unnamed_vertices": 4, "multi_named_vertices": 0}



def test_lookup_names_returns_every_stored_name(spark, names):
    from kestrel.operators.common import lookup_names

    assert [r.name for r in lookup_names(names, 1).collect()] == ["ONE"]
    assert lookup_names(names, 2).collect() == []
    two = parse_name_lines(spark.createDataFrame([('7 "A"',), ('7 "B"',)], "line string"))
    assert sorted(r.name for r in lookup_names(two, 7).collect()) == ["A", "B"]
