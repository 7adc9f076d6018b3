"""Communities against the best of all divisions of a small graph, and the laws every division keeps."""

from __future__ import annotations

from kestrel.operators import communities as module
from kestrel.operators import graph
from kestrel.operators.communities import communities

from .compare import watch_plans


def divisions(items: list[int]):
    """Every division of ``items`` as a dictionary from item to group."""
    if not items:
        yield {}
        return
    for rest in divisions(items[1:]):
        for group in {*rest.values(), items[0]}:
            yield {**rest, items[0]: group}


def modularity(links: set[tuple[int, int]], groups: dict[int, int]) -> float:
    total, value = len(links), 0.0
    for group in set(groups.values()):
        inside = sum(groups[a] == groups[b] == group for a, b in links)
        ends = sum((groups[a] == group) + (groups[b] == group) for a, b in links)
        value += inside / total - (ends / (2 * total)) ** 2
    return value


def test_close_to_the_best_of_all_divisions(spark):
    links = {(1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (4, 6), (5, 6), (7, 8)}
    listed = [*links, (2, 1), (2, 1), (3, 3), (9, 9)]
    found = communities(spark.createDataFrame(listed, "src long, dst long"), spark.createDataFrame([(1,), (10,)], "vertex_id long")).collect()
    groups = {r.vertex_id: r.community_id for r in found}
    assert len(found) == 10 and groups[9] == 9 and groups[10] == 10
    best = max(modularity(links, d) for d in divisions(list(range(1, 9))))
    assert modularity(links, groups) >= 0.85 * best
    for r in found:
        members = {v for v, g in groups.items() if g == r.community_id}
        assert (r.community_id, r.size) == (min(members), len(members))
        reached, more = set(), {r.vertex_id}
        while more:
            reached |= more
            more = {b for a, b in links | {(b, a) for a, b in links} if a in reached and b in members} - reached
        assert reached == members


def test_no_links(spark):
    edges = spark.createDataFrame([], "src long, dst long")
    found = communities(edges, spark.createDataFrame([(4,), (4,)], "vertex_id long")).collect()
    assert [tuple(r) for r in found] == [(4, 4, 1)]


def test_no_turn_sends_the_vertices_through_the_driver(spark, monkeypatch):
    plans = watch_plans(monkeypatch, module, graph)
    links = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (4, 6), (5, 6)], "src long, dst long")
    assert communities(links, links.selectExpr("src as vertex_id")).count() == 6
    turns = [plan for name, plan in plans if name == "communities"]
    rounds = [plan for name, plan in plans if name == "components"][1:]
    assert len(turns) > 3 and rounds and not any("Broadcast" in plan for plan in turns + rounds)
