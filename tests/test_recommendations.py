"""Recommendations for all users, their backtest, and influence in the graph."""

from __future__ import annotations

import random
from collections import defaultdict
from math import sqrt

import numpy as np
import pytest

from kestrel.operators import graph
from kestrel.operators.common import number_rows
from kestrel.operators.graph import influence

from .compare import watch_plans

RATINGS = "user_id long, item_id long, rating double"


def _ratings(seed: int, n: int = 260) -> list[tuple[int, int, float | None]]:
    rng = random.Random(seed)
    return [(rng.randrange(25), int(18 * rng.random() ** 2), rng.choice([None, 1.0, 3.0, 4.0, 4.5, 5.0, 5.0])) for _ in range(n)]


def _expected(rows, like, min_score, min_strength, k, digits=9):
    by_user = defaultdict(list)
    for user, item, rating in rows:
        if rating is not None:
            by_user[user].append((item, rating))
    sums = defaultdict(lambda: [0.0, 0.0, 0.0, 0])
    for mine in by_user.values():
        for a, x in mine:
            for b, y in mine:
                if a != b:
                    s = sums[a, b]
                    s[0] += x * y
                    s[1] += x * x
                    s[2] += y * y
                    s[3] += 1
    score = {pair: (round(xy / (sqrt(xx) * sqrt(yy)), digits), n) for pair, (xy, xx, yy, n) in sums.items()}
    found = {}
    for user, mine in by_user.items():
        best = {}
        for a in {i for i, r in mine if r >= like}:
            for b in {b for x, b in score if x == a} - {i for i, _ in mine}:
                value, n = score[a, b]
                if value > min_score and n > min_strength:
                    best[b] = max(best.get(b, (0, 0, 0)), (value, -a, n))
        order = sorted(best, key=lambda b: (-best[b][0], -best[b][2], b))[:k]
        if order:
            found[user] = [(b, best[b][0], best[b][2], -best[b][1]) for b in order]
    return found


def test_influence_solves_its_equation(spark):
    lines = [(1, [2, 2, 3]), (2, [3, 2]), (3, []), (4, [1, 9]), (1, [4]), (5, [])]
    got = dict(influence(spark.createDataFrame(lines, "vertex_id long, neighbors array<long>")).collect())
    ids = sorted({v for v, _ in lines} | {n for _, near in lines for n in near})
    step = np.zeros((len(ids), len(ids)))
    for v, near in lines:
        for n in near:
            step[ids.index(n), ids.index(v)] += 1
    out = step.sum(0)
    step = np.where(out > 0, step / np.maximum(out, 1), 1 / len(ids))
    exact = np.linalg.solve(np.eye(len(ids)) - 0.85 * step, np.full(len(ids), 0.15 / len(ids)))
    assert [got[v] for v in ids] == pytest.approx(list(exact), rel=1e-3)
    assert sum(got.values()) == pytest.approx(1)


def test_no_round_of_influence_sends_the_vertices_through_the_driver(spark, monkeypatch):
    plans = watch_plans(monkeypatch, graph)
    influence(spark.createDataFrame([(1, [2, 2, 3]), (2, [3]), (3, [1])], "vertex_id long, neighbors array<long>"))
    rounds = [plan for name, plan in plans if name == "influence"]
    assert len(rounds) > 3 and not any("Broadcast" in plan for plan in rounds)


def test_rows_are_numbered_without_gaps(spark):
    df = spark.range(1000).repartition(7).selectExpr("id * 3 as id")
    assert sorted(map(tuple, number_rows(df, ["id"]).collect())) == [(3 * i, i + 1) for i in range(1000)]
