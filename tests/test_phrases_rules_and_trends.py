"""Set phrases, passage search, purchase rules, item quality and station trends against direct computations."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from kestrel.operators.baskets import bought_together
from kestrel.operators.item_quality import item_quality
from kestrel.operators.passages import neighbouring_words, passage_index, search_passages
from kestrel.operators.summaries import station_trend

LINES = [(1, 1, "The cat -- sat"), (1, 2, "..."), (1, 3, "the cat"), (1, 4, "ran"), (2, 1, "Cat"), (2, 2, None)]


def test_words_are_neighbours_across_lines_but_not_across_books(spark):
    lines = spark.createDataFrame(LINES, "book_id long, line_no long, line string")
    got = {(r.word_1, r.word_2): r.n for r in neighbouring_words(lines).collect()}
    assert got == {("The", "cat"): 1, ("cat", "sat"): 1, ("sat", "the"): 1, ("the", "cat"): 1, ("cat", "ran"): 1}


def test_passages_end_at_lines_without_words(spark):
    lines = spark.createDataFrame(LINES, "book_id long, line_no long, line string")
    index = passage_index(lines)
    spans = {(r.book_id, r.first_line, r.last_line, r.words) for r in index.where("word IS NULL").collect()}
    assert spans == {(1, 1, 1, 3), (1, 3, 4, 3), (2, 1, 1, 1)}
    found = search_passages(index, ["RAN cat ran?", "RAN cat ran?", "dog", ""], k=2).collect()
    assert [(r.question, r["rank"], r.book_id, r.first_line) for r in sorted(found, key=lambda r: r["rank"])] == [
        ("RAN cat ran?", 1, 1, 3), ("RAN cat ran?", 2, 2, 1)]
    z = 3 / (7 / 3)
    common, rare = math.log(1 + 0.5 / 3.5), math.log(1 + 2.5 / 1.5)
    assert min(found, key=lambda r: r["rank"]).score == pytest.approx((common + rare) * 2.2 / (1.3 + 0.9 * z), abs=1e-6)


def rules_by_hand(baskets: list[set], support: int, confidence: int) -> set:
    """Every rule over every set of products, counted directly."""
    count = lambda s: sum(s <= b for b in baskets)
    products, total, found = sorted(set().union(*baskets)), len(baskets), set()
    for size in range(2, len(products) + 1):
        for whole in itertools.combinations(products, size):
            for q in whole:
                rest = tuple(p for p in whole if p != q)
                c, having, buyers = count(set(whole)), count(set(rest)), count({q})
                if c and c * 100 >= support * total and c * 100 >= confidence * having and c * total > having * buyers:
                    found.add((rest, q, c, round(c / having, 9), round(c * total / (having * buyers), 9)))
    return found


@pytest.mark.parametrize("support, confidence", [(10, 50), (30, 75), (1, 1)])
def test_rules_match_direct_counts(spark, support, confidence):
    rng = np.random.default_rng(5)
    baskets = [{int(p) for p in np.flatnonzero(rng.random(6) < 0.45)} or {0} for _ in range(30)]
    rows = [(c, p, 1.0) for c, b in enumerate(baskets) for p in b] * 2
    rows += [(0, 77, -3.0), (1, 77, None), (99, 77, -1.0)]
    purchases = spark.createDataFrame(rows, "customer_id long, product_id long, amount double")
    got = {(tuple(r.if_products), r.then_product, r.customers, round(r.confidence, 9), round(r.lift, 9))
           for r in bought_together(purchases, support, confidence).collect()}
    assert got == rules_by_hand(baskets, support, confidence)
    assert bought_together(purchases.limit(0)).count() == 0


def test_item_quality_solves_the_whole_system(spark):
    rng = np.random.default_rng(3)
    users, items, weight = 25, 12, 10.0
    rated = [(u, i, float(rng.integers(1, 11)) / 2) for u in range(users) for i in range(items) if rng.random() < (0.9 if i == 0 else 0.3)]
    got = {r.item_id: (r.quality, r.n) for r in item_quality(spark.createDataFrame(rated, "user_id long, item_id long, rating double"), weight).collect()}
    design = np.zeros((len(rated), items + users))
    for row, (u, i, _) in enumerate(rated):
        design[row, i] = design[row, items + u] = 1
    ratings = np.array([r for _, _, r in rated])
    effects = np.linalg.solve(design.T @ design + weight * np.eye(items + users), design.T @ (ratings - ratings.mean()))
    for i, (quality, n) in got.items():
        assert quality == pytest.approx(ratings.mean() + effects[i], abs=2e-5)
        assert n == sum(x == i for _, x, _ in rated)
    assert len(got) == len({i for _, i, _ in rated})


def test_equal_ratings_give_equal_qualities(spark):
    same = spark.createDataFrame([(u, i, 3.5) for u in range(4) for i in range(u + 1)], "user_id long, item_id long, rating double")
    assert {r.quality for r in item_quality(same).collect()} == {3.5}
    assert item_quality(same.limit(0)).count() == 0


def test_trend_ignores_seasons(spark):
    schema = ("station_id string, obs_date string, element string, reading int, m_flag string, q_flag string, "
              "s_flag string, obs_time string")

    def rows(station, shift):
        days = [dt.date(y, m, 1) for y in range(2000, 2010) for m in (1, 7)]
        return [(station, d.strftime("%Y%m%d"), "TMIN", (d.year - 2000) * 2 + shift * (d.month == 7), None, None, None, None) for d in days]

    single = [("once", "20000101", "TMIN", 4, None, None, None, None)] * 2 + [("none", "20000101", "tmin", 4, None, None, None, None)]
    found = {r.station_id: r for r in station_trend(spark.createDataFrame(rows("flat", 0) + rows("season", 150) + single, schema)).collect()}
    assert set(found) == {"flat", "season", "once"}
    assert found["flat"].trend == pytest.approx(20, abs=0.01) and found["flat"].trend_error < 0.01
    assert (found["season"].trend, found["season"].trend_error) == (found["flat"].trend, found["flat"].trend_error)
    assert (found["once"].n, found["once"].trend, found["once"].trend_error) == (1, None, None)
