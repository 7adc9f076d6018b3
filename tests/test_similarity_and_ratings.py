"""Golden checks of the rating statistics and co-rating similarity on a tiny hand-made table."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from kestrel.operators import ratings as R
from kestrel.operators import similarity as S

RATING_ROWS = [
    (1, 10, 5.0), (1, 20, 4.0), (1, 30, 1.0), (2, 10, 3.0), (2, 20, 3.0),
    (3, 10, 4.0), (3, 20, 0.5), (3, 30, 2.0), (4, 40, 0.0), (4, 50, 0.0),
]
TITLES = [(10, "Alpha (1995)", "A"), (20, "Beta, The (1996)", "A|B"), (30, 'Say "Hi", Bo (1997)', "C"),
          (40, "Delta (1998)", None)]


@pytest.fixture()
def ratings(spark):
    # A NULL rating row is added: every job ignores it.
    return spark.createDataFrame(RATING_ROWS + [(5, 10, None)], "user_id long, item_id long, rating double")


@pytest.fixture()
def titles(spark):
    return spark.createDataFrame(TITLES, "item_id long, title string, genres string")


def test_histogram_and_counts(ratings):
    assert [tuple(r) for r in R.rating_histogram(ratings).collect()] == [
        (0.0, 2), (0.5, 1), (1.0, 1), (2.0, 1), (3.0, 2), (4.0, 2), (5.0, 1)]
    assert sorted(tuple(r) for r in R.item_rating_counts(ratings).collect()) == [
        (10, 3), (20, 3), (30, 2), (40, 1), (50, 1)]


def test_most_popular_prefers_larger_id_on_tie(ratings):
    assert [tuple(r) for r in R.most_popular_item(ratings).collect()] == [(20, 3)]


def test_most_popular_of_nothing_is_empty(spark):
    empty = spark.createDataFrame([], "user_id long, item_id long, rating double")
    assert R.most_popular_item(empty).collect() == []


def test_top_items_least_rated_first_with_missing_title(ratings, titles):
    rows = [tuple(r) for r in R.top_items(ratings, titles, k=4).collect()]
    assert rows == [(50, None, 1), (30, 'Say "Hi", Bo (1997)', 2), (10, "Alpha (1995)", 3),
                    (20, "Beta, The (1996)", 3)]


def test_co_rating_pairs_and_scores(ratings):
    assert S.co_rating_pairs(ratings).count() == 8
    got = {(r.item_a, r.item_b): (r.score, r.strength) for r in S.item_similarity(ratings).collect()}
    expected = {(10, 20): (0.872461, 3), (10, 30): (0.907959, 2), (20, 30): (0.554700, 2), (40, 50): (0.0, 1)}
    assert set(got) == set(expected)
    for k, (score, strength) in expected.items():
        assert math.isclose(got[k][0], score, abs_tol=1e-6) and got[k][1] == strength


def test_repeated_rows_multiply_pairs(spark):
    rows = RATING_ROWS + [(2, 10, 3.0)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    got = {(r.item_a, r.item_b): (r.score, r.strength) for r in S.item_similarity(df).collect()}
    assert got[(10, 20)][1] == 4 and math.isclose(got[(10, 20)][0], 0.889823, abs_tol=1e-6)


def test_similar_items_thresholds_are_strict(ratings, titles):
    rows = S.similar_items(ratings, titles, 10, min_score=0.5, min_strength=1, k=10).collect()
    assert [r.item_id for r in rows] == [30, 20]
    rows = S.similar_items(ratings, titles, 10, min_score=0.5, min_strength=2, k=10).collect()
    assert [r.item_id for r in rows] == [20]
    rows = S.similar_items(ratings, titles, 30, min_score=0.5, min_strength=1, k=10).collect()
    assert [r.item_id for r in rows] == [10, 20]


def test_anchored_plan_equals_all_pairs_plan(spark, tables_mid):
    from kestrel.sources import read_table

    ratings = read_table(spark, tables_mid, "ratings")
    sim = S.item_similarity(ratings)
    for item in (50, 7, 123):
        stored = {r.item_id: (r.score, r.strength) for r in S.filter_similar_pairs(sim, item, -1.0, 0).collect()}
        anchored = {r.item_id: (r.score, r.strength)
                    for r in S.similar_items_above_threshold(ratings, item, -1.0, 0).collect()}
        assert stored == anchored


def test_every_item_neighbours_rank_from_both_sides(ratings):
    table = S.similar_items_for_every_item(S.item_similarity(ratings), min_score=0.5, min_strength=1, k=1)
    got = sorted(tuple(r) for r in table.select("item_id", "rank", "similar_item_id").collect())
    assert got == [(10, 1, 30), (20, 1, 10), (30, 1, 10)]


def test_recommendations_skip_rated_items(spark, titles):
    rows = [(1, 10, 5.0), (2, 10, 4.0), (2, 20, 4.0), (3, 10, 5.0), (3, 20, 5.0), (3, 30, 1.0),
            (4, 10, 2.0), (4, 30, 4.0)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    rec = S.recommend_items_for_user(df, titles, user_id=1, like=4.0, min_score=0.0, min_strength=0, k=5).collect()
    assert [r.item_id for r in rec] == [20, 30]
    assert all(r.because_item_id == 10 for r in rec)
    pred = {r.item_id: r for r in S.predict_user_ratings(df, user_id=1, min_strength=0).collect()}
    assert set(pred) == {20, 30} and math.isclose(pred[20].predicted, 5.0) and pred[20].support == 1


def test_quality_report_counts_dirt(spark):
    import datetime as dt

    t0 = dt.datetime(2019, 1, 1, 0, 0, 0)
    late = t0 + dt.timedelta(hours=2)
    rows = [
        (1, 1, 4.0, t0, t0), (1, 1, 4.0, t0, t0),          # repeat
        (1, 1, 3.0, t0 + dt.timedelta(days=1), late),       # re-rating of the same pair
        (2, 1, None, t0, t0),                               # NULL rating
        (2, 2, 0.0, t0, late),                              # out of range and late
        (3, 3, 4.25, t0, t0),                               # out of range
    ]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, rated_at timestamp, received_at timestamp")
    r = R.ratings_quality_report(df).first()
    assert (r.rows, r.null_rating, r.out_of_range, r.repeat_rows, r.rerated_pairs, r.late_rows) == (6, 1, 2, 1, 1, 1)
    latest = sorted(tuple(x)[:3] for x in R.latest_ratings(df).collect())
    assert latest == [(1, 1, 3.0), (2, 2, 0.0), (3, 3, 4.25)]


def test_heavy_users_split_into_blocks_give_the_same_pairs(spark, tables_mid):
    from kestrel.sources import read_table

    r = read_table(spark, tables_mid, "ratings")
    plain = S.item_similarity(r)
    blocked = S.item_similarity(r, block_rows=40)
    assert blocked.exceptAll(plain).count() == 0 and plain.exceptAll(blocked).count() == 0
    assert S.co_rating_pairs(r, block_rows=40).count() == S.co_rating_pairs(r).count()


def test_blocked_pairs_match_on_repeated_rows(ratings):
    rows = {(r.item_a, r.item_b): (r.score, r.strength) for r in S.item_similarity(ratings, block_rows=1).collect()}
    assert rows[(10, 20)][1] == 3 and math.isclose(rows[(10, 20)][0], 0.872461, abs_tol=1e-6)
    assert S.co_rating_pairs(ratings, block_rows=1).count() == 8


def test_tasks_of_the_self_join_are_sized_by_their_pairs(spark, monkeypatch):
    monkeypatch.setattr(S, "PAIRS_AT_ONCE", 1000, raising=False)
    rows = spark.range(1200).selectExpr("id % 40 as user_id", "id div 40 as item_id", "4.0D as rating")
    pairs = S.co_rating_pairs(rows).withColumn("task", F.spark_partition_id())
    sizes = [r["count"] for r in pairs.groupBy("task").count().collect()]
    assert sum(sizes) == 40 * 30 * 29 // 2 and len(sizes) > 8


def test_pairs_are_summed_up_in_tasks_sized_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(S, "PAIRS_AT_ONCE", 1000)
    rows = spark.range(1200).selectExpr("id % 40 as user_id", "id div 40 + 30 * (id % 40) as item_id", "4.0D as rating")
    sizes = [r["count"] for r in S.item_similarity(rows).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 40 * 30 * 29 // 2 and len(sizes) > 8


def test_neighbour_lists_sum_up_the_pairs_once(spark):
    rows = [(user, item, 4.0) for user in range(25) for item in range(4)]
    pairs = S.item_similarity(spark.createDataFrame(rows, "user_id long, item_id long, rating double"))
    lists = S.similar_items_for_every_item(pairs, k=2)
    assert "Aggregate" not in lists._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r)[:3] for r in lists.orderBy("item_id", "rank").collect()] == [
        (0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 2), (2, 1, 0), (2, 2, 1), (3, 1, 0), (3, 2, 1)
    ]
