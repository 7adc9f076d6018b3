"""Approximate aggregates stay within their stated error against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from kestrel.operators import approx as A
from kestrel.operators import common
from kestrel.operators import summaries as S
from kestrel.sources import read_table


@pytest.fixture(scope="module")
def ratings(spark, tables_mid):
    return read_table(spark, tables_mid, "ratings")


def test_distinct_raters(ratings):
    exact = dict(
        ratings.where("rating IS NOT NULL").groupBy("item_id").agg(F.countDistinct("user_id")).collect()
    )
    est = dict(A.approx_distinct_raters_per_item(ratings).collect())
    assert set(est) == set(exact)
    errs = [abs(est[i] - c) for i, c in exact.items()]
    assert all(e <= 0.15 * exact[i] + 2 for e, i in zip(errs, exact))
    within = sum(1 for e, i in zip(errs, exact) if e <= 0.05 * exact[i] + 2)
    assert within >= 0.99 * len(exact)


def _rank_ok(values, v, p):
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    lo = values.index(v) + 1
    hi = n - values[::-1].index(v)
    slack = max(1, 0.01 * n)
    return lo - slack <= target <= hi + slack


def test_rating_quantiles(ratings):
    per_item = {}
    for r in ratings.where("rating IS NOT NULL").select("item_id", "rating").collect():
        per_item.setdefault(r.item_id, []).append(r.rating)
    for r in A.approx_rating_quantiles_per_item(ratings).collect():
        vals = per_item[r.item_id]
        assert r.n == len(vals)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p90, 0.9)


def test_spend_quantiles(spark, tables_mid):
    purchases = read_table(spark, tables_mid, "purchases")
    totals = sorted(r.total for r in S.spend_by_customer(purchases).collect())
    n = len(totals)
    for r in S.customer_spend_quantiles(purchases).collect():
        target = math.ceil(r.quantile * n)
        ranks = [i + 1 for i, t in enumerate(totals) if t == r.total_estimate]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_sample_is_a_bounded_sub_multiset(ratings):
    n = ratings.count()
    f = 0.01
    sample = common.sample_rows(ratings, f, seed=11)
    m = sample.count()
    assert abs(m - f * n) <= 5 * math.sqrt(n * f * (1 - f)) + 1
    assert sample.exceptAll(ratings).count() == 0


def test_minhash_candidates_estimate_jaccard(ratings):
    raters = {}
    for r in ratings.where("rating IS NOT NULL").select("item_id", "user_id").distinct().collect():
        raters.setdefault(r.item_id, set()).add(r.user_id)
    got = A.approx_similar_items_minhash(ratings, 50, num_hashes=128, bands=64).collect()
    assert got
    me = raters[50]
    for r in got:
        true_j = len(me & raters[r.item_id]) / len(me | raters[r.item_id])
        assert abs(r.jaccard_estimate - true_j) <= 0.2


def test_minhash_index_is_reusable_for_many_items(ratings):
    index = A.minhash_index(ratings, num_hashes=64, bands=16).cache()
    row = index.first()
    assert len(row.signature) == 64 and len(row.band_keys) == 16
    found = A.minhash_candidates(index, [50, 7]).collect()
    assert {r.query_item_id for r in found} <= {50, 7}
    single = {(r.item_id, r.jaccard_estimate) for r in A.approx_similar_items_minhash(ratings, 50).collect()}
    assert single == {(r.item_id, r.jaccard_estimate) for r in found if r.query_item_id == 50}
    index.unpersist()
