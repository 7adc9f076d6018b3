"""Pair similarities kept up by a stream equal those computed at once from the current ratings."""

from __future__ import annotations

import datetime as dt

from kestrel.operators.ratings import latest_ratings
from kestrel.operators.similarity import item_similarity
from kestrel.streaming import similarity as upkeep
from kestrel.streaming.similarity import changed_pairs, changed_ratings, pair_sums, similarity_upkeep_job, update_pairs

from .compare import assert_same_rows

SCHEMA = "user_id long, item_id long, rating double, rated_at timestamp_ntz, received_at timestamp_ntz"


def _row(user, item, rating, rated, received):
    start = dt.datetime(2019, 1, 1)
    return (user, item, rating, start + dt.timedelta(days=rated), start + dt.timedelta(days=received))


def test_changed_late_and_replayed_ratings(spark, tmp_path):
    batches = [
        [_row(1, 1, 4.0, 5, 5), _row(1, 2, 2.0, 5, 5), _row(2, 1, 3.0, 1, 1), _row(2, 3, None, 1, 1)],
        [_row(1, 1, 5.0, 6, 6), _row(1, 2, 1.0, 2, 7), _row(2, 2, 3.0, 2, 7), _row(1, 1, 5.0, 6, 6)],
        [_row(1, 3, 0.5, 8, 8), _row(1, 2, 2.0, 5, 5)],
    ]
    paths = str(tmp_path / "ratings"), str(tmp_path / "pairs")
    for number, rows in enumerate(batches):
        for _ in range(2):
            update_pairs(spark.createDataFrame(rows, SCHEMA), number, *paths)
    got = sorted(tuple(r) for r in pair_sums(spark, paths[1]).collect())
    assert got == [(1, 2, 5 * 2 + 3 * 3, 25 + 9, 4 + 9, 2), (1, 3, 2.5, 25, 0.25, 1), (2, 3, 1.0, 4, 0.25, 1)]


def test_blocks_lose_no_pair(spark):
    rows = [_row(1, item, 1.0 + item % 5, 1, 1) for item in range(40)]
    changed = changed_ratings(spark.createDataFrame(rows, SCHEMA), None)
    whole, split = changed_pairs(changed), changed_pairs(changed, block_rows=7)
    assert whole.count() == 40 * 39 // 2
    assert_same_rows(split.collect(), whole.collect())


def test_changes_are_dealt_out_by_pair_once(spark, scratch_dir):
    changes = [(1, 2, 0, 4.0, 4.0, 4.0, 1), (1, 2, 0, 4.0, 4.0, 4.0, 1), (1, 2, 1, 6.0, 4.0, 9.0, 1), (1, 3, 1, 2.0, 1.0, 4.0, 1)]
    schema = "item_a long, item_b long, batch long, xy double, xx double, yy double, strength long"
    spark.createDataFrame(changes, schema).write.parquet(f"{scratch_dir}/version=1")
    sums = pair_sums(spark, scratch_dir)
    assert sorted(map(tuple, sums.collect())) == [(1, 2, 10.0, 8.0, 13.0, 2), (1, 3, 2.0, 1.0, 4.0, 1)]
    planned = pair_sums(spark, scratch_dir)._jdf.queryExecution().executedPlan().toString()
    assert planned.count("Exchange hashpartitioning") == 1
    assert "SortAggregate" not in planned


def test_changed_ratings_are_dealt_out_by_their_pairs(spark, monkeypatch):
    rows = [_row(user, item, 1.0 + item % 5, 1, 1) for user in range(10) for item in range(20)]
    rows += [_row(1, 1, 5.0, 2, 2), _row(1, 1, 5.0, 2, 2), _row(2, 99, None, 1, 1), _row(11, 1, 3.0, 1, 1)]
    changed = changed_ratings(spark.createDataFrame(rows, SCHEMA), None)
    whole = changed_pairs(changed).collect()
    monkeypatch.setattr(upkeep, "PAIRS_AT_ONCE", 100)
    dealt = changed_pairs(changed)
    assert "REPARTITION_BY_NUM" in dealt._jdf.queryExecution().executedPlan().toString()
    assert len(whole) == 20 * 19 // 2
    assert_same_rows(dealt.collect(), whole)
