"""Rating histories, connection chains and user similarity, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
from kestrel.operators.graph import connection_chain
from kestrel.plans import ratings

from .compare import assert_same_rows

RATING = "user_id bigint, item_id bigint, rating double, rated_at timestamp_ntz, received_at timestamp_ntz"


def day(n: int) -> dt.datetime:
    return dt.datetime(2019, 1, n)


def test_late_rating_splits_a_written_period(spark, scratch_dir):
    first = [(1, 7, 4.0, day(1), day(1)), (1, 7, 4.0, day(5), day(5)), (1, 7, None, day(6), day(6)), (2, 7, 3.0, day(2), day(2))]
    late = [(1, 7, 2.0, day(3), day(9)), (1, 7, 4.0, day(1), day(1))]
    before = ratings.merge_rating_history(spark, spark.createDataFrame(first, RATING), f"{scratch_dir}/a")
    after = ratings.merge_rating_history(spark, spark.createDataFrame(late, RATING), f"{scratch_dir}/b", f"{scratch_dir}/a")
    assert_same_rows(before.collect(), [(1, 7, 4.0, day(1), None), (2, 7, 3.0, day(2), None)])
    assert_same_rows(
        after.collect(),
        [(1, 7, 4.0, day(1), day(3)), (1, 7, 2.0, day(3), day(5)), (1, 7, 4.0, day(5), None), (2, 7, 3.0, day(2), None)],
    )


def test_chain_is_shortest_and_smallest(spark):
    edges = [(1, 9), (1, 3), (1, 4), (3, 8), (4, 6), (6, 2), (8, 2), (9, 5), (5, 5), (2, 1), (1, 3)]
    edges = spark.createDataFrame(edges, "src bigint, dst bigint")
    names = spark.createDataFrame([(1, "B"), (1, "A"), (8, None)], "vertex_id bigint, name string")
    rows = lambda *ends, **depth: [tuple(r) for r in connection_chain(edges, names, *ends, **depth).collect()]
    assert rows(1, 2) == [(0, 1, "A"), (1, 3, None), (2, 8, None), (3, 2, None)]
    assert rows(1, 1) == [(0, 1, "A")]
    assert rows(1, 2, max_depth=2) == rows(5, 1) == []
