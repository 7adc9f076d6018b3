"""The uniform shuffle: exact shard sizes, gapless slots and the law of the drawn counts."""

from math import comb

import pytest
from pyspark.sql import functions as F

from kestrel.llm.sharding import communication_matrix, hypergeometric, shuffle_into_shards


@pytest.mark.parametrize("total,marked,drawn", [(10, 4, 5), (7, 7, 3), (9, 0, 4), (12, 5, 12)])
def test_counts_follow_the_hypergeometric_law(spark, total, marked, drawn):
    n = 4000
    u = (F.col("id") + 0.5) / n
    draws = spark.range(n).select(hypergeometric(u, F.lit(float(total)), F.lit(float(marked)), F.lit(float(drawn))).alias("k"))
    got = {int(r["k"]): r["count"] / n for r in draws.groupBy("k").count().collect()}
    for k in range(drawn + 1):
        law = comb(marked, k) * comb(total - marked, drawn - k) / comb(total, drawn)
        assert got.get(k, 0) == pytest.approx(law, abs=1 / n + 1e-9)


def test_matrix_has_the_sizes_of_blocks_and_shards(spark):
    blocks = spark.range(700).select(F.col("id").alias("block"), (F.col("id") % 7).alias("rows"))
    total = sum(b % 7 for b in range(700))
    shards = [total // 2, total // 3, total - total // 2 - total // 3]
    rows = communication_matrix(blocks, 700, shards).collect()
    assert all(sum(r["counts"]) == r["block"] % 7 and min(r["counts"]) >= 0 for r in rows)
    assert [sum(r["counts"][j] for r in rows) for j in range(3)] == shards


def test_every_row_gets_one_place(spark):
    rows = [(i, None if i % 9 == 0 else f"t{i % 50}", "own") for i in range(1003)] + [(5, "t5", "own")] * 6 + [(None, None, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, shard string").repartition(5)
    got = shuffle_into_shards(df, 7, rows_per_block=40).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in got) == sorted((str(i), str(t)) for i, t, _ in rows)
    slots = [sorted(r.slot for r in got if r.shard == s) for s in range(7)]
    assert [len(s) for s in slots] == [145, 145, 144, 144, 144, 144, 144]
    assert all(s == list(range(len(s))) for s in slots)
    again = shuffle_into_shards(df.repartition(3), 7, rows_per_block=40)
    assert sorted(map(str, again.collect())) == sorted(map(str, got))


def test_fewer_rows_than_shards(spark):
    assert {(r.shard, r.slot) for r in shuffle_into_shards(spark.range(2), 5).collect()} == {(0, 0), (1, 0)}
    assert shuffle_into_shards(spark.range(0), 5).collect() == []
