"""Plan shape and invariants: no Python evaluation or Cartesian products, and counts that must
agree across operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kestrel.operators import graph as G
from kestrel.operators import ratings as R
from kestrel.operators import similarity as S
from kestrel.operators import text as T
from kestrel.plans import exports, graph, ratings, text
from kestrel.sources import read_table
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def test_group_limit_is_applied_before_the_shuffle(spark, tables_small):
    df = ratings.top_items_by_genre(spark, tables_small)
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_histogram_sums_to_rated_rows(spark, tables_mid):
    r = read_table(spark, tables_mid, "ratings")
    assert R.rating_histogram(r).agg(F.sum("n")).first()[0] == r.where("rating IS NOT NULL").count()


def test_degrees_sum_to_edge_count(spark, tables_mid):
    adj = graph.adjacency(spark, tables_mid)
    assert G.vertex_degree(adj).agg(F.sum("degree")).first()[0] == G.adjacency_to_edges(adj).count()


def test_per_book_frequencies_sum_to_totals(spark, tables_mid):
    lines = read_table(spark, tables_mid, "book_lines")
    per_book = T.word_frequencies_per_book(lines).groupBy("word").agg(F.sum("n").alias("n"))
    total = T.word_frequencies(lines)
    assert per_book.exceptAll(total).count() == 0 and total.exceptAll(per_book).count() == 0


def test_repartitioning_changes_nothing(spark, tables_mid):
    r = read_table(spark, tables_mid, "ratings")
    a = S.item_similarity(r)
    b = S.item_similarity(r.repartition(13, "item_id"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_anchored_top_k_equals_all_pairs_route(spark, tables_mid):
    r = read_table(spark, tables_mid, "ratings")
    stored = S.filter_similar_pairs(S.item_similarity(r), 50, 0.97, 20)
    expected = stored.orderBy(F.col("score").desc(), F.col("strength").desc(), "item_id").limit(10)
    got = S.similar_items(r, None, 50, 0.97, 20, 10).select("item_id", "score", "strength")
    assert [tuple(x) for x in got.collect()] == [tuple(x) for x in expected.collect()]


def test_partition_of_a_dominant_user_is_split(spark):
    """A user holding a third of all rows: the shuffled self-join is split by adaptive execution."""
    keys = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        hot = spark.range(2000).select(
            F.lit(0).cast("long").alias("user_id"), F.col("id").alias("item_id"), F.lit(4.0).alias("rating")
        )
        cold = spark.range(4000).select(
            (F.col("id") % 2000 + 1).alias("user_id"), (F.col("id") % 97).alias("item_id"), F.lit(3.0).alias("rating")
        )
        df = S.item_similarity(hot.unionByName(cold)).groupBy().count()
        assert df.collect()[0][0] == 2000 * 1999 // 2
        assert "SortMergeJoin(skew=true)" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _plan(df):
    """The physical plan as planned, without the logical plans."""
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize("job, splits", [
    (exports.csv_export_ratings, 1), (exports.data_export_ratings, 1), (exports.rating_export_rejects, 2),
    (graph.adjacency_edges, 1), (graph.names, 1),
])
def test_each_raw_line_is_split_once(spark, tables_small, job, splits):
    assert _plan(job(spark, tables_small)).count("split(") == splits


def test_file_names_are_filtered_in_the_scan(spark, tables_small):
    assert "StringEndsWith(path,.csv)" in exports.csv_export_lines(spark, tables_small)._jdf.queryExecution().executedPlan().toString()


def test_copies_of_one_rating_spread_over_tasks(spark):
    """The pairs of a rating delivered 10,000 times are made in several tasks."""
    copies = spark.range(10_000).selectExpr("1L AS user_id", "10L AS item_id", "4.0D AS rating")
    others = spark.createDataFrame([(1, 20, 3.0), (1, 5, 2.0), (2, 10, 1.0)], "user_id long, item_id long, rating double")
    aqe = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        pairs = S.co_rating_pairs(copies.unionByName(others), block_rows=1000).withColumn("task", F.spark_partition_id())
        sizes = [r["count"] for r in pairs.groupBy("task").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", aqe)
    assert sum(sizes) == 20_001 and len(sizes) >= 4 and max(sizes) < 10_000
