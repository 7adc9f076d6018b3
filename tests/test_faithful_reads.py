"""Values that readers must keep or reject, and results that must outlive a later run."""

import datetime as dt

from kestrel.operators.similarity import similar_items
from kestrel.plans import exports, ratings
from kestrel.session import current_version
from kestrel.sources import parse_movies_csv_lines, parse_rating_exports, read_table


def test_odd_rating_lines(spark):
    lines = ["1,2,3.5,-1", "1,2,3.5,1500000000000", "1,2,3.5,99999999999999", "1,2,3.5,7\r", "1,2,3.5,7\r\r", "1,2\n,3.5,7"]
    made_up = spark.createDataFrame([("exports/ratings-00001.csv", line) for line in lines], "path string, line string")
    rows = {r.line: r for r in parse_rating_exports(made_up, ("csv",)).selectExpr("line", "reason", "cast(rated_at as string) at").collect()}
    assert rows[lines[0]].at == "1969-12-31 23:59:59" and rows[lines[3]].at == "1970-01-01 00:00:07"
    assert rows[lines[1]].reason is None and rows[lines[1]].at.startswith("+49503")
    assert rows[lines[2]].reason == "timestamp is out of range"
    assert rows[lines[4]].reason == "timestamp is not an integer" and rows[lines[5]].reason == "item id is not an integer"


def test_empty_titles_stay_empty(spark):
    lines = spark.createDataFrame([("5,,Drama",), ('6,"",Drama',), ('7," A, B ",Drama',)], "line string")
    assert [(r.item_id, r.title) for r in parse_movies_csv_lines(lines).collect()] == [(5, ""), (6, ""), (7, " A, B ")]


def test_archive_holds_the_given_rows_only(spark, scratch_dir):
    def archived(days):
        rows = [(1, 2, 3.0, d, d) for d in days]
        schema = "user_id bigint, item_id bigint, rating double, rated_at timestamp_ntz, received_at timestamp_ntz"
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{scratch_dir}/ratings.parquet")
        return ratings.archive_ratings_by_month(spark, scratch_dir)

    first = archived([dt.datetime(2018, 1, 5), dt.datetime(2018, 2, 5)])
    second = archived([dt.datetime(2018, 2, 6)])
    assert [tuple(r) for r in second.collect()] == [(dt.date(2018, 2, 1), 1)]
    assert len(first.collect()) == 2


def test_a_second_lookup_builds_no_pairs(spark, tables_small, monkeypatch):
    first = exports.similar_items_udata_job(spark, tables_small)
    monkeypatch.setattr(exports, "publish_pairs", None)
    looked_up = exports.similar_items_udata_job(spark, tables_small, item_id=50, min_score=0.1, min_strength=0)
    ratings_of_exports = exports.data_export_ratings(spark, tables_small)
    afresh = similar_items(ratings_of_exports, None, 50, min_score=0.1, min_strength=0, k=10)
    key = [(r.item_id, round(r.score, 9), r.strength) for r in looked_up.collect()]
    assert key and key == [(r.item_id, round(r.score, 9), r.strength) for r in afresh.collect()]
    first.collect()


def test_merging_again_leaves_the_table_unchanged(spark, scratch_dir):
    def delivered(*rows):
        schema = "user_id bigint, item_id bigint, rating double, rated_at timestamp_ntz, received_at timestamp_ntz"
        return spark.createDataFrame([(u, i, r, dt.datetime(2018, 1, d), dt.datetime(2018, 1, d)) for u, i, r, d in rows], schema)

    target = f"{scratch_dir}/latest"
    rows = delivered((1, 1, 3.0, 5), (1, 1, 4.0, 6), (2, 1, 2.0, 5))
    ratings.merge_latest_ratings(spark, rows, target)
    files = set(spark.read.parquet(target).inputFiles())
    ratings.merge_latest_ratings(spark, rows, target)
    assert set(spark.read.parquet(target).inputFiles()) == files
    merged = ratings.merge_latest_ratings(spark, delivered((1, 1, 1.0, 4), (2, 1, 5.0, 7), (3, 1, 1.0, 1)), target)
    assert sorted((r.user_id, r.rating) for r in merged.collect()) == [(1, 4.0), (2, 5.0), (3, 1.0)]
    assert spark.read.parquet(target).count() == 4


def test_archiving_again_replaces_the_archive(spark, tables_small, scratch_dir):
    counts = [ratings.archive_ratings_by_month(spark, tables_small, f"{scratch_dir}/archive") for _ in range(2)]
    assert sorted(counts[0].collect()) == sorted(counts[1].collect())
    archive = current_version(spark, f"{scratch_dir}/archive")
    assert archive.endswith("version=2")
    assert spark.read.parquet(archive).count() == read_table(spark, tables_small, "ratings").count()
