"""Edge cases: isolated or unknown vertices, malformed ids, unusual characters and tiny amounts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kestrel.operators import graph as G
from kestrel.operators import summaries as S
from kestrel.operators import text as T
from kestrel.sources import parse_adjacency_lines, parse_item_pipe_lines, parse_movies_csv_lines, parse_name_lines


@pytest.fixture()
def edges(spark):
    return spark.createDataFrame([(1, 2), (2, 3), (2, 3), (3, 3)], "src long, dst long")


def test_source_without_lines_is_at_distance_zero(edges):
    assert G.bfs_distances(edges, 99).collect()[0] == (99, 0)
    r = G.degrees_of_separation(edges, 99, 1).first()
    assert (r.distance, r.hits) == (None, 0)


def test_repeated_edges_count_as_hits_and_self_loops_are_harmless(edges):
    r = G.degrees_of_separation(edges, 1, 3).first()
    assert (r.distance, r.hits) == (2, 2)
    assert dict(G.bfs_distances(edges, 3).collect()) == {3: 0}


def test_zero_depth_finds_only_the_source(edges):
    assert dict(G.bfs_distances(edges, 1, max_depth=0).collect()) == {1: 0}


# Made-up lines with deliberately malformed ids.
@pytest.mark.parametrize(
    "parse,line",
    [
        (parse_name_lines, 'x12 "NAME"'),
        (parse_adjacency_lines, "12 4.5"),
        (parse_movies_csv_lines, "abc,Title,Genre"),
        (parse_item_pipe_lines, "1.5|Title|x"),
    ],
)
def test_malformed_ids_fail_the_job(spark, parse, line):
    df = spark.createDataFrame([(line,)], "line string")
    with pytest.raises(Exception):
        parse(df).collect()


def test_supplementary_characters_and_combining_marks(spark):
    # U+1F600 is a symbol (a separator); U+20000 is a CJK letter; U+0301 is a combining mark.
    line = "a\U0001F600b \U00020000x é"
    df = spark.createDataFrame([(line,)], "line string")
    words = [r.word for r in T.tokenize_words(df).orderBy("pos").collect()]
    assert words == ["a", "b", "\U00020000x", "e", ""]
    assert [r.word for r in T.tokenize_whitespace(df).orderBy("pos").collect()] == [
        "a\U0001F600b", "\U00020000x", "é"]


def test_tiny_and_negative_half_cent_amounts(spark):
    ts = dt.datetime(2019, 1, 1)
    rows = [(1, 1, 1e-7, ts), (1, 1, -0.015, ts), (2, 1, 2.675, ts), (3, 1, 1234567.891, ts)]
    df = spark.createDataFrame(rows, "customer_id long, product_id long, amount double, purchased_at timestamp")
    got = dict(S.spend_by_customer(df).collect())
    assert got == {1: Decimal("-0.02"), 2: Decimal("2.68"), 3: Decimal("1234567.89")}


def test_utc_helpers_ignore_the_session_time_zone(spark):
    from kestrel.functions import month_start, utc_date, utc_timestamp_literal

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ntz = spark.sql("SELECT TIMESTAMP_NTZ'2019-01-01 02:00:00' AS t")
        ltz = spark.sql("SELECT CAST('2019-01-01T02:00:00Z' AS TIMESTAMP) AS t")
        for df in (ntz, ltz):
            row = df.select(
                utc_date(df, "t").alias("d"),
                month_start(df, "t").alias("m"),
                (F.col("t") >= utc_timestamp_literal(df, "t", "2019-01-01")).alias("after"),
                (F.col("t") < utc_timestamp_literal(df, "t", "2019-01-01 03:00:00")).alias("before"),
            ).first()
            assert (row.d, row.m, row.after, row.before) == (dt.date(2019, 1, 1), dt.date(2019, 1, 1), True, True)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
