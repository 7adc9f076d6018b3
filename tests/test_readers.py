"""File readers: write raw files in each layout to a fresh folder, read them back, compare."""

from __future__ import annotations

import os

import pytest

from kestrel import sources

RATINGS_CSV = (
    "userId,movieId,rating,timestamp\r\n1,10,5.0,1\r\n1,20,4,2\n2,10,3.5,4,extra\n"
    "userId,movieId,rating,timestamp\n3,30,0.5,6\n"
)
RATINGS_DATA = "1\t10\t5\t1\n  1 20  4.0 2 \n2 10\t3.5 4\n3 30 0.5 6\n"
MOVIES = 'movieId,title,genres\n10,Alpha (1995),A\n20,"Beta, The (1996)",A|B\n30,"Say ""Hi"", Bo (1997)",C\n'


def _write(folder, name, text, encoding="utf-8"):
    path = os.path.join(folder, name)
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)
    return path


def test_ratings_csv_drops_every_header(spark, scratch_dir):
    path = _write(scratch_dir, "ratings.csv", RATINGS_CSV)
    rows = sorted((r.user_id, r.item_id, r.rating) for r in sources.read_ratings_csv(spark, path).collect())
    assert rows == [(1, 10, 5.0), (1, 20, 4.0), (2, 10, 3.5), (3, 30, 0.5)]


def test_ratings_text_matches_csv(spark, scratch_dir):
    path = _write(scratch_dir, "u.data", RATINGS_DATA)
    rows = sorted((r.user_id, r.item_id, r.rating) for r in sources.read_ratings_text(spark, path).collect())
    assert rows == [(1, 10, 5.0), (1, 20, 4.0), (2, 10, 3.5), (3, 30, 0.5)]


def test_malformed_rating_line_fails_or_is_dropped(spark, scratch_dir):
    # Made-up export with a deliberately corrupted rating field.
    path = _write(scratch_dir, "bad.csv", "1,10,n/a,1\n1,20,4.0,2\n")
    with pytest.raises(Exception):
        sources.read_ratings_csv(spark, path).collect()
    assert sources.read_ratings_csv(spark, path, on_error="drop").count() == 1


def test_titles_csv_resolves_quotes(spark, scratch_dir):
    path = _write(scratch_dir, "movies.csv", MOVIES)
    titles = dict(sources.read_titles_csv(spark, path).collect())
    assert titles == {10: "Alpha (1995)", 20: "Beta, The (1996)", 30: 'Say "Hi", Bo (1997)'}


def test_titles_pipe_decodes_latin1(spark, scratch_dir):
    path = _write(scratch_dir, "u.item", '1|Misérables (1995)|01-Jan-1995||http://x|0|1\n2|"Q" t|x\n', "latin-1")
    assert dict(sources.read_titles_pipe(spark, path).collect()) == {1: "Misérables (1995)", 2: '"Q" t'}


def test_record_files(spark, scratch_dir):
    people = sources.read_people(spark, _write(scratch_dir, "p.csv", "0,Ann,30,10\r\n1,Bo,30,15\r\n"))
    assert [tuple(r) for r in people.orderBy("person_id").collect()] == [(0, "Ann", 30, 10), (1, "Bo", 30, 15)]
    purchases = sources.read_purchases(spark, _write(scratch_dir, "o.csv", "1,7,0.10\n3,9,-1.00\n"))
    assert [str(r.amount) for r in purchases.orderBy("customer_id").collect()] == ["0.10", "-1.00"]
    obs = sources.read_observations(spark, _write(scratch_dir, "w.csv", "A,18000101,TMIN,-75,,,E,\n"))
    assert [tuple(r) for r in obs.collect()] == [("A", "TMIN", -75)]


# Made-up purchase lines, deliberately malformed.
@pytest.mark.parametrize("bad", ["1,7,abc\n", "1,7\n", "1,7,\n"])
def test_malformed_purchase_fails(spark, scratch_dir, bad):
    with pytest.raises(Exception):
        sources.read_purchases(spark, _write(scratch_dir, "bad.csv", bad)).collect()


def test_graph_files(spark, scratch_dir):
    adj = sources.read_adjacency(spark, _write(scratch_dir, "g.txt", "1 2 3\n4  5 \n6\n\n"))
    assert sorted((r.vertex_id, r.neighbors) for r in adj.collect()) == [(1, [2, 3]), (4, [5]), (6, [])]
    names = sources.read_vertex_names(spark, _write(scratch_dir, "n.txt", '1 "ONE"\n 4 "FOUR, THE"\n7 "OPEN\n'))
    assert sorted(tuple(r) for r in names.collect()) == [(1, "ONE"), (4, "FOUR, THE"), (7, "OPEN")]


def test_read_lines_and_drop_header(spark, scratch_dir):
    path = _write(scratch_dir, "t.txt", "h\na\nh\nb\n")
    assert sorted(r.line for r in sources.drop_header(sources.read_lines(spark, path)).collect()) == ["a", "b"]
    assert sources.read_lines(spark, path, min_partitions=3).rdd.getNumPartitions() >= 3


def test_table_round_trip(spark, tables_small, scratch_dir):
    df = sources.read_table(spark, tables_small, "titles")
    df.write.parquet(os.path.join(scratch_dir, "titles.parquet"))
    back = sources.read_table(spark, scratch_dir, "titles")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_reader_accepts_filesystem_uri(spark, scratch_dir):
    path = _write(scratch_dir, "u.data", RATINGS_DATA)
    assert sources.read_ratings_text(spark, "file://" + path).count() == 4


def test_histogram_job_reports_skipped_lines(spark, tables_mid, scratch_dir):
    from kestrel.plans import exports

    hist = exports.rating_histogram_job(spark, tables_mid, report_path=f"{scratch_dir}/report")
    report = spark.read.parquet(f"{scratch_dir}/report").first()
    assert report.counted_lines == hist.agg({"n": "sum"}).first()[0]
    files = spark.read.parquet(f"{tables_mid}/rating_files.parquet")
    assert report.counted_lines + report.skipped_lines == files.where(files.path.rlike(r"u-[^/]*\.data$")).count()



def test_rating_lines_need_three_fields_only(spark, scratch_dir):
    csv = _write(scratch_dir, "three.csv", "userId,movieId,rating,timestamp\n1,10,4.0\n2,20,3.5,60\r\n3,30,1,later\n")
    data = _write(scratch_dir, "three.data", "1\t10\t4\n 2 20 3.5 60\n3 30 1 later x\n")
    for read, path in ((sources.read_ratings_csv, csv), (sources.read_ratings_text, data)):
        rows = read(spark, path).selectExpr("user_id", "item_id", "rating", "cast(rated_at as string)").collect()
        assert sorted(map(tuple, rows)) == [(1, 10, 4.0, None), (2, 20, 3.5, "1970-01-01 00:01:00"), (3, 30, 1.0, None)]


# Made-up record lines whose number is too large for the column.
@pytest.mark.parametrize("reader, line", [
    (sources.read_people, "0,Ann,3000000000,10\n"), (sources.read_people, "0,Ann,30,3000000000\n"),
    (sources.read_observations, "A,18000101,TMIN,-3000000000,,,E,\n"),
])
def test_numbers_beyond_32_bits_fail(spark, scratch_dir, reader, line):
    with pytest.raises(Exception, match="32-bit"):
        reader(spark, _write(scratch_dir, "big.csv", line)).collect()
