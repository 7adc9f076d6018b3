"""Jobs over raw export files (``rating_files``: one row per ``path, line``).

They ingest the comma-separated and whitespace-separated rating exports and the two catalogue
layouts, quarantine malformed lines with their path, and run the similar-movies, histogram and
most-rated jobs directly on the raw exports.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import is_decimal_text, is_integer_text
from kestrel.operators import similarity as sim_ops
from kestrel.operators.common import attach_names
from kestrel.operators.recommendations import recommend_for_every_user
from kestrel.plans.similarity import publish_pairs
from kestrel.session import derived_path, materialize, path_exists, publish, result_path
from kestrel.sources import drop_header, read_table
from kestrel.sources.catalogue import catalogue_lines, parse_item_pipe_lines, parse_movies_csv_lines
from kestrel.sources.exports import (
    RATING_CSV_HEADER,
    export_path_filter,
    parse_rating_exports,
    rating_export_fields,
)
from kestrel.sources.tables import table_state

log = logging.getLogger(__name__)

DEFAULT_ITEM = 50

# DuckDB forms of the export tokenizers: comma fields after one trailing CR, and whitespace tokens.
_CSV_TEXT = r"regexp_replace(line, '\r$', '')"
_CSV_FIELDS = f"string_split({_CSV_TEXT}, ',')"
_DATA_FIELDS = r"list_filter(regexp_split_to_array(line, '[\t-\r\x1c-\x1f\x85\p{Z}]+'), lambda x: x <> '')"
_IS_CSV = r"regexp_matches(path, '(^|/)ratings-[^/]*\.csv$')"
_IS_DATA = r"regexp_matches(path, '(^|/)u-[^/]*\.data$')"
_INT = "'^[+-]?[0-9]+$'"
_DEC = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rating_files")


def _valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("path", "user_id", "item_id", "rating", "rated_at")


def _rejects(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("path", "line", "reason")


LOAD_RATING_EXPORTS_SQL = f"""
WITH l AS (
  SELECT path, CASE WHEN {_IS_CSV} THEN {_CSV_FIELDS} ELSE {_DATA_FIELDS} END AS f
  FROM rating_files
  WHERE ({_IS_CSV} AND {_CSV_TEXT} <> 'userId,movieId,rating,timestamp') OR {_IS_DATA})
SELECT path, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id, CAST(f[3] AS DOUBLE) AS rating,
       make_timestamp(CAST(f[4] AS BIGINT) * 1000000) AS rated_at
FROM l WHERE len(f) >= 4 AND regexp_matches(f[1], {_INT}) AND regexp_matches(f[2], {_INT})
  AND regexp_matches(f[3], {_DEC}) AND regexp_matches(f[4], {_INT})
"""


def load_rating_exports(
    spark: SparkSession, tables_dir: str, ratings_path: str | None = None, rejects_path: str | None = None
) -> DataFrame:
    """Ingest both export layouts into one typed ratings table; quarantine malformed lines.

    Writes the typed table, the rejected lines (with path and raw text) and the accepted and
    rejected line counts per path, logs the totals, and returns the typed table read back.
    """
    ratings_target = ratings_path or result_path(spark, "export_ratings", tables_dir)
    rejects_target = rejects_path or result_path(spark, "export_rejects", tables_dir)
    counts_target = result_path(spark, "export_counts", tables_dir)
    parsed = parse_rating_exports(_files(spark, tables_dir))
    parsed = parsed.withColumn("accepted", F.col("reason").isNull())
    stage_path = result_path(spark, "export_lines_parsed", tables_dir)
    parsed.write.parquet(stage_path)
    stage = spark.read.parquet(stage_path)
    _valid_rows(stage.where(F.col("accepted"))).write.parquet(ratings_target)
    _rejects(stage.where(~F.col("accepted"))).write.parquet(rejects_target)
    export_counts(stage).write.parquet(counts_target)
    totals = spark.read.parquet(counts_target).agg(F.sum("accepted"), F.sum("rejected"), F.count(F.lit(1))).first()
    log.info("rating exports: %s accepted, %s rejected lines in %s files (per file: %s)",
             totals[0], totals[1], totals[2], counts_target)
    return spark.read.parquet(ratings_target)


def export_counts(parsed: DataFrame) -> DataFrame:
    """``path, accepted, rejected``: line counts per export file (one row per file)."""
    return parsed.groupBy("path").agg(
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )


RATING_EXPORT_REJECTS_SQL = f"""
WITH l AS (
  SELECT path, line, CASE WHEN {_IS_CSV} THEN {_CSV_FIELDS} ELSE {_DATA_FIELDS} END AS f
  FROM rating_files
  WHERE ({_IS_CSV} AND {_CSV_TEXT} <> 'userId,movieId,rating,timestamp') OR {_IS_DATA})
SELECT path, line FROM l
WHERE NOT (len(f) >= 4 AND regexp_matches(f[1], {_INT}) AND regexp_matches(f[2], {_INT})
           AND regexp_matches(f[3], {_DEC}) AND regexp_matches(f[4], {_INT}))
"""


def rating_export_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export lines the typed loader rejects, with path, raw line and a reason."""
    return _rejects(parse_rating_exports(_files(spark, tables_dir)))


LOAD_CATALOGUE_FILES_SQL = r"""
SELECT path, CAST(regexp_extract(line, '^([^,]*)', 1) AS BIGINT) AS item_id,
       CASE WHEN regexp_matches(line, '^[^,]*,"')
            THEN replace(regexp_extract(line, '^[^,]*,"((?:[^"]|"")*)"', 1), '""', '"')
            ELSE regexp_extract(line, '^[^,]*,([^,]*)', 1) END AS title
FROM rating_files WHERE regexp_matches(path, '(^|/)movies\.csv$') AND line <> 'movieId,title,genres'
UNION ALL
SELECT path, CAST(split_part(line, '|', 1) AS BIGINT), split_part(line, '|', 2)
FROM rating_files WHERE regexp_matches(path, '(^|/)u\.item$')
"""


def catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, item_id, title`` from both catalogue files (failing on a malformed line)."""
    files = _files(spark, tables_dir)
    return parse_movies_csv_lines(catalogue_lines(files, "csv")).unionByName(
        parse_item_pipe_lines(catalogue_lines(files, "pipe"))
    )


def load_catalogue_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the comma-quoted movie file and the pipe-separated item file into ids and titles."""
    return catalogue(spark, tables_dir)


RATING_HISTOGRAM_JOB_SQL = f"""
SELECT CAST(f[3] AS DOUBLE) AS rating, count(*) AS n
FROM (SELECT {_DATA_FIELDS} AS f FROM rating_files WHERE {_IS_DATA})
WHERE len(f) >= 3 AND regexp_matches(f[3], {_DEC}) GROUP BY 1 ORDER BY 1
"""


def rating_histogram_job(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Ratings per rating value in the whitespace-separated exports.

    The numbers of counted and skipped lines are written as a one-row report table and logged.
    """
    tokens = rating_export_fields(_files(spark, tables_dir), "data")
    rating = F.get(F.col("fields"), 2)
    counted = (F.size("fields") >= 3) & is_decimal_text(rating)
    marked = tokens.select(F.when(counted, rating.try_cast("double")).alias("rating"), counted.alias("counted"))
    histogram = materialize(marked.groupBy("counted", "rating").agg(F.count(F.lit(1)).alias("n")), "histogram")
    report = histogram.agg(
        F.coalesce(F.sum(F.when(F.col("counted"), F.col("n"))), F.lit(0)).alias("counted_lines"),
        F.coalesce(F.sum(F.when(~F.col("counted"), F.col("n"))), F.lit(0)).alias("skipped_lines"),
    )
    target = report_path or result_path(spark, "rating_histogram_job", tables_dir, "report")
    report.write.parquet(target)
    row = spark.read.parquet(target).first()
    log.info("rating histogram: %d lines counted, %d skipped", row["counted_lines"], row["skipped_lines"])
    return histogram.where(F.col("counted")).select("rating", "n").orderBy("rating")


def _csv_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    tokens = rating_export_fields(_files(spark, tables_dir), "csv")
    item = F.get(F.col("fields"), 1)
    counted = tokens.where((F.size("fields") >= 2) & is_integer_text(item))
    return counted.groupBy(item.try_cast("bigint").alias("item_id")).agg(F.count(F.lit(1)).alias("n"))


_CSV_ITEM_COUNTS_SQL = f"""
WITH c AS (SELECT CAST(f[2] AS BIGINT) AS item_id, count(*) AS n
           FROM (SELECT {_CSV_FIELDS} AS f FROM rating_files
                 WHERE {_IS_CSV} AND {_CSV_TEXT} <> 'userId,movieId,rating,timestamp')
           WHERE len(f) >= 2 AND regexp_matches(f[2], {_INT}) GROUP BY 1)
"""

MOST_RATED_ITEM_JOB_SQL = _CSV_ITEM_COUNTS_SQL + "SELECT item_id, n FROM c ORDER BY n DESC, item_id DESC LIMIT 1"


def most_rated_item_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item with the most rating lines in the comma-separated exports (larger id wins ties)."""
    counts = _csv_item_counts(spark, tables_dir)
    return counts.orderBy(F.col("n").desc(), F.col("item_id").desc()).limit(1)


TOP_ITEMS_WITH_TITLES_JOB_SQL = _CSV_ITEM_COUNTS_SQL + f"""
, top AS (SELECT * FROM c ORDER BY n DESC, item_id DESC LIMIT 50),
m AS (SELECT DISTINCT item_id, title FROM ({LOAD_CATALOGUE_FILES_SQL})
      WHERE regexp_matches(path, '(^|/)movies\\.csv$'))
SELECT top.item_id, m.title, top.n FROM top LEFT JOIN m ON m.item_id = top.item_id ORDER BY n, item_id
"""


def top_items_with_titles_job(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The k items with the most comma-export lines, titled from the movie file, least rated first."""
    counts = _csv_item_counts(spark, tables_dir)
    movies = movie_titles(spark, tables_dir).distinct()
    top = attach_names(counts, movies, "item_id", ["title"]).orderBy(F.col("n").desc(), F.col("item_id").desc()).limit(k)
    return top.select("item_id", "title", "n").orderBy("n", "item_id")


def _similar_movies(
    spark: SparkSession,
    tables_dir: str,
    files: DataFrame,
    layout: str,
    titles: DataFrame,
    item_id: int,
    min_score: float,
    min_strength: int,
    k: int,
    name: str,
) -> DataFrame:
    """Look ``item_id`` up in the stored pair table of one export layout.

    The table and the rejected lines are written by the first lookup after a change of the raw files,
    and only read by later ones.
    """
    base = derived_path(spark, name, tables_dir, table_state(files))
    if not path_exists(spark, f"{base}/similarity"):
        parsed = materialize(parse_rating_exports(files, (layout,), timed=False), "export-ratings")
        publish(parsed.where("reason is not null").select("path", "line", "reason"), f"{base}/rejects")
        publish_pairs(parsed.where("reason is null").select("user_id", "item_id", "rating"), f"{base}/similarity")
    pairs = spark.read.parquet(f"{base}/similarity").where(F.col("query_item_id") == item_id)
    passing = pairs.where((F.col("score") > min_score) & (F.col("strength") > min_strength))
    return sim_ops.rank_and_name(passing.select("item_id", "score", "strength"), titles, k)


def _export_similar_sql(fields: str, where: str, titles: str, item: int, score: float, strength: int, k: int) -> str:
    return f"""
WITH l AS (SELECT {fields} AS f FROM rating_files WHERE {where}),
r AS (SELECT CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id, CAST(f[3] AS DOUBLE) AS rating
      FROM l WHERE len(f) >= 3 AND regexp_matches(f[1], {_INT}) AND regexp_matches(f[2], {_INT})
        AND regexp_matches(f[3], {_DEC})),
sim AS (SELECT a.item_id AS item_a, b.item_id AS item_b,
               coalesce(sum(a.rating * b.rating) / nullif(sqrt(sum(a.rating * a.rating))
                        * sqrt(sum(b.rating * b.rating)), 0), 0.0) AS score, count(*) AS strength
        FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id < b.item_id GROUP BY 1, 2),
hit AS (SELECT CASE WHEN item_a = {item} THEN item_b ELSE item_a END AS item_id, score, strength FROM sim
        WHERE (item_a = {item} OR item_b = {item}) AND score > {score} AND strength > {strength}),
m AS ({titles})
SELECT h.item_id, m.title, h.score, h.strength
FROM (SELECT * FROM hit ORDER BY score DESC, strength DESC, item_id LIMIT {k}) h
LEFT JOIN m ON m.item_id = h.item_id ORDER BY score DESC, strength DESC, item_id
"""


SIMILAR_ITEMS_EXPORT_JOB_SQL = _export_similar_sql(
    _CSV_FIELDS,
    f"{_IS_CSV} AND {_CSV_TEXT} <> 'userId,movieId,rating,timestamp'",
    f"SELECT DISTINCT item_id, title FROM ({LOAD_CATALOGUE_FILES_SQL}) WHERE regexp_matches(path, '(^|/)movies\\.csv$')",
    DEFAULT_ITEM, 0.98, 100, 20,
)


def similar_items_export_job(
    spark: SparkSession,
    tables_dir: str,
    item_id: int = DEFAULT_ITEM,
    min_score: float = 0.98,
    min_strength: int = 100,
    k: int = 20,
) -> DataFrame:
    """The large similar-movies job over comma-separated exports and the movie file.

    The first run sets malformed export lines aside and stores the similarity of all item pairs; every
    run lists the top k titles most similar to ``item_id`` from that table.
    """
    files = _files(spark, tables_dir)
    movies = movie_titles(spark, tables_dir).distinct()
    return _similar_movies(
        spark, tables_dir, files, "csv", movies, item_id, min_score, min_strength, k, "similar_items_export"
    )


SIMILAR_ITEMS_UDATA_JOB_SQL = _export_similar_sql(
    _DATA_FIELDS,
    _IS_DATA,
    f"SELECT DISTINCT item_id, title FROM ({LOAD_CATALOGUE_FILES_SQL}) WHERE regexp_matches(path, '(^|/)u\\.item$')",
    DEFAULT_ITEM, 0.97, 20, 10,
)


def similar_items_udata_job(
    spark: SparkSession,
    tables_dir: str,
    item_id: int = DEFAULT_ITEM,
    min_score: float = 0.97,
    min_strength: int = 20,
    k: int = 10,
) -> DataFrame:
    """The small similar-movies job over whitespace-separated exports and the pipe item file."""
    files = _files(spark, tables_dir)
    items = item_titles(spark, tables_dir).distinct()
    return _similar_movies(
        spark, tables_dir, files, "data", items, item_id, min_score, min_strength, k, "similar_items_udata"
    )


def _export_layout_ratings(spark: SparkSession, tables_dir: str, layout: str) -> DataFrame:
    parsed = parse_rating_exports(_files(spark, tables_dir), layouts=(layout,), timed=False)
    return parsed.where(F.col("reason").isNull()).select("user_id", "item_id", "rating", "rated_at")


CSV_EXPORT_RATINGS_SQL = f"""
WITH l AS (SELECT {_CSV_FIELDS} AS f FROM rating_files
           WHERE {_IS_CSV} AND {_CSV_TEXT} <> 'userId,movieId,rating,timestamp')
SELECT CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id, CAST(f[3] AS DOUBLE) AS rating,
       CASE WHEN regexp_matches(f[4], {_INT}) THEN make_timestamp(CAST(f[4] AS BIGINT) * 1000000) END AS rated_at
FROM l WHERE len(f) >= 3 AND regexp_matches(f[1], {_INT}) AND regexp_matches(f[2], {_INT})
  AND regexp_matches(f[3], {_DEC})
"""


def csv_export_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ratings from the comma-separated exports: every header repeat dropped, bad lines
    skipped. The time is NULL where a line has none."""
    return _export_layout_ratings(spark, tables_dir, "csv")


DATA_EXPORT_RATINGS_SQL = f"""
WITH l AS (SELECT {_DATA_FIELDS} AS f FROM rating_files WHERE {_IS_DATA})
SELECT CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id, CAST(f[3] AS DOUBLE) AS rating,
       CASE WHEN regexp_matches(f[4], {_INT}) THEN make_timestamp(CAST(f[4] AS BIGINT) * 1000000) END AS rated_at
FROM l WHERE len(f) >= 3 AND regexp_matches(f[1], {_INT}) AND regexp_matches(f[2], {_INT})
  AND regexp_matches(f[3], {_DEC})
"""


def data_export_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ratings from the whitespace-separated exports, bad lines skipped. The time is
    NULL where a line has none."""
    return _export_layout_ratings(spark, tables_dir, "data")


MOVIE_TITLES_SQL = f"""
SELECT item_id, title FROM ({LOAD_CATALOGUE_FILES_SQL}) WHERE regexp_matches(path, '(^|/)movies\\.csv$')
"""


def movie_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item_id, title`` from the comma-quoted movie file."""
    return parse_movies_csv_lines(catalogue_lines(_files(spark, tables_dir), "csv")).select("item_id", "title")


ITEM_TITLES_SQL = f"""
SELECT item_id, title FROM ({LOAD_CATALOGUE_FILES_SQL}) WHERE regexp_matches(path, '(^|/)u\\.item$')
"""


def item_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item_id, title`` from the pipe-separated item file."""
    return parse_item_pipe_lines(catalogue_lines(_files(spark, tables_dir), "pipe")).select("item_id", "title")


CSV_EXPORT_LINES_SQL = f"""
SELECT path, line FROM rating_files WHERE {_IS_CSV} AND line <> 'userId,movieId,rating,timestamp'
"""


def csv_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the comma-separated exports without the header line and all of its repeats."""
    lines = _files(spark, tables_dir).where(export_path_filter("csv")).select("path", "line")
    return drop_header(lines, RATING_CSV_HEADER)


def user_recommendations_job(
    spark: SparkSession, tables_dir: str, like: float = 4.0, min_score: float = 0.97, min_strength: int = 20, k: int = 10
) -> DataFrame:
    """``user_id, rank, item_id, title, score, strength, because_item_id``: top recommendations for
    every user from the ratings of both export layouts, with titles from the movie file.

    Rejected lines are written with their path and text to the job's ``rejects`` folder, and the
    recommendations to its ``recommendations`` folder, sorted by user. Of several titles the
    smallest one counts.
    """
    files = _files(spark, tables_dir)
    parsed = materialize(parse_rating_exports(files, timed=False), "export-ratings")
    parsed.where("reason is not null").select("path", "line", "reason").write.parquet(
        result_path(spark, "user_recommendations_job", tables_dir, "rejects")
    )
    found = materialize(recommend_for_every_user(parsed.where("reason is null"), like, min_score, min_strength, k), "recommendations")
    titles = movie_titles(spark, tables_dir).groupBy("item_id").agg(F.min("title").alias("title"))
    target = result_path(spark, "user_recommendations_job", tables_dir, "recommendations")
    found.join(titles, "item_id", "left").select(
        "user_id", "rank", "item_id", "title", "score", "strength", "because_item_id"
    ).repartitionByRange("user_id").sortWithinPartitions("user_id", "rank").write.parquet(target)
    return spark.read.parquet(target)
