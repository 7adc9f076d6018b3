"""Movie catalogue files: comma-quoted ``movies.csv`` and pipe-separated ``u.item``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import checked_bigint, split_literal
from kestrel.sources.tables import read_lines

# Header line of the comma-separated movie file.
MOVIES_CSV_HEADER = "movieId,title,genres"
MOVIES_CSV_PATH = r"(^|/)movies\.csv$"
ITEM_PIPE_PATH = r"(^|/)u\.item$"

_CSV_FIELDS = "f1 string, f2 string, f3 string"
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def parse_movies_csv_lines(lines: DataFrame) -> DataFrame:
    """``movies.csv`` lines into ``path, item_id, title``.

    Header lines are skipped. Fields are comma-separated; a double-quoted field may hold commas
    and doubled quotes. Titles are kept exactly, with their spaces. A line whose id is not an
    integer fails the job.
    """
    if "path" not in lines.columns:
        lines = lines.withColumn("path", F.lit("movies.csv"))
    rows = lines.where(F.col("line") != F.lit(MOVIES_CSV_HEADER)).select(
        "path", F.from_csv(F.col("line"), _CSV_FIELDS, _CSV_OPTIONS).alias("r")
    )
    return rows.select(
        "path", checked_bigint(F.col("r.f1"), "movie id").alias("item_id"), F.coalesce("r.f2", F.lit("")).alias("title")
    )


def parse_item_pipe_lines(lines: DataFrame) -> DataFrame:
    """``u.item`` lines into ``path, item_id, title``: split on ``|`` without quoting, fields 1-2."""
    if "path" not in lines.columns:
        lines = lines.withColumn("path", F.lit("u.item"))
    fields = split_literal(F.col("line"), "|")
    return lines.select(
        "path", checked_bigint(F.get(fields, 0), "item id").alias("item_id"), F.get(fields, 1).alias("title")
    )


def catalogue_lines(rating_files: DataFrame, which: str) -> DataFrame:
    """Lines of the movie file (``which='csv'``) or the item file (``'pipe'``) in a raw-line table.

    The ``endswith`` conjunct is pushed into the Parquet scan, so a small catalogue is found
    without reading the export lines' row groups; the regular expression checks the exact name.
    """
    suffix, pattern = {"csv": ("movies.csv", MOVIES_CSV_PATH), "pipe": ("u.item", ITEM_PIPE_PATH)}[which]
    path = F.col("path")
    return rating_files.where(path.endswith(suffix) & path.rlike(pattern)).select("path", "line")


def read_titles_csv(spark: SparkSession, path: str) -> DataFrame:
    """``item_id, title`` from a comma-quoted movie file with a header line."""
    return parse_movies_csv_lines(read_lines(spark, path)).select("item_id", "title")


def read_titles_pipe(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """``item_id, title`` from a pipe-separated item file in the given character encoding.

    The CSV reader is used because it decodes any charset, with quoting switched off so quotes in
    titles stay as they are.
    """
    raw = (
        spark.read.option("sep", "|")
        .option("quote", "")
        .option("encoding", encoding)
        .option("header", "false")
        .csv(path)
    )
    return raw.select(
        checked_bigint(F.col("_c0"), "item id").alias("item_id"), F.col("_c1").alias("title")
    )
