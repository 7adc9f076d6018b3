"""Graph files: adjacency lines (``vertex neighbour neighbour ...``) and ``ID "NAME"`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import checked_bigint, computed_once, strip_whitespace, whitespace_tokens
from kestrel.sources.tables import read_lines


def parse_adjacency_lines(lines: DataFrame) -> DataFrame:
    """One ``vertex_id, neighbors`` row per non-blank adjacency line.

    Tokens are split on whitespace runs. The first is the vertex; the rest, possibly none, are its
    neighbours in line order with repeats and self entries kept. A vertex spanning several lines
    gives several rows. A token that is not an integer fails the job.
    """
    rows = computed_once(lines.select("line"), "t", whitespace_tokens("line")).where(F.size("t") > 0)
    return rows.select(
        checked_bigint(F.get(F.col("t"), 0), "vertex id").alias("vertex_id"),
        F.transform(
            F.slice(F.col("t"), 2, F.greatest(F.size("t") - 1, F.lit(0))),
            lambda x: checked_bigint(x, "neighbour id"),
        ).alias("neighbors"),
    )


def parse_name_lines(lines: DataFrame) -> DataFrame:
    """One ``vertex_id, name`` row per name line.

    The id is the text before the first double quote, surrounding whitespace removed; the name runs
    from that quote to the next one, or to the end of the line, and is kept exactly. A line without
    any quote has a NULL name. A malformed id fails the job.
    """
    parts = computed_once(lines.select("line"), "parts", F.split("line", '"', -1))
    return parts.select(
        checked_bigint(strip_whitespace(F.get("parts", F.lit(0))), "vertex id").alias("vertex_id"),
        F.get("parts", F.lit(1)).alias("name"),
    )


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Typed adjacency rows from an adjacency-list text file."""
    return parse_adjacency_lines(read_lines(spark, path))


def read_vertex_names(spark: SparkSession, path: str) -> DataFrame:
    """Typed ``vertex_id, name`` rows from a name file."""
    return parse_name_lines(read_lines(spark, path))
