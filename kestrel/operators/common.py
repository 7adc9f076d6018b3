"""Generic operators: enrichment from a dimension, previews, sampling and per-group top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import materialize


def attach_names(
    df: DataFrame,
    names: DataFrame,
    key: str,
    name_cols: Sequence[str] | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Left-join name columns of a dimension onto ``df`` by ``key``; missing names are NULL.

    When ``df`` is known to be small (``bounded=True``, e.g. the output of a top-k), it is
    materialised once and its keys are broadcast to cut the dimension down with a semi-join, so
    the large dimension is never shuffled and ``df`` is not computed twice. Otherwise Spark
    chooses the join strategy from measured sizes at run time.
    """
    cols = list(name_cols) if name_cols else [c for c in names.columns if c != key]
    dim = names.select(key, *cols)
    if bounded:
        df = materialize(df, "bounded")
        dim = dim.join(F.broadcast(df.select(key).distinct()), key, "left_semi")
    return df.join(dim, key, "left")


def lookup_names(names: DataFrame, vertex_id, key: str = "vertex_id", name_col: str = "name") -> DataFrame:
    """Every ``name_col`` stored under one id: zero, one or many rows."""
    return names.where(F.col(key) == F.lit(vertex_id)).select(name_col)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows; deterministic only when ``order_by`` is given."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def sample_rows(df: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Bernoulli sample without replacement: each row (each copy) kept with probability ``fraction``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order_cols`` (no gaps, ties broken by the order).

    The filter on ``row_number`` lets Spark insert a partial per-group limit before the shuffle,
    so a hot group sends at most k rows per input partition to the task that ranks it.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_bounded(df: DataFrame, order_cols: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top ``k`` of ``df`` by ``order_cols`` with a 1-based rank column.

    ``limit`` keeps at most k rows per partition before one final merge of k rows; the rank is then
    numbered over those k rows only, so no unbounded data ever meets in one task.
    """
    top = df.orderBy(*order_cols).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)))


def number_rows(df: DataFrame, order_cols: Sequence[str | Column], column: str = "place") -> DataFrame:
    """``df`` with its rows numbered from 1 without gaps by ``order_cols``, which must leave no ties.

    The rows are range-partitioned and numbered inside each partition. Only the partition sizes are
    summed in one place, so no task sees the whole table.
    """
    parts = materialize(df.repartitionByRange(*order_cols).withColumn("part", F.spark_partition_id()), "ranges")
    sizes = parts.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(*order_cols))
    numbered = parts.withColumn("within", within).join(F.broadcast(before), "part")
    return materialize(numbered.withColumn(column, F.col("before") + F.col("within")).drop("part", "within", "before"), "numbered")
