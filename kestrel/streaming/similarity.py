"""Similarity of all item pairs, kept current while ratings arrive.

Two tables grow with the arriving ratings. One holds the users' current ratings. The other holds, for
each batch, by how much it changed the sums behind the similarity of the item pairs it touched; a
pair's sums are the total over all batches. A batch therefore reads the ratings of its own users and
never the pairs, and a replayed batch repeats the changes that it wrote before, which count once.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.ratings import RATING_COLUMNS, latest_ratings
from kestrel.operators.similarity import BLOCK_ROWS, PAIRS_AT_ONCE, with_blocks
from kestrel.session import current_version, materialize
from kestrel.sources import stream_table
from kestrel.streaming.sinks import append_batch, compact, run_available, stream_paths

SUMS = ["xy", "xx", "yy", "strength"]


def changed_ratings(arrived: DataFrame, stored: DataFrame | None) -> DataFrame:
    """``user_id, item_id, rating, was``: all current ratings of the users in ``arrived``.

    ``was`` is the rating before these arrivals, NULL where there was none. A late row that is older than
    the stored one changes nothing.
    """
    new = arrived.select(*RATING_COLUMNS, F.lit(False).alias("known"))
    if stored is not None:
        of_these = stored.join(arrived.select("user_id").distinct(), "user_id", "left_semi")
        new = new.unionByName(of_these.select(*RATING_COLUMNS, F.lit(True).alias("known")))
    order = F.struct("rated_at", "received_at", "rating")
    return new.where(F.col("rating").isNotNull()).groupBy("user_id", "item_id").agg(
        F.max(order)["rating"].alias("rating"), F.max(F.when(F.col("known"), order))["rating"].alias("was")
    )


def changed_pairs(ratings: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``item_a, item_b, xy, xx, yy, strength``: how the output of :func:`changed_ratings` changes each pair's sums.

    Only changed ratings are paired with the user's other ones. Those of a user with very many are
    split into blocks, so no task gets more than ``block_rows`` of them for one user. The ratings are dealt out by
    the number of their pairs, so that a task has memory for the sums of all of its pairs.
    """
    changed = ~F.col("rating").eqNullSafe(F.col("was"))
    n = F.count_if(changed)
    users = materialize(
        ratings.groupBy("user_id").agg(
            F.ceil(n / F.lit(block_rows)).cast("int").alias("blocks"), (n.cast("double") * (F.count(F.lit(1)) - n / 2)).alias("pairs")
        ),
        "changed-users",
    )
    tasks = ceil((users.agg(F.sum("pairs")).first()[0] or 0) / PAIRS_AT_ONCE)
    rows = with_blocks(ratings, users).withColumn("changed", changed)
    one = rows.where("changed").select(
        "user_id", F.pmod(F.xxhash64("item_id"), "blocks").cast("int").alias("block"), F.struct("item_id", "rating", "was").alias("p")
    )
    other = rows.select(
        "user_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.struct("item_id", "rating", "was").alias("o"), "changed"
    )
    if tasks > 1:
        one, other = (side.repartition(tasks, "user_id", "block") for side in (one, other))
    smaller = F.col("p.item_id") < F.col("o.item_id")
    # Two changed ratings meet twice; the pair counts from its smaller item.
    met = one.join(other, ["user_id", "block"]).where((F.col("p.item_id") != F.col("o.item_id")) & (~F.col("changed") | smaller))
    sides = met.select(F.when(smaller, F.col("p")).otherwise(F.col("o")).alias("a"), F.when(smaller, F.col("o")).otherwise(F.col("p")).alias("b"))

    def change(a: str, b: str):
        return F.sum(F.col(f"{a}.rating") * F.col(f"{b}.rating") - F.when(both, F.col(f"{a}.was") * F.col(f"{b}.was")).otherwise(0.0))

    both = F.col("a.was").isNotNull() & F.col("b.was").isNotNull()
    return sides.groupBy(F.col("a.item_id").alias("item_a"), F.col("b.item_id").alias("item_b")).agg(
        change("a", "b").alias("xy"), change("a", "a").alias("xx"), change("b", "b").alias("yy"), F.count_if(~both).alias("strength")
    )


def update_pairs(batch: DataFrame, batch_id: int, ratings_path: str, pairs_path: str) -> None:
    """Add a batch of ratings to both tables. What it adds depends on earlier batches only."""
    spark = batch.sparkSession
    arrived = materialize(latest_ratings(batch), "arrived-ratings")
    version = current_version(spark, ratings_path)
    stored = spark.read.parquet(version).where(F.col("batch") < batch_id) if version else None
    ratings = materialize(changed_ratings(arrived, stored), "changed-ratings")
    append_batch(changed_pairs(ratings), batch_id, pairs_path)
    append_batch(arrived, batch_id, ratings_path)


def pair_sums(spark: SparkSession, pairs_path: str) -> DataFrame:
    """``item_a, item_b, xy, xx, yy, strength`` over all batches, repeated writes of a batch counted once."""
    changes = spark.read.parquet(current_version(spark, pairs_path))
    keys = ["item_a", "item_b"]
    # Dealt out by the pair once, which serves both groupings. Each of them keeps partial and final sums in memory.
    tasks = ceil(4 * changes.count() / PAIRS_AT_ONCE)
    dealt = changes.repartition(*([tasks, *keys] if tasks > 1 else keys))
    # Repeated writes of a batch are equal. Unlike the highest row, the highest values are found without sorting.
    once = dealt.groupBy(*keys, "batch").agg(*[F.max(c).alias(c) for c in SUMS])
    return once.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in SUMS])


def similarity_upkeep_job(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``item_a, item_b, score, strength``: cosine similarity of all item pairs with a common rater, from
    the users' current ratings, updated by the ratings that have arrived since the last run."""
    ratings_path, _ = stream_paths(spark, "similarity_upkeep/ratings", tables_dir)
    pairs_path, checkpoint = stream_paths(spark, "similarity_upkeep/pairs", tables_dir)
    stream = stream_table(spark, tables_dir, "ratings", max_files_per_trigger)
    run_available(stream, checkpoint, lambda b, i: update_pairs(b, i, ratings_path, pairs_path), output_mode="append")
    if not current_version(spark, pairs_path):
        return spark.createDataFrame([], "item_a bigint, item_b bigint, score double, strength bigint")
    compact(spark, ratings_path, lambda: latest_ratings(spark.read.parquet(current_version(spark, ratings_path))))
    compact(spark, pairs_path, lambda: pair_sums(spark, pairs_path))
    score = F.coalesce(F.try_divide("xy", F.sqrt("xx") * F.sqrt("yy")), F.lit(0.0))
    return pair_sums(spark, pairs_path).select("item_a", "item_b", score.alias("score"), "strength")
