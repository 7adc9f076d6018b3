"""Exact duplicates by naming blocks of text.

Every text is cut into blocks of a fixed number of bytes. The distinct blocks are sorted and take
integer names from their place; then neighbouring names are paired and the distinct pairs sorted
and named in the same way, until each document has a single name. Equal names mean equal texts:
names come from comparing contents, never from trusting a hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import materialize

#: Names carry the sorting bucket in their upper bits and the place within the bucket below.
BUCKETS = 1 << 20


def _named(distinct: DataFrame, order: list[str]) -> DataFrame:
    """``distinct`` rows with an integer ``name`` each, from their place in sorted order.

    Sorting happens within hash buckets, so no task sorts more than its share.
    """
    placed = distinct.withColumn("bucket", F.pmod(F.hash(*order[:2]), F.lit(BUCKETS)).cast("long"))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(*order))
    return placed.withColumn("name", F.col("bucket") * F.lit(1 << 40) + place).drop("bucket")


def _block_names(blocks: DataFrame) -> DataFrame:
    """``key1, key2, name`` for every distinct block.

    Distinct blocks are found by comparing their contents. From there on a block's 128-bit key
    stands for it, in sorting as well; should two different blocks ever share a key, the job fails
    instead of merging them. So the contents are shuffled once.
    """
    distinct = blocks.select("key1", "key2", "block").distinct()
    keys = distinct.groupBy("key1", "key2").agg(F.count(F.lit(1)).alias("contents"))
    named = _named(keys, ["key1", "key2"])
    clash = F.raise_error(F.lit("two different blocks share a 128-bit key"))
    return named.select("key1", "key2", F.when(F.col("contents") > 1, clash).otherwise(F.col("name")).cast("long").alias("name"))


def name_texts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 4096) -> DataFrame:
    """``id, text_sha256, level, name``: one row per distinct (id, text) of ``df``.

    Two rows have the same ``level`` and ``name`` exactly when their texts are equal byte by byte.
    A null text counts as empty. Equal rows become one.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary")
    docs = df.select(F.col(f"`{id_col}`").alias("id"), text.alias("bytes"))
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length("bytes") - 1, F.lit(0)), F.lit(block_bytes))
    cut = F.transform(starts, lambda at: F.substring(F.col("bytes"), at + 1, F.lit(block_bytes)))
    blocks = docs.select(
        "id", F.sha2("bytes", 256).alias("text_sha256"), F.size(starts).alias("width"), F.posexplode(cut).alias("pos", "block")
    ).withColumns({"key1": F.xxhash64("block"), "key2": F.xxhash64(F.lit(1), "block")})
    level = materialize(
        blocks.drop("block").join(_block_names(blocks), ["key1", "key2"]).select("id", "text_sha256", "width", "pos", "name"),
        "block-names",
    )
    widest = level.agg(F.max("width")).first()[0] or 0
    finished = level.where("width = 1").select("id", "text_sha256", F.lit(0).alias("level"), "name")
    depth = 0
    while widest > 1:
        depth += 1
        widest = (widest + 1) // 2
        side = F.col("pos") % 2
        pairs = (
            level.where("width > 1")
            .groupBy("id", "text_sha256", ((F.col("width") + 1) / 2).cast("int").alias("width"), (F.col("pos") / 2).cast("int").alias("pos"))
            .agg(F.max(F.when(side == 0, F.col("name"))).alias("left"), F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("right"))
        )
        names = _named(pairs.select("left", "right").distinct(), ["left", "right"])
        level = materialize(pairs.join(names, ["left", "right"]).select("id", "text_sha256", "width", "pos", "name"), "pair-names")
        finished = finished.unionByName(
            level.where("width = 1").select("id", "text_sha256", F.lit(depth).alias("level"), "name")
        )
    return finished.distinct()


def exact_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 4096) -> DataFrame:
    """``id, keep_id, group_size, kept, text_sha256`` for every document of ``df``.

    Of equal texts the row with the largest id stays. A null text counts as empty; a null id is
    below every other id; a row delivered twice, id included, counts as one document.
    """
    named = materialize(name_texts(df, id_col, text_col, block_bytes), "text-names")
    groups = materialize(
        named.groupBy("level", "name").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "text-groups"
    )
    return named.join(groups, ["level", "name"]).select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 4096) -> DataFrame:
    """The rows of ``df`` that stay, all columns unchanged; see :func:`exact_duplicates`.

    Copies that share one id stay together, as they are one document delivered twice.
    """
    dropped = materialize(
        exact_duplicates(df, id_col, text_col, block_bytes).where(~F.col("kept")).select("id", "text_sha256"), "copies"
    )
    digest = F.sha2(F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary"), 256)
    same = df[f"`{id_col}`"].eqNullSafe(dropped["id"]) & (digest == dropped["text_sha256"])
    return df.join(dropped, same, "left_anti")
