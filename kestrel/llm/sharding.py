"""A uniform shuffle of all rows into shards of exact sizes.

Rows are first dealt into small source blocks. How many rows each block sends to each shard is
drawn beforehand: the matrix of counts follows the multivariate hypergeometric law that a uniform
permutation would give, so its row sums are the block sizes and its column sums the shard sizes.
Each block is then permuted on its own and cut at those counts, the pieces are exchanged, and each
shard is permuted again. No task ever sorts more than a block, and only counts are shared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Children of one node of the tree of blocks; their counts are drawn one after the other.
FAN_OUT = 256


def _uniform(*parts: Column | int) -> Column:
    """A number in [0, 1) that depends on ``parts`` alone."""
    hashed = F.xxhash64(*[F.lit(p) if isinstance(p, int) else p for p in parts])
    return F.shiftrightunsigned(hashed, 11).cast("double") / F.lit(float(1 << 53))


def hypergeometric(u: Column, total: Column, marked: Column, drawn: Column) -> Column:
    """How many of ``drawn`` rows out of ``total`` are among the ``marked`` ones, by inverting the
    distribution at ``u``.

    The weights follow from one another by the ratio of neighbouring terms. They are summed within
    12 standard deviations and 40 steps of the mode; what lies outside is below double precision.
    """
    share = marked / F.greatest(total, F.lit(1.0))
    low = F.greatest(F.lit(0.0), drawn + marked - total)
    high = F.least(drawn, marked)
    mode = F.least(high, F.greatest(low, F.floor((drawn + 1) * (marked + 1) / (total + 2)).cast("double")))
    reach = F.ceil(F.sqrt(drawn * share * (1 - share)) * 12).cast("double") + 40
    first, last = F.greatest(low, mode - reach), F.least(high, mode + reach)
    counts = F.sequence(first.cast("long"), last.cast("long"))

    def next_weight(weight: Column, k: Column) -> Column:
        return weight * (marked - k) * (drawn - k) / ((k + 1) * (total - marked - drawn + k + 1))

    start = F.struct(F.lit(1e-150).alias("weight"), F.lit(0.0).alias("sum"))
    mass = F.aggregate(
        counts,
        start,
        lambda s, k: F.struct(next_weight(s["weight"], k).alias("weight"), (s["sum"] + s["weight"]).alias("sum")),
        lambda s: s["sum"],
    )
    search = F.struct(F.lit(1e-150).alias("weight"), (u * mass).alias("left"), first.alias("found"))
    return F.aggregate(
        counts,
        search,
        lambda s, k: F.struct(
            next_weight(s["weight"], k).alias("weight"),
            (s["left"] - s["weight"]).alias("left"),
            F.when(s["left"] >= s["weight"], F.least(k.cast("double") + 1, last)).otherwise(s["found"]).alias("found"),
        ),
        lambda s: s["found"],
    )


def _deal(node: Column, rows: Column, quotas: Column, seed: int) -> Column:
    """How many of a node's ``rows`` go to each shard, when ``quotas`` rows of each are still open."""
    start = F.struct(
        rows.cast("double").alias("rows"),
        F.aggregate(quotas, F.lit(0.0), lambda s, q: s + q).alias("open"),
        F.array().cast("array<double>").alias("dealt"),
    )

    def one_shard(s: Column, j: Column) -> Column:
        quota = F.element_at(quotas, j)
        take = hypergeometric(_uniform(node, j, seed), s["open"], quota, s["rows"])
        return F.struct(
            (s["rows"] - take).alias("rows"),
            (s["open"] - quota).alias("open"),
            F.concat(s["dealt"], F.array(take)).alias("dealt"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.size(quotas)), start, one_shard, lambda s: s["dealt"])


def communication_matrix(block_sizes: DataFrame, n_blocks: int, shard_sizes: list[int], seed: int = 0) -> DataFrame:
    """``block, counts``: how many rows each source block sends to each shard.

    ``block_sizes`` has ``block`` (0 to ``n_blocks`` - 1) and ``rows``. The counts are drawn down a
    tree of blocks with :data:`FAN_OUT` children a node, so every level is drawn in parallel.
    """
    depth = 0
    while FAN_OUT**depth < n_blocks:
        depth += 1
    quotas = F.array(*[F.lit(float(s)) for s in shard_sizes])
    if depth == 0:
        return block_sizes.select("block", quotas.alias("counts"))
    level = None
    for d in range(1, depth + 1):
        width = FAN_OUT ** (depth - d)
        child = F.floor(F.col("block") / width).cast("long")
        nodes = block_sizes.groupBy(child.alias("node")).agg(F.sum("rows").alias("rows"))
        families = nodes.groupBy(F.floor(F.col("node") / FAN_OUT).cast("long").alias("parent")).agg(
            F.sort_array(F.collect_list(F.struct("node", "rows"))).alias("children")
        )
        if level is None:
            families = families.withColumn("quotas", quotas)
        else:
            families = families.join(level.withColumnsRenamed({"node": "parent", "counts": "quotas"}), "parent")

        def one_child(s: Column, c: Column) -> Column:
            dealt = _deal(c["node"], c["rows"], s["open"], seed + width)
            return F.struct(
                F.zip_with(s["open"], dealt, lambda a, b: a - b).alias("open"),
                F.concat(s["out"], F.array(F.struct(c["node"].alias("node"), dealt.alias("counts")))).alias("out"),
            )

        start = F.struct(
            F.col("quotas").alias("open"),
            F.array().cast("array<struct<node:bigint,counts:array<double>>>").alias("out"),
        )
        drawn = families.select(F.explode(F.aggregate("children", start, one_child, lambda s: s["out"])).alias("c"))
        level = drawn.select("c.node", "c.counts")
    return level.withColumnRenamed("node", "block")


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0, rows_per_block: int = 4096) -> DataFrame:
    """``df`` with ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (0, 1, ... without gaps in each
    shard): a uniformly random order whose shard sizes differ by one row at most.

    The order depends on the rows' values and ``seed`` alone, so a task that runs again places its
    rows as before. Nulls are values like any other; equal rows take neighbouring places in their
    block and may end in different shards. An empty table gives an empty result. Columns of ``df``
    called ``shard`` or ``slot`` are replaced.
    """
    df = df.drop("shard", "slot")
    total = df.count()
    n_blocks = max(1, -(-total // rows_per_block))
    sizes = [total // n_shards + (j < total % n_shards) for j in range(n_shards)]
    parts = max(1, -(-total // (n_shards * rows_per_block)))
    row = [F.col(f"`{c}`") for c in df.columns]
    keyed = df.select(
        *row,
        F.floor(_uniform(seed + 1, *row) * n_blocks).cast("long").alias("__block"),
        F.xxhash64(F.lit(seed + 2), *row).alias("__first"),
        _uniform(seed + 3, *row).alias("__second"),
    )
    block_sizes = keyed.groupBy(F.col("__block").alias("block")).agg(F.count(F.lit(1)).alias("rows"))
    cuts = communication_matrix(block_sizes, n_blocks, sizes, seed).select(
        F.col("block").alias("__block"),
        F.transform(
            F.sequence(F.lit(1), F.lit(n_shards)),
            lambda j: F.aggregate(F.slice("counts", 1, j), F.lit(0.0), lambda s, c: s + c),
        ).alias("__cuts"),
    )
    in_block = Window.partitionBy("__block").orderBy("__first")
    sent = (
        keyed.withColumn("__place", F.row_number().over(in_block))
        .join(cuts, "__block")
        .withColumn("shard", F.size(F.filter("__cuts", lambda c: c < F.col("__place"))))
        .withColumn("__part", F.floor(F.col("__second") * parts).cast("int"))
        .drop("__cuts", "__place", "__first", "__block")
    )
    before = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sent.groupBy("shard", "__part")
        .agg(F.count(F.lit(1)).alias("__rows"))
        .select("shard", "__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    )
    in_part = Window.partitionBy("shard", "__part").orderBy("__second")
    return (
        sent.withColumn("__rank", F.row_number().over(in_part))
        .join(offsets, ["shard", "__part"])
        .select(*row, "shard", (F.col("__offset") + F.col("__rank") - 1).cast("long").alias("slot"))
    )
