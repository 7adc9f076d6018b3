"""Circles of vertices that are linked with each other far more than with the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kestrel.operators.graph import connected_components
from kestrel.session import materialize

#: A division counts as better than another one from this much modularity on.
LEAST_GAIN = 1e-3


def _undirected(edges: DataFrame) -> DataFrame:
    """``src, dst, w``: every link between two different vertices once in each direction."""
    links = edges.where(F.col("src") != F.col("dst")).select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    both = F.explode(F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")), F.struct(F.col("b").alias("src"), F.col("a").alias("dst"))))
    return links.select(both.alias("e")).select("e.src", "e.dst", F.lit(1.0).alias("w"))


def _moved(links: DataFrame, vertices: DataFrame, weight: float, turn: int) -> tuple[DataFrame, float, int]:
    """``v, k, c`` after half of the vertices have moved to the neighbouring community that suits them best.

    Also returns the modularity of ``vertices`` as given and how many of them want to move. Only half may
    move at once, another half each turn, or neighbours would keep swapping places. No table of vertices is
    broadcast, or every turn would send it through the Spark driver.
    """
    totals = vertices.groupBy("c").agg(F.sum("k").alias("total"))
    known = vertices.join(totals.hint("merge"), "c")
    own = known.select(F.col("v").alias("src"), F.col("c").alias("near"), "total", F.lit(0.0).alias("w"), F.lit(0.0).alias("loop"))
    loop = F.col("src") == F.col("dst")
    reached = links.join(known.select(F.col("v").alias("dst"), F.col("c").alias("near"), "total").hint("merge"), "dst").select(
        "src", "near", "total", F.when(loop, 0.0).otherwise(F.col("w")).alias("w"), F.when(loop, F.col("w")).otherwise(0.0).alias("loop")
    )
    near = reached.unionByName(own).groupBy("src", "near").agg(F.max("total").alias("total"), F.sum("w").alias("w"), F.sum("loop").alias("loop"))
    here = F.col("near") == F.col("c")
    gain = F.col("w") - F.col("k") * (F.col("total") - F.when(here, F.col("k")).otherwise(0.0)) / weight
    options = near.join(vertices.withColumnRenamed("v", "src").hint("merge"), "src").withColumn("gain", gain)
    best = options.groupBy(F.col("src").alias("v"), "k", "c").agg(
        F.max(F.struct("gain", (-F.col("near")).alias("minus"))).alias("best"),
        *[F.max(F.when(here, F.col(name))).alias(name) for name in ("gain", "total")],
        F.max(F.when(here, F.col("w") + F.col("loop"))).alias("inside"),
    )
    wants = F.col("best.gain") > F.col("gain") + 1e-9
    may = F.pmod(F.xxhash64("v", F.lit(turn)), F.lit(2)) == 0
    seen = Observation()
    modularity = F.sum(F.col("inside") / weight - F.col("k") * F.col("total") / weight**2)
    watched = best.observe(seen, modularity.alias("modularity"), F.count_if(wants).alias("wanting"))
    after = materialize(watched.select("v", "k", F.when(wants & may, -F.col("best.minus")).otherwise(F.col("c")).alias("c")), "communities")
    return after, seen.get["modularity"], seen.get["wanting"]


def _settled(links: DataFrame, vertices: DataFrame, weight: float, patience: int = 2, max_turns: int = 40) -> tuple[DataFrame, float]:
    """The best division met while vertices move, and its modularity."""
    best, highest, idle = vertices, float("-inf"), 0
    for turn in range(max_turns):
        after, modularity, wanting = _moved(links, vertices, weight, turn)
        idle = 0 if modularity > highest + LEAST_GAIN else idle + 1
        if modularity > highest:
            best, highest = vertices, modularity
        if not wanting or idle == patience:
            break
        vertices = after
    return best, highest


def communities(edges: DataFrame, vertices: DataFrame, max_levels: int = 20) -> DataFrame:
    """``vertex_id, community_id, size``: a division of the graph with high modularity.

    Direction, repeated edges and self-loops don't matter. Vertices (``vertices`` has the column
    ``vertex_id`` and may list more than the edges do) move between the communities of their neighbours as
    long as modularity grows. Each community then becomes one vertex and the same starts again (Blondel et
    al., 2008), here with many vertices moving at once. In the end communities are split into their
    connected parts, which never lowers modularity, and named after their smallest vertex.
    """
    first = materialize(_undirected(edges), "links")
    weight = first.agg(F.sum("w")).first()[0]
    inner = first
    if weight:
        links, labels, highest = first, None, float("-inf")
        for _ in range(max_levels):
            degrees = materialize(links.groupBy(F.col("src").alias("v")).agg(F.sum("w").alias("k")).withColumn("c", F.col("v")), "degrees")
            found, modularity = _settled(links, degrees, weight)
            if modularity <= highest + LEAST_GAIN:
                break
            highest, step = modularity, found.select("v", "c")
            merged = step if labels is None else labels.join(step.withColumnRenamed("c", "next"), F.col("c") == step["v"]).select(labels["v"], F.col("next").alias("c"))
            labels = materialize(merged, "labels")
            ends = links.join(step.select(F.col("v").alias("src"), F.col("c").alias("a")), "src").join(step.select(F.col("v").alias("dst"), F.col("c").alias("b")), "dst")
            links = materialize(ends.groupBy(F.col("a").alias("src"), F.col("b").alias("dst")).agg(F.sum("w").alias("w")), "merged-links")
        sides = first.join(labels.select(F.col("v").alias("src"), F.col("c").alias("a")), "src").join(labels.select(F.col("v").alias("dst"), F.col("c").alias("b")), "dst")
        inner = sides.where(F.col("a") == F.col("b"))
    ids = vertices.select("vertex_id").unionByName(edges.select(F.explode(F.array("src", "dst")).alias("vertex_id"))).distinct()
    parts = materialize(connected_components(inner.select("src", "dst"), ids), "parts").withColumnRenamed("component_id", "community_id")
    return parts.join(parts.groupBy("community_id").agg(F.count(F.lit(1)).alias("size")), "community_id").select("vertex_id", "community_id", "size")
