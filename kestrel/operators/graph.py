"""Graph operators over adjacency rows (``vertex_id, neighbors``) and edge rows (``src, dst``).

Searches are level-synchronous and distributed: the edge table is parsed once and kept, and each
level joins only the current frontier to it. A level's new vertices are the frontier's targets
minus everything visited, found with an anti-join. Every new level is written as a table under the
shared checkpoint folder, so lineage stays short, the search survives lost executors and the
planner knows each level's exact size. The Spark driver only sees row counts, never vertex lists.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kestrel.operators.common import attach_names, rank_bounded
from kestrel.session import materialize


def adjacency_to_edges(adjacency: DataFrame) -> DataFrame:
    """``src, dst``: one directed edge per listed neighbour; repeats and self-loops kept."""
    return adjacency.select(F.col("vertex_id").alias("src"), F.explode("neighbors").alias("dst"))


def vertex_degree(adjacency: DataFrame) -> DataFrame:
    """``vertex_id, degree``: neighbour entries summed over all of a vertex's lines.

    A vertex whose lines list nobody has degree 0; a vertex seen only as a neighbour is absent.
    """
    return adjacency.groupBy("vertex_id").agg(F.sum(F.size("neighbors")).cast("bigint").alias("degree"))


def degree_distribution(adjacency: DataFrame) -> DataFrame:
    """``degree, vertices``: how many vertices have each degree, by ascending degree."""
    return (
        vertex_degree(adjacency).groupBy("degree").agg(F.count(F.lit(1)).alias("vertices")).orderBy("degree")
    )


def top_connected(adjacency: DataFrame, names: DataFrame, k: int = 10) -> DataFrame:
    """``rank, vertex_id, name, degree``: the k highest-degree vertices (larger id wins ties).

    One row per name line of a vertex, or one row with a NULL name when it has none.
    """
    order = [F.col("degree").desc(), F.col("vertex_id").desc()]
    top = rank_bounded(vertex_degree(adjacency), order, k)
    named = attach_names(top, names, "vertex_id", ["name"], bounded=True)
    return named.select("rank", "vertex_id", "name", "degree").orderBy("rank", "name")


def most_connected_vertex(adjacency: DataFrame, names: DataFrame) -> DataFrame:
    """``vertex_id, name, degree`` of the highest-degree vertex, with every one of its names."""
    return top_connected(adjacency, names, 1).select("vertex_id", "name", "degree")


def _prepared_edges(edges: DataFrame) -> DataFrame:
    """The edge table, parsed once and kept for every level of a search.

    It is deliberately not hash-partitioned by ``src`` ahead of time: each level's join is planned
    at run time instead, so a small frontier is broadcast against the edges where they lie, and a
    large one is joined by a shuffle whose skewed partitions (a hub holding a large share of the
    edges) adaptive execution can split.
    """
    return edges.select("src", "dst").persist(StorageLevel.MEMORY_AND_DISK)


def _expand(frontier: DataFrame, edges: DataFrame, key: list[str]) -> DataFrame:
    """Targets of the frontier's edges with the number of edge entries into each target."""
    hop = frontier.join(edges, frontier["v"] == edges["src"]).select(*key, F.col("dst").alias("v"))
    return hop.groupBy(*key, "v").agg(F.count(F.lit(1)).alias("hits"))


def _search(
    edges: DataFrame,
    sources: DataFrame,
    max_depth: int,
    targets: DataFrame | None = None,
    targets_bounded: bool = False,
    wanted_pairs: int | None = None,
) -> DataFrame:
    """Multi-source breadth-first search.

    ``sources`` has one column ``source``. Returns ``source, v, distance, hits`` for every vertex
    reached within ``max_depth`` (sources at distance 0 with 0 hits), where ``hits`` counts edge
    entries from vertices at ``distance - 1`` into ``v``. With ``targets`` (``source, target``)
    the search stops at the first level after which every pair's target has been reached
    (``targets_bounded`` says the pairs are a small given list, which may then be broadcast).

    Each level is one join of the frontier with the edges, one anti-join with the vertices seen so
    far and one write of the new level under the checkpoint folder; the visited set is the union of
    the written levels, so it is never rewritten. The level's size and the targets it reaches are
    observed as metrics of that write, so deciding whether to go on costs no extra job.
    """
    prepared = _prepared_edges(edges)
    try:
        start = sources.select("source").distinct().select(
            "source", F.col("source").alias("v"), F.lit(0).alias("distance"), F.lit(0).cast("bigint").alias("hits")
        )
        # The sources are a small given set with a short lineage, so level 0 is not written out.
        frontier = start
        visited = frontier
        columns = frontier.columns
        marks = None
        wanted = 0
        if targets is not None:
            marks = targets.select("source", F.col("target").alias("v"), F.lit(1).alias("is_target")).distinct()
            wanted = wanted_pairs if wanted_pairs is not None else marks.count()
            if targets_bounded:
                marks = F.broadcast(marks)
        size, found = _level_size(frontier, marks)
        for depth in range(1, max_depth + 1):
            if marks is not None and found >= wanted:
                break
            reached = _expand(frontier.select("source", "v"), prepared, ["source"])
            fresh = reached.join(visited.select("source", "v"), ["source", "v"], "left_anti")
            level = fresh.withColumn("distance", F.lit(depth))
            if marks is not None:
                level = level.join(marks, ["source", "v"], "left")
            else:
                level = level.withColumn("is_target", F.lit(None).cast("int"))
            # The level's size and the targets it reaches are observed while it is written.
            observed = Observation()
            level = level.observe(
                observed,
                F.count(F.lit(1)).alias("n"),
                F.coalesce(F.sum("is_target"), F.lit(0)).alias("t"),
            )
            frontier = materialize(level.select(*columns), "bfs-level")
            metrics = observed.get
            size, newly_found = int(metrics["n"]), int(metrics["t"])
            if size == 0:
                break
            found += newly_found
            visited = visited.unionByName(frontier)
            if newly_found and found < wanted:
                # Sources with all targets reached are done; only the others go on.
                pairs = targets.select("source", F.col("target").alias("v"))
                unfinished = pairs.join(visited.select("source", "v"), ["source", "v"], "left_anti").select("source")
                frontier = frontier.join(unfinished, "source", "left_semi")
        return visited
    finally:
        prepared.unpersist()


def _level_size(frontier: DataFrame, marks: DataFrame | None) -> tuple[int, int]:
    """Vertices in a level and, with ``marks``, how many of them are wanted targets (one job)."""
    if marks is None:
        return frontier.count(), 0
    row = frontier.join(marks, ["source", "v"], "left").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("is_target"), F.lit(0)).alias("t")
    ).first()
    return int(row["n"]), int(row["t"])


def bfs_distances(edges: DataFrame, source: int, max_depth: int = 10) -> DataFrame:
    """``vertex_id, distance``: fewest directed hops from ``source`` within ``max_depth``."""
    spark = edges.sparkSession
    sources = spark.range(1).select(F.lit(source).cast("bigint").alias("source"))
    visited = _search(edges, sources, max_depth)
    return visited.select(F.col("v").alias("vertex_id"), F.col("distance").cast("int").alias("distance"))


def bfs_level_stats(edges: DataFrame, source: int, max_depth: int = 10) -> DataFrame:
    """``level, frontier_size, edges_scanned``: vertices at each distance below ``max_depth`` and
    the edge entries leaving them (repeats counted, whatever their targets)."""
    dist = bfs_distances(edges, source, max_depth).where(F.col("distance") < F.lit(max_depth))
    out_degree = edges.groupBy(F.col("src").alias("vertex_id")).agg(F.count(F.lit(1)).alias("out"))
    return (
        dist.join(out_degree, "vertex_id", "left")
        .groupBy(F.col("distance").alias("level"))
        .agg(
            F.count(F.lit(1)).alias("frontier_size"),
            F.coalesce(F.sum("out"), F.lit(0)).cast("bigint").alias("edges_scanned"),
        )
        .select(F.col("level").cast("int"), "frontier_size", "edges_scanned")
        .orderBy("level")
    )


def degrees_of_separation_batch(
    edges: DataFrame, pairs: Iterable[tuple[int, int]] | DataFrame, max_depth: int = 10
) -> DataFrame:
    """``source, target, distance, hits`` for each distinct (source, target) pair.

    ``distance`` is the fewest directed edges from source to target (NULL beyond ``max_depth``);
    ``hits`` counts edge entries from vertices at ``distance - 1`` into the target (0 on a miss).
    A source equal to its target gives 0 and 0. All sources are searched together, one join per
    level, and the search stops once every target has been reached.
    """
    spark = edges.sparkSession
    bounded = not isinstance(pairs, DataFrame)
    count = None
    if bounded:
        distinct_pairs = sorted({(int(s), int(t)) for s, t in pairs})
        count = len(distinct_pairs)
        wanted = spark.createDataFrame(distinct_pairs, "source bigint, target bigint")
    else:
        wanted = pairs.select(F.col("source").cast("bigint"), F.col("target").cast("bigint")).distinct()
    visited = _search(
        edges, wanted.select("source"), max_depth, targets=wanted, targets_bounded=bounded, wanted_pairs=count
    )
    found = visited.select("source", F.col("v").alias("target"), "distance", "hits")
    return wanted.join(found, ["source", "target"], "left").select(
        "source",
        "target",
        F.col("distance").cast("int").alias("distance"),
        F.coalesce(F.col("hits"), F.lit(0)).cast("bigint").alias("hits"),
    )


def degrees_of_separation(edges: DataFrame, source: int, target: int, max_depth: int = 10) -> DataFrame:
    """One row ``source, target, distance, hits``; the search stops at the first level that
    reaches ``target``."""
    return degrees_of_separation_batch(edges, [(source, target)], max_depth)


def connection_chain(edges: DataFrame, names: DataFrame, source: int, target: int, max_depth: int = 10) -> DataFrame:
    """``step, vertex_id, name``: the shortest directed path from ``source`` to ``target``.

    Of several, the one with the smaller vertex id where they first differ; no rows when there is
    none within ``max_depth``. The search runs backwards from the target. The distances it leaves
    behind lead the way from the source, one vertex a step.
    """
    spark = edges.sparkSession
    edges = materialize(edges.distinct(), "chain-edges")
    backwards = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    pair = spark.range(1).select(F.lit(target).cast("bigint").alias("source"), F.lit(source).cast("bigint").alias("target"))
    reached = _search(backwards, pair, max_depth, targets=pair, targets_bounded=True, wanted_pairs=1).select("v", "distance")
    start = reached.where(F.col("v") == source).first()
    chain = [source] if start else []
    for left in range(start["distance"] - 1 if start else -1, -1, -1):
        onward = edges.where(F.col("src") == chain[-1]).join(reached.where(F.col("distance") == left), F.col("dst") == F.col("v"))
        chain.append(onward.agg(F.min("v")).first()[0])
    steps = spark.createDataFrame(list(enumerate(chain)), "step int, vertex_id bigint")
    named = names.where(F.col("vertex_id").isin(chain)).groupBy("vertex_id").agg(F.min("name").alias("name"))
    return steps.join(named, "vertex_id", "left").select("step", "vertex_id", "name").orderBy("step")


def _star_centres(e: DataFrame) -> DataFrame:
    """``w, m, within``: the smallest vertex of each closed neighbourhood, and whether ``w`` is
    anything but the centre or a leaf of a star around the smallest vertex."""
    ends = F.explode(F.array(F.struct(F.col("u").alias("w"), F.col("v").alias("x")), F.struct(F.col("v").alias("w"), F.col("u").alias("x"))))
    smaller = F.count_if(F.col("x") < F.col("w"))
    return (
        e.select(ends.alias("end")).select("end.*").groupBy("w")
        .agg(F.least(F.min("x"), F.col("w")).alias("m"), ((smaller > 1) | ((smaller > 0) & (F.max("x") > F.col("w")))).alias("within"))
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    m = e.groupBy("u").agg(F.min("v").alias("m"))
    spokes = e.join(m.hint("merge"), "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return spokes.unionByName(m.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, vertices: DataFrame | None = None, max_rounds: int = 100) -> DataFrame:
    """``vertex_id, component_id``: the smallest vertex id of each vertex's undirected component.

    Alternates the large-star and small-star operations (Kiveris et al., 2014) until every component
    is a star around its smallest vertex. Each edge is kept once, from its larger end ``u`` to its
    smaller end ``v``. Every round is written under the checkpoint folder, which cuts the lineage
    and gives the next round exact sizes; the table of star centres that a round begins with also
    tells whether the last one has finished. Rounds broadcast nothing. Vertices
    without edges (given in ``vertices``, column ``vertex_id``) are their own component.
    """
    proper = edges.where(F.col("src") != F.col("dst"))
    e = materialize(proper.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct(), "components")
    for _ in range(max_rounds):
        observed = Observation()
        # Written first: only then can adaptive execution split the edges of a hub in the join.
        centres = materialize(_star_centres(e).observe(observed, F.count_if("within").alias("n")), "star-centres")
        if not observed.get["n"]:
            break
        # Large star: every larger neighbour of w joins the smallest vertex around w.
        large = e.join(centres.hint("merge"), F.col("v") == F.col("w")).select("u", F.col("m").alias("v")).distinct()
        e = materialize(_small_star(large), "components")
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    own = edges.select(F.explode(F.array("src", "dst")).alias("vertex_id"))
    if vertices is not None:
        own = own.unionByName(vertices.select("vertex_id"))
    labels = centres.select(F.col("w").alias("vertex_id"), F.col("m").alias("component_id"))
    # No vertex is smaller than its component's smallest one, so the label wins over the own id.
    everything = labels.unionByName(own.withColumn("component_id", F.col("vertex_id")))
    return everything.groupBy("vertex_id").agg(F.min("component_id").alias("component_id"))


def influence(adjacency: DataFrame, damping: float = 0.85, tolerance: float = 1e-5, max_rounds: int = 200) -> DataFrame:
    """``vertex_id, influence``: the share of time that a random reader of the neighbour lists spends
    at each vertex (PageRank).

    From a vertex the reader follows one of its listed entries, repeats counted, and with
    probability 1 - ``damping``, or where nothing is listed, goes to any vertex. All shares sum to 1.
    Rounds are written under the checkpoint folder and end when no share changes by more than
    ``tolerance`` of itself. The shares are never broadcast: each round would send them through the
    Spark driver again.
    """
    edges = adjacency_to_edges(adjacency)
    entries = materialize(edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")), "entries")
    listed = adjacency.select(F.col("vertex_id").alias("v"), F.lit(0).cast("long").alias("out"))
    listed = listed.unionByName(entries.select(F.col("dst").alias("v"), F.lit(0).cast("long").alias("out")))
    out = listed.unionByName(entries.select(F.col("src").alias("v"), F.col("n").alias("out"))).groupBy("v").agg(F.sum("out").alias("out"))
    vertices = materialize(out, "vertices")
    total, idle = vertices.agg(F.count(F.lit(1)), F.count_if(F.col("out") == 0)).first()
    if not total:
        return vertices.select(F.col("v").alias("vertex_id"), F.lit(0.0).alias("influence"))
    # Dealt out and sorted once for all rounds.
    tasks = int(adjacency.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = (
        entries.repartition(tasks, "src").join(vertices.hint("merge"), F.col("src") == F.col("v"))
        .select("src", "dst", (F.col("n") / F.col("out")).alias("share"))
        .sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        return _settled_ranks(vertices.select("v", "out", F.lit(1 / total).alias("p")), shares, total, idle / total, damping, tolerance, max_rounds)
    finally:
        shares.unpersist()


def _settled_ranks(ranks: DataFrame, shares: DataFrame, total: int, idle: float, damping: float, tolerance: float, max_rounds: int) -> DataFrame:
    """``vertex_id, influence`` once ``ranks`` (``v, out, p``) no longer change; ``idle`` is the share of
    vertices that list nobody."""
    for _ in range(max_rounds):
        flows = ranks.hint("merge").join(shares, F.col("v") == F.col("src")).select(
            F.col("dst").alias("v"), F.lit(None).cast("long").alias("out"), F.lit(None).cast("double").alias("p"), (F.col("p") * F.col("share")).alias("flow")
        )
        arrived = flows.unionByName(ranks.withColumn("flow", F.lit(0.0))).groupBy("v").agg(
            F.max("out").alias("out"), F.max("p").alias("old"), F.sum("flow").alias("flow")
        )
        p = F.lit((1 - damping) / total + damping * idle / total) + damping * F.col("flow")
        observed = Observation()
        stepped = arrived.select("v", "out", "old", p.alias("p")).observe(
            observed,
            F.max(F.abs(F.col("p") / F.col("old") - 1)).alias("change"),
            F.coalesce(F.sum(F.when(F.col("out") == 0, F.col("p"))), F.lit(0.0)).alias("idle"),
        )
        ranks = materialize(stepped.select("v", "out", "p"), "influence")
        idle = observed.get["idle"]
        if observed.get["change"] <= tolerance:
            return ranks.select(F.col("v").alias("vertex_id"), F.col("p").alias("influence"))
    raise RuntimeError(f"influence did not settle in {max_rounds} rounds")


GRAPH_QUALITY_METRICS = [
    "lines", "vertices", "bare_lines", "self_loop_entries", "repeated_entries", "one_way_edges",
    "unnamed_vertices", "multi_named_vertices",
]


def graph_quality_report(adjacency: DataFrame, names: DataFrame) -> DataFrame:
    """One row of counts describing the raw graph and name files.

    ``lines`` adjacency rows; ``vertices`` distinct first tokens; ``bare_lines`` lines listing no
    neighbour; ``self_loop_entries`` neighbour entries equal to their own vertex;
    ``repeated_entries`` entries beyond the first of each (src, dst); ``one_way_edges`` distinct
    edges between two different vertices whose reverse is never listed; ``unnamed_vertices``
    vertices (first token or neighbour) without a name line; ``multi_named_vertices`` vertices with
    more than one distinct name. Each count is its own aggregate; they are combined as labelled
    rows and folded into one row by a single aggregation.
    """
    edges = adjacency_to_edges(adjacency)
    distinct_edges = edges.distinct()
    proper = distinct_edges.where(F.col("src") != F.col("dst"))
    reverse = proper.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    all_vertices = adjacency.select("vertex_id").unionByName(
        edges.select(F.col("dst").alias("vertex_id"))
    ).distinct()
    named = names.select("vertex_id").distinct()
    many_names = names.groupBy("vertex_id").agg(F.countDistinct("name").alias("k")).where(F.col("k") > 1)

    def metric(name: str, df: DataFrame, value=None) -> DataFrame:
        v = F.count(F.lit(1)) if value is None else value
        return df.agg(v.cast("bigint").alias("value")).select(F.lit(name).alias("metric"), "value")

    parts = [
        metric("lines", adjacency),
        metric("vertices", adjacency.select("vertex_id").distinct()),
        metric("bare_lines", adjacency.where(F.size("neighbors") == 0)),
        metric("self_loop_entries", edges.where(F.col("src") == F.col("dst"))),
        metric("repeated_entries", edges.groupBy("src", "dst").count(), F.coalesce(F.sum(F.col("count") - 1), F.lit(0))),
        metric("one_way_edges", proper.join(reverse, ["src", "dst"], "left_anti")),
        metric("unnamed_vertices", all_vertices.join(named, "vertex_id", "left_anti")),
        metric("multi_named_vertices", many_names),
    ]
    labelled = parts[0]
    for part in parts[1:]:
        labelled = labelled.unionByName(part)
    return labelled.agg(
        *[F.sum(F.when(F.col("metric") == m, F.col("value"))).cast("bigint").alias(m) for m in GRAPH_QUALITY_METRICS]
    )

