"""Jobs over the character co-appearance graph (``graph_lines``) and its name file (``name_lines``)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import graph as ops
from kestrel.operators.communities import communities
from kestrel.operators.common import lookup_names
from kestrel.session import result_path
from kestrel.sources import parse_adjacency_lines, parse_name_lines, read_table

# Search endpoints used when a job is run without arguments.
DEFAULT_SOURCE = 1
DEFAULT_TARGET = 70
DEFAULT_PAIRS = ((1, 70), (1, 2), (5, 5), (2, 400), (3, 1), (7, 123456789))

# Whitespace-token split of a line in DuckDB, empty pieces removed.
_TOKENS = r"list_filter(regexp_split_to_array(line, '[\t-\r\x1c-\x1f\x85\p{Z}]+'), lambda x: x <> '')"


def adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed adjacency rows parsed from ``graph_lines``."""
    return parse_adjacency_lines(read_table(spark, tables_dir, "graph_lines"))


def names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ``vertex_id, name`` rows parsed from ``name_lines``."""
    return parse_name_lines(read_table(spark, tables_dir, "name_lines"))


def edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.adjacency_to_edges(adjacency(spark, tables_dir))


LOAD_ADJACENCY_SQL = f"""
SELECT CAST(t[1] AS BIGINT) AS vertex_id, CAST(t[2:] AS BIGINT[]) AS neighbors
FROM (SELECT {_TOKENS} AS t FROM graph_lines) WHERE len(t) > 0
"""


def load_adjacency(spark: SparkSession, tables_dir: str, adjacency_path: str | None = None) -> DataFrame:
    """Parse adjacency lines into typed rows (failing on a non-integer token) and write them."""
    target = adjacency_path or result_path(spark, "adjacency", tables_dir)
    adjacency(spark, tables_dir).write.parquet(target)
    return spark.read.parquet(target)


LOAD_CHARACTER_NAMES_SQL = """
SELECT CAST(trim(split_part(line, '"', 1)) AS BIGINT) AS vertex_id,
       CASE WHEN strpos(line, '"') > 0 THEN split_part(line, '"', 2) END AS name
FROM name_lines
"""


def load_character_names(spark: SparkSession, tables_dir: str, names_path: str | None = None) -> DataFrame:
    """Parse name lines into typed rows (failing on a malformed id) and write them."""
    target = names_path or result_path(spark, "vertex_names", tables_dir)
    names(spark, tables_dir).write.parquet(target)
    return spark.read.parquet(target)


ADJACENCY_EDGES_SQL = f"""
SELECT CAST(t[1] AS BIGINT) AS src, CAST(unnest(t[2:]) AS BIGINT) AS dst
FROM (SELECT {_TOKENS} AS t FROM graph_lines) WHERE len(t) > 1
"""


def adjacency_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The directed edge list: one edge per listed neighbour."""
    return edges(spark, tables_dir)


CHARACTER_DEGREES_SQL = f"""
SELECT CAST(t[1] AS BIGINT) AS vertex_id, CAST(sum(len(t) - 1) AS BIGINT) AS degree
FROM (SELECT {_TOKENS} AS t FROM graph_lines) WHERE len(t) > 0 GROUP BY 1
"""


def character_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree of every vertex that starts a line: neighbour entries over all of its lines."""
    return ops.vertex_degree(adjacency(spark, tables_dir))


DEGREE_DISTRIBUTION_SQL = f"""
SELECT degree, count(*) AS vertices FROM ({CHARACTER_DEGREES_SQL}) GROUP BY degree ORDER BY degree
"""


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many vertices have each degree."""
    return ops.degree_distribution(adjacency(spark, tables_dir))


LOOKUP_CHARACTER_NAMES_SQL = f"""
SELECT name FROM ({LOAD_CHARACTER_NAMES_SQL}) WHERE vertex_id = {DEFAULT_SOURCE}
"""


def lookup_character_names(spark: SparkSession, tables_dir: str, vertex_id: int = DEFAULT_SOURCE) -> DataFrame:
    """All names stored under one vertex id."""
    return lookup_names(names(spark, tables_dir), vertex_id)


TOP_CONNECTED_CHARACTERS_SQL = f"""
WITH d AS ({CHARACTER_DEGREES_SQL}),
top AS (SELECT *, row_number() OVER (ORDER BY degree DESC, vertex_id DESC) AS rank FROM d
        ORDER BY degree DESC, vertex_id DESC LIMIT 10),
n AS ({LOAD_CHARACTER_NAMES_SQL})
SELECT CAST(top.rank AS INTEGER) AS rank, top.vertex_id, n.name, top.degree
FROM top LEFT JOIN n ON n.vertex_id = top.vertex_id
"""


def top_connected_characters(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k highest-degree vertices with their names."""
    return ops.top_connected(adjacency(spark, tables_dir), names(spark, tables_dir), k)


MOST_CONNECTED_CHARACTER_SQL = f"""
WITH d AS ({CHARACTER_DEGREES_SQL}),
top AS (SELECT * FROM d ORDER BY degree DESC, vertex_id DESC LIMIT 1),
n AS ({LOAD_CHARACTER_NAMES_SQL})
SELECT top.vertex_id, n.name, top.degree FROM top LEFT JOIN n ON n.vertex_id = top.vertex_id
"""


def most_connected_character_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vertex with the most neighbour entries, with its name or names."""
    return ops.most_connected_vertex(adjacency(spark, tables_dir), names(spark, tables_dir))


def bfs_distances(
    spark: SparkSession, tables_dir: str, source: int = DEFAULT_SOURCE, max_depth: int = 10
) -> DataFrame:
    """Fewest directed hops from ``source`` to every vertex reachable within ``max_depth``."""
    return ops.bfs_distances(edges(spark, tables_dir), source, max_depth)


def bfs_level_stats(
    spark: SparkSession, tables_dir: str, source: int = DEFAULT_SOURCE, max_depth: int = 10
) -> DataFrame:
    """Vertices at each distance from ``source`` and the edges leaving them."""
    return ops.bfs_level_stats(edges(spark, tables_dir), source, max_depth)


def degrees_of_separation_job(
    spark: SparkSession,
    tables_dir: str,
    source: int = DEFAULT_SOURCE,
    target: int = DEFAULT_TARGET,
    max_depth: int = 10,
) -> DataFrame:
    """Hops from ``source`` to ``target`` and the number of edges that reach the target."""
    return ops.degrees_of_separation(edges(spark, tables_dir), source, target, max_depth)


def degrees_of_separation_batch(
    spark: SparkSession,
    tables_dir: str,
    pairs: Iterable[tuple[int, int]] = DEFAULT_PAIRS,
    max_depth: int = 10,
) -> DataFrame:
    """Degrees of separation for many (source, target) pairs in one search."""
    return ops.degrees_of_separation_batch(edges(spark, tables_dir), pairs, max_depth)


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the undirected co-appearance graph, labelled by smallest id."""
    adj = adjacency(spark, tables_dir)
    return ops.connected_components(
        ops.adjacency_to_edges(adj), vertices=adj.select("vertex_id").distinct()
    )


GRAPH_QUALITY_REPORT_SQL = f"""
WITH a AS (SELECT CAST(t[1] AS BIGINT) AS v, CAST(t[2:] AS BIGINT[]) AS nb
           FROM (SELECT {_TOKENS} AS t FROM graph_lines) WHERE len(t) > 0),
e AS (SELECT v AS src, unnest(nb) AS dst FROM a),
d AS (SELECT DISTINCT src, dst FROM e WHERE src <> dst),
n AS ({LOAD_CHARACTER_NAMES_SQL}),
allv AS (SELECT v FROM a UNION SELECT dst FROM e)
SELECT (SELECT count(*) FROM a) AS lines,
       (SELECT count(DISTINCT v) FROM a) AS vertices,
       (SELECT count(*) FROM a WHERE len(nb) = 0) AS bare_lines,
       (SELECT count(*) FROM e WHERE src = dst) AS self_loop_entries,
       (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e)) FROM e) AS repeated_entries,
       (SELECT count(*) FROM d WHERE NOT EXISTS (SELECT 1 FROM d r WHERE r.src = d.dst AND r.dst = d.src))
           AS one_way_edges,
       (SELECT count(*) FROM allv WHERE v NOT IN (SELECT vertex_id FROM n)) AS unnamed_vertices,
       (SELECT count(*) FROM (SELECT vertex_id FROM n GROUP BY 1 HAVING count(DISTINCT name) > 1))
           AS multi_named_vertices
"""


def graph_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the oddities in the raw graph and name files: bare lines, self-loops, repeated and
    one-way entries, unnamed and multi-named vertices."""
    return ops.graph_quality_report(adjacency(spark, tables_dir), names(spark, tables_dir))


def connection_chain_job(
    spark: SparkSession,
    tables_dir: str,
    source: int = DEFAULT_SOURCE,
    target: int = DEFAULT_TARGET,
    max_depth: int = 10,
) -> DataFrame:
    """A shortest chain of co-appearances between two characters, with their names."""
    return ops.connection_chain(edges(spark, tables_dir), names(spark, tables_dir), source, target, max_depth)


def character_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influence of every character: high for those whom other influential characters list."""
    return ops.influence(adjacency(spark, tables_dir))


def character_communities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``vertex_id, name, community_id, size``: circles of characters that appear with each other far more
    than with the rest. Of several names of a character the first in code-point order is given."""
    adj = adjacency(spark, tables_dir)
    found = communities(ops.adjacency_to_edges(adj), adj.select("vertex_id"))
    first_names = names(spark, tables_dir).groupBy("vertex_id").agg(F.min("name").alias("name"))
    return found.join(first_names, "vertex_id", "left").select("vertex_id", "name", "community_id", "size")
