"""Hero co-appearance graph: parsing, degrees, searches and components.

Reads ``hero_links`` (adjacency lines: a hero id, then the ids it appeared
with) and ``hero_names`` (lines ``id "NAME"``).  A hero may start several
lines; links are directed as listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clustering, graph, pagerank
from quarry.operators.lookup import names_for, one_name_per_id
from quarry.operators.ranking import argmax_row, rows_at_minimum
from quarry.operators.suggestions import suggested_links
from quarry.sources.tables import read_table
from quarry.sources.text import parse_quoted_names

SOURCE_HERO = 5306
TARGET_HERO = 14


def links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hero_links").select("value")


def load_hero_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``(hero_id, name)`` row per name line."""
    return parse_quoted_names(read_table(spark, data_dir, "hero_names").select("value"))


LOAD_HERO_NAMES_SQL = r"""
SELECT TRY_CAST(regexp_extract(value, '^([^ ]*)', 1) AS BIGINT) AS hero_id,
       nullif(CASE WHEN regexp_matches(value, '^[^ ]* "')
                   THEN regexp_extract(value, '^[^ ]* "([^"]*)"', 1)
                   ELSE regexp_extract(value, '^[^ ]* ([^ ]*)', 1) END, '') AS name
FROM hero_names
"""

# Whitespace-separated tokens of every adjacency line, as a CTE for the queries below.
_TOKENS = r"""
lines AS (
  SELECT list_transform(list_filter(regexp_split_to_array(value, '\s+'), lambda t: t <> ''), lambda t: TRY_CAST(t AS BIGINT)) AS toks
  FROM hero_links
),
adjacency AS (SELECT toks[1] AS hero_id, toks[2:] AS neighbors FROM lines WHERE len(toks) > 0),
edges AS (SELECT hero_id AS src, unnest(neighbors) AS dst FROM adjacency),
degrees AS (SELECT hero_id, CAST(sum(len(neighbors)) AS BIGINT) AS degree FROM adjacency GROUP BY hero_id)
"""
_TOKENS_CTE = "WITH " + _TOKENS



def load_hero_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``(hero_id, neighbors)`` row per adjacency line."""
    return graph.parse_adjacency(links(spark, data_dir))


def hero_adjacency_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hero starting a line, with all its neighbour entries sorted."""
    return graph.merge_adjacency(load_hero_adjacency(spark, data_dir))


def hero_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed ``(src, dst)`` per neighbour entry."""
    return graph.edges_from_adjacency(load_hero_adjacency(spark, data_dir))


def hero_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour entries per hero over all lines it starts."""
    return graph.degrees(load_hero_adjacency(spark, data_dir))


def hero_degrees_empty_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hero, the spaces on its lines: every stray space counts as an entry."""
    return graph.degrees_counting_spaces(links(spark, data_dir))


def hero_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heroes per degree."""
    return graph.degree_histogram(hero_degrees(spark, data_dir))


def most_popular_hero(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hero of greatest degree (greatest id on a tie), with its smallest name."""
    best = argmax_row(hero_degrees(spark, data_dir), "degree", "hero_id")
    # ``best`` is one row, so the names are filtered by a broadcast semi-join
    # before they are grouped.
    name = names_for(load_hero_names(spark, data_dir), best, "hero_id", "name")
    return best.join(F.broadcast(name), "hero_id", "left").select("hero_id", "name", "degree")


def most_obscure_heroes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every named hero tied at the fewest space-separated entries.

    The minimum is taken over all heroes that start a line; names are joined
    afterwards, so unnamed heroes at the minimum leave no row.  Each name line
    of such a hero gives a row, repeated lines too.
    """
    lowest = rows_at_minimum(hero_degrees_empty_tokens(spark, data_dir), "degree")
    names = load_hero_names(spark, data_dir).where(F.col("name").isNotNull() & F.col("hero_id").isNotNull())
    return lowest.join(names, "hero_id", "inner").select("hero_id", "name", "degree")


def bfs_distances(spark: SparkSession, data_dir: str, source: int = SOURCE_HERO, max_depth: int = 10) -> DataFrame:
    """Fewest directed hops from ``source`` to each hero within ``max_depth``."""
    return graph.bfs_distances(hero_edges(spark, data_dir), source, max_depth)


def degrees_of_separation(
    spark: SparkSession, data_dir: str, source: int = SOURCE_HERO, target: int = TARGET_HERO, max_depth: int = 10
) -> DataFrame:
    """Distance from ``source`` to ``target`` and the links reaching the target at that level."""
    return graph.degrees_of_separation(hero_edges(spark, data_dir), source, target, max_depth)


def hero_connection_path(
    spark: SparkSession, data_dir: str, source: int = SOURCE_HERO, target: int = TARGET_HERO, max_depth: int = 10
) -> DataFrame:
    """The heroes on a shortest path from ``source`` to ``target``, a row per step from 0, with their names.

    Among equally short paths the one with the smaller id at the first
    difference is taken.  No rows when the target is out of reach.
    """
    path = graph.shortest_path(hero_edges(spark, data_dir), source, target, max_depth)
    steps = spark.createDataFrame(list(enumerate(path)), "step int, hero_id bigint")
    names = names_for(load_hero_names(spark, data_dir), steps, "hero_id", "name")
    return steps.join(names, "hero_id", "left").select("step", "hero_id", "name")


def bfs_level_profile(spark: SparkSession, data_dir: str, source: int = SOURCE_HERO, max_depth: int = 10) -> DataFrame:
    """Heroes and outgoing neighbour entries at each BFS level from ``source``."""
    distances = graph.bfs_distances(hero_edges(spark, data_dir), source, max_depth)
    return graph.bfs_level_profile(distances, hero_degrees(spark, data_dir))


def hero_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components with links taken both ways; labelled by their smallest id."""
    edges = hero_edges(spark, data_dir)
    starters = load_hero_adjacency(spark, data_dir).select("hero_id")
    heroes = starters.unionByName(edges.select(F.col("dst").alias("hero_id"))).where(F.col("hero_id").isNotNull())
    return graph.connected_components(heroes, edges)


def hero_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked heroes, triangles and clustering coefficient of every hero, links taken both ways."""
    starters = load_hero_adjacency(spark, data_dir).select("hero_id")
    return clustering.clustering(starters, hero_edges(spark, data_dir)).withColumnRenamed("vertex", "hero_id")


def hero_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every hero over the links as listed, within 0.00001 of the exact rank, relative to it."""
    starters = load_hero_adjacency(spark, data_dir).select("hero_id")
    return pagerank.pagerank(starters, hero_edges(spark, data_dir)).withColumnRenamed("vertex", "hero_id")


def hero_link_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every hero, the ``k`` heroes not yet linked to it who share the most linked heroes with it, with names."""
    found = suggested_links(hero_edges(spark, data_dir), k).withColumnsRenamed({"vertex": "hero_id", "suggested": "suggested_id"})
    names = one_name_per_id(load_hero_names(spark, data_dir), "hero_id", "name").toDF("suggested_id", "suggested_name")
    return found.join(names, "suggested_id", "left").select("hero_id", "rank", "suggested_id", "suggested_name", "shared")


LOAD_HERO_ADJACENCY_SQL = _TOKENS_CTE + "SELECT hero_id, neighbors FROM adjacency"
HERO_ADJACENCY_MERGED_SQL = (
    _TOKENS_CTE + "SELECT hero_id, list_sort(flatten(list(neighbors))) AS neighbors FROM adjacency GROUP BY hero_id"
)
HERO_EDGES_SQL = _TOKENS_CTE + "SELECT src, dst FROM edges"
HERO_DEGREES_SQL = _TOKENS_CTE + "SELECT hero_id, degree FROM degrees"
HERO_DEGREES_EMPTY_TOKENS_SQL = """
SELECT hero_id, CAST(sum(spaces) AS BIGINT) AS degree FROM (
  SELECT TRY_CAST(split_part(value, ' ', 1) AS BIGINT) AS hero_id,
         length(value) - length(replace(value, ' ', '')) AS spaces
  FROM hero_links) WHERE hero_id IS NOT NULL GROUP BY hero_id
"""
HERO_DEGREE_HISTOGRAM_SQL = _TOKENS_CTE + "SELECT degree, count(*) AS heroes FROM degrees GROUP BY degree"
MOST_POPULAR_HERO_SQL = (
    _TOKENS_CTE
    + ", best AS (SELECT hero_id, degree FROM degrees ORDER BY degree DESC, hero_id DESC LIMIT 1)"
    + ", names AS (" + LOAD_HERO_NAMES_SQL + ")"
    + " SELECT b.hero_id, (SELECT min(name) FROM names n WHERE n.hero_id = b.hero_id) AS name, b.degree FROM best b"
)
MOST_OBSCURE_HEROES_SQL = (
    "WITH d AS (" + HERO_DEGREES_EMPTY_TOKENS_SQL + "), names AS (" + LOAD_HERO_NAMES_SQL + ")"
    + " SELECT d.hero_id, n.name, d.degree FROM d JOIN names n ON n.hero_id = d.hero_id"
    + " WHERE n.name IS NOT NULL AND d.degree = (SELECT min(degree) FROM d)"
)
# Breadth-first search from hero 5306 up to 10 hops, as a recursive CTE with set semantics.
_BFS_CTE = (
    "WITH RECURSIVE "
    + _TOKENS
    + """, walk(hero_id, distance) AS (
  SELECT CAST(5306 AS BIGINT), 0
  UNION
  SELECT e.dst, w.distance + 1 FROM walk w JOIN edges e ON e.src = w.hero_id
  WHERE w.distance < 10 AND e.dst IS NOT NULL
),
dist AS (SELECT hero_id, CAST(min(distance) AS INTEGER) AS distance FROM walk GROUP BY hero_id)
"""
)
BFS_DISTANCES_SQL = _BFS_CTE + (
    "SELECT hero_id, distance FROM dist"
)
BFS_LEVEL_PROFILE_SQL = _BFS_CTE + (
    "SELECT d.distance, count(*) AS vertices, CAST(coalesce(sum(g.degree), 0) AS BIGINT) AS out_edges "
    "FROM dist d LEFT JOIN degrees g USING (hero_id) GROUP BY d.distance"
)
DEGREES_OF_SEPARATION_SQL = _BFS_CTE + (
    ", t AS (SELECT (SELECT distance FROM dist WHERE hero_id = 14) AS distance)"
    " SELECT t.distance, CAST(CASE WHEN t.distance IS NULL OR t.distance = 0 THEN 0 ELSE"
    " (SELECT count(*) FROM edges e JOIN dist d ON d.hero_id = e.src"
    "  WHERE e.dst = 14 AND d.distance = t.distance - 1) END AS BIGINT) AS hits FROM t"
)
HERO_COMPONENTS_SQL = (
    "WITH RECURSIVE "
    + _TOKENS
    + """, links AS (SELECT src AS a, dst AS b FROM edges WHERE dst IS NOT NULL
                  UNION SELECT dst, src FROM edges WHERE dst IS NOT NULL),
heroes AS (SELECT hero_id FROM adjacency WHERE hero_id IS NOT NULL UNION SELECT b FROM links),
label(hero_id, component_id) AS (
  SELECT hero_id, hero_id FROM heroes
  UNION
  SELECT l.b, x.component_id FROM label x JOIN links l ON l.a = x.hero_id
)
SELECT hero_id, min(component_id) AS component_id FROM label GROUP BY hero_id
"""
)
HERO_CLUSTERING_SQL = (
    _TOKENS_CTE
    + """, links AS (SELECT src AS a, dst AS b FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
heroes AS (SELECT hero_id FROM adjacency WHERE hero_id IS NOT NULL
           UNION SELECT dst FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL),
sizes AS (SELECT a AS hero_id, count(*) AS neighbors FROM links GROUP BY a),
closed AS (SELECT x.a AS hero_id, count(*) AS triangles
           FROM links x JOIN links y ON y.a = x.a AND y.b > x.b JOIN links z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT hero_id, coalesce(neighbors, 0) AS neighbors, coalesce(triangles, 0) AS triangles,
       CASE WHEN neighbors > 1 THEN coalesce(triangles, 0) / (neighbors * (neighbors - 1) / 2) END AS clustering
FROM heroes LEFT JOIN sizes USING (hero_id) LEFT JOIN closed USING (hero_id)
"""
)
HERO_LINK_SUGGESTIONS_SQL = (
    _TOKENS_CTE
    + ", names AS (" + LOAD_HERO_NAMES_SQL + ")"
    + """, links AS (
  SELECT DISTINCT unnest([src, dst]) AS a, unnest([dst, src]) AS b FROM edges WHERE src <> dst),
shared AS (
  SELECT x.b AS hero_id, y.b AS suggested_id, count(*) AS shared
  FROM links x JOIN links y ON x.a = y.a AND x.b <> y.b GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY hero_id ORDER BY shared DESC, suggested_id) AS INTEGER) AS rank
  FROM shared ANTI JOIN links ON hero_id = a AND suggested_id = b)
SELECT hero_id, rank, suggested_id, (SELECT min(name) FROM names n WHERE n.hero_id = r.suggested_id) AS suggested_name, shared
FROM ranked r WHERE rank <= 10
"""
)
