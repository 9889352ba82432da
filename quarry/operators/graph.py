"""Graph operators over adjacency lines.

An adjacency line holds a vertex id followed by the ids it links to.  A vertex
may start several lines; links are directed as listed.  Everything here is a
DataFrame job: degrees and edges are narrow transformations plus partial
aggregation; breadth-first search and connected components are driver loops
of DataFrame steps, one per level or round, with reliable checkpoints cutting
the lineage between them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import count_char, whitespace_tokens
from quarry.operators.components import components
from quarry.storage import checkpointed

# Sides of a join below this many rows are broadcast; the row count is
# measured before the decision, so the broadcast size is always bounded.
BROADCAST_ROWS = 2_000_000


def parse_adjacency(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """One row per line: ``hero_id`` (first token) and ``neighbors`` (the rest).

    Tokens are separated by runs of whitespace; tokens that are not integers
    become null.  A line holding only an id gives an empty list; a blank line
    gives a null id.
    """
    toks = whitespace_tokens(F.col(text_col))
    as_long = toks.try_cast("array<bigint>")
    return lines.select(
        F.get(as_long, 0).alias("hero_id"),
        F.slice(as_long, 2, F.greatest(F.size(toks) - 1, F.lit(0))).alias("neighbors"),
    )


def merge_adjacency(adjacency: DataFrame) -> DataFrame:
    """One row per vertex with the neighbours of all its lines, repeats kept, sorted."""
    return adjacency.where(F.col("hero_id").isNotNull()).groupBy("hero_id").agg(
        F.array_sort(F.flatten(F.collect_list("neighbors"))).alias("neighbors")
    )


def edges_from_adjacency(adjacency: DataFrame) -> DataFrame:
    """One directed edge ``(src, dst)`` per neighbour entry, repeats and self-links kept."""
    return adjacency.where(F.col("hero_id").isNotNull()).select(
        F.col("hero_id").alias("src"), F.explode("neighbors").alias("dst")
    )


def degrees(adjacency: DataFrame) -> DataFrame:
    """Neighbour entries per vertex summed over its lines (0 for a line with none)."""
    return adjacency.where(F.col("hero_id").isNotNull()).groupBy("hero_id").agg(
        F.sum(F.size("neighbors")).cast("bigint").alias("degree")
    )


def degrees_counting_spaces(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Degree from splitting each line at every single space, empty pieces kept.

    A line adds its number of spaces (pieces minus one); the id is the first
    piece.  Counting characters avoids building the split array at all.
    """
    text = F.col(text_col)
    first = F.substring_index(text, " ", 1).try_cast("bigint")
    return (
        lines.select(first.alias("hero_id"), count_char(text, " ").alias("spaces"))
        .where(F.col("hero_id").isNotNull())
        .groupBy("hero_id")
        .agg(F.sum("spaces").cast("bigint").alias("degree"))
    )


def degree_histogram(degree_table: DataFrame) -> DataFrame:
    """Number of vertices at each degree."""
    return degree_table.groupBy("degree").agg(F.count("*").alias("heroes"))


# --------------------------------------------------------------------------
# Breadth-first search
# --------------------------------------------------------------------------


@dataclass
class BfsResult:
    """Distances from the source and the frontier that preceded the last level."""

    distances: DataFrame  # (hero_id bigint, distance int)
    levels: int  # greatest distance reached
    target_distance: int | None  # distance of the target, when one was given and reached
    previous_frontier: DataFrame | None  # vertices at target_distance - 1
    previous_rows: int  # number of those vertices


def _join_small(big: DataFrame, small: DataFrame, small_rows: int, on, how: str, limit: int | None = None) -> DataFrame:
    if small_rows <= (BROADCAST_ROWS if limit is None else limit):
        small = F.broadcast(small)
    return big.join(small, on, how)


def bfs(
    edges: DataFrame,
    source: int,
    max_depth: int = 10,
    target: int | None = None,
    broadcast_rows: int | None = None,
) -> BfsResult:
    """Fewest directed hops from ``source`` to every vertex within ``max_depth``.

    Each level joins the frontier to the edges, keeps unseen destinations and
    checkpoints them.  The frontier is broadcast when its measured size allows,
    so the edges are scanned in place and a hub vertex never lands in one
    shuffle partition; larger frontiers use a shuffle join, where adaptive
    execution splits skewed partitions.  With ``target`` the search stops at
    the level that reaches it.  Unreached vertices are absent.
    ``broadcast_rows`` overrides the largest frontier or visited set that is
    broadcast (default ``BROADCAST_ROWS``).
    """
    spark = edges.sparkSession
    links = edges.select("src", "dst").where(F.col("dst").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    # The seed is a one-row local relation: no lineage to cut.
    frontier = spark.createDataFrame([(int(source),)], "hero_id bigint")
    pieces = [frontier.select("hero_id", F.lit(0).cast("int").alias("distance"))]
    frontier_rows, seen_rows = 1, 1
    previous, previous_rows = None, 0
    target_distance = 0 if target is not None and target == source else None
    level = 0
    while level < max_depth and frontier_rows > 0 and target_distance is None:
        level += 1
        reached = _join_small(
            links, frontier, frontier_rows, links["src"] == frontier["hero_id"], "left_semi", broadcast_rows
        )
        candidates = reached.select(F.col("dst").alias("hero_id")).distinct()
        seen = pieces[0]
        for piece in pieces[1:]:
            seen = seen.unionByName(piece)
        fresh = _join_small(candidates, seen.select("hero_id"), seen_rows, "hero_id", "left_anti", broadcast_rows)
        fresh = checkpointed(fresh)
        stats = fresh.agg(
            F.count("*").alias("n"),
            F.max(F.col("hero_id") == F.lit(target)).alias("hit") if target is not None else F.lit(False).alias("hit"),
        ).first()
        if stats["n"] == 0:
            level -= 1
            break
        previous, previous_rows = frontier, frontier_rows
        frontier, frontier_rows = fresh, stats["n"]
        seen_rows += frontier_rows
        pieces.append(fresh.select("hero_id", F.lit(level).cast("int").alias("distance")))
        if stats["hit"]:
            target_distance = level
    links.unpersist()
    distances = pieces[0]
    for piece in pieces[1:]:
        distances = distances.unionByName(piece)
    return BfsResult(distances, level, target_distance, previous, previous_rows)


def bfs_distances(edges: DataFrame, source: int, max_depth: int = 10) -> DataFrame:
    """``(hero_id, distance)`` for every vertex within ``max_depth`` hops of ``source``."""
    return bfs(edges, source, max_depth).distances


def degrees_of_separation(edges: DataFrame, source: int, target: int, max_depth: int = 10) -> DataFrame:
    """One row: the target's distance and the number of links reaching it at that level.

    ``hits`` counts the edge entries into the target from the vertices one
    level before it, repeats included; it is not the number of shortest paths.
    An unreached target gives a null distance and 0 hits; source = target
    gives (0, 0).
    """
    spark = edges.sparkSession
    result = bfs(edges, source, max_depth, target=target)
    d = result.target_distance
    if d is None or d == 0:
        return spark.createDataFrame([(d, 0)], "distance int, hits bigint")
    into_target = edges.where(F.col("dst") == F.lit(target)).select("src")
    arriving = _join_small(
        into_target, result.previous_frontier, result.previous_rows, into_target["src"] == F.col("hero_id"), "left_semi"
    )
    return arriving.agg(F.count("*").alias("hits")).select(F.lit(d).cast("int").alias("distance"), "hits")


def shortest_path(edges: DataFrame, source: int, target: int, max_depth: int = 10) -> list[int]:
    """The vertices of a shortest directed path, empty when ``target`` is out of reach.

    A search against the edges finds every vertex's distance to the target.
    The path then takes, step by step, the smallest neighbour that is one hop
    closer; the driver sees one vertex per step.
    """
    backwards = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    found = bfs(backwards, target, max_depth, target=source)
    if found.target_distance is None:
        return []
    path = [int(source)]
    for left in range(found.target_distance - 1, -1, -1):
        closer = found.distances.where(F.col("distance") == left).select(F.col("hero_id").alias("dst"))
        path.append(edges.where(F.col("src") == path[-1]).join(closer, "dst", "left_semi").agg(F.min("dst")).first()[0])
    return path


def bfs_level_profile(distances: DataFrame, out_degrees: DataFrame) -> DataFrame:
    """Per distance: vertices at it and neighbour entries on their lines."""
    return (
        distances.join(out_degrees, "hero_id", "left")
        .groupBy("distance")
        .agg(
            F.count("*").alias("vertices"),
            F.coalesce(F.sum("degree"), F.lit(0)).cast("bigint").alias("out_edges"),
        )
    )


# --------------------------------------------------------------------------
# Connected components
# --------------------------------------------------------------------------


def connected_components(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """``(hero_id, component_id)``: the smallest id of each undirected component.

    Vertices without links are their own component.
    """
    linked = components(links.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    return (
        vertices.select("hero_id")
        .distinct()
        .join(linked.withColumnRenamed("id", "hero_id"), "hero_id", "left")
        .select("hero_id", F.coalesce("component_id", "hero_id").alias("component_id"))
    )
