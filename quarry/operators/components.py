"""Connected components of an undirected graph given as links between 64-bit ids.

The job alternates the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014).  They need
O(log^2 n) rounds whatever the graph's diameter, and the loop ends only when a
round changes nothing.

The steps hang every vertex of a component on its smallest id, so that id
collects as many rows as the component has vertices.  Each step looks up one
value per id; for the ids with the most rows that value is broadcast instead of
joined by a shuffle, so their rows stay spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.storage import StepTable

# An id is hot from this many rows on, and from 1 / MOST_HOT of all rows on: at most MOST_HOT ids are ever broadcast.
HOT_ROWS = 10_000
MOST_HOT = 10_000


def with_lowest(rows: DataFrame, size: int, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Add ``low`` to rows ``(a, b)``: the smallest of ``a`` and all values of ``b`` beside it.

    ``size`` is the number of rows, which bounds how many ids can be hot.
    """
    low = rows.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"), F.count("*").alias("n"))
    is_hot = F.col("n") > max(hot_rows, size // MOST_HOT)
    hot = F.broadcast(low.where(is_hot).select("a", F.col("low").alias("hot_low")))
    marked = rows.join(hot, "a", "left")
    spread = marked.where(F.col("hot_low").isNotNull()).select("a", "b", F.col("hot_low").alias("low"))
    others = marked.where(F.col("hot_low").isNull()).join(low.where(~is_hot), "a").select("a", "b", "low")
    return spread.unionByName(others)


def large_star(links: DataFrame, size: int, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Hang each vertex's larger neighbours on the smallest vertex around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (
        with_lowest(both, 2 * size, hot_rows)
        .where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .distinct()
    )


def small_star(links: DataFrame, size: int, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Hang each vertex and its smaller neighbours on the smallest of them; ``a > b`` in every link."""
    lowest = with_lowest(links, size, hot_rows)
    return (
        lowest.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def components(links: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """``(id, component_id)`` for every id in ``links`` ``(a, b)``: the smallest id it is connected to.

    Direction and repeats don't matter.  Links with a null and links from an id
    to itself are ignored, and ids that occur only in those are absent.
    """
    steps = StepTable(links.sparkSession, "components")
    now = steps.write(
        links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    size, changed = now.count(), True
    while changed and size:
        # large_star gives at most one link for each one it gets, so its size is bounded by the same number.
        after = steps.write(small_star(large_star(now, size, hot_rows), 2 * size, hot_rows))
        after_size = after.count()
        changed = after_size != size or not after.join(now, ["a", "b"], "left_anti").isEmpty()
        steps.drop_older()
        now, size = after, after_size
    # Every vertex now hangs on the smallest id of its component and on nothing else.
    return now.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
        now.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    )
