"""PageRank with a proven error bound for every vertex.

The ranks solve r = c + A r: c is the share that every vertex gets anyway, and A
passes ranks on along the edges.  Each round computes r' = c + A r.  If no
rank changed by more than e * c, then every rank lies within e of the solution,
relative to it: the remaining error is (1 - A)^-1 (r' - r), which is at most
e * (1 - A)^-1 c, and (1 - A)^-1 c is the solution itself.

The vertices are dealt to the cells of a square grid.  All links from one row of
cells to another are a block, which is placed once and stays where it is.  A
round sends each block the ranks of its sources and gets back one sum for each
of its targets, as plain arrays in the order of the cells: no link is shuffled
again, and the links of a hub are spread over a whole row of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.storage import StepTable, shuffles_removed

# About how many links a block holds.
BLOCK_LINKS = 4_000_000
# Vertices in one batch of the result.
CHUNK = 100_000

BLOCK = pa.schema([
    ("source", pa.int32()), ("target", pa.int32()), ("sources", pa.binary()), ("targets", pa.binary()),
    ("cells", pa.list_(pa.int32())), ("sizes", pa.list_(pa.int32())),
])
ARRIVING = pa.schema([("cell", pa.int32()), ("arriving", pa.binary())])


def _numbers(parts: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    return [np.frombuffer(part, dtype) for part in parts.to_pylist()]


def _places(vertices: list[np.ndarray], wanted: np.ndarray) -> bytes:
    """Where each wanted vertex stands in the cells' vertices, all of them in a row."""
    known = np.concatenate(vertices)
    order = np.argsort(known)
    return order[np.searchsorted(known, wanted, sorter=order)].astype(np.int32).tobytes()


def place_links(links: pa.Table, cells: pa.Table) -> pa.Table:
    """A block in one row: its links as places among the vertices of its source cells and of its target cells."""
    if not links.num_rows:
        return BLOCK.empty_table()
    cells = cells.sort_by("cell")
    sources, targets = (cells.filter(cells["is_source"]), cells.filter(pc.invert(cells["is_source"])))
    vertices = _numbers(targets["vertices"], np.int64)
    return pa.Table.from_pydict({
        "source": links["source"][:1], "target": links["target"][:1],
        "sources": [_places(_numbers(sources["vertices"], np.int64), links["src"].to_numpy())],
        "targets": [_places(vertices, links["dst"].to_numpy())],
        "cells": [targets["cell"].to_pylist()], "sizes": [[len(part) for part in vertices]],
    }, BLOCK)


def pass_on(block: pa.Table, shares: pa.Table) -> pa.Table:
    """What a block's links bring to the vertices of each of its target cells."""
    if not block.num_rows:
        return ARRIVING.empty_table()
    links = block.to_pylist()[0]
    sources, targets = (np.frombuffer(links[side], np.int32) for side in ("sources", "targets"))
    passed = np.concatenate(_numbers(shares.sort_by("cell")["shares"], np.float64))[sources]
    ends = np.cumsum(links["sizes"])
    arriving = np.split(np.bincount(targets, passed, ends[-1]), ends[:-1])
    return pa.Table.from_pydict({"cell": links["cells"], "arriving": [part.tobytes() for part in arriving]}, ARRIVING)


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(vertex, rank)`` of the vertices in each cell."""
    for batch in batches:
        columns = [_numbers(batch[name], dtype) for name, dtype in (("vertices", np.int64), ("entries", np.int64), ("shares", np.float64))]
        for vertices, entries, shares in zip(*columns):
            ranks = shares * np.maximum(entries, 1)
            for start in range(0, len(ranks), CHUNK):
                some = slice(start, start + CHUNK)
                yield pa.RecordBatch.from_pydict({"vertex": vertices[some], "rank": ranks[some]})


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, error: float = 1e-5) -> DataFrame:
    """``(vertex, rank)`` for every distinct vertex of ``vertices`` and ``edges`` ``(src, dst)``; ids are integers.

    Repeated edges and self-links count.  The rank of vertices that no edge
    leaves is spread over all vertices, so the ranks sum to 1.  Null ids are
    ignored.  Every rank is within ``error`` of the exact one, relative to it.
    """
    spark = edges.sparkSession
    graph, steps = StepTable(spark, "graph-blocks"), StepTable(spark, "ranks")
    links = edges.select(F.col("src").cast("bigint"), F.col("dst").cast("bigint"))
    links = graph.write(links.where(F.col("src").isNotNull() & F.col("dst").isNotNull()))
    ends = [
        vertices.toDF("vertex").where(F.col("vertex").isNotNull()).select(F.col("vertex").cast("bigint"), F.lit(0).alias("leaving")),
        links.groupBy(F.col("src").alias("vertex")).agg(F.count("*").alias("leaving")),
        links.select(F.col("dst").alias("vertex")).distinct().withColumn("leaving", F.lit(0)),
    ]
    known = graph.write(reduce(DataFrame.unionByName, ends).groupBy("vertex").agg(F.sum("leaving").alias("entries")))
    n, total, last = known.agg(F.count("*"), F.sum("entries"), F.count_if(F.col("entries") == 0)).first()
    if not n:
        return known.select("vertex", F.lit(0.0).alias("rank"))
    least, lost = (1 - damping) / n, last / n
    side = ceil(sqrt(max(spark.sparkContext.defaultParallelism, total / BLOCK_LINKS)))
    every, block = F.explode(F.sequence(F.lit(0), F.lit(side - 1))), ["source", "target"]

    def cell(vertex: str) -> Column:
        return F.pmod(F.xxhash64(vertex), F.lit(side * side)).cast("int")

    def row(cell: Column) -> Column:
        return F.floor(cell / side).cast("int")

    def first_shares(rows: pa.Table) -> pa.Table:
        entries = rows["entries"].to_numpy()
        shares = 1 / n / np.maximum(entries, 1)
        packed = {"vertices": rows["vertex"].to_numpy(), "entries": entries, "shares": shares}
        return pa.table({"cell": rows["cell"][:1], **{name: [values.tobytes()] for name, values in packed.items()}})

    cells = graph.write(
        known.select(cell("vertex").alias("cell"), "*").groupBy("cell")
        .applyInArrow(first_shares, "cell int, vertices binary, entries binary, shares binary")
    )
    here = row(F.col("cell"))
    ids = cells.select(here.alias("source"), every.alias("target"), F.lit(True).alias("is_source"), "cell", "vertices").unionByName(
        cells.select(every.alias("source"), here.alias("target"), F.lit(False).alias("is_source"), "cell", "vertices")
    )
    dealt = links.select(row(cell("src")).alias("source"), row(cell("dst")).alias("target"), "src", "dst")
    blocks = graph.write(dealt.groupBy(*block).cogroup(ids.groupBy(*block)).applyInArrow(
        place_links, "source int, target int, sources binary, targets binary, cells array<int>, sizes array<int>"
    ))
    # Kept where they are dealt to, so that the rounds shuffle no links.
    blocks = blocks.repartition(side * side, *block).persist(StorageLevel.DISK_ONLY)
    blocks.count()
    def add_up(now: pa.Table, arriving: pa.Table) -> pa.Table:
        (entries,), (shares,) = _numbers(now["entries"], np.int64), _numbers(now["shares"], np.float64)
        ranks = least + damping * (sum(_numbers(arriving["arriving"], np.float64), np.zeros(len(entries))) + lost / n)
        spread = np.maximum(entries, 1)
        found = {"shares": (ranks / spread).tobytes(), "change": np.abs(ranks - shares * spread).max(), "lost": ranks[entries == 0].sum()}
        return pa.table({"cell": now["cell"], "entries": now["entries"], **{name: [value] for name, value in found.items()}})

    now = cells.select("cell", "entries", "shares")
    with shuffles_removed(spark):
        while True:
            sent = now.select(here.alias("source"), every.alias("target"), "cell", "shares").repartition(side * side, *block)
            arriving = blocks.groupBy(*block).cogroup(sent.groupBy(*block)).applyInArrow(pass_on, "cell int, arriving binary")
            now = steps.write(now.select("cell", "entries", "shares").groupBy("cell").cogroup(arriving.groupBy("cell")).applyInArrow(
                add_up, "cell int, entries binary, shares binary, change double, lost double"
            ))
            steps.drop_older()
            change, lost = now.agg(F.max("change"), F.sum("lost")).first()
            if change <= error * least:
                break
    blocks.unpersist()
    return now.join(cells.select("cell", "vertices"), "cell").mapInArrow(unpacked, "vertex bigint, rank double")
