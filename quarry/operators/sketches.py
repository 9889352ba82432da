"""Frequent items with a bounded error."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A frequent-items sketch that tracks m items is wrong by at most SKETCH_ERROR * N / m.
SKETCH_ERROR = 3.5


def frequent_items(items: DataFrame, support: float = 0.001) -> DataFrame:
    """``(item, est_n)`` for the frequent values of the first column, by one mergeable sketch.

    Guarantees, with N the number of items: every item with true count above
    2 * support * N is returned; none below support * N is; every estimate is
    within support * N of the true count.  The sketch is wrong by at most half
    of support * N, and the cut-off lies half-way between the two bounds.  Only
    sketches are shuffled, whatever the vocabulary size.
    """
    if not 0 < support < 1:
        raise ValueError("support must lie strictly between 0 and 1")
    tracked = 2 ** math.ceil(math.log2(2 * SKETCH_ERROR / support))
    most = min(tracked, math.ceil(1 / support) + 1)
    item = F.col(items.columns[0]).cast("string")
    found = items.agg(
        F.call_function("approx_top_k", item, F.lit(most), F.lit(tracked)).alias("top"), F.count(item).alias("total")
    )
    return (
        found.select("total", F.explode("top").alias("top"))
        .where(F.col("top.count") > 1.5 * support * F.col("total"))
        .select(F.col("top.item").alias("item"), F.col("top.count").alias("est_n"))
    )
