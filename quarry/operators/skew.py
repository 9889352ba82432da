"""Joins on keys of which some may have a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_ROWS = 10_000
MOST_HOT = 10_000


def join_spread(rows: DataFrame, values: DataFrame, key: list[str], copies: str, total: int) -> DataFrame:
    """Inner join of ``rows`` to ``values``, which has one row per key; rows with a null key are dropped.

    ``copies`` is a column of ``values``: in how many of the ``total`` rows its
    key occurs.  Keys with more than ``HOT_ROWS`` rows, and more than one in
    ``MOST_HOT`` of all, are broadcast, so their rows stay where they are.
    There are at most ``MOST_HOT`` of them, however large the tables grow.
    """
    is_hot = F.col(copies) > max(HOT_ROWS, total // MOST_HOT)
    hot = F.broadcast(values.where(is_hot))
    others = rows.join(F.broadcast(values.where(is_hot).select(key)), key, "left_anti")
    return rows.join(hot, key).unionByName(others.join(values.where(~is_hot), key))
