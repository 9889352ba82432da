"""Mapping a column through a small Python dictionary.

For a lookup table that already lives in Python (a handful of codes and
labels), a vectorised pandas UDF maps a whole Arrow batch at a time.  The
dictionary is sent to each executor once as a broadcast variable, so its
size is checked first; anything larger belongs in a DataFrame and a join
(``quarry.operators.lookup.one_name_per_id``).
"""

from __future__ import annotations

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MAX_ENTRIES = 100_000


def map_values(col: Column, mapping: Mapping, max_entries: int = MAX_ENTRIES) -> Column:
    """The value of ``mapping`` for each key in ``col`` (null for a missing key), as a string."""
    if len(mapping) > max_entries:
        raise ValueError(
            f"mapping has {len(mapping)} entries, more than {max_entries}; join a DataFrame instead"
        )
    table = {k: (None if v is None else str(v)) for k, v in mapping.items()}
    shared = SparkSession.active().sparkContext.broadcast(table)

    @F.pandas_udf("string")
    def lookup(keys: pd.Series) -> pd.Series:
        mapped = keys.map(shared.value)
        return mapped.where(mapped.notna(), None)

    return lookup(col)
