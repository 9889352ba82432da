"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


# Texts are turned into Python objects at most this many bytes at a time (or one text, if it is longer).
PIECE_BYTES = 4 << 20


def pieces(batches: Iterator[pa.Array | pa.RecordBatch], size: int = PIECE_BYTES) -> Iterator[pa.Array | pa.RecordBatch]:
    """Cut Arrow batches that hold texts into runs of about ``size`` bytes, which bounds a worker's memory."""
    for batch in batches:
        step = max(1, len(batch) * size // max(1, batch.nbytes))
        for start in range(0, len(batch), step):
            yield batch.slice(start, step)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty.

    ``bytes.split()`` and ``bytes.lower()`` act on ASCII only, which is how the
    operators define words and lower case.
    """
    return pc.fill_null(texts.cast(pa.large_binary()), b"").to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Each text as a Python string; null counts as empty."""
    return pc.fill_null(texts.cast(pa.large_string()), "").to_pylist()


def fold_of(key: Column, folds: int) -> Column:
    """CRC-32 of the key written as text, modulo ``folds``: a stable split by key."""
    return F.crc32(key.cast("string").cast("binary")) % folds
