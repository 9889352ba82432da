"""Near-duplicate texts by 64-bit SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints that differ in at most 2h bits have a common variant within h
bits of both.  So every distinct fingerprint emits all its variants within h
bits, and variants are shuffled: those that meet at one variant are within 2h
bits of each other.  A variant can gather only the fingerprints of its own ball
(65 for h = 1), whatever the data.  Each is linked to the ball's smallest
document, which joins them as well as all pairs would.

Equal fingerprints are grouped before anything is emitted, so a text with
thousands of copies costs as much as a single one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.texts import as_bytes, pieces
from quarry.operators.components import components
from quarry.storage import StepTable

BITS = 64
BLOCK = 1 << 16  # shingles whose bits are counted at once


def simhash(text: bytes, shingle_words: int, seed: int) -> int:
    """Majority vote, bit by bit, of the XXH64 hashes of a text's word shingles.

    A-Z are lower-cased.  A text with fewer words than a shingle is one shingle;
    a text without words has fingerprint 0.  The result is a signed 64-bit number.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = max(1, len(words) - shingle_words + 1)
    starts = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
    ends = starts[len(words) - size + 1 :] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], seed) for a, b in zip(starts.tolist(), ends.tolist())), np.uint64, size
    )
    votes = np.zeros(BITS, np.int64)
    for i in range(0, size, BLOCK):
        bits = np.unpackbits(hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > size, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """``bigint`` SimHash of each whole text; null counts as empty."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pieces(batches):
            yield pa.array([simhash(t, shingle_words, seed) for t in as_bytes(batch)], pa.int64())

    return F.arrow_udf(run, "bigint")(text)


def variants(value: Column, flips: int) -> Column:
    """All 64-bit values that differ from ``value`` in at most ``flips`` bits."""
    bits = F.array(*[F.lit(np.int64(np.uint64(1 << b)).item()) for b in range(BITS)])
    ball = F.array(value)
    for _ in range(flips):
        nearby = F.flatten(F.transform(ball, lambda v: F.transform(bits, lambda b: v.bitwiseXOR(b))))
        ball = F.array_distinct(F.concat(ball, nearby))
    return ball


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that join all rows ``(id, fingerprint)`` within ``max_bits`` of each other.

    Fingerprints are distinct in ``prints``; ``max_bits`` is even.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: each side covers half of the distance")
    ball = Window.partitionBy("variant")
    met = prints.select("id", "fingerprint", F.explode(variants(F.col("fingerprint"), max_bits // 2)).alias("variant"))
    return (
        met.withColumn("first", F.min(F.struct("id", "fingerprint")).over(ball))
        .where(F.col("id") != F.col("first.id"))
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("first.fingerprint"))) <= max_bits)
        .select(F.col("id").alias("a"), F.col("first.id").alias("b"))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2, seed: int = 42
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links between
    fingerprints at most ``max_bits`` apart.  Texts without words share
    fingerprint 0 and are linked like any other.  Ids are integers without
    nulls; a repeated id gives a row for each occurrence.  An empty table gives
    an empty result.
    """
    # The texts are read once; everything after works on ids and fingerprints.
    rows = StepTable(docs.sparkSession, "fingerprints").write(
        docs.select(
            F.col(id_col).cast("bigint").alias("id"), fingerprint(F.col(text_col), shingle_words, seed).alias("fingerprint")
        )
    )
    firsts = rows.groupBy("fingerprint").agg(F.min("id").alias("id"))
    linked = components(fingerprint_links(firsts, max_bits))
    labels = firsts.join(linked, "id", "left").select("fingerprint", F.coalesce("component_id", "id").alias("component_id"))
    return rows.join(labels, "fingerprint").select("id", "fingerprint", "component_id")
