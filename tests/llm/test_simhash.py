"""Fingerprints bit by bit, and groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import simhash
from tests.llm.common import empty, frame, odd_texts


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    texts = [*odd_texts(), "One two", "one TWO three four five six"]
    for row in frame(spark, texts).withColumn("f", simhash.fingerprint(F.col("text"))).collect():
        assert row.f % 2**64 == plain_fingerprint(texts[row.doc_id])


@pytest.mark.parametrize("max_bits", [0, 2, 4])
def test_links_join_what_all_pairs_would(spark, max_bits):
    random.seed(max_bits)
    centres = [random.getrandbits(64) for _ in range(6)]
    values = {c ^ sum(1 << random.randrange(64) for _ in range(random.randint(0, 3))) for c in centres for _ in range(12)}
    values = [v % 2**64 for v in values]
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    prints = spark.createDataFrame(list(enumerate(signed)), "id bigint, fingerprint bigint")
    links = [(r.a, r.b) for r in simhash.fingerprint_links(prints, max_bits).collect()]
    assert all((values[a] ^ values[b]).bit_count() <= max_bits for a, b in links)
    close = [(a, b) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= max_bits]
    assert groups(len(values), links) == groups(len(values), close)


def groups(size: int, links: list[tuple[int, int]]) -> list[int]:
    """The smallest index joined to each index."""
    labels = list(range(size))
    for _ in range(size):
        for a, b in links:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_near_duplicates(spark):
    text = " ".join(f"word{i}" for i in range(400))
    texts = [None, "", "other words entirely", text, text + " end", text]
    found = {r.id: r.component_id for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 3, 4: 3, 5: 3}
    assert simhash.near_duplicates(empty(spark)).count() == 0


def test_odd_distance_is_refused(spark):
    with pytest.raises(ValueError, match="even"):
        simhash.near_duplicates(frame(spark, ["a"]), max_bits=3)
