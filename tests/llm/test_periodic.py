"""Periodic runs against a search of every period at every word in plain Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import periodic
from tests.llm.common import empty, frame, odd_texts


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            i += i == start
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looping_texts(seed: int, count: int) -> list[str]:
    rnd = random.Random(seed)
    texts = []
    for _ in range(count):
        letters = "abcdefgh"[: rnd.choice([1, 2, 3, 8])]
        loops = [rnd.choices(letters, k=rnd.randint(1, 9)) * rnd.choice([1, 1, 2, 4, 5, 9]) for _ in range(rnd.randint(0, 6))]
        texts.append(" ".join(word for loop in loops for word in loop))
    return texts


@pytest.mark.parametrize("block", [10, 1 << 20])
def test_runs_and_collapsed_text(spark, monkeypatch, block):
    """Also with questions answered in very small blocks."""
    monkeypatch.setattr(periodic, "BLOCK", block)
    texts = odd_texts() + looping_texts(block, 400)
    rows = frame(spark, texts).select("doc_id", periodic.periodic_runs(F.col("text")).alias("found")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row.doc_id] or "").split()
        runs = plain_runs(words)
        assert [tuple(r) for r in row.found.runs] == runs
        assert row.found.collapsed == plain_collapsed(words, runs)


def test_shortest_run():
    """Six words, and four periods."""
    assert [r.tolist() for r in periodic.word_runs([[b"a"] * 5, [b"a"] * 6, [b"a", b"b"] * 4, [b"a", b"b"] * 3 + [b"a"]])] == [
        [], [[0, 6, 1]], [[0, 8, 2]], []
    ]


def test_common_extensions():
    codes = [random.Random(5).randrange(2) for _ in range(700)]
    codes += codes[100:400] + [2]
    ask = periodic.CommonExtensions(periodic.np.array(codes))
    pairs = [(a, b) for a in range(0, 1001, 7) for b in range(1, 1001, 11) if a != b]
    found = ask(*map(periodic.np.array, zip(*pairs)))
    for (a, b), common in zip(pairs, found):
        a, b = min(a, b), max(a, b)
        assert common == next(k for k in range(len(codes)) if codes[a + k] != codes[b + k])


def test_very_long_text():
    """Half a million words with a loop of 70,000 words near the end."""
    words = [str(i).encode() for i in range(220_000)] + [str(i % 70_000).encode() for i in range(290_000)] + [b"end"]
    assert periodic.word_runs([words])[0].tolist() == [[220_000, 290_000, 70_000]]


def test_empty_table(spark):
    assert empty(spark).select(periodic.periodic_runs(F.col("text"))).count() == 0
