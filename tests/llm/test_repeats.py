"""Repeated passages against a count of all windows in plain Python."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from quarry.llm import repeats
from tests.llm.common import empty, frame, odd_texts


def plain_kept(texts: list[str | None], window: int) -> list[str]:
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    kept = []
    for words in split:
        gone = {i + k for i in range(len(words) - window + 1) if seen[tuple(words[i : i + window])] > 1 for k in range(window)}
        kept.append(b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return kept


@pytest.mark.parametrize("most_segments", [4000, 2])
def test_kept_words(spark, monkeypatch, most_segments):
    """With few segments allowed in one place, most windows are counted one by one; the result is the same."""
    monkeypatch.setattr(repeats, "MOST_SEGMENTS", most_segments)
    random.seed(4)
    passages = [random.choices("abcdefgh", k=random.randint(5, 50)) for _ in range(6)] + [["a"] * 30]
    texts = odd_texts() + [
        " ".join(w for _ in range(random.randint(0, 4)) for w in random.choice([*passages, random.choices("abcdefghijkl", k=20)]))
        for _ in range(250)
    ]
    expected = plain_kept(texts, 15)
    for row in repeats.remove_repeats(frame(spark, texts), window=15).collect():
        assert row.kept == expected[row.id]
        assert row.n_words - row.n_removed == len(row.kept.split())


def test_repeated_rows_are_copies(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(1, text), (1, text), (1, "other text"), (2, "x " + text[:-3])], "doc_id bigint, text string")
    found = sorted((r.id, r.kept) for r in repeats.remove_repeats(docs, window=35).collect())
    assert found == [(1, ""), (1, ""), (1, "other text"), (2, "x")]


def test_suffix_automaton_counts():
    automaton = repeats.SuffixAutomaton([(list(b"abcab"), 1), (list(b"bca"), 2)])
    assert automaton.repeated(list(b"xbcaby"), 2) == [(1, 4), (3, 5)]


def test_limits(spark):
    assert repeats.remove_repeats(empty(spark)).count() == 0
    with pytest.raises(ValueError, match="more than"):
        repeats.remove_repeats(frame(spark, ["a"]), window=5)
