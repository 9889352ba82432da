"""Likelihoods against sums over all state paths, counts against plain Python, and a held-out comparison."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from quarry.llm import language_model
from tests.llm.common import empty, frame, odd_texts


@pytest.fixture
def model():
    symbols = language_model.Symbols([b"", b"a", b"b"])
    frequency = np.full(3 + language_model.CLASSES, 1 / (3 + language_model.CLASSES))
    return language_model.HiddenMarkovModel.random(symbols, frequency)


def path_probabilities(model, row):
    """The probability of a sequence along every path of states."""
    for path in itertools.product(range(len(model.start)), repeat=len(row)):
        p = model.start[path[0]] * model.emits[row[0], path[0]]
        for t in range(1, len(row)):
            p *= model.moves[path[t - 1], path[t]] * model.emits[row[t], path[t]]
        yield path, p


def test_forward_recursion_sums_over_all_paths(model):
    rows = [np.array(r, np.int32) for r in ([0], [1, 2, 1, 0], [2, 0], [1, 5, 7, 2, 0])]
    expected = [math.log(sum(p for _, p in path_probabilities(model, row))) for row in rows]
    assert model.forward(rows) == pytest.approx(expected)


def test_expected_counts(model):
    rows = [np.array(r, np.int32) for r in ([1, 2, 0], [2, 0], [0])]
    start, moves, emits = (np.zeros_like(x) for x in (model.start, model.moves, model.emits))
    for row in rows:
        paths = list(path_probabilities(model, row))
        total = sum(p for _, p in paths)
        for path, p in paths:
            start[path[0]] += p / total
            for t, state in enumerate(path):
                emits[row[t], state] += p / total
                if t:
                    moves[path[t - 1], state] += p / total
    for found, expected in zip(model.expected_counts(rows), (start, moves, emits)):
        assert found == pytest.approx(expected)


@pytest.mark.parametrize("kept", [1 << 20, 100])
def test_expected_counts_of_long_texts(model, monkeypatch, kept):
    """No transition is lost, whether the states are held at once or computed again in blocks."""
    monkeypatch.setattr(language_model, "KEPT_TOKENS", kept)
    rows = [np.random.default_rng(size).integers(0, 9, size).astype(np.int32) for size in (1000, 7, 333)]
    start, moves, emits = (np.zeros_like(x) for x in (model.start, model.moves, model.emits))
    for row in rows:
        forward = [model.start * model.emits[row[0]]]
        for symbol in row[1:]:
            forward.append(forward[-1] / forward[-1].sum() @ model.moves * model.emits[symbol])
        backward = np.ones(len(model.start))
        for t in range(len(row) - 1, -1, -1):
            share = forward[t] * backward
            emits[row[t]] += share / share.sum()
            if t:
                arriving = model.emits[row[t]] * backward
                joint = forward[t - 1][:, None] * model.moves * arriving
                moves += joint / joint.sum()
                backward = model.moves @ arriving
                backward /= backward.sum()
            else:
                start += share / share.sum()
    for found, expected in zip(model.expected_counts(rows), (start, moves, emits)):
        assert found == pytest.approx(expected)


def test_scores(spark):
    random.seed(2)
    vocabularies = ["red green blue pink grey", "one two three four five"]
    train = [" ".join(random.choices(v.split(), k=30)) for v in vocabularies for _ in range(40)] + odd_texts()
    test = [" ".join(random.choices(v.split(), k=30)) for v in vocabularies for _ in range(5)] + odd_texts() + ["never seen"]
    fitted = language_model.fit(frame(spark, train))
    counts = Counter(w for t in train for w in [*(t or "").lower().split(), ""])
    total, distinct = sum(counts.values()), len(counts)
    assert (fitted.tokens, fitted.words) == (total, distinct)
    better = 0
    for row in language_model.score(frame(spark, test), fitted).collect():
        words = [*(test[row.id] or "").lower().split(), ""]
        assert (row.n_tokens, row.n_known) == (len(words), sum(w in counts for w in words))
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
        assert row.score < 0
        better += row.id < 10 and row.score > row.base_score
    assert better == 10


def test_states_are_told_apart_by_long_texts_too(spark):
    random.seed(3)
    short, red, one = "here are some short texts", "red green blue pink grey", "one two three four five"
    draw = lambda words, k: random.choices(words.split(), k=k)
    train = [" ".join(draw(short, 20)) for _ in range(100)] + [" ".join(draw(v, 6000)) for v in (red, one) for _ in range(5)]
    fitted = language_model.fit(frame(spark, train))
    first, second = draw(red, 50), draw(one, 50)
    # The same words, once in two blocks and once in turns.
    texts = [" ".join(first + second), " ".join(w for pair in zip(first, second) for w in pair)]
    blocks, turns = [r.score for r in language_model.score(frame(spark, texts), fitted).orderBy("id").collect()]
    assert blocks > turns + 10


def test_empty_tables(spark):
    fitted = language_model.fit(empty(spark))
    assert language_model.score(empty(spark), fitted).count() == 0
    row = language_model.score(frame(spark, ["a b"]), fitted).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0)
