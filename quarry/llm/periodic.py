"""Find periodic runs of words in texts and cut them down to one period.

A run is a stretch that repeats its first words at least ``MIN_REPEATS`` times,
such as a looping generator's output or a table of equal rows.

The search asks how far two positions of a text agree: their longest common
extension (LCE).  A difference cover answers that from few sorted suffixes.  Of
every 13 positions only 4 are sampled, chosen so that any two positions reach
sampled ones after the same number of steps, 12 at most.  So a question is a
few word comparisons and then one range minimum over the sorted samples.

A run of period p agrees with itself p words on.  It is longer than the grid of
every second multiple of p, so asking at grid points finds it: n/2 + n/4 + n/6
+ ... questions for a text of n words, most of them ended by the first word.
All texts of a batch are searched at once, with a word of its own between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm.texts import as_bytes, pieces

MIN_WORDS = 6
MIN_REPEATS = 4
BLOCK = 1 << 20  # questions answered at once

SPAN = 13
COVER = np.array([0, 1, 3, 9])  # every difference modulo 13 is one between two of these
PLACE = np.full(SPAN, -1)
PLACE[COVER] = np.arange(len(COVER))
# Steps after which positions with these two remainders are both sampled.
STEPS = np.array([[next(d for d in range(SPAN) if {(a + d) % SPAN, (b + d) % SPAN} <= {*COVER.tolist()})
                   for b in range(SPAN)] for a in range(SPAN)])


def ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


class CommonExtensions:
    """How many numbers two positions of a sequence have in common, from there on.

    The last number must occur nowhere else.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = np.concatenate([codes + 1, np.zeros(2 * SPAN, np.int64)])
        starts = (np.arange(0, len(codes), SPAN)[:, None] + COVER).ravel()
        starts = starts[starts < len(codes)]
        levels = self.sorted_samples(starts)
        self.rank = levels[-1]
        self.table = [self.neighbours(starts, levels)]
        width = 1
        while 2 * width <= len(self.table[0]):
            self.table.append(np.minimum(self.table[-1][:-width], self.table[-1][width:]))
            width *= 2

    def sorted_samples(self, starts: np.ndarray) -> list[np.ndarray]:
        """Ranks of the sampled suffixes by their first 13, 26, 52, ... numbers, until all differ."""
        bits = int(max(self.codes.max(), len(starts))).bit_length()
        together = max(1, 63 // bits - 1)  # numbers that fit one key beside a rank
        rank, done = ranks(self.codes[starts]), 1
        while done < SPAN:
            keys = rank
            for k in range(done, min(done + together, SPAN)):
                keys = keys << bits | self.codes[starts + k]
            rank, done = ranks(keys), done + together
        levels, step = [rank], len(COVER)
        while levels[-1].max() < len(starts) - 1:
            after = np.zeros(len(starts), np.int64)
            after[:-step] = levels[-1][step:] + 1
            levels.append(ranks(levels[-1] * (len(starts) + 1) + after))
            step *= 2
        return levels

    def neighbours(self, starts: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common numbers of each sampled suffix and the next one in order."""
        order = np.empty(len(starts), np.int64)
        order[levels[-1]] = np.arange(len(starts))
        a, b = order[:-1].copy(), order[1:].copy()
        for level in range(len(levels) - 2, -1, -1):
            same = np.flatnonzero(levels[level][a] == levels[level][b])
            a[same] += len(COVER) << level
            b[same] += len(COVER) << level
        begun = starts[a] - starts[order[:-1]]
        return begun + self.compared(starts[a], starts[b], np.full(len(a), SPAN))

    def compared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Common numbers found by comparing up to ``most`` of them, 13 at the highest."""
        common = np.zeros(len(a), np.int64)
        going = np.flatnonzero(most > 0)
        for k in range(SPAN):
            going = going[self.codes[a[going] + k] == self.codes[b[going] + k]]
            common[going] += 1
            going = going[most[going] > k + 1]
        return common

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common numbers of different positions ``a`` and ``b``, pair by pair."""
        steps = STEPS[a % SPAN, b % SPAN]
        common = self.compared(a, b, steps)
        met = np.flatnonzero(common == steps)
        a, b = a[met] + steps[met], b[met] + steps[met]
        ranked = [self.rank[p // SPAN * len(COVER) + PLACE[p % SPAN]] for p in (a, b)]
        low, high = np.minimum(*ranked), np.maximum(*ranked)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            now = level == k
            common[met[now]] += np.minimum(self.table[k][low[now]], self.table[k][high[now] - (1 << k)])
        return common


def grid_points(codes: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods at which a run may be, in blocks.

    The words one period on are compared at four places that a run there must cover.
    """
    found, size = [], 0
    for period in range(1, longest // MIN_REPEATS + 1):
        step, last = 2 * period, len(codes) - 2 * period
        at = np.flatnonzero(codes[:last:step] == codes[period : last + period : step]) * step
        for ahead in {1, period // 2, period} - {0}:
            at = at[codes[at + ahead] == codes[at + ahead + period]]
        if len(at):
            found.append((at, np.full(len(at), period)))
            size += len(at)
        if size > BLOCK:
            yield tuple(map(np.concatenate, zip(*found)))
            found, size = [], 0
    if found:
        yield tuple(map(np.concatenate, zip(*found)))


def runs_in(codes: np.ndarray, longest: int) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs in texts of at most ``longest`` words, by start and period.

    A number of its own stands before, between and after the texts.
    """
    runs, onwards = np.empty((0, 3), np.int64), None
    for at, period in grid_points(codes, longest):
        if onwards is None:
            onwards, backwards = CommonExtensions(codes), CommonExtensions(codes[::-1])
        before = backwards(len(codes) - at, len(codes) - at - period)
        length = before + onwards(at, at + period) + period
        long = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
        runs = np.unique(np.concatenate([runs, np.stack([at - before, length, period], 1)[long]]), axis=0)
        # Multiples of a run's period give the same stretch; the smallest one is its period.
        first = np.ones(len(runs), bool)
        first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
        runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def word_runs(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, as rows ``(start, length, period)`` with starts counted in words from 0."""
    numbers: dict[bytes, int] = {}
    for words in texts:
        for word in words:
            numbers.setdefault(word, len(numbers))
    codes = [len(numbers)]
    for k, words in enumerate(texts, 1):
        codes += map(numbers.__getitem__, words)
        codes.append(len(numbers) + k)
    codes = np.array(codes)
    sizes = np.array([len(words) for words in texts])
    starts = np.cumsum(sizes + 1) - sizes
    # Only texts in which a run may be are sorted.
    likely = np.zeros(len(texts), bool)
    for at, _ in grid_points(codes, max(sizes, default=0)):
        likely[np.searchsorted(starts, at, "right") - 1] = True
    found = [np.empty((0, 3), np.int64)] * len(texts)
    chosen = np.flatnonzero(likely)
    if len(chosen):
        kept = np.concatenate([codes[:1], *[codes[starts[k] : starts[k] + sizes[k] + 1] for k in chosen]])
        firsts = np.cumsum(sizes[chosen] + 1) - sizes[chosen]
        runs = runs_in(kept, sizes[chosen].max())
        cuts = np.searchsorted(runs[:, 0], firsts)
        for k, first, own in zip(chosen, firsts, np.split(runs, cuts[1:])):
            found[k] = own - [first, 0, 0]
    return found


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run covers after its first period."""
    if not len(runs):
        return words
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]


def periodic_runs(text: Column) -> Column:
    """``struct<runs array<struct<start, length, period>>, collapsed string>`` for each whole text.

    Words are separated by ASCII white space and compared as they are.  A run is
    a stretch of at least 6 words and 4 periods that can't be extended; ``runs``
    has all of them by start, then period, each with its smallest period.
    ``collapsed`` is the text's words joined by single spaces, without those
    that a run only repeats.  Null and blank texts have no words and no runs.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pieces(batches):
            texts = [text.split() for text in as_bytes(batch)]
            found = word_runs(texts)
            collapsed = [b" ".join(without_repeats(words, runs)) for words, runs in zip(texts, found)]
            rows = np.concatenate([np.empty((0, 3), np.int64), *found])
            lists = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, found)]), pa.int32()),
                pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(3)], fields=list(run_type)),
            )
            yield pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return F.arrow_udf(run, "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")(text)
