"""Remove passages that occur more than once in a corpus.

A window of ``window`` words is repeated when the same words start anywhere
else, in the same text or another one.  Suffix automata find the repeats: an
automaton of reference passages reads a text word by word and knows at every
word how long a passage ending there occurs at least twice.

An automaton of the whole corpus would not fit a machine, and reading every text
with every shard's automaton would grow with the square of the corpus.  So
shards are made by content.  A window's anchor is the smallest hash among the
groups of ``ANCHOR`` words in it, and equal windows have equal anchors.  Texts
are cut into segments of neighbouring windows with the same anchor, and the
segments of each anchor that occurs twice meet in one automaton.

Equal segments are counted before they meet.  An anchor with more than
``MOST_SEGMENTS`` different ones, such as the edge of a passage that very many
texts share, is not gathered in one place: its windows are counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import as_bytes, pieces
from quarry.storage import StepTable

ANCHOR = 10
MOST_SEGMENTS = 4_000  # an automaton of as many takes about 130 MB
CACHED_WORDS = 500_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes by word, found on first use."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def anchored_segments(words: list[bytes], window: int, hashes: WordHashes) -> tuple[list[int], list[int], np.ndarray, list[bool]]:
    """Cut a text into segments of windows with the same anchor.

    Returns each segment's first word, the word after its last one, its anchor,
    and whether the anchor's words occur twice in the segment itself.
    """
    if len(words) < window:
        return [], [], np.empty(0, np.int64), []
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    groups = np.zeros(len(words) - ANCHOR + 1, np.uint64)
    for i in range(ANCHOR):
        groups = groups * MULTIPLIER + codes[i : i + len(groups)]
    groups = (groups ^ (groups >> np.uint64(32))) * MULTIPLIER
    width = window - ANCHOR + 1  # groups in a window
    lowest, size = groups, 1
    while size < width:  # smallest of 1, 2, 4, ... neighbours; the last two spans may overlap
        step = min(size, width - size)
        lowest, size = np.minimum(lowest[:-step], lowest[step:]), size + step
    cuts = np.flatnonzero(lowest[1:] != lowest[:-1]) + 1
    starts, ends = [0, *cuts.tolist()], [*cuts.tolist(), len(lowest)]
    found = lowest[starts]
    if len(np.unique(groups)) == len(groups):
        twice = [False] * len(starts)
    else:
        twice = [np.count_nonzero(groups[a : b + width - 1] == low) > 1 for a, b, low in zip(starts, ends, found)]
    return starts, [b + window - 1 for b in ends], found.view(np.int64), twice


def anchor_list(text: Column, window: int) -> Column:
    """``array<bigint>``: the anchor of every segment of each text, twice if it occurs twice in the segment."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for batch in pieces(batches):
            rows = []
            for text in as_bytes(batch):
                _, _, found, twice = anchored_segments(text.split(), window, hashes)
                rows.append(np.concatenate([found, found[twice]]) if any(twice) else found)
            yield pa.array(rows, pa.list_(pa.int64()))

    return F.arrow_udf(run, "array<bigint>")(text)


def cut_segments(texts: DataFrame, window: int) -> DataFrame:
    """The segments of ``texts`` ``(id, copy, text, wanted)`` whose anchor is in ``wanted``, a row each."""
    names = ["id", "copy", "anchor", "start", "digest", "segment"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in pieces(batches):
            rows = []
            for key, copy, text, wanted in zip(
                batch["id"].to_pylist(), batch["copy"].to_pylist(), as_bytes(batch["text"]), batch["wanted"]
            ):
                words, wanted = text.split(), set(wanted.as_py())
                for a, b, anchor, _ in zip(*anchored_segments(words, window, hashes)):
                    if anchor in wanted:
                        segment = b" ".join(words[a:b])
                        rows.append((key, copy, int(anchor), a, xxhash.xxh128_digest(segment), segment))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return texts.mapInArrow(run, "id bigint, copy bigint, anchor bigint, start int, digest binary, segment binary")


class SuffixAutomaton:
    """All passages of some word sequences, with how often each occurs."""

    def __init__(self, sequences: Iterable[tuple[list[bytes], int]]):
        self.after: list[dict[bytes, int]] = [{}]
        self.shorter, self.length, self.count = [-1], [0], [0]
        for words, times in sequences:
            state = 0
            for word in words:
                state = self.extend(state, word)
                self.count[state] += times
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            self.count[self.shorter[state]] += self.count[state]

    def state(self, length: int, after: dict[bytes, int], shorter: int) -> int:
        self.after.append(after)
        self.length.append(length)
        self.shorter.append(shorter)
        self.count.append(0)
        return len(self.length) - 1

    def split(self, state: int, word: bytes, target: int) -> int:
        """The state of the passage ``state`` + ``word``; ``target`` may stand for longer ones too and is then split."""
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self.state(self.length[state] + 1, dict(self.after[target]), self.shorter[target])
        self.shorter[target] = clone
        while state >= 0 and self.after[state].get(word) == target:
            self.after[state][word] = clone
            state = self.shorter[state]
        return clone

    def extend(self, last: int, word: bytes) -> int:
        """Append a word to the sequence that ends in ``last``."""
        if word in self.after[last]:
            return self.split(last, word, self.after[last][word])
        new, state = self.state(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.after[state]:
            self.after[state][word] = new
            state = self.shorter[state]
        if state >= 0:
            self.shorter[new] = self.split(state, word, self.after[state][word])
        return new

    def repeated(self, words: list[bytes], least: int) -> list[tuple[int, int]]:
        """The maximal spans of a sequence of at least ``least`` words that occur twice or more."""
        spans: list[tuple[int, int]] = []
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.after[state]:
                state = self.shorter[state]
                length = self.length[state]
            if word in self.after[state]:
                state, length = self.after[state][word], length + 1
            while state and self.count[state] < 2:
                state = self.shorter[state]
                length = self.length[state]
            if length >= least:
                if spans and spans[-1][0] == end - length:
                    spans.pop()  # the same passage, one word longer
                spans.append((end - length, end))
        return spans


def match_segments(segments: DataFrame, window: int) -> DataFrame:
    """``(anchor, digest, first, after)``: the repeated spans of distinct ``segments``, a suffix automaton per anchor."""
    names = ["anchor", "digest", "first", "after"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in pieces(batches) for row in batch.to_pylist())
        found = []
        for anchor, group in groupby(rows, key=lambda row: row["anchor"]):
            group = [(row["digest"], row["segment"].split(), row["n"]) for row in group]
            if len(group) == 1 and len(group[0][1]) < 2 * window and group[0][2] > 1:
                spans = [(group[0][0], 0, len(group[0][1]))]  # nothing but copies
            else:
                automaton = SuffixAutomaton((words, n) for _, words, n in group)
                spans = [(digest, *span) for digest, words, _ in group for span in automaton.repeated(words, window)]
            found += [(anchor, *span) for span in spans]
            if len(found) > 10_000:
                yield as_batch(found)
                found = []
        yield as_batch(found)

    def as_batch(found: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.binary(), pa.int32(), pa.int32()]
        columns = zip(*found) if found else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    ordered = segments.repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(run, "anchor bigint, digest binary, first int, after int")


def match_windows(segments: DataFrame, window: int) -> DataFrame:
    """The same result as ``match_segments`` by counting every window of the distinct segments."""

    @F.arrow_udf("array<binary>")
    def digests(batch: pa.Array) -> pa.Array:
        split = (segment.split() for segment in as_bytes(batch))
        return pa.array(
            [[xxhash.xxh128_digest(b" ".join(w[i : i + window])) for i in range(len(w) - window + 1)] for w in split],
            pa.list_(pa.binary()),
        )

    windows = segments.select("anchor", "digest", "n", F.posexplode(digests("segment")).alias("first", "words"))
    twice = windows.groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") > 1).select("words")
    return windows.join(twice, "words", "left_semi").select("anchor", "digest", "first", (F.col("first") + window).alias("after"))


def without_spans(text: Column, spans: Column) -> Column:
    """``struct<n_words, n_removed, kept>``: each text's words outside ``spans`` (pairs of word numbers), joined by spaces."""

    @F.arrow_udf("n_words bigint, n_removed bigint, kept string")
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(as_bytes(texts), spans):
            words = text.split()
            keep = np.ones(len(words), bool)
            for span in found.as_py() or ():
                keep[span["first"] : span["after"]] = False
            kept = words if keep.all() else [words[i] for i in np.flatnonzero(keep)]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
        n_words, n_removed, kept = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["n_words", "n_removed", "kept"],
        )

    return remove(text, spans)


def remove_repeats(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, n_removed, kept)`` for every row: its text without repeated passages.

    Words are separated by ASCII white space and compared as they are.  A word
    goes when any window that covers it is repeated, the first occurrence
    included; windows are judged on the input.  Null texts have no words.  Ids
    are integers; repeated rows are copies of each other.
    """
    if window <= ANCHOR:
        raise ValueError(f"window must have more than {ANCHOR} words")
    spark = docs.sparkSession
    # The id may repeat with another text, so a text is known by its id and hash.
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("copy"), F.col(text_col).alias("text")
    )
    key = ["id", "copy"]
    steps = StepTable(spark, "repeats")
    anchors = steps.write(texts.select(*key, F.explode(anchor_list(F.col("text"), window)).alias("anchor")))
    twice = anchors.groupBy("anchor").count().where(F.col("count") > 1)
    wanted = anchors.join(twice, "anchor", "left_semi").groupBy(*key).agg(F.collect_set("anchor").alias("wanted"))

    segments = steps.write(cut_segments(texts.join(wanted, key), window))
    steps.drop_older()
    distinct = StepTable(spark, "distinct-segments").write(
        segments.groupBy("anchor", "digest").agg(F.count("*").alias("n"), F.first("segment").alias("segment"))
    )
    # From here on, texts are needed only once for each distinct segment.
    places = steps.write(segments.drop("segment"))
    steps.drop_older()
    crowded = distinct.groupBy("anchor").count().where(F.col("count") > MOST_SEGMENTS)
    repeated = match_segments(distinct.join(crowded, "anchor", "left_anti"), window).unionByName(
        match_windows(distinct.join(crowded, "anchor", "left_semi"), window)
    )
    spans = (
        places.join(repeated, ["anchor", "digest"])
        .groupBy(*key)
        .agg(F.collect_set(F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("after")).alias("after"))).alias("spans"))
    )
    return texts.join(spans, key, "left").select("id", without_spans(F.col("text"), F.col("spans")).alias("left")).select("id", "left.*")
