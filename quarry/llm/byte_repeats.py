"""Remove strings of bytes that a corpus repeats, by sorting suffixes to a limited depth.

A window is the first ``window`` bytes of a suffix.  Sorting all suffixes that
deep would put equal windows side by side.  It takes one pass per digit of 8
bytes, the most significant one first: each pass splits the groups of suffixes
that agree so far, and a suffix left alone is out.  The groups that are left
after the last digit are the repeated windows.

The suffixes of a large corpus can't meet in one place, so a digit of another
kind comes first.  A window's anchor is the smallest hash among the strings of
``ANCHOR`` bytes in it; equal windows have equal anchors.  Neighbouring windows
with one anchor form a segment, and only segments with an anchor in common are
compared.

Segments are compared by digest before any text is moved.  All windows of a
segment that occurs twice are repeated, so copies need no sorting.  Texts are
read again only for anchors that have different segments, such as the edges of
a shared passage.  Where the segments of one anchor exceed ``CROWDED_BYTES``,
their windows are dealt out by digest, and Spark counts them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import as_bytes, pieces
from quarry.operators.skew import join_spread
from quarry.storage import StepTable, shuffles_removed

ANCHOR = 64
DIGIT = 8
LONGEST_SEGMENT = 1 << 16  # windows in a segment; longer ones are cut
SORTED_BYTES = 4 << 20  # segments sorted at once
CROWDED_BYTES = 32 << 20
FACTOR = 0x9E3779B97F4A7C15
KEY = ["id", "copy"]


def anchor_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every string of ``ANCHOR`` bytes."""
    hashes, size, factor = np.frombuffer(text, np.uint8) + np.uint64(1), 1, FACTOR
    while size < ANCHOR:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(FACTOR)


def anchored_segments(text: bytes, window: int) -> list[tuple[int, int, int, bool]]:
    """``(start, end, anchor, twice)`` of each segment; ``twice``: its anchor's bytes occur twice in it."""
    if len(text) < window:
        return []
    hashes = anchor_hashes(text)
    width = window - ANCHOR + 1  # anchors in a window
    lowest, size = hashes, 1
    while size < width:  # smallest of 1, 2, 4, ... neighbours; the last two spans may overlap
        step = min(size, width - size)
        lowest, size = np.minimum(lowest[:-step], lowest[step:]), size + step
    cuts = [0, *(np.flatnonzero(lowest[1:] != lowest[:-1]) + 1).tolist(), len(lowest)]
    found = []
    for a, b in zip(cuts, cuts[1:]):
        for start in range(a, b, LONGEST_SEGMENT):
            end = min(b, start + LONGEST_SEGMENT)
            twice = np.count_nonzero(hashes[start : end + width - 1] == lowest[a]) > 1
            found.append((start, end + window - 1, int(lowest[a].view(np.int64)), bool(twice)))
    return found


def as_table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def segment_digests(texts: DataFrame, window: int) -> DataFrame:
    """A row for every segment of ``texts`` ``(id, copy, text)``, without its bytes."""
    schema = pa.schema([("id", pa.int64()), ("copy", pa.int64()), ("start", pa.int32()), ("end", pa.int32()),
                        ("anchor", pa.int64()), ("digest", pa.binary()), ("twice", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield as_table(
                [
                    (key, copy, a, b, anchor, xxhash.xxh128_digest(text[a:b]), twice)
                    for key, copy, text in zip(batch["id"].to_pylist(), batch["copy"].to_pylist(), as_bytes(batch["text"]))
                    for a, b, anchor, twice in anchored_segments(text, window)
                ],
                schema,
            )

    return texts.mapInArrow(run, "id bigint, copy bigint, start int, end int, anchor bigint, digest binary, twice boolean")


def cut_out(text: Column, places: Column) -> Column:
    """``array<binary>``: the bytes of ``text`` at each of ``places`` (structs with ``start`` and ``end``)."""

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, places in batches:
            for batch in pieces([pa.RecordBatch.from_arrays([texts, places], ["text", "places"])]):
                yield pa.array(
                    [[text[p["start"] : p["end"]] for p in found] for text, found in zip(as_bytes(batch["text"]), batch["places"].to_pylist())],
                    pa.list_(pa.binary()),
                )

    return F.arrow_udf(run, "array<binary>")(text, places)


def equal_windows(data: bytes, starts: np.ndarray, groups: np.ndarray, copies: np.ndarray, window: int) -> np.ndarray:
    """The ``starts`` whose window occurs twice in its group, each start counting as often as ``copies`` says."""
    digits = np.ndarray(len(data) - DIGIT + 1, ">u8", data, strides=(1,))
    order = np.argsort(groups, kind="stable")
    starts, groups, copies = starts[order], groups[order], copies[order]
    for ahead in [*range(0, window - DIGIT, DIGIT), window - DIGIT]:
        digit = digits[starts + ahead].astype(np.uint64)
        heads = np.flatnonzero(np.diff(groups, prepend=-1))
        sizes = np.diff(heads, append=len(groups))
        # A group whose suffixes share this digit stays as it is.
        split = np.repeat(np.logical_or.reduceat(digit != np.repeat(digit[heads], sizes), heads), sizes)
        moved = np.flatnonzero(split)
        order = moved[np.lexsort((digit[moved], groups[moved]))]
        starts[moved], copies[moved], digit[moved] = starts[order], copies[order], digit[order]
        new = np.diff(groups, prepend=-1) != 0
        new[1:] |= split[1:] & (digit[1:] != digit[:-1])
        groups, heads = np.cumsum(new), np.flatnonzero(new)
        twice = np.repeat(np.add.reduceat(copies, heads) > 1, np.diff(heads, append=len(groups)))
        starts, groups, copies = starts[twice], groups[twice], copies[twice]
        if not len(starts):
            break
    return starts


def spans_of(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Where the windows that begin at the sorted ``starts`` lie: their first bytes and the ones after their last."""
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) > 1) + 1
    return list(zip(starts[[0, *cuts]].tolist(), (starts[[*(cuts - 1), -1]] + window).tolist()))


def sort_segments(segments: DataFrame, window: int) -> DataFrame:
    """``(id, copy, first, after)``: the repeated strings in ``segments`` that occur once as a whole."""
    schema = pa.schema([("id", pa.int64()), ("copy", pa.int64()), ("first", pa.int32()), ("after", pa.int32())])

    def repeated(rows: list[dict]) -> pa.RecordBatch:
        data = b"".join(row["segment"] for row in rows)
        sizes = np.array([len(row["segment"]) for row in rows])
        begins = np.cumsum(sizes) - sizes
        counts = sizes - window + 1
        starts = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        anchors = np.unique([row["anchor"] for row in rows], return_inverse=True)[1]
        copies = np.array([min(row["n"], 2) for row in rows])
        found = np.sort(equal_windows(data, starts, np.repeat(anchors, counts), np.repeat(copies, counts), window))
        own = np.split(found, np.searchsorted(found, begins[1:]))
        return as_table(
            [
                (row["id"], row["copy"], int(first - begin) + row["start"], int(after - begin) + row["start"])
                for row, begin, windows in zip(rows, begins, own) if row["n"] == 1
                for first, after in spans_of(windows, window)
            ],
            schema,
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in pieces(batches):
            for row in batch.to_pylist():
                if size > SORTED_BYTES and row["anchor"] != rows[-1]["anchor"]:
                    yield repeated(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["segment"])
        if rows:
            yield repeated(rows)

    dealt = segments.repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(run, "id bigint, copy bigint, first int, after int")


def count_windows(segments: DataFrame, window: int) -> DataFrame:
    """The same result as ``sort_segments``, by counting the windows of all segments."""

    @F.arrow_udf("array<binary>")
    def digests(batch: pa.Array) -> pa.Array:
        return pa.array(
            [[xxhash.xxh128_digest(s[i : i + window]) for i in range(len(s) - window + 1)] for s in as_bytes(batch)],
            pa.list_(pa.binary()),
        )

    windows = segments.select(*KEY, "start", "n", F.posexplode(digests("segment")).alias("ahead", "digest"))
    twice = windows.groupBy("digest").agg(F.sum("n").alias("times"), F.count("*").alias("places")).where(F.col("times") > 1)
    total = segments.agg(F.sum(F.length("segment") - window + 1)).first()[0] or 0
    found = join_spread(windows.where(F.col("n") == 1), twice, ["digest"], "places", total)
    first = F.col("start") + F.col("ahead")
    return found.select(*KEY, first.alias("first"), (first + window).alias("after"))


def without_spans(text: Column, spans: Column) -> Column:
    """``struct<n_bytes, n_removed, n_spans, kept binary>``: each text without the bytes in ``spans``.

    Spans are structs with ``first`` and ``after`` in any order and may overlap;
    ``n_spans`` counts the gaps that they leave.
    """
    schema = [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]

    def remove(text: bytes, spans: list[dict] | None) -> tuple[int, int, int, bytes]:
        gaps: list[list[int]] = []
        for first, after in sorted((s["first"], s["after"]) for s in spans or ()):
            if gaps and first <= gaps[-1][1]:
                gaps[-1][1] = max(gaps[-1][1], after)
            else:
                gaps.append([first, after])
        edges = [0, *(edge for gap in gaps for edge in gap), len(text)]
        kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
        return len(text), len(text) - len(kept), len(gaps), kept

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for batch in pieces([pa.RecordBatch.from_arrays([texts, spans], ["text", "spans"])]):
                rows = list(map(remove, as_bytes(batch["text"]), batch["spans"].to_pylist()))
                columns = [pa.array(column, kind) for column, (_, kind) in zip(zip(*rows), schema)]
                yield pa.StructArray.from_arrays(columns, [name for name, _ in schema])

    return F.arrow_udf(run, "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")(text, spans)


def remove_repeated_bytes(docs: DataFrame, window: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)`` for every row: its UTF-8 bytes without repeated strings.

    A byte goes when any string of ``window`` bytes that covers it also starts
    elsewhere, in the same text or another one, the first occurrence included.
    Strings are judged on the input.  ``kept`` is binary, because a repeated
    string may begin or end inside a character.  Null texts are empty.  Ids are
    integers and may be null; repeated rows are copies of each other.
    """
    if window <= ANCHOR:
        raise ValueError(f"window must have more than {ANCHOR} bytes")
    spark = docs.sparkSession
    # An id may be null or repeat with another text, so a text is known by its id and a hash of both.
    key = F.col(id_col).cast("bigint")
    texts = docs.select(
        key.alias("row_id"), F.coalesce(key, F.lit(0)).alias("id"), F.xxhash64(key, text_col).alias("copy"), F.col(text_col).alias("text")
    )
    steps = StepTable(spark, "byte-repeats")
    with shuffles_removed(spark):
        places = steps.write(segment_digests(texts.select(*KEY, "text"), window))
        total = places.count()
        shared = places.groupBy("anchor").agg(F.count("*").alias("places"), F.max("twice").alias("again"))
        shared = shared.where((F.col("places") > 1) | F.col("again")).select("anchor", "places")
        places = steps.write(join_spread(places, shared, ["anchor"], "places", total).drop("places"))
        steps.drop_older()

        kinds = StepTable(spark, "distinct-segments")
        distinct = kinds.write(
            places.groupBy("anchor", "digest").agg(
                F.count("*").alias("n"), F.min(F.struct(*KEY, "start", "end")).alias("at"), F.max("twice").alias("twice")
            )
        )
        # Segments that occur twice are repeated as a whole; the others are compared with those of the same anchor.
        copied = distinct.where(F.col("n") > 1).select("anchor", "digest", "n")
        whole = join_spread(places, copied, ["anchor", "digest"], "n", total)
        spans = StepTable(spark, "repeated-bytes")
        repeated = spans.write(whole.select(*KEY, F.col("start").alias("first"), F.col("end").alias("after")))
        steps.drop()

        compared = distinct.groupBy("anchor").agg(
            F.count("*").alias("kinds"), F.min("n").alias("fewest"), F.max("twice").alias("again"),
            F.sum(F.col("at.end") - F.col("at.start")).alias("bytes"),
        ).where((F.col("fewest") == 1) & ((F.col("kinds") > 1) | F.col("again"))).select("anchor", "kinds", "bytes")
        wanted = join_spread(distinct, compared, ["anchor"], "kinds", total).select("at.*", "anchor", "n", "bytes")
        wanted = wanted.groupBy(*KEY).agg(F.collect_list(F.struct("start", "end", "anchor", "n", "bytes")).alias("places"))
        cut = texts.dropDuplicates(KEY).join(wanted, KEY).select(
            *KEY, F.explode(F.arrays_zip("places", cut_out(F.col("text"), F.col("places")).alias("segment"))).alias("cut")
        )
        segments = StepTable(spark, "compared-segments")
        met = segments.write(cut.select(*KEY, "cut.places.*", "cut.segment"))
        kinds.drop()
        is_crowded = F.col("bytes") > CROWDED_BYTES
        sorted_out = StepTable(spark, "sorted-bytes").write(
            sort_segments(met.where(~is_crowded), window).unionByName(count_windows(met.where(is_crowded), window))
        )
        segments.drop()
    found = repeated.unionByName(sorted_out).groupBy(*KEY).agg(F.collect_list(F.struct("first", "after")).alias("spans"))
    left = texts.join(found, KEY, "left").select("row_id", without_spans(F.col("text"), F.col("spans")).alias("left"))
    return left.select(F.col("row_id").alias("id"), "left.*")
