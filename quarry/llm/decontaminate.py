"""Find benchmark items that leaked into documents, small edits included.

An item of n characters may differ in ``error_rate * n`` edits.  It is cut into
one piece more than that budget, so at least one piece of every leaked copy is
untouched.  One Aho-Corasick pass over a document finds all exact piece hits;
around each hit Myers' bit-parallel algorithm measures the true edit distance.

Short items can't take edits without looking like other text.  They are a single
piece and count where they stand word for word, between word boundaries.

Benchmark items are a stated query set: they are collected in blocks of at most
``BLOCK_CHARS`` characters, and each block is matched against all documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import as_strings, pieces

BLOCK_CHARS = 1_000_000
SHORT_CHARS = 40  # items below this length are matched word for word
MATCHES = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())]))


def plain(text: str) -> str:
    """Lower case, with runs of white space as single spaces."""
    return " ".join(text.lower().split())


class Item:
    """One benchmark text with its edit budget and the bit masks of its characters."""

    def __init__(self, item_id: int, text: str, error_rate: float):
        self.item_id, self.text, self.size = item_id, text, len(text)
        self.budget = int(self.size * error_rate) if self.size >= SHORT_CHARS else 0
        self.masks: dict[str, int] = defaultdict(int)
        for i, c in enumerate(text):
            self.masks[c] |= 1 << i

    def pieces(self) -> Iterator[tuple[int, str]]:
        """``budget + 1`` adjoining pieces of nearly equal length, with their offsets."""
        cuts = [self.size * i // (self.budget + 1) for i in range(self.budget + 2)]
        return ((a, self.text[a:b]) for a, b in zip(cuts, cuts[1:]))

    def stands_at(self, text: str, start: int) -> bool:
        """Whether the item is in ``text`` from ``start`` on; a short one must not begin or end inside a word."""
        end = start + self.size
        if not text.startswith(self.text, max(start, 0)):
            return False
        inside = text[start - 1 : start + 1].isalnum() and start > 0 or text[end - 1 : end + 1].isalnum() and end < len(text)
        return self.size >= SHORT_CHARS or not inside

    def distance(self, text: str) -> int:
        """Fewest edits that turn the item into some part of ``text`` (Myers, 1999)."""
        everything = (1 << self.size) - 1
        last = 1 << (self.size - 1)
        up, down, score, best = everything, 0, self.size, self.size
        find = self.masks.get
        for c in text:
            equal = find(c, 0)
            diagonal = (((equal & up) + up) ^ up) | equal
            rises = down | (everything & ~(diagonal | up))
            falls = up & diagonal
            if rises & last:
                score += 1
            elif falls & last:
                score -= 1
                best = min(best, score)
            rises = (rises << 1) & everything
            up = ((falls << 1) & everything) | (everything & ~(equal | down | rises))
            down = rises & (equal | down)
        return best


class Matcher:
    """All items of one block behind a single Aho-Corasick automaton of their pieces."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        places: dict[str, list[tuple[Item, int]]] = defaultdict(list)
        for item_id, text in items:
            item = Item(item_id, text, error_rate)
            for offset, piece in item.pieces():
                places[piece].append((item, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        self.automaton.make_automaton()

    def matches(self, text: str) -> list[dict]:
        """The items within their edit budget somewhere in a text, with their smallest distance."""
        text = plain(text)
        starts: dict[Item, set[int]] = defaultdict(set)
        for end, (size, where) in self.automaton.iter(text):
            for item, offset in where:
                starts[item].add(end + 1 - size - offset)
        found = []
        for item, hits in starts.items():
            best, done = item.size, -1
            for start in sorted(hits):
                if item.stands_at(text, start):
                    best = 0
                    break
                if item.size < SHORT_CHARS:
                    continue
                # Start positions less than a budget apart share one window.
                low, high = max(0, start - item.budget), start + item.size + 2 * item.budget
                if start > done:
                    best, done = min(best, item.distance(text[low:high])), start + item.budget
            if best <= item.budget:
                found.append({"item_id": item.item_id, "distance": best})
        return found


def matched_items(text: Column, items: list[tuple[int, str]], error_rate: float) -> Column:
    """``array<struct<item_id, distance>>`` of the items found in each whole text."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(items, error_rate)
        for batch in pieces(batches):
            yield pa.array([matcher.matches(t) for t in as_strings(batch)], MATCHES)

    return F.arrow_udf(run, "array<struct<item_id: bigint, distance: int>>")(text)


def item_blocks(benchmark: DataFrame, min_chars: int, id_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """Distinct items in blocks of about ``BLOCK_CHARS`` characters; items below ``min_chars`` are left out."""
    items = (
        benchmark.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
        .where(F.col("id").isNotNull() & (F.length("text") >= min_chars))
        .distinct()
    )
    blocks = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        texts = [(r["id"], plain(r["text"])) for r in rows]
        if texts := [(i, t) for i, t in texts if len(t) >= min_chars]:
            yield texts


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.08, min_chars: int = 12,
    id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``(id, item_id, distance)`` for every document row and benchmark item found in it.

    Case and runs of white space don't count.  Items of 40 characters or more may
    be edited, shorter ones must stand word for word.  Items below ``min_chars``,
    such as a yes or a name, are ordinary words of clean texts and are ignored,
    as are null ids and texts;
    documents without a leak give no row, and an empty table on either side
    gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = [
        rows.select("id", F.explode(matched_items(F.col("text"), items, error_rate)).alias("match")).select("id", "match.*")
        for items in item_blocks(benchmark, min_chars, item_id_col, item_text_col)
    ]
    if not found:
        return rows.where(F.lit(False)).select("id", F.lit(0).cast("bigint").alias("item_id"), F.lit(0).alias("distance"))
    return reduce(DataFrame.unionByName, found)


def without_leaks(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.08, min_chars: int = 12,
    text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, by the rules of ``find_leaks``."""
    for items in item_blocks(benchmark, min_chars, item_id_col, item_text_col):
        docs = docs.where(F.size(matched_items(F.col(text_col), items, error_rate)) == 0)
    return docs
