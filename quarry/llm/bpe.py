"""Byte-pair encoding and decoding of whole texts.

A word starts as a doubly linked list of byte symbols.  A priority queue holds
the mergeable neighbours by merge rank and position; the best pair is merged,
its new neighbours are queued, and entries whose symbols have changed since
they were queued are skipped.  A word of n bytes costs O(n log n), however long.

Texts are encoded in Arrow batches.  White space never joins two words, so each
distinct chunk between white space is encoded once per worker and looked up
afterwards; the lookup table is emptied when it reaches ``CACHED_CHUNKS``.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import as_strings, pieces

CACHED_CHUNKS = 1_000_000  # about 170 MB
ID_BITS, SLOT_BITS = 24, 40  # bits for a token id and for a position in a word
IDS, SLOTS = (1 << ID_BITS) - 1, (1 << SLOT_BITS) - 1

# Unicode white space.  Python's str.split also splits at U+001C to U+001F, which are not white space.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = regex.compile(f"[^{SPACE}]+")
SEPARATORS = regex.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class BpeModel:
    """A byte-level BPE vocabulary with word ends, read from a tokenizer's JSON text.

    It lower-cases texts, applies NFC and drops white space, as the vocabulary's
    normaliser and splitting pattern say.
    """

    def __init__(self, config: str):
        parsed = json.loads(config)
        model = parsed["model"]
        self.end = model["end_of_word_suffix"]
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        # Both ids of a pair in one integer -> its rank, counted from 1, and the id of the merged symbol.
        self.merges = {
            ids[a] << ID_BITS | ids[b]: rank << ID_BITS | ids[a + b] for rank, (a, b) in enumerate(model["merges"], 1)
        }
        self.words = parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.tokens = {i: token for token, i in (ids | self.special).items()}
        self.symbols = byte_symbols()
        self.starts = [ids[s] for s in self.symbols]
        self.ends = [ids[s + self.end] for s in self.symbols]
        self.prepare()

    def prepare(self) -> None:
        self.pattern = regex.compile(self.words)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.chunks = ChunkIds(self)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("pattern", "specials", "chunks")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state
        self.prepare()

    def merged(self, word: str) -> list[int]:
        """The ids of the symbols left of one word when no ranked pair remains."""
        data = word.encode("utf-8", "replace")
        ids = [self.starts[b] for b in data]
        ids[-1] = self.ends[data[-1]]
        size, find = len(ids), self.merges.get
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        # One integer per entry, rank first and then position, so that entries sort as they should.
        queue = [(r >> ID_BITS) << SLOT_BITS | i for i in range(size - 1) if (r := find(ids[i] << ID_BITS | ids[i + 1]))]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i = entry & SLOTS
            j = after[i]
            if j == size or ids[i] < 0 or (r := find(ids[i] << ID_BITS | ids[j], 0)) >> ID_BITS != entry >> SLOT_BITS:
                continue  # a symbol of this pair was merged after the entry was queued
            ids[i] = new = r & IDS
            ids[j] = -1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if r := find(new << ID_BITS | ids[k]):
                    heappush(queue, (r >> ID_BITS) << SLOT_BITS | i)
            h = before[i]
            if h >= 0 and (r := find(ids[h] << ID_BITS | new)):
                heappush(queue, (r >> ID_BITS) << SLOT_BITS | h)
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of one text; the vocabulary's special tokens are recognised where they are spelled out."""
        if self.specials is None or not self.specials.search(text):
            return self.encode_plain(text)
        parts = self.specials.split(text)  # every second part is a special token
        return np.concatenate(
            [np.array([self.special[p]], np.int32) if k % 2 else self.encode_plain(p) for k, p in enumerate(parts)]
        )

    def encode_plain(self, text: str) -> np.ndarray:
        # A capital sigma is lowered without regard to its place in the word.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        chunks = CHUNKS.findall(text) if SEPARATORS.search(text) else text.split()
        if len(self.chunks) > CACHED_CHUNKS:
            self.chunks.clear()
        return np.frombuffer(b"".join(map(self.chunks.__getitem__, chunks)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary strings of the ids, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))

    def readable(self, ids: np.ndarray) -> str:
        """The text that the ids spell: bytes restored, a space after every word end."""
        back = {c: b for b, c in enumerate(self.symbols)}
        joined = "".join(map(self.tokens.__getitem__, ids.tolist())).replace(self.end, " ")
        return b"".join(bytes([back[c]]) if c in back else c.encode() for c in joined).decode("utf-8", "replace").rstrip()


class ChunkIds(dict):
    """The token ids, as bytes of 32-bit numbers, of each chunk of text between white space; found on first use."""

    def __init__(self, model: BpeModel):
        self.model = model

    def __missing__(self, chunk: str) -> bytes:
        if chunk.isalpha():
            words = [chunk]
        elif chunk[:-1].isalpha():  # a word and one character that is no letter
            found = self[chunk] = self[chunk[:-1]] + self[chunk[-1]]
            return found
        else:
            words = self.model.pattern.findall(chunk)
        found = self[chunk] = np.array([i for word in words for i in self.model.merged(word)], np.int32).tobytes()
        return found


def load_model(spark: SparkSession, path: str) -> Broadcast:
    """Read a tokenizer's JSON file on the driver and ship it once to every executor.

    A vocabulary is a few megabytes and does not grow with the texts.
    """
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(BpeModel(f.read()))


def id_lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.fromiter(accumulate(map(len, rows), initial=0), np.int32, len(rows) + 1)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *rows]))


def encode(text: Column, model: Broadcast) -> Column:
    """``array<int>`` of token ids for each text; null and empty texts give an empty array."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pieces(batches):
            yield id_lists([model.value.encode(t) for t in as_strings(batch)])

    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: Column, model: Broadcast, readable: bool = False) -> Column:
    """The text of each array of ids: the vocabulary's strings joined by spaces, or the plain text they spell.

    Null and empty arrays give an empty text.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        back = model.value.readable if readable else model.value.decode
        for batch in pieces(batches):
            yield pa.array([back(np.array(row.as_py() or [], np.int32)) for row in batch], pa.string())

    return F.arrow_udf(run, "string")(ids)


def encode_and_decode(text: Column, model: Broadcast) -> Column:
    """``struct<ids array<int>, decoded string>``: ``encode``, then ``decode`` of its ids, in one pass."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pieces(batches):
            rows = [model.value.encode(t) for t in as_strings(batch)]
            decoded = pa.array(list(map(model.value.decode, rows)), pa.string())
            yield pa.StructArray.from_arrays([id_lists(rows), decoded], ["ids", "decoded"])

    return F.arrow_udf(run, "ids array<int>, decoded string")(text)
