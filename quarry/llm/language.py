"""Language of whole texts by bit-sliced Bloom filters of letter trigrams.

Every language has a Bloom filter of its frequent trigrams.  The filters are
sliced by bit: one row per hash position holds that position's bit of every
language, so the rows of a trigram's positions, ANDed, name all languages that
contain it.  A text is given to the language that contains most of its
trigrams, after the expected number of false positives is taken off.

Trigram counts are summed over all training texts.  A trigram enters a filter
when it makes up at least ``LEAST_SHARE`` of its language, so a language has at
most ``1 / LEAST_SHARE`` of them, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import as_strings, pieces

LEAST_SHARE = 1 / 20_000
CELL_BITS = 20  # a filter has 2 ** CELL_BITS positions
# Odd 64-bit multipliers; the top bits of a product are a trigram's position.
HASHES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
SPACE = 32
UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    """Each code point itself if it is a letter, else a space."""
    return np.array([i if chr(i).isalpha() else SPACE for i in range(0x110000)], np.uint64)


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All lower-case trigrams around a letter as 64-bit keys, and the index of the text each comes from.

    Anything that is no letter is a space, and so is the edge of a text.
    """
    lowered = [t.lower() for t in texts]
    joined = " " + " ".join(lowered) + " "
    codes = letters()[np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)]
    keys = (codes[:-2] << np.uint64(42)) | (codes[1:-1] << np.uint64(21)) | codes[2:]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in lowered])[: len(keys)]
    middle = codes[1:-1] != SPACE
    return keys[middle], owner[middle]


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts per language of one partition of ``(lang, text)``."""
    counts: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in pieces(batches):
        langs = np.array(batch["lang"].to_pylist(), object)
        texts = np.array(as_strings(batch["text"]), object)
        for lang in set(langs):
            keys, n = np.unique(trigrams(list(texts[langs == lang]))[0], return_counts=True)
            if lang in counts:
                old_keys, old_n = counts[lang]
                keys, where = np.unique(np.concatenate([old_keys, keys]), return_inverse=True)
                n = np.bincount(where, np.concatenate([old_n, n])).astype(np.int64)
            counts[lang] = keys, n
    for lang, (keys, n) in counts.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(keys), pa.string()), pa.array(keys.astype(np.int64)), pa.array(n, pa.int64())], ["lang", "key", "n"]
        )


@dataclass
class LanguageModel:
    """The languages, most frequent first, and their filters as rows of bits."""

    languages: list[str]
    rows: np.ndarray  # (2 ** CELL_BITS, bytes for one bit per language)

    @classmethod
    def build(cls, frequent: dict[str, np.ndarray]) -> LanguageModel:
        bits = np.zeros((1 << CELL_BITS, max(1, len(frequent))), bool)
        for i, keys in enumerate(frequent.values()):
            for positions in cls.positions(keys):
                bits[positions, i] = True
        return cls(list(frequent), np.packbits(bits, axis=1, bitorder="little"))

    @staticmethod
    def positions(keys: np.ndarray) -> Iterator[np.ndarray]:
        return ((keys * h) >> np.uint64(64 - CELL_BITS) for h in HASHES)

    def false_positives(self) -> np.ndarray:
        """The chance, by language, that a trigram outside its filter seems to be in it."""
        filled = np.unpackbits(self.rows, axis=1, bitorder="little", count=len(self.languages)).mean(axis=0)
        return filled ** len(HASHES)

    def predict(self, texts: list[str], false_positives: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language of each text and the share of its trigrams that this language contains."""
        keys, owner = trigrams(texts)
        total = np.bincount(owner, minlength=len(texts))
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        first, *others = self.positions(keys)
        masks = self.rows[first]
        for positions in others:
            masks &= self.rows[positions]
        hits = np.array([
            np.bincount(owner, (masks[:, i // 8] >> (i % 8)) & 1, len(texts)) for i in range(len(self.languages))
        ])
        chance = false_positives[:, None]
        shares = np.clip((hits - total * chance) / (1 - chance) / np.maximum(total, 1), 0, 1)
        best = shares.argmax(axis=0)
        return [self.languages[b] if n else UNKNOWN for b, n in zip(best, total)], shares.max(axis=0)


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn the filters from all rows with a text and a language."""
    rows = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = rows.mapInArrow(count_trigrams, "lang string, key bigint, n bigint").groupBy("lang", "key").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = (
        counts.join(F.broadcast(totals), "lang")  # one row per language
        .where(F.col("n") >= LEAST_SHARE * F.col("total"))
        .groupBy("lang", "total")
        .agg(F.sort_array(F.collect_list("key")).alias("keys"))
        .orderBy(F.desc("total"), "lang")
    )
    return LanguageModel.build({r["lang"]: np.array(r["keys"], np.int64).astype(np.uint64) for r in frequent.collect()})


def identify(text: Column, model: Broadcast) -> Column:
    """``struct<lang string, score double>`` for each whole text, by a broadcast ``LanguageModel``.

    Null texts and texts without a letter give ``und`` and 0.  On a tie the
    language with more training text wins.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chance = model.value.false_positives()
        for batch in pieces(batches):
            langs, scores = model.value.predict(as_strings(batch), chance)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return F.arrow_udf(run, "lang string, score double")(text)
