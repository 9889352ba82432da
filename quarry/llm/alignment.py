"""Align the tokens that two tokenizers cut the same texts into.

Tokens are aligned by the bytes they stand for.  Where tokens of both end at the
same byte, the text is cut into groups; two tokens are linked if their bytes
overlap.  How many documents link a pair of token ids tells how well the one
stands for the other, which helps to carry embeddings over to a new vocabulary.

Corpora are full of copies, so documents are grouped by their full text first.
Each distinct text is tokenised and aligned once, its pairs count as often as
it has copies, and its measures go back to all documents that hold it.

Neither tokenizer joins a word to the white space after it.  So a text is cut
there, and each distinct piece is aligned once per worker and looked up later.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quarry.llm.bpe import byte_symbols
from quarry.llm.texts import as_strings, pieces
from quarry.operators.skew import join_spread
from quarry.storage import StepTable

# How byte-level BPE vocabularies split texts before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Before a single space or line feed between two words.
CUTS = re.compile(r"(?<=\S)(?=[ \n]\S)")
UNEVEN = re.compile(r"^\s|\s\s|\s$")
CACHED_PIECES, CACHED_CHARS = 100_000, 4 << 20  # about 35 MB
ALIGNED_BYTES = 1 << 20  # texts aligned at once; their tokens take about 30 times as much
COMMON_PAIRS = 200_000  # pairs whose counts are broadcast, the most frequent ones


def totals(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of ``values``; groups may be empty."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.cumsum([0, *sizes])])


class Aligner(dict):
    """A byte-level BPE vocabulary (``a``), with ids in the order of its merges, and a piece vocabulary (``b``).

    As a dictionary it numbers the pieces of text met so far; the lists beside it
    hold what is known of each.
    """

    def __init__(self, a_config: str, b_model: bytes):
        self.files = a_config, b_model
        config = json.loads(a_config)
        special = {token["content"] for token in config["added_tokens"]}  # spelled out in a text, they are text
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        a_bytes = {bytes(byte_of[c] for c in token): i for token, i in config["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=a_bytes, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=b_model)
        self.b_size = self.b.get_piece_size()
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b_size)))
        ]
        self.a_size = max(a_bytes.values()) + 1
        self.a_length = np.zeros(self.a_size, np.int64)
        self.a_length[list(a_bytes.values())] = list(map(len, a_bytes))
        self.b_length = np.array(list(map(len, self.b_bytes)))
        # Each id in decimal with what follows it: within a group, and at the end of its side of the group.
        self.written = [b"%d%c" % (i, end) for i in range(self.a_size) for end in b",|"]
        self.written += [b"%d%c" % (i, end) for i in range(self.b_size) for end in b",;"]
        self.written_length = np.array(list(map(len, self.written)))
        self.forget()

    def __reduce__(self) -> tuple:
        return Aligner, self.files

    def forget(self) -> None:
        self.clear()
        self.new, self.chars = [], 0
        self.groups, self.links = [], []
        self.counts = np.empty((0, 4), np.int64)  # tokens of a, tokens of b, groups, links
        self.changed = np.empty(0, bool)  # the tokens' bytes aren't those of the text

    def __missing__(self, piece: str) -> int:
        self.new.append(piece)
        self.chars += len(piece)
        self[piece] = number = len(self)
        return number

    def learn(self) -> None:
        """Align the pieces that were numbered since the last call.

        A piece starts with a space that is left out, or with a line feed, or
        holds other white space and is written in full.
        """
        whole = [piece if piece[0].isspace() else " " + piece for piece in self.new]
        # The piece model puts a space of its own in front.
        b_ids = self.b.encode([piece[piece[0] == " " :] for piece in whole], num_threads=1)
        b_ids = [ids if piece[0] == " " else ids[1:] for piece, ids in zip(whole, b_ids)]
        same = [b"".join([self.b_bytes[i] for i in ids]) == piece.encode() for piece, ids in zip(whole, b_ids)]
        a_ids = [self.a.encode_ordinary(piece) if kept else [] for piece, kept in zip(whole, same)]
        b_ids = [ids if kept else [] for ids, kept in zip(b_ids, same)]
        self.new = []
        self.changed = np.concatenate([self.changed, ~np.array(same, bool)])
        self.align(*[(np.array(list(map(len, ids))), np.fromiter(chain.from_iterable(ids), np.int64)) for ids in (a_ids, b_ids)])

    def align(self, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> None:
        """Add what the token ids of new pieces give; ``a`` and ``b`` are the tokens in each piece and all their ids."""
        (a_sizes, a_ids), (b_sizes, b_ids) = a, b
        a_ends, b_ends = np.cumsum(self.a_length[a_ids]), np.cumsum(self.b_length[b_ids])
        ends = np.union1d(a_ends, b_ends)
        links = a_ids[np.searchsorted(a_ends, ends)] * self.b_size + b_ids[np.searchsorted(b_ends, ends)]
        a_last, b_last = np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        # In writing, the tokens of b in a group follow those of a.
        order = np.empty(len(a_ids) + len(b_ids), np.int64)
        order[np.arange(len(a_ids)) + np.searchsorted(b_group, a_group)] = 2 * a_ids + a_last
        order[np.arange(len(b_ids)) + np.searchsorted(a_group, b_group, "right")] = 2 * (self.a_size + b_ids) + b_last
        groups = totals(a_last, a_sizes)
        sizes = a_sizes + b_sizes
        self.counts = np.concatenate([self.counts, np.stack([a_sizes, b_sizes, groups, sizes - groups], 1)])
        written, data = b"".join(map(self.written.__getitem__, order.tolist())), links.tobytes()
        cuts = np.cumsum([0, *totals(self.written_length[order], sizes)]).tolist()
        self.groups += [written[i : max(i, j - 1)] for i, j in zip(cuts, cuts[1:])]
        cuts = np.cumsum([0, *links.itemsize * (sizes - groups)]).tolist()
        self.links += [data[i:j] for i, j in zip(cuts, cuts[1:])]

    def numbers(self, text: str) -> list[int]:
        if not text:
            return []
        if UNEVEN.search(text):
            found = (piece if piece[0] != " " or piece[1].isspace() else piece[1:] for piece in CUTS.split(" " + text))
        else:
            found = text.replace("\n", " \n").split(" ")
        return list(map(self.__getitem__, found))

    def texts(self, texts: list[str]) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """Of each whole text: its counts, groups in writing and number of different links; then all those links and how often each occurs."""
        if len(self) > CACHED_PIECES or self.chars > CACHED_CHARS:
            self.forget()
        found = list(map(self.numbers, texts))
        self.learn()
        found = [[] if self.changed[numbers].any() else numbers for numbers in found]
        sizes = np.array(list(map(len, found)))
        flat = list(chain.from_iterable(found))
        counts = np.stack([totals(column, sizes) for column in self.counts[flat].T], 1)
        groups = [b";".join(map(self.groups.__getitem__, numbers)) for numbers in found]
        links = np.frombuffer(b"".join(map(self.links.__getitem__, flat)), np.int64)
        pairs = self.a_size * self.b_size
        keys, times = np.unique(np.repeat(np.arange(len(texts)), counts[:, 3]) * pairs + links, return_counts=True)
        return counts, groups, np.bincount(keys // pairs, minlength=len(texts)), keys % pairs, times


def load_aligner(spark: SparkSession, byte_bpe: str, piece_bpe: str) -> Broadcast:
    """Read both vocabulary files on the driver and ship them to every executor; they don't grow with the texts."""
    with open(byte_bpe, encoding="utf-8") as a, open(piece_bpe, "rb") as b:
        return spark.sparkContext.broadcast(Aligner(a.read(), b.read()))


def align(text: Column, aligner: Broadcast) -> Column:
    """The aligned tokens of each whole text, written after a space.

    A struct of the numbers ``n_a``, ``n_b``, ``n_groups`` and ``n_links``;
    ``groups``, such as ``5,6|7;8|9,10`` for tokens 5 and 6 of the first
    tokenizer over 7 of the second, then 8 over 9 and 10; and each distinct link
    in ``pairs`` (first id * size of the second vocabulary + second id) with how
    often it occurs in ``times``.  Null and empty texts have no tokens, nor do
    texts that a tokenizer changes.
    """
    names = ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pieces(batches, ALIGNED_BYTES):
            counts, groups, sizes, pairs, times = aligner.value.texts(as_strings(batch))
            ends = pa.array(np.cumsum([0, *sizes]), pa.int32())
            columns = [*map(pa.array, counts.T), pa.array(groups, pa.binary()).cast(pa.string())]
            columns += [pa.ListArray.from_arrays(ends, pa.array(values)) for values in (pairs, times)]
            yield pa.StructArray.from_arrays(columns, names)

    return F.arrow_udf(
        run,
        "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, times array<bigint>",
    )(text)


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """``(pair, count, is_best)``: documents that link each pair, and whether no other pair of its first id has more.

    ``aligned`` has ``n`` copies of each text.
    """
    counts = aligned.select("n", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("n").alias("count"))
    counts = StepTable(aligned.sparkSession, "pair-counts").write(counts)
    # One row for each id of the first vocabulary.
    first_id = F.floor(F.col("pair") / b_size)
    best = counts.groupBy(first_id.alias("a")).agg(F.max("count").alias("most"))
    return counts.join(F.broadcast(best), first_id == F.col("a")).select("pair", "count", (F.col("count") == F.col("most")).alias("is_best"))


def looked_up(pairs: Column, times: Column, common: Broadcast) -> Column:
    """``struct<n_best, count_sum, rest>``: sums over the common pairs of each text, and its other pairs."""

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known, counts, is_best = common.value
        for pairs, times in batches:
            sizes = np.diff(pairs.offsets.to_numpy())
            links, often = pairs.flatten().to_numpy(), times.flatten().to_numpy()
            at = np.minimum(np.searchsorted(known, links), len(known) - 1)
            hit = known[at] == links
            before = lambda values: np.concatenate([[0], np.cumsum(values)])
            ends = before(sizes)
            best, total, rest = (before(v)[ends] for v in (often * (hit & is_best[at]), often * counts[at] * hit, ~hit))
            others = pa.StructArray.from_arrays([pa.array(links[~hit]), pa.array(often[~hit])], ["pair", "times"])
            yield pa.StructArray.from_arrays(
                [pa.array(np.diff(best)), pa.array(np.diff(total)), pa.ListArray.from_arrays(pa.array(rest, pa.int32()), others)],
                ["n_best", "count_sum", "rest"],
            )

    return F.arrow_udf(run, "n_best bigint, count_sum bigint, rest array<struct<pair: bigint, times: bigint>>")(pairs, times)


def align_corpus(
    docs: DataFrame, aligner: Broadcast, id_col: str = "doc_id", text_col: str = "text",
    summary: Callable[[Column], Column] = lambda groups: groups,
) -> DataFrame:
    """How two tokenizers' tokens align in every document, and how usual its links are in the corpus.

    Returns ``(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)``.
    ``count_sum`` adds up, over the links of the document, how many documents
    link the same ids; ``n_best`` counts the links whose first id has no more
    frequent partner, ties included.  ``summary`` may reduce ``groups`` before
    they are stored, such as to a digest.  Texts without tokens (see ``align``)
    give zeros and empty groups.  Repeated rows are documents of their own; ids
    may be null.
    """
    spark = docs.sparkSession
    steps = StepTable(spark, "text-digests")
    digest = F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256))
    rows = steps.write(docs.select(F.col(id_col).alias("id"), digest.alias("digest")))
    texts = docs.select(F.coalesce(text_col, F.lit("")).alias("text")).groupBy("text").agg(F.count("*").alias("n"))
    found = texts.select(F.unhex(F.sha2("text", 256)).alias("digest"), "n", align(F.col("text"), aligner).alias("found"))
    aligned = StepTable(spark, "aligned-texts").write(
        found.select("digest", "n", "found.*").withColumn("groups", F.when(F.col("n_a") == 0, "").otherwise(summary(F.col("groups"))))
    )

    counts = StepTable(spark, "weighted-pairs").write(pair_counts(aligned, aligner.value.b_size))
    top = counts.orderBy(F.desc("count"), "pair").limit(COMMON_PAIRS).toPandas().sort_values("pair")
    common = spark.sparkContext.broadcast(
        (top["pair"].to_numpy(np.int64), top["count"].to_numpy(np.int64), top["is_best"].to_numpy(bool)) if len(top)
        else (np.array([-1]), np.array([0]), np.array([False]))
    )
    summed = aligned.withColumn("common", looked_up(F.col("pairs"), F.col("times"), common)).drop("pairs", "times")
    rare = summed.select("digest", F.explode("common.rest").alias("link")).select("digest", "link.*").join(counts, "pair")
    rare = rare.groupBy("digest").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("rare_best"), F.sum(F.col("times") * F.col("count")).alias("rare_sum")
    )
    measures = summed.join(rare, "digest", "left").select(
        "digest", "n", "n_a", "n_b", "n_groups", "n_links",
        (F.col("common.n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("common.count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"),
        "groups",
    )
    return join_spread(rows, measures, ["digest"], "n", rows.count()).drop("digest", "n")
