"""A hidden Markov language model: Baum-Welch training over all texts, exact likelihoods.

A token is a word, or the end of a text.  The ``HEAD_WORDS`` most frequent ones
are symbols of their own; every other word belongs to one of ``CLASSES``
classes by its ending, and its probability within the class comes from its own
count.  So the model that is shipped to the tasks has a fixed size, while every
word of every text takes part with its true count.

Training starts from random states.  Each Baum-Welch round sums expected counts
over all training texts: a task adds up its own texts, and Spark adds up the
tasks.  The texts are turned into symbol numbers once, before the first round.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import as_bytes, pieces
from quarry.storage import StepTable, shuffles_removed

HEAD_WORDS = 100_000
HEAD_COUNT = 3  # rarer words are in the classes, so that these foretell how often new words come
CLASSES = 1_024
STATES = 6
ROUNDS = 14
KEPT_TOKENS = 1 << 20  # tokens whose states a training task holds at once, about 60 MB
PRIOR = 50.0  # weight of the overall word frequencies in each state's
COUNTED_WORDS = 500_000  # distinct words that a counting task holds before it passes them on
END = b""  # the token that ends a text; no word is empty


def tokens(text: bytes) -> list[bytes]:
    """The words of a text, A-Z lower-cased, and the end token."""
    return [*text.lower().split(), END]


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Token counts of one partition; a word may come out more than once."""
    counts: Counter[bytes] = Counter()

    def passed_on() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
        )

    for batch in pieces(batches):
        for text in as_bytes(batch["text"]):
            counts.update(tokens(text))
        if len(counts) > COUNTED_WORDS:
            yield passed_on()
            counts.clear()
    yield passed_on()


class Symbols(dict):
    """Symbol numbers by token: head words first, then the classes of all other words."""

    def __init__(self, head: list[bytes]):
        super().__init__({word: i for i, word in enumerate(head)})
        self.head = len(head)

    def __missing__(self, word: bytes) -> int:
        return self.head + zlib.crc32(word[-3:]) % CLASSES

    def __reduce__(self):
        return Symbols, (list(self),)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


@dataclass
class HiddenMarkovModel:
    """States, their transitions and the probability of every symbol in every state."""

    symbols: Symbols
    frequency: np.ndarray  # (symbols,) share of each symbol in all training tokens, smoothed
    start: np.ndarray  # (states,)
    moves: np.ndarray  # (states, states)
    emits: np.ndarray  # (symbols, states)
    head_counts: np.ndarray = field(default_factory=lambda: np.empty(0))  # (head words,)
    class_sizes: np.ndarray = field(default_factory=lambda: np.empty(0))  # (classes,) tokens + distinct words + 1

    def __post_init__(self) -> None:
        self.emits = np.asfortranarray(self.emits)  # the recursions look up one state after the other

    @classmethod
    def random(cls, symbols: Symbols, frequency: np.ndarray) -> HiddenMarkovModel:
        """States that prefer random words and tend to stay."""
        noise = np.random.default_rng(11).gamma(1.0, size=(len(frequency), STATES))
        emits = frequency[:, None] * noise
        moves = np.full((STATES, STATES), 0.05 / max(1, STATES - 1))
        np.fill_diagonal(moves, 0.95)
        return cls(symbols, frequency, np.full(STATES, 1 / STATES), moves, emits / emits.sum(axis=0))

    def updated(self, start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> HiddenMarkovModel:
        """The model that expected counts call for."""
        emits = emits + PRIOR * self.frequency[:, None]
        return HiddenMarkovModel(
            self.symbols, self.frequency, (start + 1) / (start + 1).sum(), (moves + 1) / (moves + 1).sum(axis=1, keepdims=True),
            emits / emits.sum(axis=0), self.head_counts, self.class_sizes,
        )

    def advance(
        self, texts: SideBySide, span: range, states: np.ndarray, logs: np.ndarray | None = None, steps: list | None = None
    ) -> np.ndarray:
        """The scaled forward recursion over some steps, from the states before them; returns the states after them.

        ``logs`` gains the natural logarithm of each text's probability, and
        ``steps`` each step's symbols, their scaled emissions and the scaled states.
        """
        for t in span:
            n = texts.active[t]
            symbols = texts.symbols[texts.at[:n] + t]
            emits = self.emits.T.take(symbols, axis=1)
            states = (states if t == 0 else self.moves.T @ states[:, :n]) * emits
            scale = states.sum(axis=0)
            states /= scale
            if logs is not None:
                logs[:n] += np.log(scale)
            if steps is not None:
                emits /= scale
                steps.append((symbols, emits, states))
        return states

    def forward(self, rows: list[np.ndarray]) -> np.ndarray:
        """The natural logarithm of each sequence's probability."""
        texts, logs = SideBySide(rows), np.zeros(len(rows))
        self.advance(texts, range(len(texts.active)), np.tile(self.start[:, None], len(rows)), logs)
        result = np.empty(len(rows))
        result[texts.order] = logs
        return result

    def expected_counts(self, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, transitions and emissions of some sequences (one Baum-Welch E-step).

        Only the states between blocks of about ``KEPT_TOKENS`` tokens are kept
        on the way forward; each block is computed again on the way back.
        """
        texts = SideBySide(rows)
        block = np.cumsum(texts.active) // KEPT_TOKENS
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
        before = [np.tile(self.start[:, None], len(rows))]
        for a, b in zip(cuts, cuts[1:-1]):
            before.append(self.advance(texts, range(a, b), before[-1]))
        moves, emissions = np.zeros(self.moves.shape), np.zeros(self.emits.shape, order="F")
        ahead = np.empty((len(self.start), 0))  # scaled emissions times backward values of the sequences that go on
        for a, b in reversed(list(zip(cuts, cuts[1:]))):
            steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            self.advance(texts, range(a, b), before.pop(), steps=steps)
            for _, emits, states in reversed(steps):
                n = ahead.shape[1]
                moves += states[:, :n] @ ahead.T
                back = self.moves @ ahead
                emits[:, :n] *= back
                states[:, :n] *= back  # now the share of each state in this step
                ahead = emits
            symbols = np.concatenate([step[0] for step in steps])
            for k, share in enumerate(np.concatenate([step[2] for step in steps], axis=1)):
                emissions[:, k] += np.bincount(symbols, share, len(self.emits))
        return steps[0][2].sum(axis=1), moves * self.moves, emissions


class SideBySide:
    """Sequences that advance together, longest first."""

    def __init__(self, rows: list[np.ndarray]):
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        self.order = np.argsort(-sizes, kind="stable")
        self.symbols = np.concatenate(rows)
        self.at = (np.cumsum(sizes) - sizes)[self.order]  # where each sequence begins in symbols
        # At each step, how many sequences are that long.
        self.active = len(rows) - np.searchsorted(np.sort(sizes), np.arange(sizes.max()), side="right")


def numbered(texts: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    """``(symbols binary)``: all texts as 32-bit symbol numbers; texts of about the same length stand together."""
    shipped = texts.sparkSession.sparkContext.broadcast(model.symbols)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = [shipped.value.numbers(tokens(text)) for text in as_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in rows], pa.binary())], ["symbols"])

    return texts.select("text").mapInArrow(number, "symbols binary").sortWithinPartitions(F.length("symbols"))


def baum_welch(sequences: DataFrame, model: HiddenMarkovModel) -> HiddenMarkovModel:
    """One round over all training sequences: expected counts of each task, added up by Spark.

    Each step works in single precision, which is twice as fast; sums are in double precision.
    """
    spark, states = sequences.sparkSession, len(model.start)
    single = {name: getattr(model, name).astype(np.float32) for name in ("start", "moves", "emits")}
    shipped = spark.sparkContext.broadcast(replace(model, symbols=Symbols([]), **single))

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = shipped.value
        total = np.zeros((1 + states + len(now.emits), states))  # starts, transitions, emissions
        for batch in pieces(batches):
            if rows := [np.frombuffer(row, np.int32) for row in batch["symbols"].to_pylist()]:
                start, moves, emits = now.expected_counts(rows)
                total[0] += start
                total[1 : 1 + states] += moves
                total[1 + states :] += emits
        seen = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen, pa.int64()), *(pa.array(total[seen, k]) for k in range(states))], ["part", *names]
        )

    names = [f"state_{k}" for k in range(states)]
    with shuffles_removed(spark):
        sums = (
            sequences.mapInArrow(expect, f"part bigint, {', '.join(f'{n} double' for n in names)}")
            .groupBy("part").agg(*[F.sum(n).alias(n) for n in names])
            .toArrow()  # one row per symbol, of which there are HEAD_WORDS + CLASSES at most
        )
    shipped.destroy()
    total = np.zeros((1 + states + len(model.emits), states))
    total[sums["part"].to_numpy()] = np.stack([sums[n].to_numpy() for n in names], axis=1)
    return model.updated(total[0], total[1 : 1 + states], total[1 + states :])


@dataclass
class LanguageModel:
    """A trained model, the table of all training word counts, and their totals."""

    states: HiddenMarkovModel
    counts: DataFrame  # (word binary, n bigint)
    tokens: int
    words: int


def head_words(counts: DataFrame) -> DataFrame:
    """The end token first, then the words above the lowest frequency that at most ``HEAD_WORDS`` words reach.

    Frequencies are compared in steps of an eighth of a power of two, so the
    driver sees a few hundred numbers, not the vocabulary.
    """
    step = F.floor(8 * F.log2("n"))
    words = counts.where((F.col("n") >= HEAD_COUNT) & (F.col("word") != F.lit(END))).withColumn("step", step)
    least, size = float("inf"), 0
    for row in sorted(words.groupBy("step").count().collect(), reverse=True):
        size += row["count"]
        if size > HEAD_WORDS:
            break
        least = row["step"]
    end = counts.where(F.col("word") == F.lit(END))
    return end.unionByName(words.where(F.col("step") >= least).drop("step"))


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LanguageModel:
    """Train on all rows of ``docs``; null texts count as empty."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = StepTable(spark, "word-counts").write(
        texts.select("text").mapInArrow(count_words, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    )
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    head = head_words(counts).toPandas()
    symbols = Symbols([bytes(w) for w in head["word"]] or [END])
    head_counts = head["n"].to_numpy(np.float64) if len(head) else np.zeros(1)

    # A class holds the words outside the head whose last three bytes share a hash.
    ending = F.expr("substring(word, greatest(length(word) - 2, 1), 3)")
    head_rows = spark.createDataFrame(head[["word"]] if len(head) else [(bytearray(END),)], "word binary")
    classes = (
        counts.join(F.broadcast(head_rows), "word", "left_anti")
        .groupBy((F.crc32(ending) % CLASSES).cast("int").alias("class"))
        .agg(F.sum("n").alias("n"), F.count("*").alias("words"))
        .toPandas()
    )
    class_counts, class_sizes = np.zeros(CLASSES), np.ones(CLASSES)
    class_counts[classes["class"]] = classes["n"]
    class_sizes[classes["class"]] += classes["n"] + classes["words"]

    frequency = np.concatenate([head_counts, class_counts]) + 1
    model = HiddenMarkovModel.random(symbols, frequency / frequency.sum())
    model.head_counts, model.class_sizes = head_counts, class_sizes
    steps = StepTable(spark, "training-sequences")
    sequences = steps.write(numbered(texts, model))
    for _ in range(ROUNDS):
        model = baum_welch(sequences, model)
    steps.drop()
    return LanguageModel(model, counts, totals["tokens"], totals["words"])


SCORED = pa.struct([
    ("n_tokens", pa.int64()), ("n_head", pa.int64()), ("head_log", pa.float64()), ("path_log", pa.float64()), ("others", pa.list_(pa.binary())),
])


def score(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, n_known, base_score, score)`` for every row of ``docs``.

    ``score`` is the exact log10 probability of the whole text under the model,
    ``base_score`` that of its words drawn one by one by their smoothed counts.
    Null and empty texts consist of the end token alone.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(model.states)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        states = shipped.value
        head = states.symbols.head
        # By symbol: log10 of a head word's count plus one, and of a class's size.
        head_logs = np.concatenate([np.log10(states.head_counts + 1), np.zeros(CLASSES)])
        class_logs = np.concatenate([np.zeros(head), np.log10(states.class_sizes)])
        for batch in pieces(batches):
            words = [tokens(t) for t in as_bytes(batch)]
            rows = [states.symbols.numbers(w) for w in words]
            paths = states.forward(rows) / np.log(10)
            found = []
            for text, row, path in zip(words, rows, paths):
                others = [text[i] for i in np.flatnonzero(row >= head)]
                found.append({
                    "n_tokens": len(row), "n_head": len(row) - len(others), "head_log": head_logs[row].sum(),
                    "path_log": path - class_logs[row].sum(), "others": others,
                })
            yield pa.array(found, SCORED)

    schema = "n_tokens bigint, n_head bigint, head_log double, path_log double, others array<binary>"
    scored = docs.select(F.col(id_col).alias("id"), F.arrow_udf(run, schema)(F.col(text_col)).alias("found"))
    # Written, the row numbers are fixed; they tell repeated ids apart.
    rows = StepTable(spark, "scored").write(scored.select(F.monotonically_increasing_id().alias("row"), "id", "found.*"))
    others = (
        rows.select("row", F.explode("others").alias("word"))
        .join(model.counts, "word", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("log"), F.count("n").alias("known"))
    )
    other_log = F.coalesce("log", F.lit(0.0))
    smallest = F.lit(float(np.log10(model.tokens + model.words + 1)))
    return rows.join(others, "row", "left").select(
        "id",
        "n_tokens",
        (F.when(F.lit(model.tokens) > 0, F.col("n_head")).otherwise(0) + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("head_log") + other_log - F.col("n_tokens") * smallest).alias("base_score"),
        (F.col("path_log") + other_log).alias("score"),
    )
