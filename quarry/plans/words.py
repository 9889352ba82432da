"""Word frequencies of a book under three tokenisers.

Reads ``book_lines`` (one row per line, ``value``).  Tokens are produced by
``split`` and ``explode`` and counted with a grouped count; partial
aggregation combines frequent words inside each task, so common words never
flood one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import UNICODE_WORD_SEPARATORS, split_regex_drop_empty
from quarry.operators.ranking import top_k
from quarry.operators.sketches import frequent_items
from quarry.operators.text import word_occurrences
from quarry.sources.tables import read_table
from quarry.storage import StepTable


def book(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_lines").select("value")


def words(lines: DataFrame, tokenizer: str) -> DataFrame:
    """One row per token occurrence: ``(word)``."""
    return word_occurrences(lines, tokenizer)


def word_counts(lines: DataFrame, tokenizer: str) -> DataFrame:
    return words(lines, tokenizer).groupBy("word").agg(F.count("*").alias("n"))


def rarest_first() -> list:
    return [F.col("n").asc(), F.col("word").asc()]


def word_count_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens split at every single space, empty tokens, case and punctuation kept."""
    return word_counts(book(spark, data_dir), "space")


def word_count_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased runs of Unicode letters, numbers and underscore, rarest first."""
    return word_counts(book(spark, data_dir), "unicode").orderBy(*rarest_first())


def word_count_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased runs of ASCII letters, digits and underscore, rarest first."""
    return word_counts(book(spark, data_dir), "ascii").orderBy(*rarest_first())


def top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent Unicode words, ranked from 1 (ties by word)."""
    counts = word_counts(book(spark, data_dir), "unicode")
    return top_k(counts, [F.col("n").desc(), F.col("word").asc()], k).select("rank", "word", "n")


def top_words_approx(spark: SparkSession, data_dir: str, support: float = 0.001) -> DataFrame:
    """Frequent Unicode words with counts within ``support * N`` of the true ones."""
    found = frequent_items(words(book(spark, data_dir), "unicode"), support)
    return found.select(F.col("item").alias("word"), "est_n")


_UNICODE_WORDS = r"""
WITH w AS (
  SELECT lower(unnest(list_filter(regexp_split_to_array(value, '[^\p{L}\p{N}_]+'), lambda t: t <> ''))) AS word
  FROM book_lines)
"""
WORD_COUNT_UNICODE_SQL = _UNICODE_WORDS + "SELECT word, count(*) AS n FROM w GROUP BY word ORDER BY n, word"
WORD_COUNT_ASCII_SQL = (
    "WITH w AS (SELECT lower(unnest(list_filter(regexp_split_to_array(value, '[^A-Za-z0-9_]+'), lambda t: t <> ''))) AS word"
    " FROM book_lines) SELECT word, count(*) AS n FROM w GROUP BY word ORDER BY n, word"
)
WORD_COUNT_RAW_SQL = (
    "WITH w AS (SELECT unnest(string_split(value, ' ')) AS word FROM book_lines)"
    " SELECT word, count(*) AS n FROM w GROUP BY word"
)
TOP_WORDS_SQL = _UNICODE_WORDS + (
    ", c AS (SELECT word, count(*) AS n FROM w GROUP BY word)"
    " SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM c"
    " ORDER BY n DESC, word LIMIT 10"
)


def book_phrases(spark: SparkSession, data_dir: str, min_n: int = 5) -> DataFrame:
    """Pairs of neighbouring words that occur ``min_n`` times or more, with their ``strength``, strongest first.

    ``strength`` tells how many times more often the two stand together than if
    all words of the book's pairs were shuffled.  No pair spans two lines.
    """
    line = F.transform(split_regex_drop_empty(F.col("value"), UNICODE_WORD_SEPARATORS), F.lower)
    words_of = book(spark, data_dir).select(line.alias("words")).where(F.size("words") > 1)
    following = F.arrays_zip(
        F.slice("words", 1, F.size("words") - 1).alias("word1"), F.slice("words", 2, F.size("words") - 1).alias("word2")
    )
    pairs = StepTable(spark, "word-pairs").write(
        words_of.select(F.inline(following)).groupBy("word1", "word2").agg(F.count("*").alias("n"))
    )
    total = pairs.agg(F.sum("n")).first()[0] or 0
    firsts, seconds = (pairs.groupBy(side).agg(F.sum("n").alias(f"n{side[-1]}")) for side in ("word1", "word2"))
    strength = F.col("n") * F.lit(float(total)) / (F.col("n1").cast("double") * F.col("n2"))
    return (
        pairs.where(F.col("n") >= min_n).join(firsts, "word1").join(seconds, "word2")
        .select("word1", "word2", "n", strength.alias("strength"))
        .orderBy(F.desc("strength"), "word1", "word2")
    )


BOOK_PHRASES_SQL = r"""
WITH lines AS (
  SELECT list_transform(list_filter(regexp_split_to_array(value, '[^\p{L}\p{N}_]+'), lambda t: t <> ''), lambda t: lower(t)) AS words
  FROM book_lines),
places AS (SELECT words, unnest(range(1, len(words))) AS i FROM lines WHERE len(words) > 1),
pairs AS (SELECT words[i] AS word1, words[i + 1] AS word2, count(*) AS n FROM places GROUP BY 1, 2),
firsts AS (SELECT word1, sum(n) AS n1 FROM pairs GROUP BY word1),
seconds AS (SELECT word2, sum(n) AS n2 FROM pairs GROUP BY word2)
SELECT word1, word2, n,
       CAST(n AS DOUBLE) * (SELECT CAST(sum(n) AS DOUBLE) FROM pairs) / (CAST(n1 AS DOUBLE) * CAST(n2 AS DOUBLE)) AS strength
FROM pairs JOIN firsts USING (word1) JOIN seconds USING (word2) WHERE n >= 5
"""
