"""Column expressions against plain-Python statements of the same rules.

Each hypothesis example is a whole list of values, checked in one Spark job.
"""

from __future__ import annotations

import string
import struct
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.numeric import quotient_toward_zero, ratio_rounded, to_money
from quarry.functions.text import ascii_words, count_char, space_tokens, unicode_words, whitespace_tokens

# Letters, digits and separators of the kinds the book text holds: ASCII, accented Latin, Greek,
# Cyrillic, superscript digits, punctuation inside words, spaces and tabs.
ALPHABET = "abcXYZ019_ éÉçßøΣσςΔδжЖё²³¹'-.,;:!?\"()\t  "
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=25)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_unicode_words(line: str) -> list[str]:
    return [w.lower() for w in regex.findall(r"[\p{L}\p{N}_]+", line)]


def python_ascii_words(line: str) -> list[str]:
    return [w.lower() for w in regex.findall(r"[A-Za-z0-9_]+", line)]


@SETTINGS
@given(lines=LINES)
def test_tokenizers_match_python(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = df.select(
        unicode_words(F.col("value")).alias("u"),
        ascii_words(F.col("value")).alias("a"),
        space_tokens(F.col("value")).alias("s"),
        whitespace_tokens(F.col("value")).alias("w"),
        count_char(F.col("value"), " ").alias("spaces"),
    ).collect()
    for line, row in zip(lines, got):
        assert row.u == python_unicode_words(line)
        assert row.a == python_ascii_words(line)
        assert row.s == line.split(" ")
        assert row.w == line.split()
        assert row.spaces == line.count(" ")


@SETTINGS
@given(lines=LINES)
def test_word_counts_ignore_case(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    flip = str.maketrans(string.ascii_lowercase + string.ascii_uppercase, string.ascii_uppercase + string.ascii_lowercase)
    upper = spark.createDataFrame([(v.translate(flip),) for v in lines], "value string")

    def counts(frame):
        return Counter(
            r.word for r in frame.select(F.explode(ascii_words(F.col("value"))).alias("word")).collect()
        )

    assert counts(df) == counts(upper)


PAIRS = st.lists(
    st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=40
)


@SETTINGS
@given(pairs=PAIRS)
def test_exact_ratio_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "s long, c long")
    got = df.select(
        ratio_rounded(F.col("s"), F.col("c"), 2).alias("r"), quotient_toward_zero(F.col("s"), F.col("c")).alias("q")
    ).collect()
    for (s, c), row in zip(pairs, got):
        exact = (Decimal(s) / Decimal(c)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert row.r == float(exact)
        assert row.q == (abs(s) // c) * (1 if s >= 0 else -1)


AMOUNTS = st.lists(st.integers(-10**7, 10**7), min_size=1, max_size=40)


@SETTINGS
@given(cents=AMOUNTS)
def test_money_recovers_written_cents(spark, cents):
    # Amounts are written with two decimals and stored as 32-bit floats.
    df = spark.createDataFrame([(c / 100,) for c in cents], "amount float")
    got = [r.m for r in df.select(to_money(F.col("amount")).alias("m")).collect()]

    for c, m in zip(cents, got):
        as_float = struct.unpack("f", struct.pack("f", c / 100))[0]
        expected = Decimal(repr(as_float)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert m == expected
        if abs(c) < 10**6:
            assert m == Decimal(c) / 100


def python_quoted_name(line: str):
    """The name rule in plain Python: first field is the id, second field the name, quotes removed."""
    head, _, rest = line.partition(" ")
    try:
        hero = int(head)
    except ValueError:
        hero = None
    if rest.startswith('"'):
        name = rest[1:].split('"', 1)[0]
    else:
        name = rest.split(" ", 1)[0]
    return hero, (name or None)


# Invented name lines: quoted or unquoted names, spaces inside quotes, a trailing space.
NAME_WORDS = st.text(alphabet="ABCÉÖ/-.'xyz", min_size=1, max_size=8)
NAME_LINES = st.lists(
    st.builds(
        lambda hero, words, quoted, trail: f"{hero} "
        + (f'"{" ".join(words)}"' if quoted else " ".join(words))
        + (" " if trail else ""),
        st.integers(0, 10**6),
        st.lists(NAME_WORDS, min_size=1, max_size=3),
        st.booleans(),
        st.booleans(),
    ),
    min_size=1,
    max_size=20,
)
