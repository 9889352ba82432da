"""Word occurrences of text lines, one row per token.

Lines are split with a regular expression, exploded, cleared of empty
tokens and only then lower-cased, so every step is a plain column
expression that Spark compiles into generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import ASCII_WORD_SEPARATORS, TOKENIZERS, UNICODE_WORD_SEPARATORS, space_tokens

_SEPARATORS = {"unicode": UNICODE_WORD_SEPARATORS, "ascii": ASCII_WORD_SEPARATORS}


def word_occurrences(lines: DataFrame, tokenizer: str, text_col: str = "value") -> DataFrame:
    """``(word)`` for every token of every line under the named tokenizer.

    ``space`` keeps every piece between single spaces, empty ones included,
    with case unchanged; ``unicode`` and ``ascii`` keep non-empty word runs,
    lower-cased after splitting.
    """
    if tokenizer == "space":
        return lines.select(F.explode(space_tokens(F.col(text_col))).alias("word"))
    if tokenizer not in _SEPARATORS:
        raise ValueError(f"unknown tokenizer {tokenizer!r}; expected one of {TOKENIZERS}")
    pieces = lines.select(F.explode(F.split(F.col(text_col), _SEPARATORS[tokenizer], -1)).alias("token"))
    return pieces.where(F.col("token") != "").select(F.lower("token").alias("word"))
