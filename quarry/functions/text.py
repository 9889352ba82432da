"""Tokenisers for lines of text.

Three tokenisers are offered, because word counts differ with the rule:

* ``space_tokens``   - every single space U+0020 separates; empty pieces count.
* ``unicode_words``  - maximal runs of Unicode letters (L), numbers (N) and
                       underscore; everything else separates.
* ``ascii_words``    - maximal runs of ``[A-Za-z0-9_]``; accented or non-Latin
                       letters separate, so ``cafe`` with an accent gives ``caf``.

Words are lower-cased after splitting with Spark's ``lower``, which applies the
full Unicode case mapping (final sigma, dotted capital I).

These build one array per line.  Counting jobs use the row form in
``quarry.operators.text``, which explodes before lower-casing so that no
higher-order function is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that are not part of a word under each rule.
UNICODE_WORD_SEPARATORS = r"[^\p{L}\p{N}_]+"
ASCII_WORD_SEPARATORS = r"[^A-Za-z0-9_]+"
WHITESPACE_RUN = r"\s+"

TOKENIZERS = ("space", "unicode", "ascii")


def split_keep_empty(text: Column, separator: str) -> Column:
    """Split on a literal separator, keeping every empty piece."""
    return F.split(text, "\\Q" + separator + "\\E", -1)


def split_regex_drop_empty(text: Column, pattern: str) -> Column:
    """Split on a regular expression and drop empty tokens."""
    return F.array_remove(F.split(text, pattern, -1), "")


def space_tokens(text: Column) -> Column:
    return split_keep_empty(text, " ")


def unicode_words(text: Column) -> Column:
    return F.transform(split_regex_drop_empty(text, UNICODE_WORD_SEPARATORS), F.lower)


def ascii_words(text: Column) -> Column:
    return F.transform(split_regex_drop_empty(text, ASCII_WORD_SEPARATORS), F.lower)



def whitespace_tokens(text: Column) -> Column:
    """Tokens separated by runs of whitespace; leading or trailing runs give none."""
    return split_regex_drop_empty(text, WHITESPACE_RUN)


def count_char(text: Column, char: str) -> Column:
    """Number of occurrences of one character in ``text``."""
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))
