"""Quality rules for whole texts, compiled into one Spark projection.

``measures`` counts words, symbols and repetitions with built-in expressions.
A rule bounds the ratio of two measures; ``RULES`` is the threshold table, and
``verdict`` turns it into a single Boolean expression.  No user function and no
shuffle is involved, so the rules run at the speed of the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 3  # words in a window that counts as repeated when it occurs twice

# Frequent function words of English, French, German, Spanish, Italian, Portuguese and Dutch, then of Swedish, Danish and
# Norwegian, Polish, Czech, Romanian, Hungarian, Finnish, Turkish, Indonesian and Vietnamese.
STOP_WORDS = (
    "a and are as at be by for from have in is it not of on or that the this to was with "
    "au avec dans de des du elle en est et il la le les ne pas pour que qui sur un une "
    "auf das dem den der die ein eine ich im ist mit nicht sich sie und von zu "
    "como con del el es los las no para por se su una y "
    "che di e i non per sono "
    "com do da o os um uma "
    "een het niet van zijn "
    "att det en för och på som är "
    "at er og til "
    "do jest na nie się to w z "
    "je se v že "
    "cu la și în "
    "az egy hogy és "
    "ei että ja on "
    "bir bu için ve "
    "dan di itu yang "
    "có của là và"
).split()
# Words of other scripts have no list; they count as common, so that the rule judges texts in Latin letters only.
OTHER_LETTERS = r"[\p{L}&&[^\p{IsLatin}]]++"


@dataclass(frozen=True)
class Rule:
    """``least <= part / whole <= most``, where a missing bound doesn't apply and an empty whole counts as 1."""

    part: str
    whole: str | None
    least: float | None = None
    most: float | None = None


RULES = [
    Rule("n_words", None, least=50),
    Rule("n_repeat_words", "n_words", most=0.5),
    Rule("word_chars", "n_words", least=2, most=15),
    Rule("n_symbols", "n_words", most=0.3),
    Rule("n_common_words", "n_words", least=0.02),
    Rule("n_capital_words", "n_words", most=0.5),
    Rule("n_dup_lines", "n_lines", most=0.5),
]


def measures(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``id`` and the counts that the rules use, for every row of ``docs``.

    Words are runs of characters other than ASCII white space; null texts have
    none.  ``n_repeat_words`` counts the words in windows of three words that
    occur at least twice in the text, the first occurrence included;
    ``n_dup_lines`` the lines with a word that equal an earlier line.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id",
        F.filter(F.split("text", SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count("text", F.lit(SYMBOLS)).alias("n_symbols"),
        F.regexp_count("text", F.lit(OTHER_LETTERS)).alias("n_other"),
    )
    # Windows are compared by their 64-bit hashes.
    rows = rows.withColumn("n_words", F.size("words")).withColumn(
        "windows",
        F.when(
            F.col("n_words") >= WINDOW,
            F.transform(
                F.sequence(F.lit(0), F.col("n_words") - WINDOW),
                lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]),
            ),
        ),
    )
    # Sorted with their positions, equal windows are neighbours.
    rows = rows.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("start")))),
        ),
    )
    repeated = F.filter(
        "ordered",
        lambda w, i: (w["hash"] == F.get("ordered", i + 1)["hash"]) | ((i > 0) & (w["hash"] == F.get("ordered", i - 1)["hash"])),
    )
    rows = rows.withColumn("starts", F.sort_array(F.transform(repeated, lambda w: w["start"])))
    covered = F.transform(
        "starts", lambda start, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - start, F.lit(WINDOW)))
    )
    counts = {
        "n_words": F.col("n_words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda total, n: total + n), F.lit(0)),
        "n_lines": F.size("lines"),
        "n_common_words": F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))) + F.col("n_other"),
        "n_capital_words": F.size(F.filter("words", lambda w: w.rlike("^[^a-z]*[A-Z][^a-z]*[A-Z][^a-z]*$"))),
    }
    # A one-row generator: without it, a filter on the counts would be pushed below every step above and repeat them all.
    return rows.select("id", F.inline(F.array(F.struct(*[c.cast("bigint").alias(name) for name, c in counts.items()]))))


def verdict(rules: list[Rule] = RULES) -> Column:
    """True for the rows of ``measures`` that meet every rule."""
    passed = F.lit(True)
    for rule in rules:
        ratio = F.col(rule.part) / (F.greatest(F.col(rule.whole), F.lit(1)) if rule.whole else F.lit(1))
        if rule.least is not None:
            passed &= ratio >= rule.least
        if rule.most is not None:
            passed &= ratio <= rule.most
    return passed
