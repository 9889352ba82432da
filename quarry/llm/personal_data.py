"""Find and mask personal data with Spark's own string functions.

For each kind a regular expression proposes spans, a validator (Luhn, mod 97,
number ranges) confirms or rejects each one, and words just before it raise its
score.  Kinds whose form alone says little, such as a bare hexadecimal key,
count only with such a word.  One word serves a whole list: a confirmed span
passes it on to the next one close behind.

The patterns start at the edge of a run of characters and never give back what
they have matched, so a text is scanned in linear time, however long its runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of an account number by the country that issues it (IBAN registry).
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27, "BR": 29, "BY": 28,
    "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18,
    "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22,
    "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20,
    "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28, "NL": 18,
    "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "RU": 33, "SA": 24, "SC": 31,
    "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "SO": 23, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29,
    "VA": 22, "VG": 24, "XK": 20, "YE": 30,
}
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3
LEAST_SCORE = 0.5


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data is proposed, confirmed and scored."""

    name: str
    needs: str  # a cheap pattern that any text with such a span matches
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def is_ip(text: Column) -> Column:
    """Four numbers of at most 255, leading zeros allowed."""
    return text.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


def is_card(text: Column) -> Column:
    """14 to 19 digits that pass the Luhn check."""
    return F.length(digits(text)).between(14, 19) & F.call_function("luhn_check", digits(text))


def is_phone(text: Column) -> Column:
    return F.length(digits(text)).between(10, 15)


def is_iban(text: Column) -> Column:
    """An account number whose remainder by 97 is 1: letters read as 10 to 35, the first four characters last."""
    compact = F.regexp_replace(text, " ", "")
    moved = F.concat(F.substring(compact, 5, 30), F.substring(compact, 1, 4))

    def append(remainder: Column, character: Column) -> Column:
        value = F.position(character, F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ")) - 1
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), append) == 1


def iban_pattern() -> str:
    """Account numbers, in groups or not, each as long as its country prescribes: the next word is no part of them."""
    by_length: dict[int, list[str]] = {}
    for country, length in IBAN_LENGTHS.items():
        by_length.setdefault(length, []).append(country)
    forms = [f"(?:{'|'.join(countries)})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in by_length.items()]
    return f"(?<![A-Za-z0-9])(?:{'|'.join(forms)})(?![A-Za-z0-9])"


def always(text: Column) -> Column:
    return F.lit(True)


# In the order in which spans with the same start are listed.  Context words count as whole words only.
KINDS = [
    Kind(
        "email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        always, 0.9, "e?-?mails?|contact|write to",
    ),
    Kind("ip", r"\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", is_ip, 0.6, "address(?:es)?|hosts?|servers?"),
    Kind("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", is_card, 0.7, "cards?|visa|credit|debit"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", is_phone, 0.6, "(?:tele)?phones?|calls?|mobile|tel"),
    Kind("iban", "[A-Z]{2}[0-9]{2}", iban_pattern(), is_iban, 0.8, "ibans?|accounts?|bank"),
    Kind(
        "national_id", "[0-9]-[0-9]", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        always, 0.3, "ssns?|social security|national ids?|passports?",
    ),
    Kind(
        "secret", "[0-9a-f]{32}|[0-9A-F]{32}", r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![A-Za-z0-9])",
        always, 0.3, "tokens?|secrets?|passwords?|api.?keys?",
    ),
    # Keys that the services which issue them mark with a prefix.
    Kind(
        "access_key", "A[KS]IA|gh[oprsu]_|AIza|xox[abprs]-|[rs]k_live_",
        r"(?<![A-Za-z0-9_])(?:A[KS]IA[0-9A-Z]{16}|gh[oprsu]_[A-Za-z0-9]{36,}|AIza[A-Za-z0-9_-]{35}|xox[abprs]-[A-Za-z0-9-]{10,}"
        r"|[rs]k_live_[A-Za-z0-9]{16,})(?![A-Za-z0-9])",
        always, 0.9, "tokens?|secrets?|keys?",
    ),
    # What follows "password:", if it has a digit; a plain word there is rather part of a sentence.
    Kind(
        "password", "(?i)passw|pwd",
        r"""(?i)(?<=(?:password|passwort|passwd|pwd)["']{0,1}\s{0,3}[:=]\s{0,3}["']{0,1})(?=[^\s"'\[]{0,99}[0-9])[^\s"'\[]{6,100}""",
        always, 0.8, "login|user",
    ),
]


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element of an ``array<bigint>`` combined with all before it, in O(n log n): over 1, 2, 4, ... elements."""

    def widen(done: Column, step: Column) -> Column:
        wider = F.transform(done, lambda x, i: F.when(i >= step, combine(x, F.get(done, i - step))).otherwise(x))
        return F.when(F.size(done) > step, wider).otherwise(done)

    return F.aggregate(F.array(*[F.lit(1 << k) for k in range(31)]), numbers, widen)


def text_before(start: Column, blocks: Column) -> Column:
    """The ``CONTEXT_CHARS`` characters before a place in a text that is cut into blocks of as many."""
    block = F.floor(start / CONTEXT_CHARS).cast("int")
    last = F.left(F.coalesce(F.get(blocks, block), F.lit("")), (start % CONTEXT_CHARS).cast("int"))
    return F.right(F.concat(F.coalesce(F.get(blocks, block - 1), F.lit("")), last), F.lit(CONTEXT_CHARS))


def proposed(docs: DataFrame, text: Column, kind: Kind) -> DataFrame:
    """Add the pattern's matches and what is known of them, all null without a match.

    ``found`` has the matches, ``gaps`` the texts between them, ``starts`` their
    places, and ``scores`` 0 for a match that the validator rejects, else the
    kind's score, raised by a context word.
    """
    far = F.lit(-CONTEXT_CHARS - 1).cast("bigint")
    docs = docs.withColumn("found", F.when(text.rlike(kind.needs), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))))
    docs = docs.withColumn("found", F.when(F.size("found") > 0, F.col("found")))
    docs = docs.withColumn("gaps", F.when(F.col("found").isNotNull(), F.split(text, kind.pattern)))
    # A match starts after all gaps up to it and all matches before it; there is one gap more than matches.
    steps = F.zip_with(
        F.col("gaps"), F.concat(F.array(F.lit("")), F.col("found")),
        lambda gap, before: (F.length(gap) + F.length(before)).cast("bigint"),
    )
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CONTEXT_CHARS}}}"), F.lit(0))
    docs = docs.withColumns({
        "starts": running(steps, lambda a, b: a + b),
        "blocks": F.when(F.col("found").isNotNull(), cut),
        "valid": F.transform("found", lambda hit: kind.valid(hit)),
    })
    docs = docs.withColumns({
        "named": F.transform("starts", lambda start: F.lower(text_before(start, F.col("blocks"))).rlike(f"(?<![a-z])(?:{kind.context})(?![a-z])")),
        # Where the last confirmed span up to each match ends.
        "ends": running(
            F.transform("found", lambda hit, i: F.when(F.get("valid", i), F.get("starts", i) + F.length(hit)).otherwise(far)),
            F.greatest,
        ),
    })
    # The latest event decides: odd numbers stand for a context word, even ones for a span far behind the one before.
    events = F.transform(
        "ends",
        lambda _, i: F.when(~F.get("valid", i), 0)
        .when(F.get("named", i), 2 * i + 1)
        .when(F.get("starts", i) - F.coalesce(F.get("ends", i - 1), far) > CONTEXT_CHARS, 2 * i)
        .otherwise(0).cast("bigint"),
    )
    scores = F.transform(
        running(events, F.greatest),
        lambda event, i: F.when(F.get("valid", i), kind.score + F.when(event % 2 == 1, CONTEXT_SCORE).otherwise(0.0)).otherwise(0.0),
    )
    return docs.withColumn("scores", scores).drop("blocks", "valid", "named", "ends")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", kinds: list[Kind] = KINDS) -> DataFrame:
    """``(id, spans)`` for every row: all personal data in its whole text.

    ``spans`` is an array of ``(start, rank, end, kind, score)`` in order of start
    and then of ``kinds``; positions count code points and ``end`` is exclusive.
    Spans of one kind don't overlap, spans of different kinds may.  Null and
    empty texts give an empty array, and repeated rows a row each.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    for rank, kind in enumerate(kinds):
        spans = F.zip_with(
            F.arrays_zip("starts", "scores"), F.col("found"),
            lambda place, hit: F.struct(
                place["starts"].alias("start"), F.lit(rank).alias("rank"), (place["starts"] + F.length(hit)).alias("end"),
                F.lit(kind.name).alias("kind"), place["scores"].alias("score"),
            ),
        )
        rows = (
            proposed(rows, F.col("text"), kind)
            .withColumn(f"spans_{rank}", F.filter(spans, lambda s: s["end"].isNotNull() & (s["score"] >= LEAST_SCORE)))
            .drop("found", "gaps", "starts", "scores")
        )
    each = [F.coalesce(F.col(f"spans_{rank}"), F.array()) for rank in range(len(kinds))]
    # A one-row generator keeps a filter on the spans from being pushed below, where it would repeat every step.
    return rows.select("id", F.inline(F.array(F.struct(F.array_sort(F.concat(*each)).alias("spans")))))


def mask_personal_data(docs: DataFrame, text_col: str = "text", kinds: list[Kind] = KINDS) -> DataFrame:
    """``docs`` with every piece of personal data in ``text_col`` replaced by its kind, such as ``[EMAIL]``.

    Kinds are masked one after the other, each in the text that the earlier
    ones left.  Null texts stay null; other columns are kept as they are.
    """
    names = docs.columns
    rows = docs.select(F.struct(*[docs[n] for n in names]).alias("row"), docs[text_col].alias("text"))
    for kind in kinds:
        masked = F.zip_with(
            F.col("gaps"), F.arrays_zip("found", "scores"),
            lambda gap, hit: F.concat(
                gap,
                F.when(hit.isNull(), "")
                .when(hit["scores"] >= LEAST_SCORE, f"[{kind.name.upper()}]")
                .otherwise(hit["found"]),
            ),
        )
        rows = (
            proposed(rows, F.col("text"), kind)
            .withColumn("text", F.coalesce(F.array_join(masked, ""), F.col("text")))
            .drop("found", "gaps", "starts", "scores")
        )
    return rows.select(*[(F.col("text") if n == text_col else F.col("row")[n]).alias(n) for n in names])
