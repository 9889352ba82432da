"""Spans against Python's regular expressions, validators and masking.  All personal data here is made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from quarry.llm import personal_data
from tests.llm.common import empty, frame, odd_texts

PARTS = [
    "1", "25", "256", "0", ".", "-", " ", "+", "@", "a", "b.c", "@x.y", "%", "é", "🙂", "(", ")", "\n", "a@b.c", "1.2.3.4",
    "4111111111111111", "4111 1111 1111 1111", "+1 (663) 555-6869",
]


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(number))) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
}


def plain_spans(text: str | None) -> list[tuple[int, int, str]]:
    found = [
        (m.start(), rank, m.end(), kind)
        for rank, (kind, (pattern, valid)) in enumerate(PLAIN.items())
        for m in re.finditer(pattern, text or "") if valid(m.group())
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def spans(docs) -> dict[int, list[tuple[int, int, str]]]:
    return {r.id: [(s.start, s.end, s.kind) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}


def test_spans_equal_plain_regular_expressions(spark):
    random.seed(5)
    texts = odd_texts() + ["".join(random.choices(PARTS, k=random.randint(0, 12))) for _ in range(1500)]
    for doc, found in spans(frame(spark, texts)).items():
        assert [s for s in found if s[2] in PLAIN] == plain_spans(texts[doc]), texts[doc]


def test_kinds_that_need_a_checksum_or_a_context_word(spark):
    key = "ede43f42c939b6405768150e0411590525cf889e"
    texts = [
        "GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32", f"token = {key}", f"commit {key}",
        "ssn 123-45-6789", "code 123-45-6789",
    ]
    kinds = {doc: [s[2] for s in found] for doc, found in spans(frame(spark, texts)).items()}
    assert kinds == {0: ["iban"], 1: [], 2: ["secret"], 3: [], 4: ["national_id"], 5: []}


def test_account_numbers_in_running_text(spark):
    texts = [
        "IBAN DE89370400440532013000 BIC COBADEFFXXX", "DE89 3704 0044 0532 0130 00 I will pay", "NO93 8601 1117 947 12 NOK",
        "DE89 3704 0044 0532 0130 0", "DE8937040044053201300077", "ZZ89370400440532013000",
    ]
    found = {doc: [(s[2], texts[doc][s[0] : s[1]]) for s in items if s[2] == "iban"] for doc, items in spans(frame(spark, texts)).items()}
    assert found == {
        0: [("iban", "DE89370400440532013000")], 1: [("iban", "DE89 3704 0044 0532 0130 00")], 2: [("iban", "NO93 8601 1117 947")],
        3: [], 4: [], 5: [],
    }


def test_keys_and_passwords(spark):
    """Also in capitals and with known prefixes; a word that only contains a context word doesn't count."""
    key = "EDE43F42C939B6405768150E0411590525CF889E"
    texts = [
        f"api_key={key}", f"tokenizer at commit {key.lower()}", "AKIA" + "Q7" * 8, f"ghp_{'a1' * 18} is mine",
        "password: hunter2!", "Password: required for all", 'pwd = "s3cret-words" and more', "AKIA is short",
    ]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(frame(spark, texts)).collect()}
    assert masked == {
        0: "api_key=[SECRET]", 1: texts[1], 2: "[ACCESS_KEY]", 3: "[ACCESS_KEY] is mine",
        4: "password: [PASSWORD]", 5: texts[5], 6: 'pwd = "[PASSWORD]" and more', 7: texts[7],
    }


def test_one_context_word_serves_a_list(spark):
    keys = [f"{i:x}" * 40 for i in range(1, 6)]
    numbers = [f"{i}23-45-6789" for i in range(1, 8)]
    far = " and so on" * 5
    texts = [
        "SSN 123-45-6789, 987-65-4321", f"🙂 tokens: {', '.join(keys)}", f"ssn {', '.join(numbers)}{far} {numbers[0]}",
        f"{', '.join(numbers)}", f"{keys[0]}, token {keys[1]}", f"card no 12: 4111111111111111{far}",
    ]
    docs = frame(spark, texts)
    found = {doc: [s[2] for s in items] for doc, items in spans(docs).items()}
    assert found == {0: ["national_id"] * 2, 1: ["secret"] * 5, 2: ["national_id"] * 7, 3: [], 4: ["secret"], 5: ["card"]}
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[0] == "SSN [NATIONAL_ID], [NATIONAL_ID]"
    assert masked[1] == "🙂 tokens: " + ", ".join(["[SECRET]"] * 5)
    assert masked[2] == "ssn " + ", ".join(["[NATIONAL_ID]"] * 7) + f"{far} {numbers[0]}"
    score = personal_data.find_personal_data(docs).where("id = 5").first().spans[0].score
    assert round(score, 3) == 1.0  # the number before it doesn't hide the word "card"


def test_long_texts(spark):
    texts = ["a@b.cc " * 3000, "1" * 200_000, "a" * 200_000 + "@", "a@b" + ".c" * 50_000]
    found = spans(frame(spark, texts))
    assert {doc: len(s) for doc, s in found.items()} == {0: 3000, 1: 0, 2: 0, 3: 1}
    assert found[0][-1] == (7 * 2999, 7 * 2999 + 6, "email")


def test_masking_keeps_other_columns(spark):
    docs = frame(spark, [None, "", "write to a@b.cc, or call +1 (663) 555-6869!"])
    # Columns named like the operator's own.
    docs = docs.withColumn("row", F.lit(1)).withColumn("found", F.lit("x")).withColumn("gaps", F.lit(None).cast("int"))
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert {r.doc_id: r.text for r in masked.collect()} == {0: None, 1: "", 2: "write to [EMAIL], or call [PHONE]!"}


def test_empty_table(spark):
    assert personal_data.find_personal_data(empty(spark)).count() == 0
    assert personal_data.mask_personal_data(empty(spark)).count() == 0
