"""Held-out accuracy on invented languages, and trigram keys."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quarry.llm import language
from tests.llm.common import empty, frame, odd_texts

SYLLABLES = {"aa": "ka ne to ri sho mu", "bb": "über schl ung ach ein", "cc": "ção ndo mente que os"}


def text_of(lang: str, words: int) -> str:
    return " ".join("".join(random.choices(SYLLABLES[lang].split(), k=random.randint(1, 3))) for _ in range(words))


def test_held_out_accuracy(spark):
    random.seed(3)
    rows = [(lang, text_of(lang, 40)) for lang in SYLLABLES for _ in range(30)] + [(None, "ka ne to"), ("aa", None)]
    model = language.fit(spark.createDataFrame(rows, "lang string, text string").repartition(4))
    expected = [lang for lang in SYLLABLES for _ in range(50)]
    docs = frame(spark, [text_of(lang, 8) for lang in expected])
    shipped = spark.sparkContext.broadcast(model)
    found = docs.select("doc_id", language.identify(F.col("text"), shipped).alias("l")).collect()
    assert sum(r.l.lang == expected[r.doc_id] for r in found) >= 148
    assert all(0 <= r.l.score <= 1 for r in found)
    odd = {r.doc_id: r.l for r in frame(spark, odd_texts()).select("doc_id", language.identify(F.col("text"), shipped).alias("l")).collect()}
    assert [odd[i].lang for i in range(3)] == ["und"] * 3
    assert all(odd[i].lang in SYLLABLES for i in range(3, len(odd)))


def test_no_training_text(spark):
    model = language.fit(empty(spark).withColumn("lang", F.lit("aa")))
    assert model.languages == []
    found = frame(spark, ["some text"]).select(language.identify(F.col("text"), spark.sparkContext.broadcast(model)).alias("l"))
    assert found.first().l.lang == "und"


def test_trigrams_stay_within_their_text():
    keys, owner = language.trigrams(["Ab", "", "7", "c"])
    assert owner.tolist() == [0, 0, 3]
    back = ["".join(chr(int(k) >> s & 0x1FFFFF) for s in (42, 21, 0)) for k in keys]
    assert back == [" ab", "ab ", " c "]
