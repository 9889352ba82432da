"""Held-out accuracy on invented texts.  The insults and labels are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quarry.llm import toxicity
from tests.llm.common import empty, frame, odd_texts

CALM = "the garden was quiet and you could hear birds over old stones near water".split()
RUDE = "blorkhead snizzler grumpfish".split()
LABELS = "doc_id bigint, toxic int"


def text(toxic: bool) -> str:
    words = random.choices(CALM, k=60)
    for _ in range(4 * toxic):
        words[random.randrange(60)] = random.choice(RUDE)
    return " ".join(words)


def test_held_out_accuracy(spark):
    random.seed(9)
    toxic = [i % 4 == 0 for i in range(600)]
    docs = frame(spark, [text(t) for t in toxic]).withColumn("score", F.lit("kept")).withColumn("features", F.lit(1))
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic) if i < 400] + [(999, 1), (1, None)], LABELS)
    model = toxicity.fit(docs, labels)
    assert {"blork", "snizz", "grump"} <= set(model.lexicon)
    rows = model.score(docs).collect()
    assert sum((r.score >= 0.5) == toxic[r.row.doc_id] for r in rows if r.row.doc_id >= 400) >= 196
    assert {r.row.score for r in rows} == {"kept"}
    odd = model.score(frame(spark, odd_texts())).collect()
    assert len(odd) == len(odd_texts()) and all(0 <= r.score < 0.5 for r in odd)


def test_disguised_words_count():
    lexicon = {"blork": 2.0}
    plain, disguised = (toxicity.feature_row(f"you {w} there", lexicon) for w in ("blorkhead", "bl0rkhead"))
    assert plain[:4] == disguised[:4] == [1 / 3, 2 / 3, 1.0, 1 / 3]
    assert (plain[6], disguised[6]) == (0, 1 / 3)


def test_too_few_labels_give_the_share(spark):
    docs = frame(spark, ["a", "b", None])
    model = toxicity.fit(docs, spark.createDataFrame([(0, 1), (1, 0)], LABELS))
    assert [r.score for r in model.score(docs).collect()] == [0.5] * 3
    model = toxicity.fit(empty(spark), spark.createDataFrame([], LABELS))
    assert model.score(empty(spark)).count() == 0
