"""Toxicity of whole texts: gradient-boosted trees over a few dense features, calibrated.

The features are rates per word: words of a toxic lexicon, the weight they
carry, how many stand near a second-person pronoun, capitals, exclamation and
question marks, and words disguised with digits.  The lexicon is learned from
the labels as word stems that are much more frequent in toxic texts, so it
covers every language that has labels.  Isotonic regression on rows that the
trees haven't seen turns their output into a probability.

Fitting uses at most ``FIT_ROWS`` labelled rows, chosen by a hash of their id.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import as_strings, pieces
from quarry.storage import StepTable

FIT_ROWS = 20_000
STEM = 5  # letters of a word that the lexicon looks at
LEXICON_WORDS = 2_000
LEAST_Z = 6.0  # how clearly a stem must prefer toxic texts, in standard deviations
NEAR = 3  # words between a toxic word and a second-person pronoun

SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros".split()
)
WORD = re.compile(r"\w+")
LEET = str.maketrans("013457", "oieast")


def feature_row(text: str, lexicon: dict[str, float]) -> list[float]:
    """The dense features of one text; all 0 without a word."""
    words = WORD.findall(text.lower())
    if not words:
        return [0.0] * 8
    disguised = [i for i, w in enumerate(words) if not w.isalpha() and not w.isdigit()]
    for i in disguised:
        words[i] = words[i].translate(LEET)
    stems = [w[:STEM] for w in words]
    hits = [i for i, s in enumerate(stems) if s in lexicon]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    size = len(words)
    return [
        len(hits) / size,
        sum(lexicon[stems[i]] for i in hits) / size,
        float(len({stems[i] for i in hits})),
        near / size,
        len(re.findall("[A-Z]", text)) / len(text),
        (text.count("!") + text.count("?")) / size,
        len(disguised) / size,
        math.log(size),
    ]


def features(text: Column, lexicon: dict[str, float]) -> Column:
    """``array<double>`` of the features of each whole text; null counts as empty."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pieces(batches):
            yield pa.array([feature_row(t, lexicon) for t in as_strings(batch)], pa.list_(pa.float64()))

    return F.arrow_udf(run, "array<double>")(text)


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Word stems that prefer toxic texts, with the logarithm of how much.

    A stem's share of toxic texts is compared with its share of the others by a
    two-proportion z test.  At most ``LEXICON_WORDS`` stems are returned.
    """
    n = labelled.agg(F.sum("label").alias("toxic"), F.count("*").alias("all")).first()
    toxic, other = n["toxic"] or 0, n["all"] - (n["toxic"] or 0)
    if not toxic or not other:
        return {}
    words = F.regexp_extract_all(F.lower("text"), F.lit(rf"(?U)\b\w{{1,{STEM}}}"), F.lit(0))
    found = labelled.select("label", F.explode(F.array_distinct(words)).alias("stem")).groupBy("stem").agg(
        F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("o")
    )
    share_t, share_o = F.col("t") / toxic, F.col("o") / other
    pooled = (F.col("t") + F.col("o")) / (toxic + other)
    z = (share_t - share_o) / F.sqrt(pooled * (1 - pooled) * (1 / toxic + 1 / other))
    weight = F.log(((F.col("t") + 0.5) / toxic) / ((F.col("o") + 0.5) / other))
    best = (
        found.where(pooled < 1).select("stem", z.alias("z"), weight.alias("weight"))
        .where((F.col("z") >= LEAST_Z) & (F.col("weight") >= 1)).orderBy(F.desc("z"), "stem").limit(LEXICON_WORDS)
    )
    return {r["stem"]: r["weight"] for r in best.collect()}


@dataclass
class ToxicityModel:
    """A fitted lexicon, trees and calibration; without both labels, only the share of toxic rows."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``(row, score)``: each row of ``docs`` as a struct beside its probability of being toxic."""
        rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[text_col].alias("text"))
        if self.trees is None:
            return rows.select("row", F.lit(self.share).alias("score"))
        rows = rows.select("row", array_to_vector(features(F.col("text"), self.lexicon)).alias("features"))
        judged = self.calibration.transform(tree_output(self.trees.transform(rows)))
        return judged.select("row", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias("score"))


def tree_output(judged: DataFrame) -> DataFrame:
    return judged.withColumn("raw", F.get(vector_to_array("probability"), 1)).drop("prediction", "rawPrediction", "probability")


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit the model to the texts of ``docs`` whose id has a 0 or 1 in ``labels``.

    Null labels are ignored and null texts count as empty.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
        .where(F.col("label").isin(0.0, 1.0))
        .orderBy(F.xxhash64("id"), "id")
        .limit(FIT_ROWS)
    )
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    fitted_texts, fitted_rows = StepTable(spark, "labelled"), StepTable(spark, "features")
    labelled = fitted_texts.write(texts.join(F.broadcast(chosen), "id"))
    lexicon = learn_lexicon(labelled)
    rows = fitted_rows.write(
        labelled.select("label", (F.pmod(F.xxhash64("id"), F.lit(5)) == 0).alias("held"), features(F.col("text"), lexicon).alias("f"))
        .coalesce(4)
    )
    fitted_texts.drop()
    seen = {(r["label"], r["held"]): r["count"] for r in rows.groupBy("label", "held").count().collect()}
    total = sum(seen.values())
    share = sum(n for (label, _), n in seen.items() if label == 1) / total if total else 0.0
    if len(seen) < 4:  # too few rows to fit and to calibrate
        fitted_rows.drop()
        return ToxicityModel(lexicon, None, None, share)
    vectors = rows.select("label", "held", array_to_vector("f").alias("features"))
    trees = GBTClassifier(maxIter=20, maxDepth=3, seed=7).fit(vectors.where(~F.col("held")))
    held = tree_output(trees.transform(vectors.where("held")))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label").fit(held)
    fitted_rows.drop()
    return ToxicityModel(lexicon, trees, calibration, share)
