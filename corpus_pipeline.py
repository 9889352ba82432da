"""Prepare the documents table for training a language model.

``run`` takes the stages in order.  Each writes its result as a Parquet table
under ``spark.checkpoint.dir``, which the next one reads: a lost executor costs
at most the stage that is running, and every stage works on all that the one
before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, decontaminate, personal_data, simhash, toxicity
from quarry.llm.queries import tokenizer_file
from quarry.sources.tables import read_table
from quarry.storage import StepTable


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that are more likely acceptable than toxic."""
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"))
    return model.score(docs).where(F.col("score") < 0.5).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    groups = simhash.near_duplicates(docs, shingle_words=3, max_bits=2)
    kept = groups.where(F.col("id") == F.col("component_id")).select(F.col("id").alias("doc_id"))
    return docs.join(kept, "doc_id", "left_semi")


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents without a benchmark item."""
    return decontaminate.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mask_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in every text by its kind, and update ``n_chars``."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("bigint"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``(doc_id, lang, source, n_tokens, token_ids)`` of every document."""
    model = bpe.load_model(spark, tokenizer_file("word_bpe_49k.json"))
    encoded = docs.select("doc_id", "lang", "source", bpe.encode(F.col("text"), model).alias("token_ids"))
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("personal_data", mask_private),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the encoded documents."""
    steps = StepTable(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = steps.write(stage(spark, docs, data_dir))
        if number:
            steps.drop_older()
    return docs
