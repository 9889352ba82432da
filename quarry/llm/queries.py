"""Every text operator applied to the whole stored tables.

The queries hand whole tables to the operators and reduce the operators' real
outputs (token ids, spans, texts) to the digests and counts that are stored.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    alignment, bpe, byte_repeats, decontaminate, language, language_model, personal_data, quality, repeats, simhash, toxicity,
    url_filter,
)
from quarry.llm.texts import fold_of
from quarry.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def token_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document.

    A null or empty text has no tokens: count 0 and the digests of the empty text.
    """
    model = bpe.load_model(spark, vocabulary or tokenizer_file("word_bpe_49k.json"))
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", bpe.encode_and_decode(F.col("text"), model).alias("tokens")
    )
    return encoded.select(
        "doc_id",
        F.size("tokens.ids").cast("bigint").alias("n_tokens"),
        sha256(F.array_join("tokens.ids", " ")).alias("ids_sha256"),
        sha256(F.col("tokens.decoded")).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest document it is a near copy of, itself included."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document.

    ``base_sha256`` covers emails, IP addresses, card and phone numbers;
    ``spans`` lists these and all other kinds as kind:start:end.
    """
    base = ["email", "ip", "card", "phone"]
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        F.col("id").alias("doc_id"),
        *[F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("bigint").alias(f"n_{k}") for k in base],
        sha256(listed(F.filter("spans", lambda s: s["kind"].isin(base)))).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, small edits included, with the item and its edit distance."""
    found = decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


# Which parts of the web the crawl may use: host/path of a rule -> its verdict.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, with the given rule that decided, if one did."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is good enough to keep.

    ``base_failed`` marks texts of fewer than 50 words and texts of which more than half repeats.
    """
    counted = quality.measures(read_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & quality.verdict()).alias("kept"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a reader would call each document toxic.

    The model learns from labelled documents outside the held-out fifth.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return (
        model.score(docs.select("doc_id", "text"))
        .select("row.doc_id", "score")
        .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    model = spark.sparkContext.broadcast(language.fit(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a language model of the documents outside the held-out seventh."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold_of(F.col("doc_id"), 7) == 2
    model = language_model.fit(docs.where(~held_out))
    return language_model.score(docs, model).select(
        F.col("id").alias("doc_id"), fold_of(F.col("id"), 7).eqNullSafe(2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score",
    )


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the words in passages of 35 words or more that the corpus repeats."""
    left = repeats.remove_repeats(read_table(spark, data_dir, "documents"), window=35)
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", sha256(F.col("kept")).alias("kept_sha256"))


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the bytes in strings of 400 bytes or more that the corpus repeats."""
    left = byte_repeats.remove_repeated_bytes(read_table(spark, data_dir, "documents"), window=400)
    return left.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def tokenizer_alignment(spark: SparkSession, data_dir: str, byte_bpe: str | None = None, piece_bpe: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies align in every document, with the digest of the aligned groups."""
    aligner = alignment.load_aligner(
        spark, byte_bpe or tokenizer_file("byte_bpe_50k.json"), piece_bpe or tokenizer_file("piece_bpe_32k.model")
    )
    found = alignment.align_corpus(read_table(spark, data_dir, "documents"), aligner, summary=sha256)
    return found.withColumnsRenamed({"id": "doc_id", "groups": "groups_sha256"})
