"""Small inputs that every text operator must handle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string"


def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, non-ASCII letters, a long run without spaces, and copies."""
    return [None, "", " \t\n", "a", "Ünïcode words — 漢字 and 🙂 signs", "x" * 5000, "same text here", "same text here"]


def frame(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """A documents table with ids from 0, in several partitions."""
    return spark.createDataFrame(list(enumerate(texts)), SCHEMA).repartition(3)


def empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
