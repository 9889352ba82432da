"""Segments of similar profiles by k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.storage import StepTable

TASK_ROWS = 250_000
STARTS = [("k-means||", 1), ("random", 1), ("random", 2), ("random", 3), ("random", 4)]


def with_segment(rows: DataFrame, profile: str, k: int) -> DataFrame:
    """Add ``segment``, from 1 to ``k``, by k-means over all rows' ``profile`` (an array of numbers).

    Equal profiles are fitted once, with their number as weight.  Each further
    start is tried only while some segment is empty.  With fewer than ``k``
    different profiles there are as many segments as profiles.
    """
    if k < 1:
        raise ValueError("k must be positive")
    # Equal profiles meet in one of many tasks, so that none holds many different ones.
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // TASK_ROWS))
    dealt = rows.select(profile, F.xxhash64(profile).alias("hash")).repartition(tasks, "hash")
    points = dealt.groupBy("hash", profile).agg(F.count("*").cast("double").alias("weight"))
    points = StepTable(rows.sparkSession, "profiles").write(points).select(array_to_vector(profile).alias("point"), "weight")
    k = min(k, points.count())
    if k < 2:
        return rows.withColumn("segment", F.lit(1))
    for start, seed in STARTS:
        means = KMeans(k=k, featuresCol="point", predictionCol="found", weightCol="weight", initMode=start, seed=seed, maxIter=100)
        model = means.fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            break
    found = model.transform(rows.withColumn("point", array_to_vector(profile)))
    return found.select(*rows.columns, (F.col("found") + 1).alias("segment"))
