"""Approximate answers stay within their stated error; models beat simple baselines."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F
from quarry.plans import movies, regression, weather, words


def test_distinct_raters_within_ten_percent(spark, odd):
    est = movies.distinct_raters_per_movie_approx(spark, odd)
    true = spark.read.parquet(f"{odd}/ratings.parquet").groupBy("movie_id").agg(
        F.countDistinct("user_id").alias("true_users")
    )
    joined = est.join(true, "movie_id", "full_outer")
    assert joined.where(F.col("est_users").isNull() | F.col("true_users").isNull()).count() == 0
    assert joined.where(F.abs(F.col("est_users") - F.col("true_users")) > 0.1 * F.col("true_users")).count() == 0


def test_median_rank_rule(spark, odd):
    med = {(r.station_id, r.measure_type): r.median_temperature
           for r in weather.station_temperature_median_approx(spark, odd).collect()}
    obs = spark.read.parquet(f"{odd}/weather_obs.parquet").where(
        F.col("measure_type").isin("TMIN", "TMAX") & F.col("temperature").isNotNull()
    )
    groups = {}
    for r in obs.select("station_id", "measure_type", "temperature").collect():
        groups.setdefault((r.station_id, r.measure_type), []).append(float(r.temperature))
    assert set(med) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(values) if v == med[key]]
        assert ranks and any(abs(rank - target) <= 0.01 * n for rank in range(min(ranks), max(ranks) + 1)), key


def test_frequent_words_guarantees(spark, sf001):
    support = 0.002
    lines = words.book(spark, sf001)
    true = {r.word: r.n for r in words.word_counts(lines, "unicode").collect()}
    total = sum(true.values())
    got = {r.word: r.est_n for r in words.top_words_approx(spark, sf001, support).collect()}
    for word, n in true.items():
        if n > 2 * support * total:
            assert word in got
        if n < support * total:
            assert word not in got
    for word, est in got.items():
        assert abs(est - true[word]) <= support * total


def test_tree_beats_mean_and_counts_are_exact(spark, sf001):
    (r,) = regression.decision_tree_rmse(spark, sf001).collect()
    assert r.rmse < r.baseline_rmse
    homes = spark.read.parquet(f"{sf001}/homes.parquet").dropna()
    assert r.n_train + r.n_test == homes.count()
    preds = regression.decision_tree_predictions(spark, sf001)
    assert preds.count() == r.n_test
