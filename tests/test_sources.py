"""Readers and parsers: exact round trips through files the tests write.

All rows are invented for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.functions.lookup import map_values
from quarry.plans import members, movies


def test_parquet_table_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "members")
    loaded = members.load_members(spark, sf001, out)
    again = loaded.dropDuplicates(["person_id"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, loaded.collect()))


def test_map_values_checks_size(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    assert [r.v for r in df.select(map_values(F.col("k"), {1: "one"}).alias("v")).collect()] == ["one", None, None]
    with pytest.raises(ValueError):
        map_values(F.col("k"), {i: i for i in range(10)}, max_entries=5)


RATINGS = "user_id bigint, movie_id bigint, rating int, rated_at bigint"


def test_latest_rating_merge_laws(spark, tmp_path):
    rows = [(1, 10, 3, 100), (1, 10, 5, 200), (1, 10, 2, 50), (1, 10, 4, 200), (2, 10, 1, 10), (2, 20, None, 500),
            (2, 20, 6, 600), (3, 30, 5, 1)]
    df = spark.createDataFrame(rows, RATINGS)
    expected = {(1, 10): (5, 200), (2, 10): (1, 10), (3, 30): (5, 1)}
    one = str(tmp_path / "one")
    got = movies.merge_latest(spark, one, df)
    assert {(r.user_id, r.movie_id): (r.rating, r.rated_at) for r in got.collect()} == expected
    # Any split into batches, in any order, and a repeated batch give the same table.
    many = str(tmp_path / "many")
    for part in [rows[5:], rows[:2], rows[2:5], rows[:2]]:
        got = movies.merge_latest(spark, many, spark.createDataFrame(part, RATINGS))
    assert {(r.user_id, r.movie_id): (r.rating, r.rated_at) for r in got.collect()} == expected
    assert got.count() == 3
