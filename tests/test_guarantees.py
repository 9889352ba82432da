"""Results that must hold beyond the stored tables: crashes, hot ids, small groups, constant columns."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.errors import AnalysisException

from quarry.operators.components import components, with_lowest
from quarry.operators.regression import elastic_net_one_feature
from quarry.plans import heroes, movies
from quarry.storage import folder_names

RATINGS = "user_id bigint, movie_id bigint, rating int, rated_at bigint"


def test_half_written_version_is_not_read(spark, tmp_path):
    table = str(tmp_path / "latest")
    rows = [(u, 1, 3, 10) for u in range(100)]
    movies.merge_latest(spark, table, spark.createDataFrame(rows, RATINGS))
    # A merge that stopped before it was committed.
    spark.createDataFrame(rows[:1], RATINGS).write.parquet(f"{table}/version=1")
    os.remove(f"{table}/version=1/_SUCCESS")
    assert movies.current_latest(spark, table).count() == 100
    merged = movies.merge_latest(spark, table, spark.createDataFrame([(500, 1, 4, 11)], RATINGS))
    assert merged.count() == movies.current_latest(spark, table).count() == 101
    assert sorted(folder_names(spark, table)) == ["version=0", "version=1", "version=2"]


def test_version_is_never_overwritten(spark, tmp_path, monkeypatch):
    table, batch = str(tmp_path / "latest"), spark.createDataFrame([(1, 1, 3, 10)], RATINGS)
    movies.merge_latest(spark, table, batch)
    monkeypatch.setattr(movies, "_versions", lambda *_: [])  # as seen by a merge that began at the same time
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        movies.merge_latest(spark, table, batch)


def test_merges_write_only_their_batch(spark, tmp_path):
    """A compaction takes in all finished versions, and one that finishes later is still read."""
    table = str(tmp_path / "latest")
    movies.merge_latest(spark, table, spark.createDataFrame([(u, 1, 3, 10) for u in range(500)], RATINGS))
    # Version 1 is still being written while the next merges run.
    late = f"{table}/version=1"
    spark.createDataFrame([(1, 1, 5, 99), (900, 1, 5, 1)], RATINGS).write.parquet(late)
    os.rename(f"{late}/_SUCCESS", f"{late}/_later")
    for n in range(2, 7):
        merged = movies.merge_latest(spark, table, spark.createDataFrame([(2, 1, 4, 10 + n)], RATINGS), compact_every=4)
        assert spark.read.parquet(f"{table}/version={n}").count() == 1
        assert {r.user_id: r.rated_at for r in merged.collect()} == {u: 10 for u in range(500)} | {2: 10 + n}
    assert "compacted=3" in folder_names(spark, table)
    os.rename(f"{late}/_later", f"{late}/_SUCCESS")
    after = {r.user_id: r.rated_at for r in movies.current_latest(spark, table).collect()}
    assert after == {u: 10 for u in range(500)} | {1: 99, 2: 16, 900: 1}
    # A compaction that stopped before it was committed changes nothing.
    spark.createDataFrame([], RATINGS).write.parquet(f"{table}/compacted=6/rows")
    os.remove(f"{table}/compacted=6/rows/_SUCCESS")
    assert movies.current_latest(spark, table).count() == 501


def test_rows_of_a_hub_stay_spread(spark):
    hub = spark.createDataFrame([(0, i) for i in range(1, 3001)] + [(7000, 7001)], "a bigint, b bigint").repartition(6)
    found = with_lowest(hub, 3001, hot_rows=1000)
    assert {(r.a, r.low) for r in found.collect()} == {(0, 0), (7000, 7000)}
    sizes = found.where("a = 0").rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert max(sizes) < 1500
    labels = {r.id: r.component_id for r in components(hub, hot_rows=1000).collect()}
    assert labels == {i: 0 for i in range(3001)} | {7000: 7000, 7001: 7000}


def test_distinct_raters_of_small_movies(spark, tables):
    rows = [(u * 7919 + m * 104729, m, 3, 0) for m in range(20_000) for u in range(9)]
    data = tables(ratings=(rows, RATINGS))
    found = movies.distinct_raters_per_movie_approx(spark, data)
    assert found.where("est_users != 9").count() == 0


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(5.0, 1.0), (5.0, 2.0)], (2, 0.0, 5.0)),  # constant label
        ([(5.0, 1.0)], (1, 0.0, 5.0)),  # one row
        ([(5.0, 1.0), (7.0, 1.0)], (2, None, None)),  # constant feature
        ([], (0, None, None)),
    ],
)
def test_line_through_constant_columns(spark, rows, expected):
    (row,) = elastic_net_one_feature(spark.createDataFrame(rows, "label double, x double"), "label", "x").collect()
    assert tuple(row) == expected


def test_line_by_hand(spark):
    # Deviations are 1 for x and 2 for the label and the correlation is 1: slope = (1 - 0.12) / 1.03 * 2.
    (row,) = elastic_net_one_feature(spark.createDataFrame([(1.0, 0.0), (5.0, 2.0)], "label double, x double"), "label", "x").collect()
    assert math.isclose(row.slope, 0.88 / 1.03 * 2) and math.isclose(row.intercept, 3 - row.slope)


def test_movie_catalog_lines(spark, tables, tmp_path):
    lines = [
        b"12|Caf\xe9 (1999)  |01-Jan-1999||url|0|1", b'7|"Quoted"', b"8|", b"", b"9", b"n/a|x", b" 3|x", b"99999999999999999999|x", b"12|Caf\xe9 (1999)  ",
    ]
    data = tables(catalog_lines=([(bytearray(v),) for v in lines], "value binary"))
    out = str(tmp_path / "catalog")
    found = [tuple(r) for r in movies.load_movie_catalog(spark, data, out).collect()]
    assert sorted(found, key=str) == sorted([(12, "Caf\u00e9 (1999)  "), (12, "Caf\u00e9 (1999)  "), (7, '"Quoted"'), (8, None)], key=str)
    assert spark.read.parquet(f"{out}/quarantine").count() == len(lines) - len(found)


def test_connection_path(spark, tables):
    # 1 reaches 9 over 3 or 2 in two hops, and over 4 and 5 in three; nothing leads back.
    lines = ["1 3 2 4 3", "3 9", "2  9 2", "4 5", "5 9"]
    names = ['2 "Two"', '2 "A two"', '9 "Nine"']
    data = tables(hero_links=([(v,) for v in lines], "value string"), hero_names=([(v,) for v in names], "value string"))

    def path(source: int, target: int, **limits) -> list[tuple]:
        return sorted(tuple(r) for r in heroes.hero_connection_path(spark, data, source, target, **limits).collect())

    assert path(1, 9) == [(0, 1, None), (1, 2, "A two"), (2, 9, "Nine")]
    assert path(9, 1) == [] == path(1, 9, max_depth=1)
    assert path(77, 77) == [(0, 77, None)]
