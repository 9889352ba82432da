"""Streams reach the batch answer in any batch sizes, and resume after a stop."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from quarry.plans import heroes, movies, spend, weather, words
from quarry.streaming import jobs, results


def split_into_files(spark, src: str, dest: str, parts: int, order_by: str | None = None) -> None:
    df = spark.read.parquet(src)
    if order_by:
        df = df.orderBy(F.rand(11))
    df.repartition(parts).write.parquet(dest)


def folders(base: str, source: str, max_files: int) -> jobs.StreamFolders:
    return jobs.StreamFolders(source, None, f"{base}/result", f"{base}/checkpoint", max_files)


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_word_count_stream_resumes_without_loss(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    base = str(tmp_path / f"stream-{uuid.uuid4().hex[:6]}")
    lines = spark.read.parquet(f"{sf001}/book_lines.parquet").orderBy(F.rand(5))
    first, second = lines.randomSplit([0.5, 0.5], seed=3)
    first.repartition(3).write.parquet(f"{landing}/a")
    # Run on the first files, stop, then let more files land and resume.
    partial = jobs.word_totals(spark, folders(base, f"{landing}/a", 1))
    assert partial.count() > 0
    second.repartition(4).write.mode("append").parquet(f"{landing}/a")
    final = jobs.word_totals(spark, folders(base, f"{landing}/a", 2))
    assert as_set(final) == as_set(words.word_counts(lines, "unicode"))
    # A rerun with nothing new changes nothing.
    again = jobs.word_totals(spark, folders(base, f"{landing}/a", 2))
    assert as_set(again) == as_set(final)


def test_streams_match_batch_answers(spark, odd, tmp_path):
    cases = [
        ("purchases", jobs.customer_spend_totals, spend.customer_spend, {}),
        ("ratings", jobs.rating_value_counts, movies.rating_histogram, {}),
        ("hero_links", jobs.hero_degree_totals, heroes.hero_degrees, {}),
        ("weather_obs", jobs.station_min_tmin, weather.station_min_temperature, {}),
    ]
    for table, stream_job, batch_query, _ in cases:
        landing = str(tmp_path / f"{table}-in")
        split_into_files(spark, f"{odd}/{table}.parquet", landing, 5, order_by="shuffle")
        got = stream_job(spark, folders(str(tmp_path / f"{table}-run"), landing, 2))
        assert as_set(got) == as_set(batch_query(spark, odd)), table


def test_movie_popularity_stream_with_titles(spark, odd, tmp_path):
    landing = str(tmp_path / "ratings-in")
    split_into_files(spark, f"{odd}/ratings.parquet", landing, 4, order_by="shuffle")
    catalog = spark.read.parquet(f"{odd}/movies.parquet")
    got = jobs.movie_rating_counts(spark, folders(str(tmp_path / "pop"), landing, 1), catalog)
    assert as_set(got) == as_set(movies.movie_popularity_named(spark, odd))


def test_ratings_per_day_counts_late_rows(spark, odd, tmp_path):
    landing = str(tmp_path / "days-in")
    split_into_files(spark, f"{odd}/ratings.parquet", landing, 6, order_by="shuffle")
    got = {r.day: r.n for r in jobs.ratings_per_day(spark, folders(str(tmp_path / "days"), landing, 1)).collect()}
    expected = {
        r.day: r.n
        for r in spark.read.parquet(f"{odd}/ratings.parquet")
        .groupBy(F.to_date(F.from_unixtime("rated_at", "yyyy-MM-dd")).alias("day"))
        .count()
        .withColumnRenamed("count", "n")
        .collect()
    }
    assert got == expected
    assert sum(got.values()) == spark.read.parquet(f"{odd}/ratings.parquet").count()


STORED = {
    "customer_spend_stream": ("purchases", jobs.customer_spend_stream, spend.customer_spend),
    "rating_histogram_stream": ("ratings", jobs.rating_histogram_stream, movies.rating_histogram),
    "movie_popularity_stream": ("ratings", jobs.movie_popularity_stream, movies.movie_popularity_named),
    "hero_degrees_stream": ("hero_links", jobs.hero_degrees_stream, heroes.hero_degrees),
    "station_min_temperature_stream": ("weather_obs", jobs.station_min_temperature_stream, weather.station_min_temperature),
    "word_count_stream": ("book_lines", jobs.word_count_stream, words.word_count_unicode),
}


@pytest.mark.parametrize("name", sorted(STORED))
def test_stored_table_stream_resumes(spark, odd, tmp_path, name):
    """A second call with the same run folder reads only the new files and reaches the batch answer."""
    table, stream, batch = STORED[name]
    data, run = str(tmp_path / "data"), str(tmp_path / "run")
    spark.read.parquet(f"{odd}/movies.parquet").write.parquet(f"{data}/movies.parquet")
    first, second = spark.read.parquet(f"{odd}/{table}.parquet").randomSplit([0.5, 0.5], seed=1)
    first.write.parquet(f"{data}/{table}.parquet")
    assert as_set(stream(spark, data, run)) == as_set(batch(spark, data))
    second.write.mode("append").parquet(f"{data}/{table}.parquet")
    assert as_set(stream(spark, data, run)) == as_set(batch(spark, data))


def test_replayed_batch_counts_once(spark, tmp_path):
    data, run = str(tmp_path / "data"), tmp_path / "run"
    spark.createDataFrame([(1,), (1,), (5,)], "rated_at bigint").write.parquet(f"{data}/ratings.parquet")
    before = as_set(jobs.ratings_per_day_stream(spark, data, str(run)))
    # As after a crash between writing a batch and noting it: its commit entry is missing.
    for entry in (run / "checkpoint" / "commits").iterdir():
        if entry.name.strip(".").split(".")[0] == "0":
            entry.unlink()
    assert as_set(jobs.ratings_per_day_stream(spark, data, str(run))) == before


def test_result_is_compacted_while_the_stream_runs(spark, tmp_path, monkeypatch):
    """Readers open the last compaction and what came after it, and a crash on the way changes nothing."""
    monkeypatch.setattr(results, "COMPACT_EVERY", 3)
    landing, run = str(tmp_path / "in"), tmp_path / "run"
    lines = spark.createDataFrame([(f"w{i % 7} w{i % 3} all",) for i in range(40)], "value string")
    lines.repartition(8).write.parquet(landing)
    assert as_set(jobs.word_totals(spark, folders(str(run), landing, 1))) == as_set(words.word_counts(lines, "unicode"))
    compacted = run / "result" / "_compacted"
    last = max(int(p.name) for p in compacted.iterdir())
    assert last >= 3 and results.last_compacted(spark, str(run / "result")) == last
    opened = jobs.word_totals(spark, folders(str(run), landing, 1)).inputFiles()
    assert not [f for f in opened if "batch_id=0/" in f] and [f for f in opened if f"_compacted/{last}/" in f]
    # As after a crash during a compaction: it isn't complete, so the one before it counts.
    (compacted / str(last) / "_SUCCESS").unlink()
    more = spark.createDataFrame([("all new",)], "value string")
    more.write.mode("append").parquet(landing)
    assert as_set(jobs.word_totals(spark, folders(str(run), landing, 1))) == as_set(words.word_counts(lines.union(more), "unicode"))
