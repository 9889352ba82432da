"""Segments, history of very active users and link suggestions, against plain Python."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
from quarry.operators.history import with_earlier
from quarry.operators.segments import with_segment
from quarry.plans import viewers

RATINGS = "user_id bigint, movie_id bigint, rating int, rated_at bigint"


def distance(a, b) -> float:
    return sum((x - y) ** 2 for x, y in zip(a, b))


def test_viewers_are_in_the_nearest_segment(spark, sf001, tmp_path):
    segments = {r.user_id: r.segment for r in viewers.viewer_segments(spark, sf001, out_dir=str(tmp_path / "s")).collect()}
    profiles = {r.user_id: r.profile for r in viewers.genre_profiles(spark, sf001)[0].collect()}
    assert segments.keys() == profiles.keys() and set(segments.values()) == set(range(1, 9))
    assert all(sum(p) == pytest.approx(1) for p in profiles.values())
    described: dict[int, list] = {}
    for r in spark.read.parquet(str(tmp_path / "s" / "segments")).orderBy("segment", "genre").collect():
        described.setdefault(r.segment, []).append(r.share)
    for segment, centre in described.items():
        members = [profiles[u] for u, s in segments.items() if s == segment]
        assert centre == pytest.approx([sum(column) / len(members) for column in zip(*members)])
    nearest = sum(
        distance(p, described[segments[u]]) <= min(distance(p, c) for c in described.values()) + 1e-12 for u, p in profiles.items()
    )
    assert nearest >= 0.95 * len(profiles)


def test_profiles_are_made_in_tasks_of_bounded_size(spark, sf001, monkeypatch):
    monkeypatch.setattr(viewers, "TASK_RATINGS", 1000)
    n_ratings = viewers.valid_ratings(viewers.ratings(spark, sf001)).count()
    assert viewers.genre_profiles(spark, sf001)[0].rdd.getNumPartitions() >= n_ratings / 1000


@pytest.mark.parametrize("different", [0, 1, 3, 8])
def test_few_different_profiles(spark, different):
    rows = [(i, [float(i % different), 1.0]) for i in range(5 * different)]
    found = with_segment(spark.createDataFrame(rows, "id int, profile array<double>"), "profile", 8).collect()
    assert {r.segment for r in found} == set(range(1, different + 1))
    assert len({(r.profile[0], r.segment) for r in found}) == different


def test_history_of_a_group_that_fills_several_ranges(spark):
    rnd = random.Random(5)
    rows = [(1 if rnd.random() < 0.7 else rnd.randrange(30), rnd.randrange(400), rnd.randint(1, 5)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "who int, time int, value int").repartition(4)
    found = Counter(tuple(r) for r in with_earlier(df, "who", "time", "value", "past").collect())
    expected: Counter = Counter()
    for who, time, value in rows:
        past = [v for w, t, v in rows if w == who and t < time]
        expected[who, time, value, len(past), sum(past) / len(past) if past else None] += 1
    assert found == expected
