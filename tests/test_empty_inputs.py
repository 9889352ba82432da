"""Every analysis runs on empty tables and returns an empty (or neutral) result."""

from __future__ import annotations

import pytest

from quarry.plans import heroes, members, movies, regression, words

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating int, rated_at bigint",
    "movies": "movie_id bigint, title string, release_date string, url string, genres array<string>",
    "members": "person_id bigint, name string, age int, friends int",
    "weather_obs": "station_id string, obs_date int, measure_type string, temperature float, m_flag string, "
    "q_flag string, s_flag string, obs_time string",
    "purchases": "customer_id bigint, item_id bigint, amount float",
    "book_lines": "value string",
    "hero_links": "value string",
    "hero_names": "value string",
    "points": "point_id bigint, label double, x double",
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, ddl in SCHEMAS.items():
        spark.createDataFrame([], ddl).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_empty_graph_search(spark, empty_dir):
    assert [tuple(r) for r in heroes.bfs_distances(spark, empty_dir, source=7).collect()] == [(7, 0)]
    assert tuple(heroes.degrees_of_separation(spark, empty_dir, source=7, target=8).first()) == (None, 0)
    assert [tuple(r) for r in heroes.bfs_level_profile(spark, empty_dir, source=7).collect()] == [(0, 1, 0)]


def test_empty_regression(spark, empty_dir):
    (fit,) = regression.linear_regression_fit(spark, empty_dir).collect()
    assert fit.n_train == 0 and fit.slope is None
    (err,) = regression.linear_regression_rmse(spark, empty_dir).collect()
    assert err.n_test == 0 and err.rmse is None
