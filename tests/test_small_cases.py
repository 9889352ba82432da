"""Small hand-made inputs with answers worked out by hand.

All rows here are invented for the tests.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.plans import heroes, members, spend, weather, words

MEMBERS = "person_id bigint, name string, age int, friends int"
PEOPLE = [(0, "Ada", 13, 10), (1, "Bo", 13, 15), (2, "Cy", 19, 1), (3, "Di", 19, 2), (4, "Ed", 19, 2),
          (5, "Flo", 20, 7), (6, "Gus", 21, 9), (7, "Hal", 12, 4), (8, None, None, 3), (8, None, None, 3)]


def test_friends_by_age(spark, tables):
    d = tables(members=(PEOPLE, MEMBERS))
    trunc = {r.age: r.avg_friends for r in members.friends_by_age_truncated(spark, d).collect()}
    assert trunc[13] == 12 and trunc[19] == 1 and None not in trunc
    mean = members.friends_by_age_mean(spark, d).collect()
    assert mean[0].age is None and mean[0].friends_avg == 3.0
    by_age = {r.age: r for r in mean}
    assert by_age[13].friends_avg_2 == 12.5 and by_age[19].friends_avg_2 == 1.67


def test_member_filters(spark, tables):
    d = tables(members=(PEOPLE, MEMBERS))
    assert members.members_under_21(spark, d).count() == 7
    assert sorted(r.person_id for r in members.teen_members_sql(spark, d).collect()) == [0, 1, 2, 3, 4]
    per_age = {r.age: r.n for r in members.members_per_age(spark, d).collect()}
    assert per_age[None] == 2 and sum(per_age.values()) == len(PEOPLE)
    assert members.load_members(spark, d).count() == 9


def test_rounding_of_exact_ties(spark, tables):
    # 201 friends over 200 rows is exactly 1.005, which rounds away from zero.
    rows = [(i, "x", 30, 2 if i == 0 else 1) for i in range(200)]
    d = tables(members=(rows, MEMBERS))
    (r,) = members.friends_by_age_mean(spark, d).collect()
    assert r.friends_avg_2 == 1.01


READINGS = "station_id string, obs_date int, measure_type string, temperature float, m_flag string, q_flag string, s_flag string, obs_time string"
OBS = [("A", 19000101, "TMIN", -125.0, None, None, "E", None), ("A", 19000102, "TMIN", -40.0, None, None, "E", None),
       ("A", 19000101, "TMAX", 301.0, None, None, "E", None), ("B", 19000101, "TMIN", 0.0, None, None, "E", None),
       ("C", 19000101, "PRCP", 5.0, None, None, "E", None), ("D", 19000101, "tmin", -900.0, None, None, "E", None),
       ("D", 19000101, " TMIN", -900.0, None, None, "E", None), ("E", 19000101, "TMIN", None, None, None, "E", None),
       ("F", None, "TMAX", 10.0, None, "X", "E", None), ("G", 19000101, "TMIN", -9999.0, None, "X", "E", None)]


def test_station_temperatures(spark, tables):
    d = tables(weather_obs=(OBS, READINGS))
    lows = [(r.station_id, r.min_temp_f) for r in weather.station_min_temperature(spark, d).collect()]
    assert lows == [("G", -1767.82), ("A", 9.5), ("B", 32.0)]
    highs = [(r.station_id, r.max_temp_f) for r in weather.station_max_temperature(spark, d).collect()]
    assert highs == [("A", 86.18), ("F", 33.8)]
    rng = {r.station_id: r for r in weather.station_temperature_range(spark, d).collect()}
    assert rng["A"].spread_f == pytest.approx(76.68) and rng["B"].max_temp_f is None and rng["B"].spread_f is None


def test_conversion_order_does_not_matter(spark, odd):
    for query in (weather.station_min_temperature, weather.station_max_temperature):
        once = [tuple(r) for r in query(spark, odd).collect()]
        each = [tuple(r) for r in query(spark, odd, convert_first=True).collect()]
        assert once == each and once


def test_weather_quarantine_reasons(spark, tables, tmp_path):
    d = tables(weather_obs=(OBS, READINGS))
    out = str(tmp_path / "obs")
    valid = weather.load_weather_obs(spark, d, out)
    bad = spark.read.parquet(f"{out}/quarantine")
    assert valid.count() + bad.count() == len(OBS)
    reasons = {r.station_id: r.reason for r in bad.collect()}
    assert reasons["D"] == "unknown measure type" and reasons["E"] == "null field"
    assert reasons["F"] == "null field" and reasons["G"] == "failed quality check"


PURCHASES = "customer_id bigint, item_id bigint, amount float"


def test_customer_spend_orders(spark, tables):
    rows = [(1, 10, 1.25), (1, 11, 1.25), (2, 10, 2.75), (3, 12, 0.40), (4, 1, None), (5, 2, -3.5)]
    d = tables(purchases=(rows, PURCHASES))
    exact = [(r.customer_id, r.total) for r in spend.customer_spend(spark, d).collect()]
    assert exact == [(2, Decimal("2.75")), (1, Decimal("2.50")), (3, Decimal("0.40")), (4, Decimal("0.00")),
                     (5, Decimal("-3.50"))]
    whole = [(r.customer_id, r.total) for r in spend.customer_spend_whole(spark, d).collect()]
    assert whole[:3] == [(1, 3.0), (2, 3.0), (3, 0.0)] and whole[-1] == (5, -4.0)
    lines = [r.line for r in spend.spend_report_lines(spark, d).collect()]
    assert lines[0] == "Customer 2: 2.75" and lines[-1] == "Customer 5: -3.50"
    top = spend.top_spenders(spark, d, k=2).collect()
    assert [(r.rank, r.customer_id) for r in top] == [(1, 2), (2, 1)]


def test_word_tokenizers(spark, tables):
    text = [("The cat,  the Café",), ("",), ("don't",)]
    d = tables(book_lines=(text, "value string"))
    raw = {r.word: r.n for r in words.word_count_raw(spark, d).collect()}
    assert raw == {"": 2, "The": 1, "cat,": 1, "the": 1, "Café": 1, "don't": 1}
    uni = {r.word: r.n for r in words.word_count_unicode(spark, d).collect()}
    assert uni == {"the": 2, "cat": 1, "café": 1, "don": 1, "t": 1}
    asc = {r.word: r.n for r in words.word_count_ascii(spark, d).collect()}
    assert asc == {"the": 2, "cat": 1, "caf": 1, "don": 1, "t": 1}


def test_unicode_words_case_and_numbers(spark, tables):
    text = [("ΟΔΟΣ x²  naïve_Word",), ("Straße STRASSE",)]
    d = tables(book_lines=(text, "value string"))
    uni = {r.word: r.n for r in words.word_count_unicode(spark, d).collect()}
    assert uni == {"οδος": 1, "x²": 1, "naïve_word": 1, "straße": 1, "strasse": 1}


RATINGS = "user_id bigint, movie_id bigint, rating int, rated_at bigint"


GRAPH = ["1 2 ", "1 3", "2 1 4", "3 1 4", "4 2 3 5", "5 4", "6", "7"]
NAMES = ['1 "A"', '2 "B"', '3 "C"', '4 "D"', '5 "E"', '6 "F"', '6 "F2"']


def test_graph_small(spark, tables):
    d = tables(hero_links=([(v,) for v in GRAPH], "value string"), hero_names=([(v,) for v in NAMES], "value string"))
    deg = {r.hero_id: r.degree for r in heroes.hero_degrees(spark, d).collect()}
    assert deg == {1: 2, 2: 2, 3: 2, 4: 3, 5: 1, 6: 0, 7: 0}
    spaced = {r.hero_id: r.degree for r in heroes.hero_degrees_empty_tokens(spark, d).collect()}
    assert spaced[1] == 3 and all(spaced[h] >= deg[h] for h in deg)
    (top,) = heroes.most_popular_hero(spark, d).collect()
    assert (top.hero_id, top.name, top.degree) == (4, "D", 3)
    obscure = sorted((r.hero_id, r.name) for r in heroes.most_obscure_heroes(spark, d).collect())
    assert obscure == [(6, "F"), (6, "F2")]
    dist = {r.hero_id: r.distance for r in heroes.bfs_distances(spark, d, source=1).collect()}
    assert dist == {1: 0, 2: 1, 3: 1, 4: 2, 5: 3}

    def sep(target):
        return tuple(heroes.degrees_of_separation(spark, d, source=1, target=target).first())

    assert sep(4) == (2, 2) and sep(5) == (3, 1) and sep(6) == (None, 0) and sep(1) == (0, 0)
    prof = [(r.distance, r.vertices, r.out_edges) for r in heroes.bfs_level_profile(spark, d, source=1).orderBy("distance").collect()]
    assert prof == [(0, 1, 2), (1, 2, 4), (2, 1, 3), (3, 1, 1)]
    comp = {r.hero_id: r.component_id for r in heroes.hero_components(spark, d).collect()}
    assert comp == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 6, 7: 7}
    merged = {r.hero_id: r.neighbors for r in heroes.hero_adjacency_merged(spark, d).collect()}
    assert merged[1] == [2, 3] and merged[6] == []


def test_quoted_names(spark, tables):
    d = tables(hero_names=([('1 "A B"',), ("2 C D",), ('x "Q"',), ('5 "É" ',)], "value string"))
    got = sorted(heroes.load_hero_names(spark, d).collect(), key=lambda r: (r.hero_id is None, r.hero_id))
    assert [(r.hero_id, r.name) for r in got] == [(1, "A B"), (2, "C"), (5, "É"), (None, "Q")]


def test_points_closed_form(spark, tables):
    from quarry.operators.regression import elastic_net_one_feature

    df = spark.createDataFrame([(1.0, 0.0), (3.0, 1.0), (5.0, 2.0), (7.0, 3.0)], "label double, x double")
    (m,) = elastic_net_one_feature(df, "label", "x").collect()
    assert m.slope == pytest.approx(1.7387, abs=1e-4) and m.intercept == pytest.approx(1.3920, abs=1e-4)
    unpenalised = elastic_net_one_feature(df, "label", "x", reg=0.0).first()
    assert unpenalised.slope == pytest.approx(2.0) and unpenalised.intercept == pytest.approx(1.0)


def test_closed_form_agrees_with_mllib(spark, sf001):
    from quarry.operators.regression import elastic_net_one_feature, fit_linear_mllib, with_split

    pts = with_split(spark.read.parquet(f"{sf001}/points.parquet"), "point_id", 50)
    train = pts.where(F.col("in_train") & F.col("label").isNotNull() & F.col("x").isNotNull())
    closed = elastic_net_one_feature(train, "label", "x").first()
    model = fit_linear_mllib(train, "label", ["x"], tol=1e-10, max_iter=1000)
    assert model.coefficients[0] == pytest.approx(closed.slope, rel=1e-6)
    assert model.intercept == pytest.approx(closed.intercept, rel=1e-6, abs=1e-9)


@pytest.mark.parametrize(
    "loader, table, reasons",
    [
        ("load_ratings", "ratings", {"null rating", "rating out of range"}),
        ("load_purchases", "purchases", {"null amount"}),
        ("load_weather_obs", "weather_obs", {"null field", "unknown measure type", "failed quality check"}),
    ],
)
def test_loaders_keep_every_row(spark, odd, tmp_path, loader, table, reasons):
    from quarry.plans import movies as movie_plans

    module = {"load_ratings": movie_plans, "load_purchases": spend, "load_weather_obs": weather}[loader]
    out = str(tmp_path / table)
    valid = getattr(module, loader)(spark, odd, out)
    bad = spark.read.parquet(f"{out}/quarantine")
    assert valid.count() + bad.count() == spark.read.parquet(f"{odd}/{table}.parquet").count()
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= reasons
    assert bad.count() > 0


def test_adjacency_whitespace_edges(spark, tables):
    lines = ["  1 2\t3  ", "\t4", " 5  6 ", "7 x 8", ""]
    d = tables(hero_links=([(v,) for v in lines], "value string"))
    adjacency = [(r.hero_id, r.neighbors) for r in heroes.load_hero_adjacency(spark, d).collect()]
    assert adjacency == [(1, [2, 3]), (4, []), (5, [6]), (7, [None, 8]), (None, [])]
    deg = {r.hero_id: r.degree for r in heroes.hero_degrees(spark, d).collect()}
    assert deg == {1: 2, 4: 0, 5: 1, 7: 2}
    # Split at single spaces: a line that starts with a space has no hero id, so it gives no row;
    # a leading tab stays in the first piece, which still reads as the integer 4.
    spaced = {r.hero_id: r.degree for r in heroes.hero_degrees_empty_tokens(spark, d).collect()}
    assert spaced == {4: 0, 7: 2}
