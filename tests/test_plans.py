"""Physical plans: filters reach the scan, columns are pruned, no Cartesian
products, no row-at-a-time Python, and top-k never sorts everything."""

from __future__ import annotations

import re
from quarry.plans import movies, spend, weather, words


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_station_filters_reach_the_scan(spark, sf001):
    plan = plan_of(weather.station_min_temperature(spark, sf001))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "EqualTo(measure_type,TMIN)" in pushed and "IsNotNull(temperature)" in pushed
    assert "ReadSchema: struct<station_id:string,measure_type:string,temperature:float>" in plan


def test_spend_reads_two_columns(spark, sf001):
    plan = plan_of(spend.customer_spend(spark, sf001))
    assert "ReadSchema: struct<customer_id:bigint,amount:float>" in plan


def test_top_k_is_not_a_full_sort(spark, sf001):
    plan = plan_of(spend.top_spenders(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    plan = plan_of(movies.most_rated_movies(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_word_counts_stay_in_the_jvm(spark, sf001):
    for df in (words.word_count_unicode(spark, sf001), words.word_count_raw(spark, sf001)):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "HashAggregate" in plan


def test_partial_aggregation_before_shuffle(spark, sf001):
    plan = plan_of(movies.rating_histogram(spark, sf001))
    assert plan.count("HashAggregate") >= 2
