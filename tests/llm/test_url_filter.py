"""Splitting, given rules and mined rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.llm import url_filter

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
SCHEMA = "page_id bigint, url string"


def judged(spark, urls: list[str | None]) -> dict[int, tuple]:
    pages = spark.createDataFrame(list(enumerate(urls)), SCHEMA)
    return {r.id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, RULES).collect()}


def test_longest_given_rule_decides(spark):
    found = judged(spark, [
        None, "", "no scheme.com/en/", "HTTP://A.Example.COM/en/x?y=/z", "https://www.example.com/en/1#top", "http://example.com/de/",
        "http://notexample.com/en/", "http://x.com", "http://one.com/a://two.org/b", "http://x.org/É?q",
    ])
    assert found == {
        0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("", "", None, "allow"),
        3: ("a.example.com", "/en/x", "example.com/en/", "block"), 4: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        5: ("example.com", "/de/", "com/", "allow"), 6: ("notexample.com", "/en/", "com/", "allow"),
        7: ("x.com", "", None, "allow"), 8: ("one.com", "/a://two.org/b", "com/", "allow"), 9: ("x.org", "/É", None, "allow"),
    }


def test_mined_rules_carry_verdicts_to_other_domains(spark):
    labelled = [f"http://pills.example.com/en/{i}" for i in range(40)] + [f"http://news.shop.com/fr/{i}" for i in range(40)]
    others = ["http://pills.example.org/en/7", "http://news.example.org/fr/7", "http://new.example.org/en/7"]
    found = judged(spark, labelled + others)
    assert [found[80 + i][2:] for i in range(3)] == [(None, "block"), (None, "allow"), (None, "allow")]


def test_one_sided_examples_judge_no_other_url(spark):
    """All labelled URLs of .net are blocked ones, which says nothing of its other folders."""
    rules = {"com/": "allow", "shop.com/en/": "block", "net/es/": "block"}
    labelled = [f"http://www.{site}.net/es/{i}" for site in ("shop", "news") for i in range(20)]
    labelled += [f"http://www.{site}.com/en/{i}" for site in ("shop", "news") for i in range(20)]
    pages = spark.createDataFrame(list(enumerate([*labelled, "http://www.news.net/en/1", "http://www.news.net/de/1"])), SCHEMA)
    found = {r.id: r.verdict for r in url_filter.judge_urls(pages, rules).collect()}
    assert [found[i] for i in (0, 20, 40, 60, 80, 81)] == ["block", "block", "block", "allow", "allow", "allow"]


def test_rules_that_a_shorter_one_covers_are_pruned(spark):
    tokens = [["folder=en", "site=pills", "top=com"]] * 20 + [["folder=fr", "site=news", "top=com"]] * 20
    labelled = spark.createDataFrame([(t, "block" if "site=pills" in t else "allow") for t in tokens], "tokens array<string>, verdict string")
    mined = {(tuple(r.tokens), r.verdict) for r in url_filter.mine_rules(labelled, 0.01, 0.9).collect()}
    assert mined == {
        (("folder=en", "site=pills"), "block"), (("site=pills", "top=com"), "block"),
        (("folder=fr", "site=news"), "allow"), (("site=news", "top=com"), "allow"),
    }


def test_empty_table_and_clashing_columns(spark):
    pages = spark.createDataFrame([], SCHEMA).withColumn("host", F.lit(1)).withColumn("tokens", F.lit(2))
    assert url_filter.judge_urls(pages, RULES).count() == 0
