"""Judge URLs by given rules, and by association rules mined from the URLs they judge.

A given rule names a host and a path prefix.  URLs that such a rule judges are
the labelled examples.  FP-growth finds the combinations of URL tokens that go
with one verdict; rules below the least support or confidence are pruned, and
so are rules that a shorter one already covers.  The rest form an inverted
index: each rule is listed under one of its tokens, and a URL looks up only the
rules listed under its own tokens.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.skew import join_spread

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` and for null."""
    pattern = "://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, LETTERS, LETTERS.lower()), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules ``host/path`` that fits a URL, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # the last and longest one that fits wins
        rule_host, _, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(f"/{rest}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """What a URL is made of, at most five tokens: top domain, domain, site, first folder and file type.

    The bound keeps the number of frequent combinations below 32 / support.
    """
    labels, segments = F.reverse(F.split(host, r"\.")), F.split(path, "/")
    parts = {
        "top": F.get(labels, 0),
        "domain": F.get(labels, 1),
        "site": F.get(labels, 2),
        "folder": F.when(F.size(segments) > 2, F.get(segments, 1)),
        "type": F.regexp_extract(path, r"\.([A-Za-z0-9]+)$", 1),
    }
    return F.array_compact(F.array(*[F.when(part != "", F.concat(F.lit(f"{name}="), part)) for name, part in parts.items()]))


def mine_rules(labelled: DataFrame, support: float, confidence: float) -> DataFrame:
    """``(token, tokens, verdict, confidence)``: combinations of a site with other tokens that imply a verdict.

    Rules without a site are left out: they would judge sites that no label
    speaks of.  ``labelled`` has ``tokens`` and ``verdict``.  ``token`` is the one under which a rule is listed.
    """
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit("verdict="), "verdict")).alias("items"))
    mined = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets).associationRules
    rules = mined.where(
        F.get("consequent", 0).startswith("verdict=")
        & (F.size("antecedent") >= 2)
        & F.exists("antecedent", lambda token: token.startswith("site="))
    ).select(
        F.array_sort("antecedent").alias("tokens"),
        F.replace(F.get("consequent", 0), F.lit("verdict=")).alias("verdict"),
        "confidence",
    )
    shorter = rules.select(F.col("tokens").alias("fewer"), F.col("verdict").alias("same"), F.get("tokens", 0).alias("first"))
    covered = (
        (F.array_contains("tokens", F.col("first")))
        & (F.col("verdict") == F.col("same"))
        & (F.size("fewer") < F.size("tokens"))
        & (F.size(F.array_except("fewer", "tokens")) == 0)
    )
    listed = rules.withColumn("token", F.explode("tokens"))
    redundant = listed.join(shorter, (F.col("token") == F.col("first")) & covered, "left_semi").select("tokens", "verdict")
    return rules.join(redundant, ["tokens", "verdict"], "left_anti").withColumn("token", F.element_at("tokens", -1))


def two_sided(labelled: DataFrame) -> DataFrame:
    """The labelled URLs of top domains that have examples of more than one verdict.

    Where the given rules only block, or only allow, every combination of tokens
    seems to imply that verdict, and the examples say nothing of other URLs.
    """
    top = F.element_at(F.filter("tokens", lambda token: token.startswith("top=")), 1)
    labelled = labelled.withColumn("top", F.when(F.exists("tokens", lambda token: token.startswith("top=")), top))
    counts = labelled.groupBy("top").agg(F.count("*").alias("n"), F.min("verdict").alias("least"), F.max("verdict").alias("most"))
    mixed = counts.where(F.col("least") != F.col("most")).select("top", "n")
    return join_spread(labelled, mixed, ["top"], "n", labelled.count()).select("tokens", "verdict")


def judge_urls(
    pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url",
    support: float = 0.0005, confidence: float = 0.95, default: str = "allow",
) -> DataFrame:
    """``(id, host, path, rule, verdict)`` for every row of ``pages``.

    ``rules`` maps ``host/path`` to a verdict; it holds for the host and its
    subdomains, and the longest rule that fits decides.  Other URLs get the
    verdict of the most confident mined rule, or ``default``.  Rules are mined
    only from top domains with examples of both verdicts.  Null and malformed
    URLs have an empty host and path.
    """
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    host, path = split_url(F.col("url"))
    urls = urls.select("id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    given = F.try_element_at(F.create_map(*[F.lit(x) for rule in rules.items() for x in rule]), F.col("rule"))
    urls = urls.withColumn("given", given).withColumn("tokens", F.array_sort(url_tokens(F.col("host"), F.col("path"))))

    labelled = urls.where(F.col("given").isNotNull()).select("tokens", F.col("given").alias("verdict"))
    mined = mine_rules(two_sided(labelled), support, confidence)
    # Many URLs share their tokens, so each combination is judged once.
    combinations = urls.where(F.col("given").isNull()).select("tokens").distinct()
    judged = (
        combinations.withColumn("token", F.explode("tokens"))
        .join(mined.withColumnRenamed("tokens", "needed"), "token")
        .where(F.size(F.array_except("needed", "tokens")) == 0)
        .groupBy("tokens")
        .agg(F.max_by("verdict", F.struct("confidence", F.size("needed"), "verdict")).alias("mined"))
    )
    return urls.join(judged, "tokens", "left").select(
        "id", "host", "path", "rule", F.coalesce("given", "mined", F.lit(default)).alias("verdict")
    )
