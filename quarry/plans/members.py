"""People explorer: the members table and its summaries.

Reads ``members`` (person_id, name, age, friends).  Rows with the same
person_id are copies of one person; the summaries below count rows as they
are stored, and ``load_members`` writes the de-duplicated table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import quotient_toward_zero, ratio_rounded
from quarry.sources.tables import read_table
from quarry.storage import run_folder, write_table

MEMBER_COLUMNS = ["person_id", "name", "age", "friends"]


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "members").select(*MEMBER_COLUMNS)


def dedupe_members(df: DataFrame) -> DataFrame:
    """One row per person_id.  Copies are identical, so keeping any one is exact."""
    return df.dropDuplicates(["person_id"])


def load_members(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the de-duplicated members table and return it, read back from storage.

    Running it again on its own output changes nothing.
    """
    out_dir = out_dir or run_folder(spark, "tables", "members")
    write_table(dedupe_members(members(spark, data_dir)), out_dir)
    return spark.read.parquet(out_dir).select(*MEMBER_COLUMNS)


LOAD_MEMBERS_SQL = "SELECT DISTINCT person_id, name, age, friends FROM members"


def member_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member row's name, unchanged."""
    return members(spark, data_dir).select("name")


MEMBER_NAMES_SQL = "SELECT name FROM members"


def members_under_21(spark: SparkSession, data_dir: str, below: int = 21) -> DataFrame:
    """Members younger than ``below`` (strict); a null age never qualifies."""
    return members(spark, data_dir).where(F.col("age") < below)


MEMBERS_UNDER_21_SQL = "SELECT person_id, name, age, friends FROM members WHERE age < 21"


def members_per_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member rows per age; null ages form one group."""
    return members(spark, data_dir).groupBy("age").agg(F.count("*").alias("n"))


MEMBERS_PER_AGE_SQL = "SELECT age, count(*) AS n FROM members GROUP BY age"


def members_age_plus_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's name beside age + 10."""
    return members(spark, data_dir).select("name", (F.col("age") + 10).cast("int").alias("age_plus_10"))


MEMBERS_AGE_PLUS_TEN_SQL = "SELECT name, CAST(age + 10 AS INTEGER) AS age_plus_10 FROM members"


def teen_members_sql(
    spark: SparkSession, data_dir: str, low: int = 13, high: int = 19, view: str | None = None
) -> DataFrame:
    """Members with ``low <= age <= high``, selected by SQL over a registered view.

    The table is registered as a temporary view (by default under a name of
    its own, so concurrent callers in one session never read each other's
    view) and queried with parameter markers for the bounds.  The query is
    analysed at once, so a view named here is dropped again afterwards.
    """
    name = view or f"members_{uuid.uuid4().hex}"
    members(spark, data_dir).createOrReplaceTempView(name)
    result = spark.sql(
        f"SELECT person_id, name, age, friends FROM {name} WHERE age >= :low AND age <= :high",
        args={"low": low, "high": high},
    )
    if view is None:
        spark.catalog.dropTempView(name)
    return result


TEEN_MEMBERS_SQL = "SELECT person_id, name, age, friends FROM members WHERE age BETWEEN 13 AND 19"


def friends_by_age_truncated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean friends per age, truncated toward zero, ordered by age (rows with both values only)."""
    known = members(spark, data_dir).where(F.col("age").isNotNull() & F.col("friends").isNotNull())
    sums = known.groupBy("age").agg(F.sum("friends").alias("s"), F.count("*").alias("c"))
    return sums.select("age", quotient_toward_zero(F.col("s"), F.col("c")).alias("avg_friends")).orderBy("age")


FRIENDS_BY_AGE_TRUNCATED_SQL = """
SELECT age, CAST(sum(friends) // count(*) AS BIGINT) AS avg_friends
FROM members WHERE age IS NOT NULL AND friends IS NOT NULL
GROUP BY age ORDER BY age
"""


def friends_by_age_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean friends per age, exact and rounded half away from zero to 2 decimals.

    Ordered by age with the null-age group first.  The rounding is done on the
    exact ratio sum / count, so ties round away from zero.
    """
    sums = members(spark, data_dir).groupBy("age").agg(
        F.sum("friends").alias("s"), F.count("friends").alias("c"), F.avg("friends").alias("friends_avg")
    )
    return sums.select(
        "age", "friends_avg", ratio_rounded(F.col("s"), F.col("c"), 2).alias("friends_avg_2")
    ).orderBy(F.col("age").asc_nulls_first())


FRIENDS_BY_AGE_MEAN_SQL = """
SELECT age, avg(friends) AS friends_avg,
       CAST(sign(sum(friends)) * ((abs(sum(friends)) * 200 + count(friends)) // (2 * count(friends))) AS DOUBLE) / 100
         AS friends_avg_2
FROM members GROUP BY age ORDER BY age NULLS FIRST
"""
