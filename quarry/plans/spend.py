"""Shop spend: purchases loading, totals per customer and their reports.

Reads ``purchases`` (customer_id, item_id, amount).  Money is exact: each
amount is rounded half away from zero to cents as ``decimal(18,2)`` and
summed as a decimal, so totals do not depend on row order or partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import MONEY, to_money
from quarry.operators.pairs import pairs_within_groups
from quarry.operators.ranking import top_k, with_running_total
from quarry.sources.tables import read_table
from quarry.storage import run_folder, write_table


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases").select("customer_id", "item_id", "amount")


def priced(df: DataFrame) -> DataFrame:
    """Purchases with the amount as exact cents (null stays null)."""
    return df.select("customer_id", "item_id", to_money(F.col("amount")).alias("amount"))


def totals(df: DataFrame) -> DataFrame:
    """Exact total per customer; 0.00 when every amount of the customer is null."""
    return priced(df).groupBy("customer_id").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("total")
    )


def spend_order() -> list:
    """Largest total first, then customer id."""
    return [F.col("total").desc(), F.col("customer_id").asc()]


def load_purchases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid purchases (amount present, exact cents) and quarantine the rest.

    Valid rows go to ``<out_dir>/purchases`` and rows with a null amount to
    ``<out_dir>/quarantine`` with reason 'null amount'; valid plus quarantined
    rows equal the input.  Returns the valid table read back.
    """
    out_dir = out_dir or run_folder(spark, "tables", "purchases")
    raw = purchases(spark, data_dir)
    write_table(priced(raw.where(F.col("amount").isNotNull())), f"{out_dir}/purchases")
    write_table(raw.where(F.col("amount").isNull()).withColumn("reason", F.lit("null amount")), f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/purchases")


LOAD_PURCHASES_SQL = """
SELECT customer_id, item_id, CAST(round(CAST(amount AS DOUBLE), 2) AS DECIMAL(18,2)) AS amount
FROM purchases WHERE amount IS NOT NULL
"""


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spent per customer to the cent, largest first, then by id."""
    return totals(purchases(spark, data_dir)).orderBy(*spend_order())


_TOTALS_CTE = """
WITH totals AS (
  SELECT customer_id,
         CAST(coalesce(sum(CAST(round(CAST(amount AS DOUBLE), 2) AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS total
  FROM purchases GROUP BY customer_id
)
"""

CUSTOMER_SPEND_SQL = _TOTALS_CTE + "SELECT customer_id, total FROM totals ORDER BY total DESC, customer_id"


def customer_spend_whole(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact total rounded half away from zero to whole units, sorted on that value."""
    whole = totals(purchases(spark, data_dir)).select(
        "customer_id", F.round("total", 0).cast("double").alias("total")
    )
    return whole.orderBy(*spend_order())


CUSTOMER_SPEND_WHOLE_SQL = (
    _TOTALS_CTE
    + "SELECT customer_id, CAST(round(total, 0) AS DOUBLE) AS total FROM totals ORDER BY 2 DESC, customer_id"
)


def spend_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Customer <id>: <total>' per customer, two decimals, in spend order."""
    t = totals(purchases(spark, data_dir))
    line = F.concat(F.lit("Customer "), F.col("customer_id").cast("string"), F.lit(": "), F.col("total").cast("string"))
    return t.orderBy(*spend_order()).select("customer_id", line.alias("line"))


SPEND_REPORT_LINES_SQL = (
    _TOTALS_CTE
    + "SELECT customer_id, 'Customer ' || CAST(customer_id AS VARCHAR) || ': ' || CAST(total AS VARCHAR) AS line "
    + "FROM totals ORDER BY total DESC, customer_id"
)


def top_spenders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers who spent most, ranked from 1."""
    return top_k(totals(purchases(spark, data_dir)), spend_order(), k).select("rank", "customer_id", "total")


TOP_SPENDERS_SQL = (
    _TOTALS_CTE
    + "SELECT CAST(row_number() OVER (ORDER BY total DESC, customer_id) AS INTEGER) AS rank, customer_id, total "
    + "FROM totals ORDER BY total DESC, customer_id LIMIT 10"
)


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two items with a common buyer: their common buyers, confidence both ways and lift.

    A customer bought an item when any of their order lines for it has an
    amount of zero or more.  Customers with very many items are split into
    blocks, so their pairs are formed in many tasks.
    """
    bought = purchases(spark, data_dir).where(F.col("amount") >= 0).select("customer_id", "item_id").distinct()
    buyers = bought.groupBy("item_id").agg(F.count("*").alias("buyers"))
    everyone = bought.agg(F.countDistinct("customer_id").alias("customers"))
    pairs = pairs_within_groups(bought, "customer_id", "item_id", [])
    both = pairs.groupBy(F.col("item_id1").alias("item1"), F.col("item_id2").alias("item2")).agg(F.count("*").alias("customers_both"))
    counted = (
        both.join(buyers.select(F.col("item_id").alias("item1"), F.col("buyers").alias("c1")), "item1")
        .join(buyers.select(F.col("item_id").alias("item2"), F.col("buyers").alias("c2")), "item2")
        .crossJoin(F.broadcast(everyone))  # one row
    )
    together = F.col("customers_both").cast("double")
    return counted.select(
        "item1", "item2", "customers_both",
        (together / F.col("c1")).alias("confidence_1_to_2"),
        (together / F.col("c2")).alias("confidence_2_to_1"),
        (together * F.col("customers") / (F.col("c1").cast("double") * F.col("c2"))).alias("lift"),
    )


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT customer_id, item_id FROM purchases WHERE amount >= 0),
c AS (SELECT item_id, count(*) AS n FROM bought GROUP BY item_id),
both_ AS (SELECT a.item_id AS item1, b.item_id AS item2, count(*) AS n
          FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.item_id < b.item_id GROUP BY ALL)
SELECT item1, item2, p.n AS customers_both, p.n / c1.n AS confidence_1_to_2, p.n / c2.n AS confidence_2_to_1,
       CAST(p.n AS DOUBLE) * (SELECT count(DISTINCT customer_id) FROM bought) / (CAST(c1.n AS DOUBLE) * c2.n) AS lift
FROM both_ p JOIN c c1 ON c1.item_id = item1 JOIN c c2 ON c2.item_id = item2
"""


def customer_abc_analysis(spark: SparkSession, data_dir: str, share_a: float = 0.80, share_b: float = 0.95) -> DataFrame:
    """Which customers bring the first 80% of the revenue (A), the next 15% (B) and the rest (C), largest first.

    A class takes the fewest customers that reach its limit.  Customers without
    a positive total are left out.
    """
    ranked = with_running_total(totals(purchases(spark, data_dir)).where(F.col("total") > 0), spend_order(), "total")
    revenue = totals(purchases(spark, data_dir)).where(F.col("total") > 0).agg(F.sum("total")).first()[0] or Decimal(1)

    def below(share: float) -> F.Column:
        return F.col("before") < F.lit(revenue * Decimal(str(share)))

    return ranked.select(
        "rank", "customer_id", "total",
        ((F.col("before") + F.col("total")).cast("double") / float(revenue)).alias("cumulative_share"),
        F.when(below(share_a), "A").when(below(share_b), "B").otherwise("C").alias("abc_class"),
    ).orderBy("rank")


CUSTOMER_ABC_ANALYSIS_SQL = _TOTALS_CTE + """, ranked AS (
  SELECT row_number() OVER (ORDER BY total DESC, customer_id) AS rank, customer_id, total,
         sum(total) OVER (ORDER BY total DESC, customer_id ROWS UNBOUNDED PRECEDING) AS so_far, sum(total) OVER () AS revenue
  FROM totals WHERE total > 0)
SELECT rank, customer_id, total, CAST(so_far AS DOUBLE) / CAST(revenue AS DOUBLE) AS cumulative_share,
       CASE WHEN so_far - total < 0.80 * revenue THEN 'A' WHEN so_far - total < 0.95 * revenue THEN 'B' ELSE 'C' END AS abc_class
FROM ranked ORDER BY rank
"""
