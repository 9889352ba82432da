"""What came before each row of its group, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.storage import StepTable


def with_earlier(df: DataFrame, group: str, time: str, value: str, prefix: str) -> DataFrame:
    """Add ``<prefix>_n`` and ``<prefix>_mean``: the rows of the same ``group`` with a smaller ``time``, and their mean ``value``.

    Rows of the same time don't see each other.  The mean is null when nothing
    is earlier.  ``value`` is a whole number, so sums are exact.

    All rows are sorted by group and time into ranges of about the same size,
    so a group with very many rows is spread over several of them.  Each
    range counts for itself, and a group's rows then get what the ranges
    before theirs hold of it.
    """
    spark = df.sparkSession
    ranges = StepTable(spark, f"by-{group}").write(
        df.repartitionByRange(group, time).withColumn("__range", F.spark_partition_id())
    )
    # One row per group and range; a group has at most as many of them as there are ranges.
    sums = ranges.groupBy(group, "__range").agg(F.count("*").alias("__n"), F.sum(value).alias("__sum"))
    before = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        sums.select(group, "__range", F.sum("__n").over(before).alias("__n"), F.sum("__sum").over(before).alias("__sum"))
        .where(F.col("__n").isNotNull())
    )
    within = Window.partitionBy("__range", group).orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    n = F.col("__here") + F.coalesce("__n", F.lit(0))
    total = F.coalesce("__here_sum", F.lit(0)) + F.coalesce("__sum", F.lit(0))
    # Only groups that go on from one range to the next are carried: fewer than there are ranges.
    return (
        ranges.withColumns({"__here": F.count("*").over(within), "__here_sum": F.sum(value).over(within)})
        .join(F.broadcast(carried), [group, "__range"], "left")
        .select(*df.columns, n.alias(f"{prefix}_n"), F.when(n > 0, total / n).alias(f"{prefix}_mean"))
    )
