"""Streaming sources and the keyed result table.

The result table is a folder of ``batch_id=<n>`` parts.  Micro-batch ``n``
writes the rows whose aggregate changed in that batch and replaces the part
``batch_id=<n>`` if it already exists, so a batch that is replayed after a
failure rewrites the same rows instead of adding them twice.  Reading the
table keeps, per key, the row of the newest batch.

Every ``COMPACT_EVERY`` batches, the current rows of all finished batches are
written to ``_compacted/<n>``, where ``n`` is the last batch in them.  Readers
take the newest complete one and the batches after it, so the cost of reading
doesn't grow with the age of the stream.  Finished batches are never replayed,
and nothing is removed, so this is safe beside readers and after a crash.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.storage import folder_names, is_committed

COMPACT_EVERY = 20


def stream_source(
    spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over the Parquet files in ``folder`` (optionally matching ``glob``).

    The schema is taken from the files already there, so the stream does not
    rely on schema inference at run time.
    """
    reader = spark.read
    stream = spark.readStream
    if glob:
        reader = reader.option("pathGlobFilter", glob)
        stream = stream.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return stream.schema(reader.parquet(folder).schema).parquet(folder)


def run_until_caught_up(
    aggregated: DataFrame,
    result_dir: str,
    checkpoint_dir: str,
    keys: Sequence[str],
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Process every file available now, in as many micro-batches as the source allows, then stop.

    ``finish`` may enrich the changed rows of each batch (a lookup join, for
    example) before they are written.  ``keys`` are the result's key columns.
    """

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        compact(changed.sparkSession, result_dir, keys, batch_id)
        rows = finish(changed) if finish else changed
        rows.write.mode("overwrite").parquet(f"{result_dir}/batch_id={batch_id}")

    query = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def last_compacted(spark: SparkSession, result_dir: str) -> int:
    """The last batch in the newest complete compaction; -1 without one."""
    numbers = sorted(map(int, folder_names(spark, f"{result_dir}/_compacted")), reverse=True)
    return next((n for n in numbers if is_committed(spark, f"{result_dir}/_compacted/{n}")), -1)


def compact(spark: SparkSession, result_dir: str, keys: Sequence[str], batch_id: int) -> None:
    """Compact the batches before ``batch_id``, all of them finished, if enough have come since the last time."""
    if batch_id - 1 - last_compacted(spark, result_dir) >= COMPACT_EVERY:
        rows = newest_rows(spark, result_dir, keys, before=batch_id)
        if rows is not None:
            rows.write.mode("overwrite").parquet(f"{result_dir}/_compacted/{batch_id - 1}")


def newest_rows(spark: SparkSession, result_dir: str, keys: Sequence[str], before: int | None = None) -> DataFrame | None:
    """For every key, the row written by the newest complete batch (before a given one); None without batches."""
    last = last_compacted(spark, result_dir)
    parts = [spark.read.parquet(f"{result_dir}/_compacted/{last}").withColumn("batch_id", F.lit(last))] if last >= 0 else []
    names = [name for name in folder_names(spark, result_dir) if name.startswith("batch_id=")]
    for number in sorted(int(name.removeprefix("batch_id=")) for name in names):
        folder = f"{result_dir}/batch_id={number}"
        if number > last and (before is None or number < before) and is_committed(spark, folder):
            parts.append(spark.read.parquet(folder).withColumn("batch_id", F.lit(number)))
    if not parts:
        return None
    rows = reduce(DataFrame.unionByName, parts)
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("__row"))
    return newest.select(*keys, *[F.col(f"__row.{v}").alias(v) for v in values])


def read_current(spark: SparkSession, result_dir: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """The current result: for every key, the row written by the newest batch."""
    rows = newest_rows(spark, result_dir, keys)
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
