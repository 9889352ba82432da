"""Reading the stored tables.

Every table lives in a data folder as ``<folder>/<name>.parquet``: a single
file or a folder of part files.  Readers only declare the scan; Catalyst
prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan the table ``name`` stored in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
