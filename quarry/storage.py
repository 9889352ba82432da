"""Where jobs keep checkpoints and the tables they write.

Iterative jobs cut their lineage with reliable checkpoints, and loaders and
streams write tables.  All of that lives under one shared folder: the one the
cluster names in ``spark.checkpoint.dir``.  A local session without that
setting gets a fresh temporary folder; a cluster session without it is an
error, because executors cannot share a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    The folder comes from ``spark.checkpoint.dir`` (or a checkpoint folder set
    on the context).  It is also registered as the context's checkpoint folder
    so that ``DataFrame.checkpoint`` writes there.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        # The context appends a random child folder; keep tables beside it.
        return current.rstrip("/").rsplit("/", 1)[0]
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="quarry-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set: configure a folder on shared storage "
        "(HDFS, S3, ...) so that checkpoints and written tables survive executor loss"
    )


def run_folder(spark: SparkSession, kind: str, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{kind}/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive the loss of the executors that computed them,
    which local checkpoints do not.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query made and run inside as soon as it ends.

    Otherwise they stay until the driver collects its garbage, and those of a
    loop's steps add up.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


class StepTable:
    """The successive versions of a table that a loop rewrites, one written table per step.

    Written tables cut the lineage and survive executor loss, like reliable
    checkpoints, but are columnar and can be removed as soon as nothing reads
    them.  The folder is new for every run, and only its own versions are removed.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, "steps", job)
        self.version = 0

    def write(self, df: DataFrame) -> DataFrame:
        """Write the next version and return it, read back from storage."""
        self.version += 1
        path = f"{self.folder}/{self.version}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_older(self) -> None:
        """Remove the version before the newest one."""
        remove_own(self.spark, f"{self.folder}/{self.version - 1}")

    def drop(self) -> None:
        """Remove the newest version, once nothing reads it any more."""
        remove_own(self.spark, f"{self.folder}/{self.version}")


def _located(spark: SparkSession, path: str):
    """A path and its file system, for any store that Spark can read."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the running job itself created."""
    target, store = _located(spark, path)
    store.delete(target, True)


def is_folder(spark: SparkSession, path: str) -> bool:
    target, store = _located(spark, path)
    return store.getFileStatus(target).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names directly in a folder, without looking into them; none if it doesn't exist."""
    target, store = _located(spark, path)
    return [entry.getPath().getName() for entry in store.listStatus(target)] if store.exists(target) else []


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a write to this folder was finished: Spark leaves a ``_SUCCESS`` file last."""
    target, store = _located(spark, f"{path}/_SUCCESS")
    return store.exists(target)
