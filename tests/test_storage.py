"""The shared folder comes from the session, and every run gets its own folder."""

from __future__ import annotations

from quarry import storage


def test_shared_dir_follows_the_session(spark):
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    folder = storage.shared_dir(spark)
    if configured:
        assert folder == configured.rstrip("/")
    assert sc.getCheckpointDir()


def test_run_folders_are_unique(spark):
    a = storage.run_folder(spark, "tables", "x")
    b = storage.run_folder(spark, "tables", "x")
    assert a != b and a.startswith(storage.shared_dir(spark))


def test_checkpoint_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id * 2 AS v")
    cut = storage.checkpointed(df)
    assert cut.count() == 100
    assert "Project" not in cut._jdf.queryExecution().optimizedPlan().toString()
