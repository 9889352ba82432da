"""The corpus pipeline on the stored tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from quarry.llm import decontaminate, personal_data
from quarry.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_stage(spark, tmp_path, request, folder):
    folder = request.getfixturevalue(folder)
    docs = read_table(spark, folder, "documents")
    columns, rows = docs.dtypes, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.dtypes == columns
        before, rows = rows, docs.count()
        assert 0.8 * before < rows <= before
    assert decontaminate.find_leaks(docs, read_table(spark, folder, "benchmark")).count() == 0
    emails = personal_data.find_personal_data(docs, kinds=personal_data.KINDS[:1])
    assert emails.where("size(spans) > 0").count() == 0
    assert corpus_pipeline.run(spark, folder).count() == rows
