"""The whole corpus pipeline on small tables and on tables with odd rows."""
from __future__ import annotations

import corpus_pipeline
import pytest


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_pipeline_packs_what_its_stages_keep(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = corpus_pipeline.run(spark, data_dir).toPandas()
    assert 0 < rows["doc_id"].nunique() < docs.count()
    assert set(rows["doc_id"].dropna()) <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert rows["length"].sum() * 4 == rows["ids"].str.len().sum()
