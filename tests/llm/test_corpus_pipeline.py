"""The whole pipeline on documents with odd rows."""

from __future__ import annotations

import shutil

import corpus_pipeline
from pyspark.sql import functions as F


def test_runs_on_odd_documents_and_an_empty_table(spark, data_root, tmp_path):
    source = data_root / "sf0.001"
    for name in ("labels", "benchmark"):
        shutil.copy(source / f"{name}.parquet", tmp_path / f"{name}.parquet")
    documents = spark.read.parquet(str(source / "documents.parquet"))
    kind = {f.name: f.dataType for f in documents.schema}
    odd = [(None, None), (None, "plain words " * 3), (1, ""), (1, "word " * 200_000)]  # made up: null and repeated ids, empty and long texts
    rows = spark.createDataFrame(odd, "doc_id bigint, text string")
    extra = rows.select(*(F.col(c) if c in rows.columns else F.lit(None).cast(kind[c]).alias(c) for c in documents.columns))
    table = documents.unionByName(extra).withColumns({"row": F.lit("x"), "document": F.lit(1), "copies": F.lit(2)})
    table.write.parquet(str(tmp_path / "documents.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.columns == table.columns
    kept = {r.doc_id for r in got.select("doc_id").distinct().collect()}
    assert 20 < len(kept) <= table.count()

    empty = tmp_path / "none"
    shutil.copytree(tmp_path, empty, ignore=shutil.ignore_patterns("documents.parquet", "none"))
    table.limit(0).write.parquet(str(empty / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(empty)).count() == 0
