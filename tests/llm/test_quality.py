"""The quality model on held-out documents and on odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from screentime.llm.quality import document_quality, good_documents, quality_scores

# Made-up texts: prose is good, shouted fragments are poor.
GOOD = "The river was calm this morning, and we walked along it until the old bridge. Nobody else had come so early."
POOR = "BUY NOW!!! >>> $$$ BUY NOW!!! >>> $$$ CLICK | CLICK | CLICK ### $$$"


def test_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    rows = document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("quality is not null")
    got = rows.collect()
    held = [r for r in got if r.held_out]
    assert len(held) > 50 and {r.held_out for r in got} == {True, False}
    assert np.mean([r.predicted == r.quality for r in held]) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)


def labelled(spark):
    texts = [(k, (GOOD if k % 2 else POOR) + f" {k}" * (k % 5)) for k in range(60)]
    return texts, spark.createDataFrame([(k, k % 2) for k in range(60)] + [(1, None), (None, 0)], "doc_id long, quality int")


def test_odd_rows_have_scores(spark):
    texts, labels = labelled(spark)
    odd = [(100, None), (101, ""), (102, "?!"), (103, GOOD * 5000), (None, GOOD), (None, POOR), (3, GOOD)]
    documents = spark.createDataFrame([(i, t, "x") for i, t in texts + odd], "doc_id long, text string, score string")
    got = [(r.doc_id, r.score) for r in quality_scores(documents, labels).collect()]
    assert sorted(str(i) for i, _ in got) == sorted(str(i) for i, _ in texts + odd)
    score = dict(got)
    assert score[100] == score[101] and all(0 <= s <= 1 for _, s in got)
    assert min(s for i, s in got if i is not None and i < 60 and i % 2) > 0.7 > max(s for i, s in got if i is not None and i < 60 and i % 2 == 0)
    kept = good_documents(documents, labels).where("doc_id is null")
    assert kept.columns == documents.columns and [r.text for r in kept.collect()] == [GOOD]


def test_without_labels_and_without_rows(spark):
    texts, labels = labelled(spark)
    documents = spark.createDataFrame(texts[:4], "doc_id long, text string")
    assert {r.score for r in quality_scores(documents, labels.where("false")).collect()} == {0.5}
    one_sided = [r.score for r in quality_scores(documents, labels.where(F.col("quality") == 1)).collect()]
    assert len(one_sided) == 4 and min(one_sided) >= 0.5
    assert quality_scores(documents.where("false"), labels).count() == 0
