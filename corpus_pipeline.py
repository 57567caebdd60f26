"""Cleaning a corpus for training: each stage works on what the one before kept.

Poor texts go first, then all but one of each group of near duplicates, then
what repeats a benchmark. Secrets in the remaining texts are masked, and the
sources are mixed to their target weights.

Every stage judges each row by its own text, also if its doc_id is null or
repeated. Null and empty texts are judged like others: the quality model scores
them, they are copies of each other, and a mix takes no text without words.
Columns besides doc_id, source and text are handed on as they are. An empty table
stays empty.

A stage needs its intermediate tables until its result is written. The next stage
removes them, so a process runs one pipeline at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from screentime.llm.decontamination import decontaminated
from screentime.llm.mixing import mixed_documents
from screentime.llm.near_duplicates import without_near_duplicates
from screentime.llm.quality import for_training, good_documents
from screentime.llm.secrets import without_secrets
from screentime.session import remove_staged, staged, staged_folders

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Intermediate tables of the last stage.
_spent: list[str] = []


def _tidy(stage: Stage) -> Stage:
    """The stage, which first removes what the one before has left."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove_staged(spark, _spent)
        with staged_folders() as paths:
            result = stage(spark, docs, sf_dir)
        _spent.extend(paths)
        return result

    return run_stage


@_tidy
def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts; it learns from the folder's labels."""
    return good_documents(docs, for_training(spark.read.parquet(f"{sf_dir}/labels.parquet")))


@_tidy
def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each class of near duplicates."""
    return without_near_duplicates(docs)


@_tidy
def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the folder's benchmark."""
    return decontaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


@_tidy
def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return without_secrets(docs)


@_tidy
def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix: documents in the order of training, some repeatedly, some not at all."""
    return mixed_documents(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result is written and read again."""
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), []
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with staged_folders() as written:
            docs = staged(result, f"corpus-{name}")
        remove_staged(spark, before)
        before = written
    remove_staged(spark, _spent)
    return docs
