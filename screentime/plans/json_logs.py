"""From JSON documents of the detector to the saved screen-time tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentime.operators.frames import unparsed_rows
from screentime.plans import store
from screentime.session import staged
from screentime.sources.json_frames import read_frame_documents


def process_json_logs(
    spark: SparkSession,
    documents_path: str,
    current_path: str,
    quarantine_path: str,
    quality_path: str,
    facts_path: str | None = None,
    block_size: int = 5,
) -> DataFrame:
    """Bring the seasons found in a folder of JSON frame documents up to date.

    Documents of both layouts may be mixed in the folder; an episode may be
    spread over several. Every season found is replaced in the current table and
    in the quality report, and with ``facts_path`` its interval's partition of
    the facts table too; other seasons stay. What can't be used goes to the
    quarantine (document, record, reason): whole documents, records, and rows
    whose file name doesn't parse. Returns the current table's rows of the seasons
    found."""
    records = staged(read_frame_documents(spark, documents_path), "json-frames")
    log = records.where("reason is null").select("file", "faces", F.lit(None).cast("timestamp").alias("landed_at"))
    unnamed = unparsed_rows(log).select(F.lit(None).cast("string").alias("document"), F.col("file").alias("record"), "reason")
    rejected = records.where("reason is not null").select("document", "record", "reason").unionByName(unnamed)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    fact = staged(store.labelled_fact(log, block_size), "labelled-fact")
    seasons = sorted(r[0] for r in fact.select("version_season").distinct().collect())
    store.write_current(fact.where("episode is not null"), current_path, seasons)
    store.write_quality_report(log, quality_path)
    if facts_path is not None:
        store.save_labelled(fact, facts_path)
    return store.read_current(spark, current_path).where(F.col("version_season").isin(*seasons))
