"""Physical plans: the scans read only what a job needs, filters reach the
Parquet reader, and the dedup of the raw log is shared."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from screentime.operators.blocks import screen_time_fact
from screentime.operators.reports import confessional_report
from screentime.plans import store
from screentime.sources import read_confessionals, read_frame_log


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return _plan(df)


def test_fact_reads_two_columns_of_the_log(spark, data_root):
    plan = _plan(screen_time_fact(read_frame_log(spark, str(data_root / "sf0.001"))))
    schemas = re.findall(r"ReadSchema: (\S+)", plan)
    assert schemas and all(s == "struct<file:string,faces:array<string>>" for s in schemas)


def test_fact_shuffles_the_raw_log_once(spark, data_root):
    df = screen_time_fact(read_frame_log(spark, str(data_root / "sf0.001")))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    dedup = plan.count("Exchange hashpartitioning(file")
    reused = plan.count("ReusedExchange")
    assert dedup == 1 or reused >= 1, plan


def test_season_refresh_pushes_the_season_to_the_scan(spark, data_root):
    log = read_frame_log(spark, str(data_root / "sf0.001"))
    plan = _plan(store.season_fact(log, "us97"))
    assert "StringStartsWith(file,us97)" in plan


def test_fact_slice_prunes_partitions(spark, data_root, tmp_path):
    log = read_frame_log(spark, str(data_root / "sf0.001"))
    path = str(tmp_path / "facts")
    rows = store.facts_by_interval_write(spark, log, path).select("version_season", "sampling_interval").first()
    plan = _plan(store.fact_slice(spark, path, rows[0].lower(), rows[1]))
    found = re.findall(r"PartitionFilters: \[([^\]]*)\]", plan)
    assert found and "version_season" in found[0] and "sampling_interval" in found[0]


def test_interview_report_joins_inner(spark, data_root):
    folder = str(data_root / "sf0.001")
    report = confessional_report(screen_time_fact(read_frame_log(spark, folder)), read_confessionals(spark, folder))
    plan = _plan(report)
    assert "LeftOuter" not in plan
    assert "Inner" in plan


def test_episode_table_join_has_no_window_over_frames(spark, data_root):
    """The frames join one row per episode; the only windows order seconds
    within chunks or chunks within an episode."""
    df = screen_time_fact(read_frame_log(spark, str(data_root / "sf0.001")))
    plan = _plan(df.where(F.lit(True)))
    for line in plan.split("\n"):
        if "Window [" in line and "lag(" in line:
            assert "_chunk" in line or "_last" in line, line


def test_upsert_reads_only_touched_episodes(spark, data_root, tmp_path):
    """The frames table is read with a run-time partition filter built from
    the touched episodes, and the day's rows with a landing-time range."""
    log = read_frame_log(spark, str(data_root / "sf0.001"))
    frames_path = str(tmp_path / "frames")
    days = store.landing_days(log)
    store.land_new_frames(spark, log.where(F.to_date("landed_at") <= F.lit(days[len(days) // 2])), frames_path)
    rows = log.where(F.to_date("landed_at") == F.lit(days[-1]))
    touched = store.parsed_rows(rows).select("version_season", "episode").distinct()
    known = store.read_episode_frames(spark, frames_path).join(touched, ["version_season", "episode"], "left_semi")
    plan = _final_plan(known)
    assert "dynamicpruning" in plan.lower()
    assert re.search(r"DataFilters: \[[^\]]*landed_at", plan)
