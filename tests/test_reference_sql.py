"""Each job against its reference statement in DuckDB, on the smallest tables
and on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from screentime.operators import analytics, blocks, coappearance, frames, grid, intervals, portraits, quality, reports, timeline
from screentime.plans import jobs
from tests.compare import assert_frame_matches_sql
from tests.conftest import duck_for

CASES = {
    "frame_parse": (jobs.frame_parse, frames.FRAME_PARSE_SQL),
    "face_label_ids": (jobs.face_label_ids, frames.FACE_LABEL_IDS_SQL),
    "frame_log_ingest": (jobs.frame_log_ingest, frames.FRAME_LOG_INGEST_SQL),
    "frame_gaps": (jobs.frame_gaps, intervals.FRAME_GAPS_SQL),
    "episode_sampling_interval": (jobs.episode_sampling_interval, intervals.EPISODE_SAMPLING_INTERVAL_SQL),
    "season_interval_label": (jobs.season_interval_label, intervals.SEASON_INTERVAL_LABEL_SQL),
    "season_interval_mix": (jobs.season_interval_mix, intervals.SEASON_INTERVAL_MIX_SQL),
    "time_grid": (jobs.time_grid, grid.TIME_GRID_SQL),
    "grid_frame_join": (jobs.grid_frame_join, grid.GRID_FRAME_JOIN_SQL),
    "detections_unnested": (jobs.detections_unnested, grid.DETECTIONS_UNNESTED_SQL),
    "block_count": (jobs.block_count, blocks.BLOCK_COUNT_SQL),
    "block_rounding": (jobs.block_rounding, blocks.BLOCK_ROUNDING_SQL),
    "block_size_sensitivity": (jobs.block_size_sensitivity, blocks.BLOCK_SIZE_SENSITIVITY_SQL),
    "rounding_gain": (jobs.rounding_gain, blocks.ROUNDING_GAIN_SQL),
    "screen_time_fact": (jobs.screen_time_fact, blocks.SCREEN_TIME_FACT_SQL),
    "quality_report": (jobs.quality_report, quality.QUALITY_REPORT_SQL),
    "conflicting_frames": (jobs.conflicting_frames, quality.CONFLICTING_FRAMES_SQL),
    "dimension_key_duplicates": (jobs.dimension_key_duplicates, quality.DIMENSION_KEY_DUPLICATES_SQL),
    "unmatched_fact_ids": (jobs.unmatched_fact_ids, quality.UNMATCHED_FACT_IDS_SQL),
    "after_exit_screen_time": (jobs.after_exit_screen_time, quality.AFTER_EXIT_SCREEN_TIME_SQL),
    "unknown_face_rate": (jobs.unknown_face_rate, quality.UNKNOWN_FACE_RATE_SQL),
    "late_frames": (jobs.late_frames, quality.LATE_FRAMES_SQL),
    "landing_latency": (jobs.landing_latency, quality.LANDING_LATENCY_SQL),
    "frame_name_quarantine": (jobs.frame_name_quarantine, quality.FRAME_NAME_QUARANTINE_SQL),
    "confessional_coverage": (jobs.confessional_coverage, quality.CONFESSIONAL_COVERAGE_SQL),
    "history_drift": (jobs.history_drift, quality.HISTORY_DRIFT_SQL),
    "confessional_report": (jobs.confessional_report, reports.CONFESSIONAL_REPORT_SQL),
    "exit_episode_report": (jobs.exit_episode_report, reports.EXIT_EPISODE_REPORT_SQL),
    "exit_label_order": (jobs.exit_label_order, reports.EXIT_LABEL_ORDER_SQL),
    "interval_totals": (jobs.interval_totals, reports.INTERVAL_TOTALS_SQL),
    "interval_comparison": (jobs.interval_comparison, reports.INTERVAL_COMPARISON_SQL),
    "comparison_in_range": (jobs.comparison_in_range, reports.COMPARISON_IN_RANGE_SQL),
    "compare_intervals": (jobs.compare_intervals, reports.COMPARE_INTERVALS_SQL),
    "castaway_filter": (jobs.castaway_filter, reports.CASTAWAY_FILTER_SQL),
    "portrait_manifest": (jobs.portrait_manifest, jobs.PORTRAIT_MANIFEST_SQL),
    "confessional_trend_fit": (jobs.confessional_trend_fit, reports.CONFESSIONAL_TREND_FIT_SQL),
    "season_screen_totals": (jobs.season_screen_totals, analytics.SEASON_SCREEN_TOTALS_SQL),
    "episode_screen_share": (jobs.episode_screen_share, analytics.EPISODE_SCREEN_SHARE_SQL),
    "top_screen_time_per_episode": (jobs.top_screen_time_per_episode, analytics.TOP_SCREEN_TIME_PER_EPISODE_SQL),
    "cumulative_screen_time": (jobs.cumulative_screen_time, analytics.CUMULATIVE_SCREEN_TIME_SQL),
    "screen_time_trend": (jobs.screen_time_trend, analytics.SCREEN_TIME_TREND_SQL),
    "career_screen_time": (jobs.career_screen_time, analytics.CAREER_SCREEN_TIME_SQL),
    "version_summary": (jobs.version_summary, analytics.VERSION_SUMMARY_SQL),
    "cast_presence_by_episode": (jobs.cast_presence_by_episode, analytics.CAST_PRESENCE_BY_EPISODE_SQL),
    "rerun_episode_delta": (jobs.rerun_episode_delta, analytics.RERUN_EPISODE_DELTA_SQL),
    "seconds_per_confessional": (jobs.seconds_per_confessional, analytics.SECONDS_PER_CONFESSIONAL_SQL),
    "episode_face_coverage": (jobs.episode_face_coverage, analytics.EPISODE_FACE_COVERAGE_SQL),
    "presence_segments": (jobs.presence_segments, analytics.PRESENCE_SEGMENTS_SQL),
    "longest_appearance": (jobs.longest_appearance, analytics.LONGEST_APPEARANCE_SQL),
    "rerun_frame_agreement": (jobs.rerun_frame_agreement, analytics.RERUN_FRAME_AGREEMENT_SQL),
    "co_appearance_pairs": (jobs.co_appearance_pairs, coappearance.CO_APPEARANCE_PAIRS_SQL),
    "co_appearance_components": (jobs.co_appearance_components, coappearance.CO_APPEARANCE_COMPONENTS_SQL),
    "fact_slice": (jobs.fact_slice, jobs.FACT_SLICE_SQL),
    "season_fact_refresh": (jobs.season_fact_refresh, jobs.SEASON_FACT_REFRESH_SQL),
    "facts_by_interval_write": (jobs.facts_by_interval_write, jobs.FACTS_BY_INTERVAL_WRITE_SQL),
    "fact_history_merge": (jobs.fact_history_merge, jobs.FACT_HISTORY_MERGE_SQL),
    "all_seasons_backfill": (jobs.all_seasons_backfill, jobs.ALL_SEASONS_BACKFILL_SQL),
    "season_timeline": (jobs.season_timeline, timeline.SEASON_TIMELINE_SQL),
    "portrait_label_audit": (jobs.portrait_label_audit, portraits.PORTRAIT_LABEL_AUDIT_SQL),
    "episode_fact_upsert": (jobs.episode_fact_upsert, jobs.EPISODE_FACT_UPSERT_SQL),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = data_root / request.param
    if not path.exists():
        pytest.skip(f"no table folder {request.param}")
    return path


@pytest.fixture(scope="module")
def con(folder):
    connection = duck_for(folder)
    yield connection
    connection.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, con, name):
    job, sql = CASES[name]
    assert_frame_matches_sql(job(spark, str(folder)), con, sql, label=f"{name} on {folder.name}")
