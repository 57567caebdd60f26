"""Jobs: each takes a session and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame.

Jobs that save tables write them under a fresh folder below the shared
checkpoint folder (``spark.checkpoint.dir``) and return what they wrote, read
back. Parameters that a real run passes on the command line (season, interval,
version) default to values derived from the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentime.operators import (
    analytics,
    approx,
    blocks,
    coappearance,
    grid,
    intervals,
    matching,
    panel,
    portraits,
    quality,
    reports,
    revisions,
    sampling,
    timeline,
)
from screentime.operators import frames as frame_ops
from screentime.operators.model import exit_episode_model as fit_exit_model
from screentime.operators.sql import with_ctes
from screentime.plans import store
from screentime.session import staged, work_dir
from screentime.sources import read_castaways, read_confessionals, read_fact_history, read_frame_log, read_match_scores

BLOCK_SIZE = 5
FIRST_RUN = "frame_log"
SECOND_RUN = "frame_log_rerun"
# Address prefix of the portrait store; deployments pass their own.
PORTRAIT_BASE_URL = "https://portraits.example.org/castaways/colour/"


def _log(spark: SparkSession, folder: str, name: str = FIRST_RUN) -> DataFrame:
    return read_frame_log(spark, folder, name)


def _frames(spark: SparkSession, folder: str, name: str = FIRST_RUN) -> DataFrame:
    return frame_ops.distinct_frames(_log(spark, folder, name))


def _fact(spark: SparkSession, folder: str, name: str = FIRST_RUN) -> DataFrame:
    return blocks.screen_time_fact(_log(spark, folder, name), BLOCK_SIZE)


def _labels(spark: SparkSession, folder: str, name: str = FIRST_RUN) -> DataFrame:
    return intervals.season_interval_label(intervals.episode_sampling_interval(_frames(spark, folder, name)))


def _runs(spark: SparkSession, folder: str) -> dict:
    return {name: (_fact(spark, folder, name), _labels(spark, folder, name)) for name in (FIRST_RUN, SECOND_RUN)}


def _labelled_runs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The fact of each detector run, tagged with the season's interval label."""
    runs = {name: blocks.labelled_fact(_log(spark, folder, name), BLOCK_SIZE) for name in (FIRST_RUN, SECOND_RUN)}
    return {name: fact.where("episode is not null") for name, fact in runs.items()}


# ------------------------------------------------------------ core pipeline


def screen_time_fact(spark: SparkSession, folder: str) -> DataFrame:
    return _fact(spark, folder)


def frame_parse(spark: SparkSession, folder: str) -> DataFrame:
    return frame_ops.frame_parse(_log(spark, folder))


def face_label_ids(spark: SparkSession, folder: str) -> DataFrame:
    return frame_ops.face_label_ids(_log(spark, folder))


def frame_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.frame_gaps(_frames(spark, folder))


def episode_sampling_interval(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.episode_sampling_interval(_frames(spark, folder))


def time_grid(spark: SparkSession, folder: str) -> DataFrame:
    return grid.time_grid(intervals.episode_sampling_interval(_frames(spark, folder)))


def grid_frame_join(spark: SparkSession, folder: str) -> DataFrame:
    frames = _frames(spark, folder)
    return grid.grid_frame_join(frames, intervals.episode_sampling_interval(frames)).drop("ids")


def detections_unnested(spark: SparkSession, folder: str) -> DataFrame:
    frames = _frames(spark, folder)
    return grid.detections_unnested(grid.grid_frame_join(frames, intervals.episode_sampling_interval(frames)))


def block_count(spark: SparkSession, folder: str) -> DataFrame:
    return blocks.block_count(blocks.detections(_frames(spark, folder)), BLOCK_SIZE)


def block_rounding(spark: SparkSession, folder: str) -> DataFrame:
    return blocks.block_rounding(blocks.block_count(blocks.detections(_frames(spark, folder)), BLOCK_SIZE), BLOCK_SIZE)


def block_size_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    return blocks.block_size_sensitivity(_log(spark, folder), (5, 30, 60))


def rounding_gain(spark: SparkSession, folder: str) -> DataFrame:
    return blocks.rounding_gain(_log(spark, folder), BLOCK_SIZE)


def season_interval_label(spark: SparkSession, folder: str) -> DataFrame:
    return _labels(spark, folder)


def season_interval_mix(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.season_interval_mix(intervals.episode_sampling_interval(_frames(spark, folder)))


# ------------------------------------------------------------ quality


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The quality report, saved beside the fact and returned."""
    path = work_dir(spark, "quality_report")
    store.write_quality_report(_log(spark, folder), path)
    return store.read_quality_report(spark, path)


def conflicting_frames(spark: SparkSession, folder: str) -> DataFrame:
    return quality.conflicting_frames(_log(spark, folder))


def dimension_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dimension_key_duplicates(read_castaways(spark, folder))


def unmatched_fact_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmatched_fact_ids(_fact(spark, folder), read_castaways(spark, folder))


def after_exit_screen_time(spark: SparkSession, folder: str) -> DataFrame:
    return quality.after_exit_screen_time(_fact(spark, folder), read_castaways(spark, folder))


def unknown_face_rate(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unknown_face_rate(_log(spark, folder))


def late_frames(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_frames(_log(spark, folder))


def landing_latency(spark: SparkSession, folder: str) -> DataFrame:
    return quality.landing_latency(_log(spark, folder))


def confessional_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.confessional_coverage(_fact(spark, folder), read_confessionals(spark, folder))


def history_drift(spark: SparkSession, folder: str) -> DataFrame:
    return quality.history_drift(_fact(spark, folder), read_fact_history(spark, folder))


def frame_name_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return quality.frame_name_quarantine({name: _log(spark, folder, name) for name in (FIRST_RUN, SECOND_RUN)})


# ------------------------------------------------------------ reports


def confessional_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.confessional_report(_fact(spark, folder), read_confessionals(spark, folder))


def exit_episode_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.exit_episode_report(_fact(spark, folder), read_castaways(spark, folder))


def exit_label_order(spark: SparkSession, folder: str) -> DataFrame:
    return reports.exit_label_order(reports.exit_episode_report(_fact(spark, folder), read_castaways(spark, folder)))


def interval_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.interval_totals(_labelled_runs(spark, folder), read_castaways(spark, folder))


def interval_comparison(spark: SparkSession, folder: str) -> DataFrame:
    totals = reports.interval_totals(_labelled_runs(spark, folder), read_castaways(spark, folder))
    return reports.interval_comparison(totals, FIRST_RUN, SECOND_RUN)


def comparison_in_range(spark: SparkSession, folder: str) -> DataFrame:
    return reports.comparison_in_range(interval_comparison(spark, folder), 0.0, 100.0)


def compare_intervals(spark: SparkSession, folder: str) -> DataFrame:
    conf = read_confessionals(spark, folder)
    return reports.compare_intervals(_runs(spark, folder), lambda fact: reports.confessional_report(fact, conf))


def _default_cast_season(castaways: DataFrame) -> tuple[str, int]:
    """The cast-list (version, season) with the most rows, ties by code."""
    row = (
        castaways.groupBy("version", "season")
        .count()
        .orderBy(F.desc("count"), "version", "season")
        .first()
    )
    return row["version"], row["season"]


def castaway_filter(spark: SparkSession, folder: str, version: str | None = None, season: int | None = None) -> DataFrame:
    cast = read_castaways(spark, folder)
    if version is None or season is None:
        version, season = _default_cast_season(cast)
    return reports.castaway_filter(cast, version, season)


def portrait_manifest(spark: SparkSession, folder: str, base_url: str = PORTRAIT_BASE_URL) -> DataFrame:
    """Write the portrait download manifest and return it."""
    path = work_dir(spark, "portrait_manifest")
    reports.portrait_manifest(read_castaways(spark, folder), base_url).write.parquet(path)
    return spark.read.parquet(path)


def season_portrait_manifest(
    spark: SparkSession, folder: str, version: str = "US", season: int = 97, base_url: str = PORTRAIT_BASE_URL
) -> DataFrame:
    """Write the download manifest of one version and season and return it."""
    cast = reports.castaway_filter(read_castaways(spark, folder), version, season)
    return staged(reports.portrait_manifest(cast, base_url), "season_portrait_manifest")


def confessional_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.confessional_trend_fit(confessional_report(spark, folder))


# ------------------------------------------------------------ analytics


def season_screen_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.season_screen_totals(_fact(spark, folder))


def episode_screen_share(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.episode_screen_share(_fact(spark, folder))


def top_screen_time_per_episode(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_screen_time_per_episode(_fact(spark, folder), 3)


def cumulative_screen_time(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cumulative_screen_time(_fact(spark, folder))


def screen_time_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.screen_time_trend(_fact(spark, folder))


def career_screen_time(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.career_screen_time(_fact(spark, folder), read_castaways(spark, folder))


def version_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.version_summary(_fact(spark, folder))


def cast_presence_by_episode(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the cast still in the game that the detector finds on screen,
    per season and episode."""
    return analytics.cast_presence_by_episode(
        _fact(spark, folder),
        read_castaways(spark, folder),
        intervals.episode_sampling_interval(_frames(spark, folder)),
    )


def seconds_per_confessional(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.seconds_per_confessional(_fact(spark, folder), read_confessionals(spark, folder))


def episode_face_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.episode_face_coverage(_frames(spark, folder))


def presence_segments(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.presence_segments(_frames(spark, folder))


def longest_appearance(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.longest_appearance(analytics.presence_segments(_frames(spark, folder)))


def rerun_frame_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rerun_frame_agreement(_frames(spark, folder, FIRST_RUN), _frames(spark, folder, SECOND_RUN))


def rerun_episode_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Per person and episode, screen seconds under both detector runs and
    the difference, over episodes both runs can use."""
    frames_a, frames_b = _frames(spark, folder, FIRST_RUN), _frames(spark, folder, SECOND_RUN)
    return analytics.rerun_episode_delta(
        blocks.fact_from_frames(frames_a, BLOCK_SIZE),
        intervals.episode_sampling_interval(frames_a),
        blocks.fact_from_frames(frames_b, BLOCK_SIZE),
        intervals.episode_sampling_interval(frames_b),
    )


def co_appearance_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return coappearance.co_appearance_pairs(_frames(spark, folder))


def co_appearance_components(spark: SparkSession, folder: str) -> DataFrame:
    return coappearance.co_appearance_components(coappearance.co_appearance_pairs(_frames(spark, folder)), 60)


def co_appearance_rank(spark: SparkSession, folder: str) -> DataFrame:
    return coappearance.co_appearance_rank(coappearance.co_appearance_pairs(_frames(spark, folder)))


def approx_distinct_faces(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_faces(_frames(spark, folder))


def approx_screen_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_screen_time_quantiles(_fact(spark, folder))


def sampled_screen_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return approx.sampled_screen_estimate(_log(spark, folder), 0.1)


def exit_episode_model(spark: SparkSession, folder: str) -> DataFrame:
    return fit_exit_model(_fact(spark, folder), read_confessionals(spark, folder), read_castaways(spark, folder))


def weak_match_filter(spark: SparkSession, folder: str) -> DataFrame:
    """The fact without labels that the detector itself was unsure of."""
    return matching.well_matched_fact(_log(spark, folder), read_match_scores(spark, folder), 0.5, BLOCK_SIZE)


def match_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return matching.match_threshold_sweep(_log(spark, folder), read_match_scores(spark, folder), read_castaways(spark, folder))


def best_run_fact(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.best_run_fact({name: _log(spark, folder, name) for name in (FIRST_RUN, SECOND_RUN)}, BLOCK_SIZE)


def coarser_sampling_cost(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.coarser_sampling_cost(_log(spark, folder), (2, 5), BLOCK_SIZE)


def fact_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.fact_revision_history(_log(spark, folder), BLOCK_SIZE)


def cast_episode_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Save the panel of the cast in every episode up to their exit, and return it."""
    rows = panel.cast_episode_panel(_log(spark, folder), read_castaways(spark, folder), read_confessionals(spark, folder), BLOCK_SIZE)
    return staged(rows, "cast_episode_panel")


def visibility_before_exit(spark: SparkSession, folder: str) -> DataFrame:
    return panel.visibility_before_exit(cast_episode_panel(spark, folder))


def season_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Save the published data set, partitioned by season, and return it."""
    path = work_dir(spark, "season_timeline")
    store.write_timeline(timeline.season_timeline(_log(spark, folder)), path)
    return store.read_timeline(spark, path)


def portrait_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    return portraits.portrait_label_audit(_log(spark, folder), read_castaways(spark, folder))


# ------------------------------------------------------------ saved tables


def _largest_season(log: DataFrame) -> str:
    """The season with the most parsed rows (one small row to the driver)."""
    row = (
        frame_ops.parsed_rows(log)
        .groupBy("version_season")
        .count()
        .orderBy(F.desc("count"), "version_season")
        .first()
    )
    return row["version_season"]


def season_fact_refresh(spark: SparkSession, folder: str, season: str | None = None) -> DataFrame:
    log = _log(spark, folder)
    season = season or _largest_season(log).lower()
    path = work_dir(spark, "current")
    return store.season_fact_refresh(spark, log, season, path, BLOCK_SIZE)


def facts_by_interval_write(spark: SparkSession, folder: str) -> DataFrame:
    return store.facts_by_interval_write(spark, _log(spark, folder), work_dir(spark, "facts"), BLOCK_SIZE)


def fact_slice(spark: SparkSession, folder: str, season: str | None = None, interval: int | None = None) -> DataFrame:
    """Write the facts table from the log, then read back one season at one
    interval (default: the largest season under its own label)."""
    log = _log(spark, folder)
    path = work_dir(spark, "facts")
    store.write_facts(store.facts_by_interval(log, BLOCK_SIZE), path)
    if season is None:
        season = _largest_season(log).lower()
    if interval is None:
        # The table was just written: it has each season under its own label only.
        saved = store.read_facts(spark, path).where(F.col("version_season") == season.strip().upper()).first()
        interval = saved["sampling_interval"] if saved is not None else None
    if interval is None:
        return store.read_facts(spark, path).where(F.lit(False))
    return store.fact_slice(spark, path, season, interval)


def fact_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    return store.fact_history_merge(
        spark, _log(spark, folder), read_fact_history(spark, folder), work_dir(spark, "history"), BLOCK_SIZE
    )


def all_seasons_backfill(spark: SparkSession, folder: str) -> DataFrame:
    root = work_dir(spark, "backfill")
    return store.all_seasons_backfill(
        spark,
        _log(spark, folder),
        f"{root}/current",
        f"{root}/facts",
        f"{root}/quality",
        f"{root}/progress",
        BLOCK_SIZE,
        staging_path=f"{root}/staging",
    )


def episode_fact_upsert(spark: SparkSession, folder: str, days_per_run: int = 90) -> DataFrame:
    root = work_dir(spark, "upsert")
    return store.episode_fact_upsert(
        spark, _log(spark, folder), f"{root}/episodes", f"{root}/progress", days_per_run, BLOCK_SIZE
    )


def frame_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    root = work_dir(spark, "ingest")
    return store.frame_log_ingest(spark, _log(spark, folder), f"{root}/clean", f"{root}/quarantine")


# ------------------------------------------------------------ reference SQL

# Reference SQL (DuckDB) of the jobs that save tables: what they return, read
# back. The default season of a job is the season with most parsed rows.
LARGEST_SEASON_CTE = """
largest AS (SELECT version_season FROM parsed GROUP BY ALL ORDER BY count(*) DESC, version_season LIMIT 1)
"""

ALL_SEASONS_BACKFILL_SQL = blocks.SCREEN_TIME_FACT_SQL
EPISODE_FACT_UPSERT_SQL = blocks.SCREEN_TIME_FACT_SQL

SEASON_FACT_REFRESH_SQL = with_ctes(
    """
SELECT version_season, castaway_id, episode, screen_time FROM fact
WHERE version_season IN (SELECT version_season FROM largest)
""",
    *blocks.fact_ctes(),
    LARGEST_SEASON_CTE,
)

FACTS_BY_INTERVAL_WRITE_SQL = with_ctes(
    """
SELECT f.version_season, l.sampling_interval, f.castaway_id, f.episode, f.screen_time
FROM fact f JOIN labels l USING (version_season) WHERE l.sampling_interval IS NOT NULL
""",
    *blocks.fact_ctes(),
)

FACT_SLICE_SQL = with_ctes(
    """
SELECT f.version_season, l.sampling_interval, f.castaway_id, f.episode, f.screen_time
FROM fact f JOIN labels l USING (version_season)
WHERE l.sampling_interval IS NOT NULL AND f.version_season IN (SELECT version_season FROM largest)
""",
    *blocks.fact_ctes(),
    LARGEST_SEASON_CTE,
)

FACT_HISTORY_MERGE_SQL = with_ctes(
    """
SELECT version_season, episode, castaway_id, screen_time FROM fact
UNION ALL
SELECT version_season, episode, castaway_id, screen_time FROM fact_history
WHERE version_season IS NOT NULL AND castaway_id IS NOT NULL
  AND version_season NOT IN (SELECT version_season FROM fact)
""",
    *blocks.fact_ctes(),
)

PORTRAIT_MANIFEST_SQL = reports.PORTRAIT_MANIFEST_BODY.format(base=PORTRAIT_BASE_URL)
