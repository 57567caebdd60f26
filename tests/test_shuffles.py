"""Jobs read and shuffle the frame log as seldom as their work allows."""

from __future__ import annotations

import datetime as dt

import pytest

from screentime.operators import blocks, coappearance, model, quality, reports, timeline
from screentime.plans import jobs, store
from screentime.sources.tables import CASTAWAYS, FRAME_LOG


@pytest.fixture
def log(spark):
    """Made-up frames of two seasons; one file comes twice with different faces."""
    start = dt.datetime(2025, 1, 1)
    rows = [
        (f"us{season}E{episode:02d}_{second:05d}.png", ["US01-ann", "US02-bo"][: second % 3], start + dt.timedelta(days=episode))
        for season in (1, 2)
        for episode in range(1, 6)
        for second in range(0, 40, 5)
    ]
    rows.append(("us2E05_00005.png", ["US02-bo"], start + dt.timedelta(days=9)))
    return spark.createDataFrame(rows, FRAME_LOG)


def counted(df):
    """The frame, and how many of its rows have been read."""
    n_read = df.sparkSession.sparkContext.accumulator(0)

    def rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(rows, df.schema), n_read


def final_plan(df) -> list[str]:
    """The lines of the plan that a query has run."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].split("\n")


def exchanges(df) -> int:
    """Shuffles that a query has run."""
    return sum("Exchange hashpartitioning" in line and "Reused" not in line for line in final_plan(df))


@pytest.mark.parametrize("job", [blocks.screen_time_fact, quality.conflicting_frames, quality.late_frames])
def test_one_shuffle_serves_all_steps(log, job):
    assert exchanges(job(log)) == 1


def test_exit_model_computes_the_fact_once(spark, log):
    fact, n_read = counted(blocks.screen_time_fact(log).coalesce(1))
    n_rows = fact.count()
    before = n_read.value
    cast = spark.createDataFrame(
        [(f"US{s}", f"US0{k}", 4 + k) for s in (1, 2) for k in (1, 2)], "version_season string, castaway_id string, episode int"
    )
    interviews = spark.createDataFrame([], "version_season string, castaway_id string, episode int, confessional_count bigint")
    assert model.exit_episode_model(fact, interviews, cast).count() == 4
    assert n_read.value - before <= 2 * n_rows  # persons, and season totals


def test_rank_computes_the_pairs_once(spark):
    rows = [("US1", "a", "b", 10), ("US1", "b", "c", 20), ("US2", "a", "b", 10), ("US3", "a", "b", 5)]
    pairs, n_read = counted(spark.createDataFrame(rows, "version_season string, id_a string, id_b string, shared_seconds bigint"))
    ranks = {(r[0], r[1]): r[2] for r in coappearance.co_appearance_rank(pairs).collect()}
    assert n_read.value == len(rows)
    assert len(ranks) == 7 and ranks["US2", "a"] == pytest.approx(0.5) and ranks["US1", "b"] > ranks["US1", "c"]


def test_saved_tables_read_the_log_once_for_each_result(spark, log, tmp_path):
    n_rows = log.count()
    rows, n_read = counted(log)
    store.facts_by_interval_write(spark, rows, str(tmp_path / "facts"))
    assert n_read.value == n_rows
    store.write_quality_report(rows, str(tmp_path / "quality"))
    assert n_read.value <= 4 * n_rows


def test_fact_slice_takes_the_label_from_the_saved_table(spark, log, tmp_path, monkeypatch):
    log.write.parquet(str(tmp_path / "frame_log.parquet"))
    monkeypatch.delattr(jobs, "_labels")  # would read the log again
    rows = jobs.fact_slice(spark, str(tmp_path)).collect()
    assert rows and {(r["version_season"], r["sampling_interval"]) for r in rows} == {("US2", 5)}


@pytest.mark.parametrize("job", [timeline.season_timeline, blocks.labelled_fact])
def test_frames_are_computed_once(log, job):
    assert not [line for line in final_plan(job(log)) if "ReusedExchange" in line]


def test_comparison_computes_the_totals_once(spark):
    rows = [("a", "US1", 5, "x", "X", 60), ("b", "US1", 1, "x", "X", 120), ("a", "US2", 5, "x", "X", 60), ("b", "US2", 5, "x", "X", 60)]
    columns = "source string, version_season string, sampling_interval int, castaway_id string, full_name string, total_screen_time bigint"
    totals, n_read = counted(spark.createDataFrame(rows, columns))
    points = reports.comparison_in_range(reports.interval_comparison(totals, "a", "b"))
    assert [tuple(r) for r in points.collect()] == [("US1", "x", "X", 5, 1, 1.0, 2.0)]
    assert n_read.value == len(rows)


def test_many_seasons_are_written_by_several_tasks(spark, tmp_path):
    rows = [("a", 1, 5, f"US{k}", 5) for k in range(40)]
    store.write_facts(spark.createDataFrame(rows, store.FACTS_BY_INTERVAL), str(tmp_path))
    files = [f.name for f in tmp_path.glob("rows/**/part-*.parquet")]
    assert len(files) == 40 and len({name.split("-")[1] for name in files}) > 1
    assert store.read_facts(spark, str(tmp_path)).count() == 40


def test_comparison_of_runs_computes_the_frames_once(spark, log, tmp_path):
    log.write.parquet(str(tmp_path / "frame_log.parquet"))
    log.where("file like '%0.png'").write.parquet(str(tmp_path / "frame_log_rerun.parquet"))
    spark.createDataFrame([], CASTAWAYS).write.parquet(str(tmp_path / "castaways.parquet"))
    points = jobs.comparison_in_range(spark, str(tmp_path))
    assert not [line for line in final_plan(points) if "ReusedExchange" in line and "episode" in line]
    assert {(r["interval_x"], r["interval_y"]) for r in points.collect()} == {(5, 10)}
