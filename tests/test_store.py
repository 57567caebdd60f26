"""Saved tables: partition replacement, idempotent reruns, a resumable
backfill, the daily upsert and its replay, the history versions and the
landing of clean frames."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from screentime.operators.blocks import screen_time_fact
from screentime.plans import store
from screentime.sources import read_fact_history, read_frame_log
from screentime.sources.tables import FRAME_LOG


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _rows_of(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def log(spark, data_root):
    return read_frame_log(spark, str(data_root / "sf0.001"))


def test_season_refresh_replaces_only_its_partition(spark, log, tmp_path):
    path = str(tmp_path / "current")
    fact = screen_time_fact(log)
    seasons = sorted(r[0] for r in fact.select("version_season").distinct().collect())
    target, other = seasons[0], seasons[1]
    stale = fact.withColumn("screen_time", F.col("screen_time") + 1000)
    store.write_current(stale, path)
    got = store.season_fact_refresh(spark, log, target.lower(), path)
    assert _rows(got) == _rows(fact.where(F.col("version_season") == target))
    table = store.read_current(spark, path)
    assert _rows(table.where(F.col("version_season") == other)) == _rows(stale.where(F.col("version_season") == other))
    before = _rows(table)
    first = _rows(got)
    again = store.season_fact_refresh(spark, log, target.upper(), path)
    assert _rows(again) == first
    assert _rows(store.read_current(spark, path)) == before


def test_refresh_removes_a_season_that_has_no_fact_any_more(spark, tmp_path):
    # Made-up frames: a second, different frame at one second leaves the episode without an interval.
    schema, path = "file string, faces array<string>, landed_at timestamp", str(tmp_path / "current")
    rows = [(f"{season}E01_{k:05d}.png", ["host"], None) for season in ("us01", "us02") for k in (5, 10, 15)]
    for season in ("us01", "us02"):
        assert store.season_fact_refresh(spark, spark.createDataFrame(rows, schema), season, path).count() == 1
    rows.append(("x/us01E01_00010.png", ["unknown"], None))
    rows.append(("us01E01_00010.png", ["unknown"], None))
    assert store.season_fact_refresh(spark, spark.createDataFrame(rows, schema), "us01", path).count() == 0
    assert [tuple(r)[0] for r in store.read_current(spark, path).collect()] == ["US02"]


def test_saved_partitions_have_few_files(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        fact = spark.range(4000, numPartitions=8).selectExpr(
            "concat('US0', id % 4) version_season", "'host' castaway_id", "cast(id as int) episode", "id screen_time"
        )
        store.write_current(fact, str(tmp_path / "current"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list((tmp_path / "current").glob("*/*.parquet"))) == 4


def test_facts_table_rewrites_one_partition(spark, log, tmp_path):
    path = str(tmp_path / "facts")
    written = store.facts_by_interval_write(spark, log, path)
    first = _rows(written)
    assert first
    season = first[0][0]
    interval = first[0][1]
    only = store.facts_by_interval(log.where(F.col("file").startswith(season.lower())))
    store.write_facts(only.where(F.col("version_season") == season), path)
    assert _rows(store.read_facts(spark, path)) == first
    plan = store.fact_slice(spark, path, season.lower(), interval)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partition" in plan.lower()


FACTS = "version_season string, sampling_interval int, castaway_id string, episode int, screen_time bigint"


def test_facts_are_published_as_a_whole(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "facts")
    table = lambda *rows: spark.createDataFrame(list(rows), FACTS)
    assert store.read_facts(spark, path).count() == 0
    first = [("US01", 5, "host", 1, 10), ("US01", 10, "host", 1, 20), ("US02", None, "host", 1, 30), ("US 3/ü", 5, "host", 1, 40)]
    store.write_facts(table(*first), path)
    begun = store.read_facts(spark, path)

    # A stop after the rows are written, before they are published.
    real = store._overwrite_partitions

    def stopped(*args):
        real(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, "_overwrite_partitions", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        store.write_facts(table(("US01", 5, "host", 1, 99)), path)
    monkeypatch.undo()
    assert set(_rows_of(store.read_facts(spark, path))) == set(first)

    # One interval is replaced; the season's other interval stays unless the season is named.
    store.write_facts(table(("US01", 5, "host", 1, 11)), path)
    assert set(_rows_of(store.read_facts(spark, path))) == {("US01", 5, "host", 1, 11), *first[1:]}
    store.write_facts(table(("US01", 2, "host", 1, 12)), path, ["US01", "US02"])
    assert set(_rows_of(store.read_facts(spark, path))) == {("US01", 2, "host", 1, 12), first[3]}
    assert set(_rows_of(begun)) == set(first)

    store.write_facts(table(), path, ["US01", "US 3/ü"])
    assert store.read_facts(spark, path).count() == 0
    store.write_facts(table(first[0]), path)
    assert _rows_of(store.read_facts(spark, path)) == first[:1]


def test_replaced_facts_are_not_read(spark, tmp_path):
    path = str(tmp_path / "facts")
    rows = [("US01", 5, "host", 1, 10), ("US02", 5, "host", 1, 20)]
    store.write_facts(spark.createDataFrame(rows, FACTS), path)
    store.write_facts(spark.createDataFrame(rows[:1], FACTS), path)
    scans = store.read_facts(spark, path)
    scans.collect()
    plan = scans._jdf.queryExecution().executedPlan()
    files = plan.collectLeaves().head().metrics().apply("numFiles").value()
    assert files == 2


def test_history_versions_keep_old_readable(spark, log, data_root, tmp_path):
    root = str(tmp_path / "history")
    history = read_fact_history(spark, str(data_root / "sf0.001"))
    v1 = store.write_history_version(store.merge_history(screen_time_fact(log), history), root)
    first = _rows(store.read_history_version(spark, root, v1))
    fresh = screen_time_fact(log).where(F.col("version_season") == F.lit("none"))
    v2 = store.write_history_version(store.merge_history(fresh, history), root)
    assert v2 != v1
    assert _rows(store.read_history_version(spark, root, v1)) == first
    assert _rows(store.read_history_version(spark, root)) == _rows(store.read_history_version(spark, root, v2))


@pytest.mark.parametrize("stop_at", [1, 2])
def test_backfill_resumes_after_a_stop(spark, log, tmp_path, monkeypatch, stop_at):
    def paths(name):
        root = tmp_path / name
        return [str(root / p) for p in ("current", "facts", "quality", "progress")]

    whole = store.all_seasons_backfill(spark, log, *paths("whole"), seasons_per_batch=1)
    real = store.record_progress
    calls = {"n": 0}

    def stop_after_first(spark_, path, steps):
        calls["n"] += 1
        if calls["n"] == stop_at:
            raise RuntimeError("stopped")
        real(spark_, path, steps)

    monkeypatch.setattr(store, "record_progress", stop_after_first)
    with pytest.raises(RuntimeError):
        store.all_seasons_backfill(spark, log, *paths("resumed"), seasons_per_batch=1)
    monkeypatch.setattr(store, "record_progress", real)
    resumed = store.all_seasons_backfill(spark, log, *paths("resumed"), seasons_per_batch=1)
    assert _rows(resumed) == _rows(whole) == _rows(screen_time_fact(log))
    w, r = paths("whole"), paths("resumed")
    assert _rows(store.read_facts(spark, w[1])) == _rows(store.read_facts(spark, r[1]))
    assert _rows(spark.read.parquet(w[2])) == _rows(spark.read.parquet(r[2]))


def test_backfill_batches_grow_with_the_seasons():
    names = [f"US{k}" for k in range(6640)]
    assert [len(b) for b in store.season_batches(names[:60])] == [25, 25, 10]
    assert len(store.season_batches(names)) == 20
    assert sum(store.season_batches(names), []) == names


def test_backfill_after_a_finished_one_reads_the_log_again(spark, tmp_path):
    # Made-up rows: a season whose first episode lands later, with another
    # interval, and whose lone frame gets a second one; and a season that is new.
    t = dt.datetime(2025, 3, 1, 12)
    first = [("us50E02_00005.png", ["US5000-a"], t), ("us50E02_00010.png", ["US5000-a"], t), ("us50E03_00005.png", ["US5000-a"], t)]
    later = [("us50E01_00010.png", ["US5001-b"], t), ("us50E01_00020.png", ["US5001-b"], t)]
    later += [("us50E03_00010.png", ["US5000-a"], t), ("us51E01_00005.png", ["US5100-c"], t), ("us51E01_00010.png", ["US5100-c"], t)]
    paths = [str(tmp_path / p) for p in ("current", "facts", "quality", "progress")]
    for rows in (first, first + later):
        log = spark.createDataFrame(rows, FRAME_LOG)
        assert _rows(store.all_seasons_backfill(spark, log, *paths)) == _rows(screen_time_fact(log)) != []
        assert _rows(store.read_facts(spark, paths[1])) == _rows(store.facts_by_interval(log))
        report = store.quality_report(log).select("check", "version_season", "episode", "n")
        assert _rows(store.read_quality_report(spark, paths[2])) == _rows(report)


def test_daily_upsert_ends_at_the_fact_and_replay_changes_nothing(spark, log, tmp_path):
    path, progress = str(tmp_path / "episodes"), str(tmp_path / "progress")
    table = _rows(store.episode_fact_upsert(spark, log, path, progress, days_per_run=60))
    assert table == _rows(screen_time_fact(log))
    days = store.landing_days(log)
    store.replay_day(spark, log, days[len(days) // 2], path, progress)
    assert _rows(store.read_episode_table(spark, path)) == table
    again = store.episode_fact_upsert(spark, log, path, progress, days_per_run=60)
    assert _rows(again) == table


def test_replaced_episodes_share_files(spark, tmp_path):
    path = str(tmp_path / "episodes")
    fact = spark.range(30).selectExpr("'US50' version_season", "'host' castaway_id", "cast(id as int) episode", "id + 5 screen_time")
    store.replace_episodes(fact, fact.select("version_season", "episode"), path)
    store.replace_episodes(fact.where("episode = 1"), fact.where("episode < 3").select("version_season", "episode"), path)
    assert _rows(store.read_episode_table(spark, path)) == _rows(fact.where("episode = 1 or episode > 2"))
    assert len(list((tmp_path / "episodes").rglob("*.parquet"))) == 2


def test_daily_batches_of_one_day_equal_the_fact(spark, tmp_path):
    # Made-up rows: an episode that first has one frame (no interval), gains
    # frames a day later, then a conflicting copy that empties it.
    t = dt.datetime(2025, 3, 1, 12)
    rows = [
        ("us50E01_00005.png", ["US5000-a"], t),
        ("us50E02_00005.png", ["US5001-b"], t),
        ("us50E02_00010.png", ["US5001-b"], t),
        ("us50E01_00010.png", ["US5000-a"], t + dt.timedelta(days=1)),
        ("us50E01_00015.png", ["US5000-a"], t + dt.timedelta(days=1)),
        ("us50E02_00010.png", ["US5001-b", "host"], t + dt.timedelta(days=2)),
    ]
    log = spark.createDataFrame(rows, FRAME_LOG)
    path, progress = str(tmp_path / "episodes"), str(tmp_path / "progress")
    for k in range(1, 4):
        part = log.where(F.to_date("landed_at") < F.lit(t.date() + dt.timedelta(days=k)))
        table = _rows(store.episode_fact_upsert(spark, part, path, progress, days_per_run=1))
        assert table == _rows(screen_time_fact(part))
    assert {r[2] for r in table} == {1}


def test_ingest_validates_schema_and_quarantines(spark, log, tmp_path):
    clean = store.frame_log_ingest(spark, log, str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    assert clean.count() == store.clean_frames(log).count()
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert quarantine.count() == store.unparsed_rows(log).count()
    with pytest.raises(ValueError):
        store.check_frame_schema(log.withColumn("faces", F.col("file")))
