"""Revisions, match scores, sampling rates and the cast panel on hand-worked rows.

All rows are made up. The first ones of each case say what the answer must be."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from screentime.operators import panel, revisions, sampling
from screentime.operators.blocks import screen_time_fact
from screentime.plans import jobs
from screentime.sources import read_frame_log
from screentime.sources.tables import CASTAWAYS, CONFESSIONALS, FRAME_LOG


def landed(day, hour=12):
    return dt.datetime(2025, 3, day, hour)


def log_of(spark, rows):
    return spark.createDataFrame([(f"{name}.png", faces, time) for name, faces, time in rows], FRAME_LOG)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_value_that_goes_and_comes_back_has_two_spans(spark):
    a = ["US100-a"]
    log = log_of(spark, [
        ("us1E01_00005", a, landed(1)), ("us1E01_00010", a, landed(1)),  # 10 s on day 1
        ("us1E01_00015", [], landed(2)),  # nothing changes
        ("us1E01_00012", None, landed(3)),  # interval 2: only second 10 is on the grid
        ("us1E01_00010", ["US100-b"], landed(5)),  # two frames at one second: no interval
        ("us1E01_00005", a, landed(7)),  # a copy
        ("us1E02_00005", a, landed(5, 23)), ("us1E02_00010", [], landed(5, 1)),
        ("broken", a, landed(9)),
    ])
    day = lambda n: dt.date(2025, 3, n)
    assert rows_of(revisions.fact_revision_history(log)) == [
        ("US1", "US100", 1, day(1), day(3), 10),
        ("US1", "US100", 1, day(3), day(5), 2),
        ("US1", "US100", 2, day(5), None, 5),
    ]


def test_an_episode_has_one_span_per_interval_not_per_day(spark):
    day = lambda n: dt.date(2025, 3, n)
    steady = [("US1", 1, 5 * n, day(n)) for n in range(1, 29)]
    finer = [("US1", 2, 4090, day(1)), ("US1", 2, 4100, day(2)), ("US1", 2, 9000, day(3)), ("US1", 2, 4095, day(4)), ("US1", 2, 9000, day(6))]
    seconds = spark.createDataFrame([*steady, *finer, ("US1", 3, 5, day(1))], "version_season string, episode int, episode_ts int, day date")
    assert set(rows_of(revisions.interval_spans(seconds))) == {
        ("US1", 1, 5, day(2), None),
        ("US1", 2, 10, day(2), day(4)),
        ("US1", 2, 5, day(4), day(6)),
    }


def test_revisions_equal_the_fact_of_every_day(spark, data_root):
    log = read_frame_log(spark, str(data_root / "sf0.001"))
    season = [r[0] for r in screen_time_fact(log).groupBy("version_season").count().orderBy("count", "version_season").limit(2).collect()]
    log = log.where(F.regexp_extract("file", "^[a-z]+[0-9]+", 0).isin(*[s.lower() for s in season])).cache()
    history = revisions.fact_revision_history(log).cache()
    assert rows_of(history.where("valid_to is null").select("version_season", "castaway_id", "episode", "screen_time")) == rows_of(screen_time_fact(log))
    days = sorted(r[0] for r in log.select(revisions.utc_day(F.col("landed_at"))).distinct().collect())
    for day in days[:: max(1, len(days) // 4)]:
        then = history.where((F.col("valid_from") <= day) & F.coalesce(F.col("valid_to") > day, F.lit(True)))
        want = screen_time_fact(log.where(revisions.utc_day(F.col("landed_at")) <= day))
        assert rows_of(then.select("version_season", "castaway_id", "episode", "screen_time")) == rows_of(want)


def test_an_episode_comes_whole_from_its_finer_run(spark):
    one = log_of(spark, [
        ("us1E01_00005", ["US100-a"], landed(1)), ("us1E01_00010", ["US100-a"], landed(1)),
        ("us1E02_00002", ["US100-a"], landed(1)), ("us1E02_00004", [], landed(1)),
        ("us1E03_00005", ["US100-a"], landed(1)),  # no interval
        ("us1E04_00005", ["US100-a"], landed(1)), ("us1E04_00010", [], landed(1)),
    ])
    two = log_of(spark, [
        ("us1E01_00001", [], landed(1)), ("us1E01_00002", None, landed(1)),  # finer, but shows nobody
        ("us1E02_00005", ["US100-b"], landed(1)), ("us1E02_00010", ["US100-b"], landed(1)),
        ("us1E03_00010", ["US101-b"], landed(1)), ("us1E03_00020", [], landed(1)),
        ("us1E04_00005", ["US102-c"], landed(1)), ("us1E04_00010", [], landed(1)),  # as fine: the first run counts
    ])
    assert rows_of(sampling.best_run_fact({"one": one, "two": two})) == [
        ("US1", "US100", 2, 2, "one", 2),
        ("US1", "US100", 4, 5, "one", 5),
        ("US1", "US101", 3, 10, "two", 10),
    ]


def test_a_coarser_rate_misses_people(spark):
    rows = [(f"us1E01_{s:05d}", ["US100-a"] if s <= 10 else [], landed(1)) for s in range(5, 35, 5)]
    rows += [("us1E02_00005", ["US101-b"], landed(1)), ("us1E02_00010", [], landed(1))]
    # Person 100 has 10 s; every second frame gives 10 s at second 10, every fifth one nothing. Person 101 is missed.
    assert rows_of(sampling.coarser_sampling_cost(log_of(spark, rows))) == [
        ("US1", 2, 2, 1, 15, 10, 2.5),
        ("US1", 5, 2, 2, 15, 0, 7.5),
    ]
    with pytest.raises(ValueError):
        sampling.coarser_sampling_cost(log_of(spark, rows), (0,))


def test_the_panel_has_unseen_people_and_whole_labels(spark):
    log = log_of(spark, [
        ("us1E01_00005", ["US100-jo-ann", "US101-é"], landed(1)), ("us1E01_00010", ["US100-jo"], landed(1)),
        ("us1E02_00005", ["US100-jo-ann"], landed(1)), ("us1E02_00010", [], landed(1)),
        ("us1E03_00005", ["US100-jo-ann"], landed(1)),
    ])
    cast = [("US100", "US", 1, "US1", "Jo-Ann", "Jo", 1), ("US100", "US", 1, "US1", "Jo-Ann", "Jo", 3), ("US101", "US", 1, "US1", "É", None, 1), ("US102", "US", 1, "US1", "Z", None, 2), ("US103", "US", 1, "US1", "Y", None, None)]
    asked = [("US1", "US100", 1, "Jo-Ann", 2)] * 2 + [("US1", "US100", 1, "Jo-Ann", 3), ("US1", "US102", 2, "Z", None)]
    rows = panel.cast_episode_panel(log, spark.createDataFrame(cast, CASTAWAYS), spark.createDataFrame(asked, CONFESSIONALS))
    assert rows_of(rows) == [
        ("US1", "US100", 1, 3, 5, 5),
        ("US1", "US100", 2, 3, 5, 0),
        ("US1", "US101", 1, 1, 5, 0),
        ("US1", "US102", 1, 2, 0, 0),
        ("US1", "US102", 2, 2, 0, None),
    ]
    seen = {r.episodes_before_exit: r for r in panel.visibility_before_exit(rows).collect()}
    assert {k: (r.version, r.n_rows, r.n_unseen, round(r.relative_screen_time, 9)) for k, r in seen.items()} == {
        0: ("US", 2, 1, 0.75), 1: ("US", 2, 1, 1.0), 2: ("US", 1, 0, 1.5),
    }
    assert sum(r.n_rows * r.relative_screen_time for r in seen.values()) == pytest.approx(5)


def test_a_manifest_of_one_season(spark, data_root):
    folder = str(data_root / "sf0.001")
    got = jobs.season_portrait_manifest(spark, folder, base_url="p/")
    row = got.first()
    assert row.url == f"p/US97{row.castaway_id}.png" and row.folder == "img/us97/cast/"
    assert jobs.season_portrait_manifest(spark, folder, "us", 97).count() == 0
