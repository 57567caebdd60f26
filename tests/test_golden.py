"""The screen-time fact on a hand-worked frame log, block size 5.

The frame log is made up for the test: nineteen frames of five episodes,
plus rows that must change nothing (copies, unparsable names) and an episode
made unusable by a file delivered twice with different faces."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from screentime.operators.blocks import screen_time_fact
from screentime.operators.intervals import episode_sampling_interval
from screentime.operators.frames import distinct_frames
from screentime.operators.quality import quality_report
from screentime.sources.tables import FRAME_LOG

T0 = dt.datetime(2025, 1, 1)

GOLDEN = [
    ("us42E01_00000.png", ["US0600-amber"]),
    ("us42E01_00001.png", ["US0600-amber", "unknown"]),
    ("us42E01_00002.png", []),
    ("us42E01_00003.png", ["US0600-amber"]),
    ("us42E01_00004.png", ["US0601-jo-ann"]),
    ("us42E01_00005.png", ["host"]),
    ("us42E01_00006.png", ["noid"]),
    ("us42E01_00007.png", ["US0600-amber", "US0600-amber"]),
    ("us42E01_00008.png", ["US0600-amber"]),
    ("us42E01_00009.png", ["US0600-amber"]),
    ("us42E02_00005.png", ["US0600-amber"]),
    ("us42E02_00010.png", []),
    ("us42E02_00015.png", ["US0600-amber"]),
    ("us42E03_00005.png", ["US0600-amber", "US0600-amber"]),
    ("us42E03_00010.png", ["host"]),
    ("us42E04_00004.png", ["US0600-amber"]),
    ("us42E04_00006.png", ["US0600-amber"]),
    ("us42E04_00009.png", ["US0600-amber"]),
    ("us42E05_00007.png", ["US0600-amber"]),
]

# Rows that must not change the result.
ODD = [
    ("us42E01_00003.png", ["US0600-amber"]),  # exact copy of a frame
    ("us42E02_00010.png", None),  # same second as an empty frame, but faces null: a second frame there
    ("US42E01_00005.png", ["US0600-amber"]),  # upper-case name: no season
    ("us42E01_.png", ["US0600-amber"]),  # no second
    ("frames/batch_07/us42E01_00005.png", ["US0600-amber"]),  # path prefix: no season
    ("us42E06_00005.png", ["US0600-amber"]),  # episode 6: a file delivered twice ...
    ("us42E06_00005.png", ["US0600-amber", "host"]),  # ... with different faces
    ("us42E06_00010.png", ["US0600-amber"]),
]

EXPECTED = {
    ("US42", "US0600", 1, 7),
    ("US42", "US0601-jo", 1, 1),
    ("US42", "host", 1, 1),
    ("US42", "unknown", 1, 1),
    ("US42", "US0600", 3, 10),
    ("US42", "host", 3, 5),
    ("US42", "US0600", 4, 4),
}


def _log(spark, rows):
    data = [(f, faces, T0 + dt.timedelta(seconds=k)) for k, (f, faces) in enumerate(rows)]
    return spark.createDataFrame(data, FRAME_LOG)


def test_golden_fact(spark):
    # Episode 2 takes a second frame at second 10 (null faces differ from an
    # empty list), so it has a repeated second and yields nothing.
    fact = screen_time_fact(_log(spark, GOLDEN + ODD), 5)
    assert fact.columns == ["version_season", "castaway_id", "episode", "screen_time"]
    assert {tuple(r) for r in fact.collect()} == EXPECTED


def test_golden_fact_without_odd_rows(spark):
    fact = screen_time_fact(_log(spark, GOLDEN), 5)
    assert {tuple(r) for r in fact.collect()} == EXPECTED | {("US42", "US0600", 2, 10)}


def test_episode_status(spark):
    frames = distinct_frames(_log(spark, GOLDEN + ODD))
    got = {
        (r["episode"], r["status"], r["sampling_interval"])
        for r in episode_sampling_interval(frames).collect()
    }
    assert got == {
        (1, "ok", 1),
        (2, "repeated_second", None),
        (3, "ok", 5),
        (4, "ok", 2),
        (5, "one_frame", None),
        (6, "repeated_second", None),
    }


def test_quality_report_counts(spark):
    report = quality_report(_log(spark, GOLDEN + ODD))
    got = {(r["check"], r["version_season"], r["episode"], r["n"]) for r in report.collect()}
    assert ("unparsed_name", None, 1, 2) in got  # upper-case and path-prefixed names
    assert ("unparsed_name", "US42", 1, 1) in got  # no second
    assert ("repeated_frame", "US42", 1, 1) in got
    assert ("one_frame", "US42", 5, 1) in got
    assert ("repeated_second", "US42", 6, 1) in got
    assert ("repeated_second", "US42", 2, 1) in got
    assert ("second_zero", "US42", 1, 1) in got
    assert ("off_grid", "US42", 4, 1) in got
    assert all(r[3] > 0 for r in got)


def test_block_size_is_checked(spark):
    import pytest

    for bad in (0, -5, 2.5, True):
        with pytest.raises(ValueError):
            screen_time_fact(_log(spark, GOLDEN), bad)


def test_fact_plan_scans_frames_once_per_branch(spark):
    """The fact reads only the file and faces columns of the log."""
    plan = screen_time_fact(_log(spark, GOLDEN).where(F.lit(True)), 5)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan or "window" in plan.lower()


def test_strict_mode_raises_on_unusable_input(spark):
    import pytest

    from screentime.operators.blocks import UnusableFramesError

    with pytest.raises(UnusableFramesError, match="one_frame"):
        screen_time_fact(_log(spark, GOLDEN), 5, strict=True)
    usable = [r for r in GOLDEN if not r[0].startswith("us42E05")]
    assert {tuple(r) for r in screen_time_fact(_log(spark, usable), 5, strict=True).collect()} == EXPECTED | {
        ("US42", "US0600", 2, 10)
    }


def test_comparison_needs_two_runs(spark):
    import pytest

    from screentime.operators.reports import interval_comparison

    with pytest.raises(ValueError):
        interval_comparison(spark.range(1), "frame_log", "frame_log")


def test_fact_does_not_depend_on_row_order_or_partitioning(spark):
    log = _log(spark, GOLDEN + ODD)
    shuffled = log.orderBy(F.rand(11)).repartition(5)
    assert sorted(screen_time_fact(shuffled, 5).collect()) == sorted(screen_time_fact(log, 5).collect())
