"""The published data set and the portrait audit on hand-worked rows, all made up."""

from __future__ import annotations

import datetime as dt

from screentime.operators.portraits import portrait_label_audit
from screentime.operators.timeline import season_timeline
from screentime.sources.tables import CASTAWAYS, FRAME_LOG

NOON = dt.datetime(2025, 3, 1, 12)


def log_of(spark, rows):
    return spark.createDataFrame([(f"{name}.png", faces, NOON) for name, faces in rows], FRAME_LOG)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_episodes_follow_each_other_in_the_season(spark):
    log = log_of(spark, [
        ("us1E01_00000", ["US100-a"]), ("us1E01_00005", ["US100-a", "US100-a", "host"]), ("us1E01_00010", None),
        ("us1E01_00005", ["US100-a", "US100-a", "host"]),  # a copy
        ("us1E02_00007", ["US100-a"]),  # one frame: no rows, but seven seconds long
        ("us1E04_00002", ["-x", "noid"]), ("us1E04_00004", ["unknown"]),  # an empty id, and a label without one
        ("us2E01_00003", []), ("us2E01_00006", ["US200-b"]), ("us2E01", ["US200-b"]),
    ])
    assert rows_of(season_timeline(log)) == sorted([
        ("US1", 5, 1, 5, "US100", 10), ("US1", 5, 1, 5, "host", 5),
        ("US1", 19, 4, 2, "", 2), ("US1", 21, 4, 4, "unknown", 2),
        ("US2", 6, 1, 6, "US200", 3),
    ], key=str)


def test_portraits_against_labels(spark):
    cast = [
        ("US100", "Ann"), ("US100", "Ann"), ("US101", "Ka-Ren"), ("US102", "Zoé"), ("US103", "Bob"),
    ]
    rows = [(i, "US", 1, "US1", name, None, None) for i, name in cast] + [("US900", "US", 9, "US9", "Eve", None, None), ("US300", "US", 3, "US3", "Kim", None, None)]
    log = log_of(spark, [
        ("us1E01_00001", ["US100-ann", "US100-ann", "US101-ka-ren", "unknown", "host", None]),
        ("us1E01_00001", ["US100-Ann", "Unknown"]), ("us1E01_00002", ["US102-zoé", "host-cam2"]),
        ("us3E01_00002", []), ("us9", ["US900-eve"]),
    ])
    assert rows_of(portrait_label_audit(log, spark.createDataFrame(rows, CASTAWAYS))) == sorted([
        ("US1", "US100-ann", "US100", "US100", 2, "right"),
        ("US1", "US101-ka-ren", "US101", "US101-ka", 1, "wrong_id"),
        ("US1", "US102-zoé", "US102", "US102", 1, "right"),
        ("US1", "US103-bob", "US103", "US103", 0, "never_seen"),
        ("US1", "US100-Ann", None, "US100", 1, "no_portrait"),
        ("US1", "Unknown", None, None, 1, "no_portrait"),
        ("US1", "host-cam2", None, "host", 1, "no_portrait"),
        ("US3", "US300-kim", "US300", "US300", 0, "never_seen"),
    ], key=str)
