"""JSON documents to saved tables, and reports from those, on made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from screentime.operators import blocks
from screentime.plans import store
from screentime.plans.json_logs import process_json_logs
from screentime.plans.saved_reports import saved_fact_reports, saved_facts, saved_interval_comparison
from screentime.sources.json_frames import frame_json_scan
from screentime.sources.tables import CASTAWAYS, CONFESSIONALS, FACT, FRAME_LOG

A = ["US100-a"]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_mixed_documents_give_one_fact(spark, tmp_path):
    documents = {
        "a/list.json": [{"file": "us1E01_00005.png", "faces": A}, {"file": "us1E01_00015.png"}, {"faces": A}, {"file": "us1E01_00020.png", "faces": 7}],
        "b.json": {"file": ["us1E01_00010.png", "us2E01_00005.png", "us2E01_00010.png"], "faces": [A, ["host"], None]},
        "uneven.json": {"file": ["us1E01_00025.png", "us1E01_00030.png"], "faces": [A]},
        "no_faces.json": {"file": ["us1E01_00035.png", "US1E01_00040.png"]},
        "wrong.json": {"file": ["us1E01_00045.png"], "faces": "none"},
        "empty.json": [],
    }
    for name, content in documents.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(json.dumps(content, indent=1))
    (tmp_path / "in" / "cut.json").write_text('[{"file": "us1E01_00050.png", "fa')
    current, quarantine, quality, facts = (str(tmp_path / x) for x in ("current", "quarantine", "quality", "facts"))
    store.write_current(spark.createDataFrame([("US1", "old", 9, 1), ("US3", "kept", 1, 7)], FACT), current)
    got = process_json_logs(spark, str(tmp_path / "in"), current, quarantine, quality, facts)
    assert rows_of(got) == [("US1", "US100", 1, 10), ("US2", "host", 1, 5)]
    assert rows_of(store.read_current(spark, current)) == [*rows_of(got), ("US3", "kept", 1, 7)]
    assert rows_of(saved_facts(spark, facts, "us1", (5,))) == [("US1", 5, "US100", 1, 10)]
    reasons = [(str(r.document).rpartition("/")[2], r.reason) for r in spark.read.parquet(quarantine).collect()]
    assert sorted(r for r in reasons if r[0] != "None") == [
        ("cut.json", "document"), ("list.json", "faces"), ("list.json", "no file"), ("uneven.json", "document"), ("wrong.json", "document"),
    ]
    assert len(reasons) == 6 and store.read_quality_report(spark, quality).count() > 0


def test_two_lists_without_faces_are_frames(spark, tmp_path):
    (tmp_path / "x.json").write_text('{"file": ["us1E01_00005.png", "us1E01_00010.png"]}')
    got = frame_json_scan(spark, {"columns": str(tmp_path)})
    assert rows_of(got) == [("columns", "us1E01_00005.png", None), ("columns", "us1E01_00010.png", None)]


def test_a_season_that_loses_its_label_loses_its_saved_rows(spark, tmp_path):
    time = dt.datetime(2025, 1, 1)
    rows = [(f"us{s}E01_{k:05d}.png", A, time) for s in (1, 2) for k in (5, 10)]
    path = str(tmp_path / "facts")
    assert store.facts_by_interval_write(spark, spark.createDataFrame(rows, FRAME_LOG), path).count() == 2
    rows.append(("us1E01_00010.png", [], time))  # two frames at one second
    assert rows_of(store.facts_by_interval_write(spark, spark.createDataFrame(rows, FRAME_LOG), path)) == [("US2", 5, "US100", 1, 10)]


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("saved") / "facts")
    rows = [("US1", 5, "US100", 1, 60), ("US1", 5, "US100", 2, 30), ("US1", 5, "host", 1, 15), ("US1", 10, "US100", 1, 120), ("US1", 10, "us-x", 1, 6), ("US2", 5, "US100", 1, 9)]
    store.write_facts(spark.createDataFrame(rows, "version_season string, sampling_interval int, castaway_id string, episode int, screen_time bigint"), path)
    cast = spark.createDataFrame([("US100", "US", 1, "US1", "a", "Ann", 3)], CASTAWAYS)
    asked = spark.createDataFrame([("US1", "US100", 1, "a", 2), ("US1", "US100", 2, "a", 3), ("US1", "US100", 7, "a", 9)], CONFESSIONALS)
    return path, cast, asked


def test_reports_keep_intervals_apart(spark, saved):
    path, cast, asked = saved
    assert rows_of(saved_fact_reports(spark, path, asked, cast, "us1")) == sorted([
        ("interviews", "US1", 5, None, "a", None, 90, 5),
        ("interviews", "US1", 10, None, "a", None, 120, 2),
        ("exits", "US1", 5, "US100", "Ep. 3 - Ann", 3, 90, None),
        ("exits", "US1", 5, "host", "Ep. NA - host", None, 15, None),
        ("exits", "US1", 10, "US100", "Ep. 3 - Ann", 3, 120, None),
        ("exits", "US1", 10, "us-x", "Ep. NA - us-x", None, 6, None),
    ], key=str)
    assert {r.sampling_interval for r in saved_fact_reports(spark, path, asked, cast, None, 10).collect()} == {10}
    plan = saved_facts(spark, path, "US1", (5,))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "US1" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]


def test_swapped_intervals_swap_x_and_y(spark, saved):
    path, cast, _ = saved
    want = [("US1", 5, 10, "US100", "Ann", 1.5, 2.0), ("US1", 5, 10, "host", "Host", 0.25, None), ("US1", 5, 10, "us-x", "Us-X", None, 0.1)]
    assert rows_of(saved_interval_comparison(spark, path, cast)) == want
    swapped = rows_of(saved_interval_comparison(spark, path, cast, "us1", (10, 5)))
    assert swapped == [(s, j, i, c, n, y, x) for s, i, j, c, n, x, y in want]
    assert saved_interval_comparison(spark, path, cast, "US2", (5, 10)).count() == 0
    for wrong in ((5, 5), (5,), (1, 5, 10)):
        with pytest.raises(ValueError):
            saved_interval_comparison(spark, path, cast, "US1", wrong)
