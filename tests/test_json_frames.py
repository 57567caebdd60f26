"""Frame logs stored as JSON documents in both layouts."""

from __future__ import annotations

import json

from screentime.sources.json_frames import frame_json_scan, read_frame_json, split_corrupt

# Made-up frames: a null and a missing face list, an empty one, non-ASCII
# labels and a repeated record.
RECORDS = [
    {"file": "us42E01_00005.png", "faces": ["US0600-amber", "unknown"]},
    {"file": "us42E01_00010.png", "faces": []},
    {"file": "us42E01_00015.png", "faces": None},
    {"file": "us42E01_00020.png"},
    {"file": "us42E01_00025.png", "faces": ["US0601-mö", "US0602-ka ren"]},
    {"file": "us42E01_00025.png", "faces": ["US0601-mö", "US0602-ka ren"]},
]

EXPECTED = sorted(
    [
        ("us42E01_00005.png", ("US0600-amber", "unknown")),
        ("us42E01_00010.png", ()),
        ("us42E01_00015.png", None),
        ("us42E01_00020.png", None),
        ("us42E01_00025.png", ("US0601-mö", "US0602-ka ren")),
        ("us42E01_00025.png", ("US0601-mö", "US0602-ka ren")),
    ],
    key=repr,
)


def _rows(df):
    return sorted(((r["file"], None if r["faces"] is None else tuple(r["faces"])) for r in df.collect()), key=repr)


def test_both_layouts_read_the_same_rows(spark, tmp_path):
    records, columns = tmp_path / "records", tmp_path / "columns"
    records.mkdir()
    columns.mkdir()
    (records / "a.json").write_text(json.dumps(RECORDS[:3], ensure_ascii=False, indent=1), encoding="utf-8")
    (records / "b.json").write_text(json.dumps(RECORDS[3:], ensure_ascii=False), encoding="utf-8")
    for name, part in (("a.json", RECORDS[:3]), ("b.json", RECORDS[3:])):
        doc = {"file": [r["file"] for r in part], "faces": [r.get("faces") for r in part]}
        (columns / name).write_text(json.dumps(doc, ensure_ascii=False), encoding="utf-8")
    out = frame_json_scan(spark, {"records": str(records), "columns": str(columns)})
    assert out.columns == ["layout", "file", "faces"]
    for layout in ("records", "columns"):
        assert _rows(out.where(out.layout == layout)) == EXPECTED


def test_wrong_types_go_to_quarantine(spark, tmp_path):
    folder = tmp_path / "records"
    folder.mkdir()
    # Made-up documents: one good, one whose face list is a string, one
    # record without a file name.
    (folder / "a.json").write_text(json.dumps([{"file": "us42E01_00005.png", "faces": ["host"]}]), encoding="utf-8")
    (folder / "b.json").write_text(json.dumps([{"file": "us42E01_00010.png", "faces": "host"}]), encoding="utf-8")
    (folder / "c.json").write_text(json.dumps([{"faces": ["host"]}]), encoding="utf-8")
    good, bad = split_corrupt(read_frame_json(spark, str(folder), "records"))
    assert _rows(good) == [("us42E01_00005.png", ("host",))]
    assert bad.count() == 2


def test_scan_writes_the_quarantine(spark, tmp_path):
    folder = tmp_path / "records"
    folder.mkdir()
    # Made-up documents: one good record, one whose face list is a number.
    (folder / "a.json").write_text(json.dumps([{"file": "us42E01_00005.png", "faces": ["host"]}]), encoding="utf-8")
    (folder / "b.json").write_text(json.dumps([{"file": "us42E01_00010.png", "faces": 7}]), encoding="utf-8")
    out = frame_json_scan(spark, {"records": str(folder)}, str(tmp_path / "quarantine"))
    assert _rows(out) == [("us42E01_00005.png", ("host",))]
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert [r["layout"] for r in quarantined] == ["records"]
    assert '"faces": 7' in quarantined[0]["_corrupt_record"]
