"""License names against a direct search; notices on edited copies."""

from __future__ import annotations

import random

from screentime.llm.licenses import TEMPLATES, license_scan
from tests.llm.texts import words

SCHEMA = "doc_id bigint, text string, label string, spans int"
NAMES = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}


def places(text):
    w = words(text)
    return sorted((k, label) for label, name in NAMES.items() for k in range(len(w)) if w[k : k + len(name)] == name)


def test_names_equal_direct_search(spark):
    rng = random.Random(2)
    pool = ["MIT", "license", "License,", "apache", "General", "public", "x", "gnu", "é"]
    rows = [(k, " ".join(rng.choice(pool) for _ in range(rng.randrange(60))), "x", 1) for k in range(200)]
    rows.append((500, "MIT License " * 5000, "x", 1))
    got = {r.doc_id: sorted((s.start, s.label) for s in r.spans if s.is_name) for r in license_scan(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {k: places(text) for k, text, *_ in rows} and sum(map(len, got.values())) > 300


def test_edited_notice_is_one_span(spark):
    notice = next(t.text for t in TEMPLATES if t.text.startswith("Permission is")).split()
    edited = notice[:20] + ["really"] + notice[20:40] + notice[42:]
    rows = [(1, "a b c " + " ".join(edited) + " d", "x", 1), (2, " ".join(notice[:20]), "x", 1), (3, "x\n" + " ".join(notice + ["and"] + notice), "x", 1)]
    got = {r.doc_id: r.spans for r in license_scan(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [(s.label, s.start) for s in got[1]] == [("mit", 3)] and 0.8 < got[1][0].covered < 1
    assert got[2] == [] and [s.covered for s in got[3]] == [1.0, 1.0]


def test_odd_rows(spark):
    rows = [(1, None, "x", 1), (None, "", None, None), (2, "mit license", "x", 1), (2, "mit license", "x", 1), (3, "Licensed under CC BY-NC 4.0.", "x", 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.doc_id or 0, r.n_words, [s.label for s in r.spans]) for r in license_scan(table).collect())
    assert got == [(0, 0, []), (1, 0, []), (2, 2, ["mit"]), (2, 2, ["mit"]), (3, 7, ["cc-by-nc"])]
    assert license_scan(table.limit(0)).count() == 0
