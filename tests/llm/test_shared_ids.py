"""Rows whose doc_id is null or repeated keep their own texts and decisions."""

from __future__ import annotations

import pytest

from screentime.llm.decontamination import contamination, decontaminated
from screentime.llm.mixing import mixed_documents
from screentime.llm.near_duplicates import near_duplicates, without_near_duplicates
from screentime.llm.quality import good_documents
from screentime.llm.secrets import without_secrets

SCHEMA = "doc_id bigint, source string, text string"
PROSE = "The river rose in the night, and by morning the lower fields were under water from the mill to the old bridge."
OTHER = "Nobody in the village could say who had built the tower, or why its only window looked away from the sea."


@pytest.fixture(params=[None, 5])
def shared(request):
    return request.param


def texts(frame):
    return sorted(r.text for r in frame.collect())


def test_quality_drops_only_the_poor_text(spark, shared):
    junk = "$$$ !!! ### @@@ " * 20  # made up for the test
    learned = [(100 + k, "a", f"{PROSE} {OTHER} {k}" if k % 2 else f"{junk}{k}") for k in range(60)]
    labels = spark.createDataFrame([(d, d % 2) for d, *_ in learned], "doc_id bigint, quality int")
    table = spark.createDataFrame([*learned, (shared, "a", junk), (shared, "a", f"{PROSE} {OTHER}")], SCHEMA)
    assert texts(good_documents(table, labels).where("doc_id is null or doc_id < 100")) == [f"{PROSE} {OTHER}"]


def test_near_copies_are_found_by_text(spark, shared):
    table = spark.createDataFrame([(shared, "a", PROSE), (shared, "a", PROSE.upper()), (shared, "a", OTHER), (9, "a", OTHER)], SCHEMA)
    assert len(texts(without_near_duplicates(table))) == 2
    got = sorted(((r.doc_id, r.class_id) for r in near_duplicates(table).collect()), key=str)
    assert got == sorted([(shared, shared), (shared, shared), (shared, shared or 9), (9, shared or 9)], key=str)


def test_a_benchmark_hit_stays_with_its_row(spark, shared):
    table = spark.createDataFrame([(shared, "a", PROSE), (shared, "a", OTHER)], SCHEMA)
    benchmark = spark.createDataFrame([(1, PROSE)], "item_id bigint, text string")
    assert texts(decontaminated(table, benchmark)) == [OTHER]
    assert sorted(r.n_hit > 0 for r in contamination(table, benchmark).collect()) == [False, True]


def test_secrets_cut_only_their_own_text(spark, shared):
    # The key is made up for the test.
    table = spark.createDataFrame([(shared, "a", "user=anna token=abcdefgh1234"), (shared, "a", PROSE)], SCHEMA)
    got = texts(without_secrets(table))
    assert PROSE in got and any("[secret]" in t for t in got)


def test_each_row_has_its_own_number_of_copies(spark, shared):
    small = [(shared, "b", "one two")]  # of weight 2, so taken three times
    rows = [(shared, "a", f"{k} two three") for k in range(90)] + small
    got = texts(mixed_documents(spark.createDataFrame(rows, SCHEMA)))
    assert got.count("one two") == 3 and 85 <= len(got) - 3 <= 91
