"""Name parsing, the label rule and title case."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from screentime.functions import episode_of, label_id, label_id_by_pattern, second_of, season_of, title_case


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_name_parts(spark):
    names = [
        "us97E03_00125.png",
        "US97E01_00125.png",
        "us97E01_.png",
        "frames/batch_07/us97E01_00125.png",
        "us97E01_0720_00125.png",
        "us97E01_99999999999.png",
        "au1000E12_3600.png",
        "us97_00125.png",
    ]
    assert _one_col(spark, names, season_of) == ["US97", None, "US97", None, "US97", "US97", "AU1000", "US97"]
    assert _one_col(spark, names, episode_of) == [3, 1, 1, 1, 1, 1, 12, None]
    assert _one_col(spark, names, second_of) == [125, 125, None, 7, 720, None, 3600, 125]


def test_label_rule_cases(spark):
    cases = {
        "US9601-ka-ren": "US9601-ka",
        "-": "",
        "foo-unknown": "foo",
        "xhost": "host",
        "Unknown": None,
        "hostage-1": "host",
        "noid": None,
        "unknown": "unknown",
        "host": "host",
        "HOST-cam2": "HOST",
        "US9601-mö": "US9601",
        "US9601-ka ren": "US9601",
        "xxunknownhost": "unknown",
        "xxhostunknown": "host",
        "": None,
    }
    labels = list(cases)
    assert _one_col(spark, labels, label_id) == [cases[k] for k in labels]
    assert _one_col(spark, labels, label_id_by_pattern) == [cases[k] for k in labels]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="unkowhst-xé ", max_size=14), min_size=1, max_size=40))
def test_label_rule_matches_pattern(spark, labels):
    df = spark.createDataFrame([(v,) for v in labels], "x string")
    rows = df.select(label_id(F.col("x")).alias("a"), label_id_by_pattern(F.col("x")).alias("b")).collect()
    assert [r["a"] for r in rows] == [r["b"] for r in rows]


def test_title_case(spark):
    values = ["US9601-ka", "unknown", "US0009", "a b", "9ab", "", None, "ka-ren o'neil"]
    assert _one_col(spark, values, title_case) == [
        "Us9601-Ka",
        "Unknown",
        "Us0009",
        "A B",
        "9ab",
        "",
        None,
        "Ka-Ren O'Neil",
    ]


def test_strict_sum_and_na_text(spark):
    from screentime.functions import na_text, strict_sum

    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("b", None), ("c", None)], "k string, v bigint")
    got = {r["k"]: r["s"] for r in df.groupBy("k").agg(strict_sum(F.col("v")).alias("s")).collect()}
    assert got == {"a": 3, "b": None, "c": None}
    texts = [r[0] for r in df.select(na_text(F.col("v"))).collect()]
    assert texts == ["1", "2", "3", "NA", "NA"]
