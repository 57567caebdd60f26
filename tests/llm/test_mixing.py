"""The mix's targets and word counts against a plain water-filling loop."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from screentime.llm.mixing import mix_schedule, mixed_documents
from tests.llm.texts import TOKEN

SCHEMA = "doc_id bigint, source string, text string, copies string, size int"


def filled(sizes: dict, weights=(1, 2, 3), most=3):
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[k % 3] for k, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(order, 0.0), float(sum(sizes.values())), set(order)
    while open_ and left > 1e-9:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] >= most * sizes[s]}
        for s in full or open_:
            target[s] = most * sizes[s] if full else unit * weight[s]
            left -= target[s]
        open_ = open_ - full if full else set()
    return target


@pytest.mark.parametrize("seed", range(3))
def test_taken_words_are_near_the_targets(spark, seed):
    rng = random.Random(seed)
    sources = ["b", "a", "é", "A", None, "z", "huge", "tiny"]
    rows = []
    for k in range(900):
        source = "huge" if k % 2 else "tiny" if k < 6 else rng.choice(sources[:6])
        rows.append((k, source, " ".join("w" * rng.randrange(1, 4) for _ in range(rng.randrange(40))), "x", 0))
    got = mix_schedule(spark.createDataFrame(rows, SCHEMA), seed=seed).collect()
    assert len(got) == len(rows)
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for _, source, text, *_ in rows:
        sizes[source] += len(TOKEN.findall(text))
    want = filled(sizes)
    for r in got:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r["size"]
        largest[r.source] = max(largest[r.source], r["size"])
    for source in sizes:
        assert abs(taken[source] - want[source]) <= largest[source] / 2 + 1e-6


def test_mix_repeats_documents_in_queue_order_and_reruns_agree(spark):
    # The small source has weight 2 of 3, so it is taken three times.
    rows = [(k, "a", "one two three", "x", 0) for k in range(90)] + [(100 + k, "b", "one two", "x", 0) for k in range(10)]
    table = spark.createDataFrame(rows, SCHEMA)
    mix = mixed_documents(table)
    assert mix.columns == table.columns
    ids = [r.doc_id for r in mix.collect()]
    assert sum(k >= 100 for k in ids) == 30 and ids == [r.doc_id for r in mixed_documents(table.repartition(5)).collect()]
    third = len(ids) // 3
    assert all(7 <= sum(k >= 100 for k in ids[p : p + third]) <= 13 for p in (0, third, 2 * third))


def test_odd_rows(spark):
    rows = [(None, None, None, None, None), (1, None, "", "x", 1), (2, "a", "one", "x", 1), (2, "a", "one", "x", 1), (3, "b", " \t", "x", 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = mix_schedule(table).collect()
    assert sorted(((r.doc_id or 0), r["size"], r.copies, r.target) for r in got) == [(0, 0, 0, 0.0), (1, 0, 0, 0.0), (2, 1, 1, 2.0), (2, 1, 1, 2.0), (3, 0, 0, 0.0)]
    assert mix_schedule(table.limit(0)).count() == 0 and mix_schedule(table.where("size is null")).count() == 1
    assert mixed_documents(table).count() == 2
