"""Near-duplicate classes against all pairs of small tables."""

from __future__ import annotations

import random

import numpy as np

from screentime.llm.near_duplicates import dart_signatures, near_duplicates, without_near_duplicates
from tests.llm.texts import words

SCHEMA = "doc_id bigint, text string, copy string, class_id int"


def runs(text, n=5):
    w = words(text)
    return {tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()


def classes(documents, similarity=0.8):
    of = {d: d for d, *_ in documents}

    def root(x):
        while of[x] != x:
            x = of[x]
        return x

    sets = [(d, text or "", runs(text)) for d, text, *_ in documents]
    for k, (a, text_a, runs_a) in enumerate(sets):
        for b, text_b, runs_b in sets[:k]:
            near = runs_a and runs_b and len(runs_a & runs_b) >= similarity * len(runs_a | runs_b)
            if near or text_a == text_b:
                low, high = sorted((root(a), root(b)))
                of[high] = low
    return {d: root(d) for d in of}


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    elements = rng.integers(0, 2**63, 300).astype(np.uint64)
    one, two = rng.choice([0.2, 1.0, 2.5], 300), rng.choice([0.2, 1.0, 2.5], 300)
    one[:40], two[40:80] = 0, 0
    keep_one, keep_two = one > 0, two > 0
    sketch = dart_signatures(
        np.concatenate((elements[keep_one], elements[keep_two])),
        np.concatenate((one[keep_one], two[keep_two])),
        np.array([keep_one.sum(), keep_two.sum()]),
        4000,
    )
    truth = np.minimum(one, two).sum() / np.maximum(one, two).sum()
    assert abs((sketch[0] == sketch[1]).mean() - truth) < 0.035
    assert np.isfinite(sketch).all()


def test_signature_of_a_repeated_element_and_an_empty_set():
    same = np.full(500, 7, np.uint64)
    sketch = dart_signatures(np.append(same, same[:1]), np.ones(501), np.array([500, 0, 1]), 120)
    assert (sketch[0] == sketch[2]).all() and np.isinf(sketch[1]).all()


def test_equals_all_pairs(spark):
    rng = random.Random(11)
    text = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    documents = []
    for _ in range(30):  # families of edited copies, from near to far
        base = text(rng.choice([4, 12, 60, 200]))
        for _ in range(rng.choice([1, 2, 5, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 5, 9])):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(3000)}"
            documents.append(" ".join(copy))
    chain = text(100)
    for k in range(12):  # each near the one before, far from the first
        chain = chain[2:] + text(2)
        documents.append(" ".join(chain))
    rng.shuffle(documents)
    rows = [(3 * k, t, "x", 1) for k, t in enumerate(documents)]
    got = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = classes(rows)
    assert got == want and len(set(want.values())) < len(rows)


def test_odd_rows(spark):
    long = "a b " * 20000
    rows = [(9, None, "x", 1), (4, "", "x", 1), (5, "?!", "x", 1), (6, "One two", "x", 1), (7, "one, TWO", None, None), (7, "one, TWO", None, None)]
    rows += [(8, long, "x", 1), (3, long + "a b", "x", 1), (None, "one two", "x", 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r.class_id for r in near_duplicates(table).collect()}
    assert got == {9: 4, 4: 4, 5: 5, 6: 6, 7: 6, 8: 3, 3: 3, None: 6}
    kept = without_near_duplicates(table)
    assert kept.columns == table.columns and sorted(str(r.doc_id) for r in kept.collect()) == ["3", "4", "5", "6"]
    assert near_duplicates(table.limit(0)).count() == 0
