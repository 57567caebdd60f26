"""Components by shared n-grams against all pairs of small tables."""

from __future__ import annotations

import random

import numpy as np
import pytest

from screentime.llm.ngram_joins import candidates, document_components, index_entries, ngram_components, weighed_entries
from screentime.session import staged_folders
from tests.llm.texts import LOWER, TOKEN

SCHEMA = "doc_id bigint, text string, row string, component_id int"


def runs(text, n=4):
    w = TOKEN.findall((text or "").translate(LOWER))
    return frozenset(tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))) if w else frozenset()


def expected(documents, percent=85):
    sets = {d: runs(text) for d, text, *_ in documents}
    holders = {}
    for d, own in sets.items():
        for x in own:
            holders.setdefault(x, []).append(d)
    of = {d: d for d in sets}

    def root(x):
        while of[x] != x:
            x = of[x]
        return x

    for a, own in sets.items():
        for b in {b for x in own for b in holders[x] if b > a}:
            if 100 * len(own & sets[b]) >= percent * len(own | sets[b]):
                low, high = sorted((root(a), root(b)))
                of[high] = low
    return {d: (len(sets[d]), root(d)) for d in sets}


@pytest.mark.parametrize("similarity", [0.85, 0.6])
def test_any_linked_pair_shares_an_entry(similarity):
    rng = np.random.default_rng(7)
    h = (1 - similarity) / (1 + similarity)
    for size in [*range(2, 60), 300, 2000]:
        for _ in range(12):
            one = rng.integers(0, 2**63, size).astype(np.uint64)
            most = int(2 * h * size)
            gone, new = rng.integers(0, most + 1), rng.integers(0, most + 1)
            two = np.concatenate((one[gone:], rng.integers(0, 2**63, new).astype(np.uint64)))
            same = len(np.intersect1d(one, two))
            if not len(two) or same / (len(one) + len(two) - same) < similarity or same == len(one) == len(two):
                continue
            entries, owners = index_entries(np.concatenate((np.sort(one), np.sort(two))), np.array([len(one), len(two)]), similarity)
            assert np.intersect1d(entries[owners == 0], entries[owners == 1]).size, (size, gone, new)


def test_linked_pairs_share_as_many_entries_as_needed():
    rng = np.random.default_rng(3)
    for size in [*range(2, 80, 3), 400, 2000]:
        for _ in range(10):
            one = rng.integers(0, 2**63, size).astype(np.uint64)
            n = rng.integers(0, int(0.15 * size / 1.85) + 1)  # so many elements are replaced
            two = np.concatenate((one[n:], rng.integers(0, 2**63, n).astype(np.uint64)))
            if n:
                entries, owners, needed = weighed_entries(np.concatenate((one, two)), np.array([size, size]), 0.85)
                n_shared = np.intersect1d(entries[owners == 0], entries[owners == 1]).size
                assert n_shared >= max(needed[owners == 0].min(), needed[owners == 1].min()), (size, n)


def test_pairs_that_share_too_few_entries_are_dropped(spark):
    rows = [(k, b, 3) for k in range(3) for b in (1, 2)] + [(3, 2, 3), (3, 3, 3), (4, 3, 3), (4, 4, 3), (5, 3, 3), (5, 5, 1)]
    rows += [(6, b, 1) for b in range(20, 26)]
    members, pairs = candidates(spark.createDataFrame(rows, "bucket long, b long, needed long"), few=5)
    assert [tuple(r) for r in pairs.collect()] == [(1, 2)]
    assert sorted(tuple(r) for r in members.collect()) == [(6, b) for b in range(20, 26)]


def test_no_copy_of_the_texts_is_left(spark):
    rows = [(k, f"one two three four five {k % 3}", "x", 1) for k in range(9)]
    with staged_folders() as folders:
        assert ngram_components(spark.createDataFrame(rows, SCHEMA)).count() == 9
    exists = lambda path: (p := spark._jvm.org.apache.hadoop.fs.Path(path)).getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)
    assert folders and not [f for f in folders if exists(f) and "text" in spark.read.parquet(f).columns]


def test_equals_all_pairs(spark):
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(5000)}"
    passage = [word() for _ in range(30)]
    documents = []
    for _ in range(25):  # families of edited copies, from near to far
        base = [word() for _ in range(rng.choice([3, 9, 20, 60, 150]))]
        for _ in range(rng.choice([1, 2, 6, 15])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 3, 4, 5])):
                copy[rng.randrange(len(copy))] = word()
            documents.append(" ".join(copy[: rng.choice([len(copy), len(copy), len(copy) - 2])]))
    base = [word() for _ in range(130)]
    for _ in range(150):  # one large family around the limit, whose members often edit the same places
        copy = list(base)
        for _ in range(rng.choice([1, 2, 3, 4, 5, 6])):
            copy[rng.randrange(0, 130, 9)] = rng.choice([word(), "again"])
        documents.append(" ".join(copy))
    documents += [" ".join(passage + [word() for _ in range(rng.randrange(2, 60))]) for _ in range(150)]  # a common passage
    rng.shuffle(documents)
    rows = [(3 * k, t, "x", 1) for k, t in enumerate(documents)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = expected(rows)
    assert got == want and len({c for _, c in want.values()}) < len(rows)


def test_documents_of_a_folder(spark, data_root):
    folder = str(data_root / "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = document_components(spark, folder).collect()
    assert len(got) == len(rows) and {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(rows)


def test_odd_rows(spark):
    long = " ".join(f"w{k}" for k in range(30_000))
    rows = [(9, None, "x", 1), (4, "", "x", 1), (6, "One two", "x", 1), (7, "one TWO", None, None), (7, "one TWO", None, None), (5, "one two.", "x", 1)]
    rows += [(8, long, "x", 1), (3, long + " more", "x", 1), (None, "ONE two", "x", 1), (None, "x", "x", 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = sorted(str((r.doc_id, r.component_id)) for r in ngram_components(table).collect())
    assert got == sorted(map(str, [(9, 9), (4, 4), (6, 6), (7, 6), (7, 6), (5, 5), (8, 3), (3, 3), (None, 6), (None, None)]))
    assert ngram_components(table.limit(0)).count() == 0
