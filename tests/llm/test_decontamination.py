"""Contamination against a direct comparison of all windows."""

from __future__ import annotations

import random

from screentime.llm.decontamination import contamination, decontaminated
from tests.llm.texts import words

DOCUMENTS = "doc_id bigint, text string, item_id string, n_words int"
ITEMS = "item_id bigint, text string, doc_id int"


def direct(documents, items, window=10):
    found = {}
    for doc_id, text, *_ in documents:
        w, hit, ids = words(text), set(), set()
        for item_id, item, *_ in items:
            b = words(item)
            size = min(window, len(b))
            grams = {tuple(b[k : k + size]) for k in range(len(b) - size + 1)} if size else set()
            for k in range(len(w) - size + 1 if size else 0):
                if tuple(w[k : k + size]) in grams:
                    hit.update(range(k, k + size))
                    ids.add(str(item_id))
        found[doc_id] = (len(w), len(hit), sorted(ids))
    return found


def test_equals_direct_comparison_on_random_texts(spark):
    rng = random.Random(5)
    text = lambda n, kinds: " ".join(rng.choice("abcdefgh"[:kinds]) for _ in range(n))
    items = [(k, text(rng.choice([1, 3, 7, 9, 10, 11, 25, 60]), 8), 0) for k in range(25) if k > 2 or k == 0]
    documents = []
    for k in range(150):
        parts = [text(rng.randrange(30), 8)]
        for _ in range(rng.randrange(3)):  # pieces of items, some shorter than a window
            b = rng.choice(items)[1].split()
            low = rng.randrange(len(b))
            parts += [" ".join(b[low : low + rng.choice([5, 9, 10, 14, 60])]).upper(), text(rng.randrange(12), 2)]
        documents.append((k, ", ".join(parts), "x", 1))
    items += [(100, "A b, a\nb a b a b a b a", 0), (9, "ÉCOLE été", 0)]
    documents += [(200, "été ÉCOLE été", "x", 1), (201, "a b " * 3000, "x", 1)]
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in contamination(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(items, ITEMS)).collect()}
    assert got == direct(documents, items)
    assert sum(r[1] > 0 for r in got.values()) > 50 and any(r[1] == 0 for r in got.values())


def test_odd_rows(spark):
    phrase = "one two three four five six seven eight nine ten"
    items = spark.createDataFrame([(None, phrase, 0), (1, None, 0), (2, "!?", 0), (3, phrase, 0), (3, phrase, 0)], ITEMS)
    documents = spark.createDataFrame(
        [(1, None, "x", 1), (2, "", "x", 1), (3, phrase, "x", 1), (3, phrase, "x", 1), (None, "x " + phrase, "x", 1), (4, "...", None, None)], DOCUMENTS
    )
    got = sorted((r.doc_id or 0, r.n_words, r.n_hit, r.item_ids) for r in contamination(documents, items).collect())
    assert got == [(0, 11, 10, ["3"]), (1, 0, 0, []), (2, 0, 0, []), (3, 10, 10, ["3"]), (3, 10, 10, ["3"]), (4, 0, 0, [])]
    kept = decontaminated(documents, items)
    assert kept.columns == documents.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]


def test_empty_tables(spark):
    documents, items = spark.createDataFrame([(1, "a b", "x", 1)], DOCUMENTS), spark.createDataFrame([], ITEMS)
    assert [tuple(r) for r in contamination(documents, items).collect()] == [(1, 2, 0, [])]
    assert contamination(documents.limit(0), items).count() == 0


def test_repeated_text_is_found_without_pairing_its_repeats(spark):
    text = "a b " * 10_000
    documents = spark.createDataFrame([(1, text), (2, "b a " * 4), (3, "a c " * 9)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([("x", text)], "item_id string, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in contamination(documents, benchmark).collect()}
    assert got == {1: (20_000, 20_000, ["x"]), 2: (8, 0, []), 3: (18, 0, [])}
