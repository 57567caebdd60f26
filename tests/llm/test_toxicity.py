"""The field's marginals against all taggings, and its accuracy on held-out rows."""

from __future__ import annotations

from itertools import product

import numpy as np

from screentime.llm.toxicity import BUCKETS, ToxicField, _buckets, document_toxicity, labelled_chains, marginals, toxicity


def test_marginals_equal_the_sum_over_all_taggings():
    rng = np.random.default_rng(4)
    scores, moves, lengths = rng.normal(0, 2, (6, 3, 2)), rng.normal(0, 1, (2, 2)), [6, 1, 4]
    inside = np.arange(6)[:, None] < np.array(lengths)[None, :]
    chance, moved = marginals(scores, inside, moves, count_moves=True)
    all_moves = np.zeros((2, 2))
    for chain, n in enumerate(lengths):
        weights = {}
        for tags in product((0, 1), repeat=n):
            value = sum(scores[k, chain, t] for k, t in enumerate(tags)) + sum(moves[a, b] for a, b in zip(tags, tags[1:]))
            weights[tags] = np.exp(value)
        total = sum(weights.values())
        for k in range(n):
            assert np.isclose(chance[k, chain, 1], sum(w for t, w in weights.items() if t[k]) / total)
        for tags, w in weights.items():
            for a, b in zip(tags, tags[1:]):
                all_moves[a, b] += w / total
    assert np.allclose(moved, all_moves)


def test_long_sentences_are_judged_as_a_whole():
    rng = np.random.default_rng(5)
    words = [f"w{k}" for k in rng.integers(0, 50, 200)]
    field = ToxicField(rng.normal(0, 1, BUCKETS) / 3, rng.normal(0, 0.7, (2, 2)))
    chance, _ = field._chances(["a b. " + " ".join(words[:130]), "", " ".join(words[130:]) + "! c"])
    for begin, own in ((3, words[:130]), (135, words[130:])):  # sentence ends take a place each
        scores = field.scores(field.word[_buckets(own)].sum(axis=1))[:, None, :]
        whole, _ = marginals(scores, np.ones((len(own), 1), bool), field.moves)
        assert np.allclose(chance[begin : begin + len(own)], whole[:, 0, 1], atol=1e-4)


def test_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    got = document_toxicity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    assert len(got) > 50 and np.mean([r.predicted == r.toxic for r in got]) > 0.95
    assert all(r.predicted == 1 for r in got if r.toxic == 1)


def test_spans_and_odd_rows(spark):
    # Made-up texts; "zut" stands for an insult.
    toxic, clean = [f"you are a zut person{k}. Really" for k in range(30)], [f"you are a nice person{k}. Really" for k in range(60)]
    field = ToxicField.fit(labelled_chains(toxic, clean))
    rows = [(1, "É. You Zut!", 1), (2, None, 1), (2, "", 2), (None, "?!", None), (3, "a nice " * 9000 + "zut", 3)]
    got = {(r.doc_id, r.score > 0.3): [tuple(s) for s in r.spans] for r in toxicity(spark.createDataFrame(rows, "doc_id int, text string, score int"), field).collect()}
    assert got == {(1, True): [(7, 10)], (2, False): [], (None, False): [], (3, True): [(63000, 63003)]}
    empty = spark.createDataFrame([], "doc_id int, text string")
    assert toxicity(empty, ToxicField.fit([])).count() == 0
