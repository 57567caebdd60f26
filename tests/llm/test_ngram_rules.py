"""Rule counts against plain Python, and the ratio on made-up corpora."""

from __future__ import annotations

import random
import re

from screentime.llm import ngram_rules
from screentime.llm.ngram_rules import quality_rules
from tests.llm.texts import TOKEN

SCHEMA = "doc_id bigint, text string, ratio string, counts int"


def counts(text):
    text = text or ""
    words, lines = TOKEN.findall(text), [x for x in text.split("\n") if TOKEN.search(x)]
    runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    seen, hit = {}, set()
    for k, run in enumerate(runs):
        seen.setdefault(run, []).append(k)
    for places in seen.values():
        if len(places) > 1:
            hit.update(k + j for k in places for j in range(5))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit)


def test_counts_equal_python(spark):
    rng = random.Random(8)
    pool = ["a", "b", "é", "😀", "#x", "<b>", " ", " ", "\n", "\t", " ", "\x1c", "\x0b", "\r\n", "long"]
    rows = [(k, "".join(rng.choice(pool) for _ in range(rng.randrange(120))), "x", 1) for k in range(400)]
    rows += [(500 + k, "".join(rng.choice(["a ", "b\n", "c "]) for _ in range(rng.randrange(90))), "x", 1) for k in range(100)]
    rows += [(1000, None, "x", 1), (1001, "", None, None), (1001, "", None, None), (1002, "a b c d e f " * 9000, "x", 1), (1003, "a b c d e", "x", 1)]
    got = quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()
    texts = {k: t for k, t, *_ in rows}
    assert len(got) == len(rows)
    for r in got:
        want = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, repr(texts[r.doc_id])
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
    assert sum(r.n_repeat_words > 0 for r in got) > 50


def test_ratio_tells_junk_from_prose(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("aeioulnrst") for _ in range(rng.choice([2, 2, 5])))
    rows = [(k, " ".join(word() for _ in range(120)), "x", 1) for k in range(150)]
    rows += [(1000 + k, " !! ".join(word().upper() for _ in range(60)), "x", 1) for k in range(20)]
    got = quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r.kept == (r.doc_id < 1000) for r in got)
    assert quality_rules(spark.createDataFrame([], SCHEMA)).count() == 0


def test_buckets_grow_with_the_corpus_and_large_models_are_not_broadcast(spark, monkeypatch):
    texts = lambda n: spark.range(n).selectExpr("id doc_id", "repeat('some words ', 1000) text")
    sizes = [ngram_rules.n_buckets(texts(n)) for n in (0, 1, 1000, 8000)]
    assert sizes[0] == sizes[1] == ngram_rules.LEAST_BUCKETS < sizes[2] and abs(sizes[3] - 2 * sizes[2]) <= 1
    table = spark.createDataFrame([(k, f"word{k % 7} and word{k % 3} " * 9, "x", 1) for k in range(40)], SCHEMA)
    verdicts = lambda: sorted((r.doc_id, r.kept, round(r.ratio, 9)) for r in quality_rules(table).collect())
    want = verdicts()
    monkeypatch.setattr(ngram_rules, "BROADCAST_BUCKETS", 0)
    assert verdicts() == want
