"""Token counts against a loop that builds the pieces."""

from __future__ import annotations

import os
import random

import pytest

from screentime.llm.token_counts import BEGIN, PieceCounter, document_token_counts, read_pieces, token_counts
from tests.llm.texts import TOKEN


def greedy(word, pieces):
    text, count = BEGIN + word, 0
    while text:
        size = next((n for n in range(min(len(text), 40), 0, -1) if text[:n] in pieces), 0)
        count += 1 if size else len(text[0].encode())
        text = text[size or 1 :]
    return count


@pytest.mark.parametrize("seed", range(40))
def test_equals_longest_match_on_random_vocabularies(seed):
    rng = random.Random(seed)
    pieces = {"".join(rng.choice(BEGIN + "abé") for _ in range(rng.randrange(1, 7))) for _ in range(rng.randrange(1, 40))}
    counter = PieceCounter(pieces)
    for _ in range(200):
        word = "".join(rng.choice("abéx") for _ in range(rng.randrange(1, 25)))
        assert counter(word) == greedy(word, pieces), (word, pieces)


def test_public_vocabulary_on_documents(spark, data_root):
    pieces = set(read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    folder = str(data_root / "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = document_token_counts(spark, folder).collect()
    assert len(got) == len(texts)
    for r in got[:60]:
        words = TOKEN.findall(texts[r.doc_id])
        assert (r.n_words, r.n_tokens) == (len(words), sum(greedy(w, pieces) for w in words))


def test_odd_rows(spark):
    schema = "doc_id bigint, text string, n_words string"
    rows = [(1, None, "x"), (None, "", "x"), (2, "\u00a0 a\u3000b \n", None), (2, "ab" * 300000, "x")]
    got = token_counts(spark.createDataFrame(rows, schema), ["ab", BEGIN, "aba"]).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_tokens) for r in got) == [(0, 0, 0), (1, 0, 0), (2, 1, 300001), (2, 2, 9)]
    assert token_counts(spark.createDataFrame([], schema), ["a"]).count() == 0
