"""Token alignment against both tokenizers on whole texts and all pairs of tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest

from screentime.llm.token_alignment import alignment_report, document_token_alignment, overlapping

SCHEMA = "doc_id bigint, text string, groups string, n_a int"
DIR = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(DIR, "byte_bpe_50k.json"), os.path.join(DIR, "piece_bpe_32k.model")


def tokens(text):
    """Ids and bytes of both tokenizers' tokens of a space and the text."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = tokens.__dict__.setdefault("a", Tokenizer.from_file(FILES[0]))
    b = tokens.__dict__.setdefault("b", sentencepiece.SentencePieceProcessor(model_file=FILES[1]))
    a.encode_special_tokens = True
    letters = {chr(k): k for k in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    letters |= {chr(256 + n): k for n, k in enumerate(k for k in range(256) if chr(k) not in letters)}
    ids_a = a.encode(" " + text, add_special_tokens=False).ids
    ids_b = b.encode(text)
    piece = lambda k: bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()
    return [(k, bytes(letters[c] for c in a.id_to_token(k))) for k in ids_a], [(k, piece(k)) for k in ids_b]


def expected(texts):
    found = []
    for text in texts:
        a, b = tokens(text) if text else ([], [])
        want = f" {text}".encode()
        if not text or b"".join(x for _, x in a) != want or b"".join(x for _, x in b) != want:
            found.append((0, 0, 0, [], ""))
            continue
        ends = lambda ids: list(accumulate(len(x) for _, x in ids))
        place = lambda ids: [(k, high - len(x), high) for (k, x), high in zip(ids, ends(ids))]
        a, b = place(a), place(b)
        links = [(i, j) for i, low, high in a for j, start, end in b if low < end and start < high]
        groups, begin = [], 0
        for cut in sorted({x[2] for x in a} & {x[2] for x in b}):
            inside = lambda ids: ",".join(str(k) for k, low, high in ids if begin <= low and high <= cut)
            groups.append(f"{inside(a)}|{inside(b)}")
            begin = cut
        found.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(x for f in found for x in f[3])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(*f[:3], len(f[3]), sum(counts[x] == most[x[1]] for x in f[3]), sum(counts[x] for x in f[3]), f[4]) for f in found]


COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


@pytest.mark.parametrize("most_sent", [0, 1_000_000])
def test_equals_whole_texts(spark, most_sent):
    rng = random.Random(5)
    parts = ["the", "hello", "Größe", "don't", "12,345.6", "...", "\n", "\n\n", "\t", " ", "  ", " ", "　", "中文", "🙂", "x=y;", "é", "\x1c", "<|endoftext|>", "</s>"]
    texts = ["".join(rng.choice([" ", " ", "", "\n"]) + rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(150)]
    texts += [None, "", " ", "  ", "\n", "a", " a", "a ", "a▁b", "ﬁne", "\x00", *["same words here"] * 3]
    rows = [(k % 140, t, "x", 1) for k, t in enumerate(texts)]
    got = alignment_report(spark.createDataFrame(rows, SCHEMA), *FILES, most_sent=most_sent).collect()
    want = Counter((k % 140, *w) for k, w in enumerate(expected(texts)))
    assert Counter((r.doc_id, *(r[c] for c in COLUMNS)) for r in got) == want
    assert sum(r.n_a > 0 for r in got) > 140


def test_documents_of_a_folder(spark, data_root):
    folder = str(data_root / "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    short = [d for d, t in texts.items() if len(t or "") < 1000]
    got = {r.doc_id: r for r in document_token_alignment(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for d, want in zip(short, expected([texts[d] for d in short])):
        assert (got[d].n_a, got[d].n_b, got[d].n_groups, got[d].n_links, got[d].groups_sha256) == (*want[:4], want[6])


def test_null_ids_long_words_and_empty_tables(spark):
    rows = [(None, "ab" * 100_000, None, None), (None, "ab", None, None), (3, None, None, None)]
    got = alignment_report(spark.createDataFrame(rows, SCHEMA), *FILES).collect()
    assert sorted(r.n_a > 0 for r in got) == [False, True, True] and max(r.n_b for r in got) > 10_000
    assert alignment_report(spark.createDataFrame([], SCHEMA), *FILES).count() == 0


def test_overlapping_tokens():
    assert list(overlapping([2, 3, 1], [3, 1, 2])) == [(0, 0), (1, 0), (1, 1), (1, 2), (2, 2)]
