"""Alignment of the tokens that two tokenizers cut the same text into.

Both tokenizers read a space and the text. Wherever a token of each ends at the
same byte, the text is cut, so that a group holds the fewest tokens of both that
cover the same bytes. The cuts are the intersection of the two sets of
cumulative ends, each a dictionary from end to token number; two tokens of a
group are linked if their bytes overlap.

Neither tokenizer has a token that goes on over a space from one word into the
next. A text is therefore cut into words first, and each different word is
tokenized and aligned once, then remembered. The tokenizers' files are read where
the job is started and sent to the executors; their size doesn't depend on the
documents.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentime.llm.words import lists, slices
from screentime.session import staged

#: A space that begins a new word. Spaces after white space, and one that ends the text, stay inside.
BOUNDARY = re.compile(r"(?<=\S) (?!\Z)")
#: Texts without a match have a boundary at every space.
ODD_SPACE = re.compile(r"\s |\A | \Z")
#: Different words that a task remembers before it starts anew.
REMEMBERED = 400_000
#: Words tokenized together.
TOGETHER = 2_000
#: Different links whose counts are sent to every task (about 100 MB); more are joined by a shuffle.
MOST_SENT = 2_000_000


class Aligned(NamedTuple):
    """A word's numbers of tokens and groups, its groups as text, and its links."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: bytes


def common_ends(sizes_a: Sequence[int], sizes_b: Sequence[int]) -> list[tuple[int, int]]:
    """Where both token lists end at the same byte: how many tokens of each lie before."""
    ends_a = {end: k for k, end in enumerate(accumulate(sizes_a), 1)}
    ends_b = {end: k for k, end in enumerate(accumulate(sizes_b), 1)}
    return [(ends_a[end], ends_b[end]) for end in sorted(ends_a.keys() & ends_b.keys())]


def overlapping(sizes_a: Sequence[int], sizes_b: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Pairs of places in a group whose tokens overlap: the one that ends first gives way to its successor."""
    i = j = 0
    left_a, left_b = sizes_a[0], sizes_b[0]
    while True:
        yield i, j
        if left_a == left_b:  # both end only at the end of the group
            return
        if left_a < left_b:
            i, left_a, left_b = i + 1, sizes_a[i + 1], left_b - left_a
        else:
            j, left_a, left_b = j + 1, left_a - left_b, sizes_b[j + 1]


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters for themselves, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Aligner:
    """Tokenizes words with a byte-level BPE (A) and a sentencepiece BPE (B) and aligns them.

    ``byte_bpe`` is the content of a tokenizer's JSON file, ``pieces`` that of a
    sentencepiece model."""

    def __init__(self, byte_bpe: str, pieces: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_bpe)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        letters = _byte_letters()
        self.size_a = [0] * self.a.get_vocab_size()
        special = {k for k, token in self.a.get_added_tokens_decoder().items() if token.special}
        for entry, k in self.a.get_vocab().items():
            self.size_a[k] = len(entry.encode()) if k in special else sum(c in letters for c in entry)
        names = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.bytes_b = [
            bytes([int(name[3:5], 16)]) if self.b.is_byte(k) else name.replace("▁", " ").encode() for k, name in enumerate(names)
        ]
        self.size_b = list(map(len, self.bytes_b))
        self.whole_texts = any(re.search("[^▁]▁", name) for name in names)  # such pieces go over a space
        self.known: dict[str, Aligned | None] = {}

    @property
    def n_links(self) -> int:
        """Links are numbers below this one: A's id times B's vocabulary size, plus B's id."""
        return len(self.size_a) * len(self.size_b)

    @property
    def link_type(self) -> type:
        return np.int32 if self.n_links < 2**31 else np.int64

    def words(self, text: str) -> list[str]:
        """The parts of a text that are tokenized for themselves, each without the space before it."""
        if self.whole_texts:
            return [text]
        return BOUNDARY.split(text) if ODD_SPACE.search(text) else text.split(" ")

    def learn(self, texts: list[list[str]]) -> None:
        """Align the words that are not known yet."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [w for w in dict.fromkeys(w for words in texts for w in words) if w not in self.known]
        plain = [w for w in new if w and not w[0].isspace() and not w[-1].isspace()]
        for low in range(0, len(plain), TOGETHER):
            part = plain[low : low + TOGETHER]
            found = self._aligned(part)
            self.known.update(zip(part, found) if found else ((w, self._one(w)) for w in part))
        self.known.update((w, self._one(w)) for w in new if w not in self.known)

    def _one(self, word: str) -> Aligned | None:
        found = self._aligned([word])
        return found[0] if found else None

    def _aligned(self, words: list[str]) -> list[Aligned] | None:
        """The words aligned, or None if the tokens don't spell them."""
        text = " ".join(words)
        a, b = self.a.encode(f" {text}", add_special_tokens=False).ids, self.b.encode(text)
        if b"".join(map(self.bytes_b.__getitem__, b)) != f" {text}".encode():
            return None
        sizes_a, sizes_b = [self.size_a[k] for k in a], [self.size_b[k] for k in b]
        if sum(sizes_a) != sum(sizes_b):
            return None
        found, n_b, kind = [], len(self.size_b), self.link_type
        groups, links, first_a, first_b, low_a, low_b, upto = [], [], 0, 0, 0, 0, 0
        ends = accumulate(len(w.encode()) + 1 for w in words)
        end = next(ends)
        for high_a, high_b in common_ends(sizes_a, sizes_b):
            own_a, own_b, own_sizes = a[low_a:high_a], b[low_b:high_b], sizes_a[low_a:high_a]
            if len(own_a) == len(own_b) == 1:
                groups.append(f"{own_a[0]}|{own_b[0]}")
                links.append(own_a[0] * n_b + own_b[0])
            else:
                groups.append(f"{','.join(map(str, own_a))}|{','.join(map(str, own_b))}")
                links += [own_a[i] * n_b + own_b[j] for i, j in overlapping(own_sizes, sizes_b[low_b:high_b])]
            upto += sum(own_sizes)
            low_a, low_b = high_a, high_b
            if upto == end:
                found.append(Aligned(low_a - first_a, low_b - first_b, len(groups), ";".join(groups), np.array(links, kind).tobytes()))
                groups, links, first_a, first_b, end = [], [], low_a, low_b, next(ends, 0)
        return found if len(found) == len(words) else None


def aligned_tokens(documents: DataFrame, byte_bpe_file: str, piece_file: str) -> DataFrame:
    """For each row of ``documents`` (doc_id, text): doc_id, n_a, n_b, n_groups,
    groups (ids as text: ``a1,a2|b1;a3|b2,b3``) and links (A's id times B's
    vocabulary size, plus B's id, for every linked pair of tokens).

    Texts that are null or empty, or that the tokens of either tokenizer don't
    spell byte for byte, have no tokens. Rows that repeat a doc_id are aligned
    each by its own text; other columns are not read."""
    files = Path(byte_bpe_file).read_text(encoding="utf-8"), Path(piece_file).read_bytes()
    kind = Aligner(*files).link_type
    shared = documents.sparkSession.sparkContext.broadcast(files)
    empty = Aligned(0, 0, 0, "", b"")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for batch in batches:
            for low, high in slices(batch["text"]):
                part = batch.slice(low, high - low)
                texts = [aligner.words(t) if t else [] for t in part["text"].to_pylist()]
                aligner.learn(texts)
                rows = []
                for words in texts:
                    found = list(map(aligner.known.__getitem__, words))
                    if not found or None in found:
                        rows.append(empty)
                    else:
                        n_a, n_b, n_groups, groups, links = zip(*found)
                        rows.append(Aligned(sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(links)))
                numbers = [pa.array([r[k] for r in rows], pa.int64()) for k in range(3)]
                links = np.frombuffer(b"".join(r.links for r in rows), kind)
                counts = np.array([len(r.links) // np.dtype(kind).itemsize for r in rows])
                columns = [part["doc_id"], *numbers, pa.array([r.groups for r in rows], pa.string()), lists(links, counts)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    link_type = "int" if kind is np.int32 else "bigint"
    schema = f"doc_id {id_type}, n_a bigint, n_b bigint, n_groups bigint, groups string, links array<{link_type}>"
    return documents.select("doc_id", "text").mapInArrow(align, schema)


def link_counts(aligned: DataFrame, n_b: int) -> DataFrame:
    """How often all texts together hold each link, and whether no other link of
    its B token is held more often: link, count, best."""
    counts = staged(aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("link").alias("count")), "link-counts")
    most = counts.groupBy((F.col("link") % n_b).alias("b")).agg(F.max("count").alias("most"))
    return counts.join(most, F.col("link") % n_b == F.col("b")).select("link", "count", (F.col("count") == F.col("most")).alias("best"))


def alignment_report(documents: DataFrame, byte_bpe_file: str, piece_file: str, most_sent: int = MOST_SENT) -> DataFrame:
    """For each row of ``documents`` (doc_id, text): doc_id, n_a, n_b, n_groups,
    n_links, n_best (links that are their B token's most frequent one), count_sum
    (the corpus-wide counts of the text's links, added up) and groups_sha256
    (empty without tokens)."""
    n_b = len(Aligner(Path(byte_bpe_file).read_text(encoding="utf-8"), Path(piece_file).read_bytes()).size_b)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    columns = ["doc_id", "n_a", "n_b", "n_groups", F.size("links").cast("bigint").alias("n_links"), digest.alias("groups_sha256"), "links"]
    texts = aligned_tokens(documents, byte_bpe_file, piece_file).select(F.monotonically_increasing_id().alias("row"), *columns)
    texts = staged(texts, "aligned-tokens")
    counts = staged(link_counts(texts, n_b), "best-links")
    if counts.count() <= most_sent:
        counts = F.broadcast(counts)
    sums = texts.select("row", F.explode("links").alias("link")).join(counts, "link").groupBy("row")
    sums = sums.agg(F.sum(F.col("best").cast("bigint")).alias("n_best"), F.sum("count").alias("count_sum"))
    nothing = F.lit(0).cast("bigint")
    return texts.join(sums, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        F.coalesce("n_best", nothing).alias("n_best"),
        F.coalesce("count_sum", nothing).alias("count_sum"),
        "groups_sha256",
    )


def document_token_alignment(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of every document of the folder under a byte-level BPE of
    50,000 entries and a sentencepiece BPE of 32,000, from ``tokenizer_dir``
    (TOKENIZER_DIR by default)."""
    tokenizers = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return alignment_report(documents, os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))
