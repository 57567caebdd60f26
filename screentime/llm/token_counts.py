"""Token counts of texts without building the tokens.

A word's pieces are the longest vocabulary entries from left to right. The
vocabulary is a trie with failure links (Song and others, "Fast WordPiece
Tokenization", 2021): where no entry goes on with the next character, the link
leads to the place that the greedy choice would have reached, and a precomputed
number tells how many pieces it completed on the way. Every character is so read
once, however long the word. A character that no entry covers counts as one
token for each of its UTF-8 bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Marks the beginning of a word in the vocabulary.
BEGIN = "▁"
#: Different words whose counts a task remembers before it starts anew.
REMEMBERED = 500_000


class PieceCounter:
    """Number of pieces that greedy longest matching cuts a word into."""

    def __init__(self, pieces: Iterable[str]):
        pieces = {p for p in pieces if p}
        fallback = {c for p in pieces for c in p} - pieces
        self.next: list[dict[str, int]] = [{}]
        cost = [0]
        for piece in sorted(pieces | fallback):
            node = 0
            for c in piece:
                if c not in self.next[node]:
                    self.next[node][c] = len(cost)
                    self.next.append({})
                    cost.append(0)
                node = self.next[node][c]
            cost[node] = len(piece.encode()) if piece in fallback else 1
        self.fail, self.popped = [0] * len(cost), list(cost)
        queue = list(self.next[0].values())  # single characters: all of them are entries
        for node in queue:
            for c, child in self.next[node].items():
                queue.append(child)
                if not cost[child]:
                    at, done = self.fail[node], self.popped[node]
                    while c not in self.next[at]:
                        at, done = self.fail[at], done + self.popped[at]
                    self.fail[child], self.popped[child] = self.next[at][c], done

    def __call__(self, word: str) -> int:
        node, count = 0, 0
        for c in BEGIN + word:
            while c not in self.next[node] and node:
                count += self.popped[node]
                node = self.fail[node]
            if c in self.next[node]:
                node = self.next[node][c]
            else:
                count += len(c.encode())
        while node:
            count += self.popped[node]
            node = self.fail[node]
        return count


class _Remembered(dict):
    def __init__(self, counter: PieceCounter):
        self.counter = counter

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = count = self.counter(word)
        return count


def read_pieces(model_file: str) -> list[str]:
    """The text pieces of a sentencepiece model (no control or byte pieces)."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    return [model.id_to_piece(k) for k in range(model.get_piece_size()) if not any(f(k) for f in special)]


def token_counts(documents: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """doc_id, n_words and n_tokens, for each row of ``documents`` (doc_id, text).

    A null text is empty; other columns are not read. The vocabulary is sent to
    every executor: its size doesn't depend on the documents."""
    shared = documents.sparkSession.sparkContext.broadcast(PieceCounter(pieces))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _Remembered(shared.value)
        for batch in batches:
            n_words, n_tokens = [], []
            for text in batch["text"]:
                words = WORD.findall(text.as_py() or "")
                n_words.append(len(words))
                n_tokens.append(sum(map(tokens.__getitem__, words)))
            columns = [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_words bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Token counts of every document of the folder. ``model_file`` is a
    sentencepiece model; by default that of 32,000 pieces in TOKENIZER_DIR."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(spark.read.parquet(f"{folder}/documents.parquet"), read_pieces(model_file))
