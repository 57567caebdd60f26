"""Near duplicates by DartMinHash signatures and banded joining.

A text is the set of its runs of ``n_words`` words. Two different texts are
linked if the Jaccard similarity of their sets is at least ``similarity``;
a class is what links and exact copies connect.

Signatures follow DartMinHash (Christiani, "DartMinHash: Fast Sketching for
Weighted Sets", 2020): every element owns a region as wide as its weight, into
which hashed darts are thrown, low ranks first. Each dart belongs to one
coordinate of the signature, and the lowest dart of a coordinate is its value.
A text throws about as many darts as it needs to fill its coordinates, however
long it is.

Candidates are texts that agree in all rows of a band. They are compared as
described in ``set_links``: exactly, and without listing all pairs of a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentime.llm.set_links import linked_classes, shared_only
from screentime.llm.words import lists, mixed, shingle_sets, shingles, slices
from screentime.session import numbered, staged

#: A pair of similarity 0.8 shares none of 24 bands of 5 rows once in 14,000 pairs.
BANDS, ROWS = 24, 5


def _uniform(seeds: np.ndarray, salt: int) -> np.ndarray:
    """Hashed numbers above 0 and up to 1."""
    return ((mixed(seeds + np.uint64(salt)) >> np.uint64(11)).astype(np.float64) + 1.0) * 2.0**-53


def _throw(sketch: np.ndarray, text: np.ndarray, elements: np.ndarray, weights: np.ndarray, height: np.ndarray) -> None:
    """Throw the darts of the elements up to their text's height, lowering the sketch."""
    strips = np.ceil(weights).astype(np.int64)  # unit strips of the region; the last may be narrower
    strip = np.arange(strips.sum()) - np.repeat(np.cumsum(strips) - strips, strips)
    text, seed = np.repeat(text, strips), mixed(np.repeat(elements, strips) + mixed(strip.astype(np.uint64)))
    width = np.minimum(1.0, np.repeat(weights, strips) - strip)
    rank, limit, dart = np.zeros(len(seed)), height[text], 0
    while len(seed):
        rank = rank - np.log(_uniform(seed, 3 * dart))
        low = np.flatnonzero(rank <= limit)
        text, seed, width, rank, limit = text[low], seed[low], width[low], rank[low], limit[low]
        hit = slice(None) if (width == 1.0).all() else _uniform(seed, 3 * dart + 1) <= width
        coordinate = (mixed(seed[hit] + np.uint64(3 * dart + 2)) % np.uint64(sketch.shape[1])).astype(np.int64)
        np.minimum.at(sketch.reshape(-1), text[hit] * sketch.shape[1] + coordinate, rank[hit])
        dart += 1


def dart_signatures(elements: np.ndarray, weights: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Signatures of weighted sets: a row of ``size`` ranks for each set.

    ``elements`` and ``weights`` (above 0) hold the sets one after the other,
    ``counts`` their lengths. Two rows agree in a coordinate with a chance of
    the sets' weighted Jaccard similarity. An empty set has infinite ranks.
    An element may be repeated, with the same weight; it counts once."""
    sketch = np.full((len(counts), size), np.inf)
    text = np.repeat(np.arange(len(counts)), counts)
    darts = size * (np.log(size) + 4.0)
    total = np.bincount(text, weights, len(counts))
    height = darts / np.maximum(total, 1e-300)
    _throw(sketch, text, elements, weights, height)
    open_ = np.isinf(sketch).any(axis=1) & (counts > 0)
    if open_.any():  # chance, or many repeated elements
        mine = open_[text]
        order = np.lexsort((elements[mine], text[mine]))
        text, elements, weights = text[mine][order], elements[mine][order], weights[mine][order]
        new = np.concatenate(([True], (text[1:] != text[:-1]) | (elements[1:] != elements[:-1])))
        text, elements, weights = text[new], elements[new], weights[new]
        height = darts / np.maximum(np.bincount(text, weights, len(counts)), 1e-300)
        while open_.any():
            mine = open_[text]
            _throw(sketch, text[mine], elements[mine], weights[mine], height)
            open_, height = np.isinf(sketch).any(axis=1) & open_, height * 2
    return sketch


def _signed(batches: Iterator[pa.RecordBatch], n_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in slices(batch["text"]):
            part = batch.slice(low, high - low)
            elements, counts = shingles(part["text"], n_words)
            ranks = dart_signatures(elements, np.ones(len(elements)), counts, BANDS * ROWS).view(np.uint64)
            bands = np.arange(BANDS, dtype=np.uint64)[None, :] + np.zeros((len(counts), 1), np.uint64)
            for row in range(ROWS):
                bands = mixed(bands + ranks[:, row::ROWS])
            full = counts > 0
            column = lists(bands[full].reshape(-1).view(np.int64), np.where(full, BANDS, 0))
            yield pa.RecordBatch.from_arrays([part["row"], part["doc_id"], part["copy"], column], ["row", "doc_id", "copy", "bands"])


def near_duplicates(documents: DataFrame, n_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The class of each document: doc_id and class_id, the smallest doc_id of
    the documents that copies and links connect with it.

    ``documents`` needs doc_id and text; other columns are not read. One row
    per row of it, classed by its own text, also if its doc_id is null or
    repeated; the class_id is null if no document of the class has a doc_id. A
    null text is an empty one. Texts without any word have no links, only exact
    copies."""
    rows = numbered(documents.select("doc_id", "text"), "near-duplicates-input")
    return _classed(rows, n_words, similarity).select("doc_id", F.col("head.doc_id").alias("class_id"))


def _classed(rows: DataFrame, n_words: int, similarity: float) -> DataFrame:
    """row, doc_id and head of each numbered row. The head is the first row of
    its class: the one with the smallest doc_id, then the smallest digest."""
    kind = rows.select("document.doc_id").schema["doc_id"].dataType.simpleString()
    texts = rows.select("row", "document.doc_id", F.coalesce("document.text", F.lit("")).alias("text"))
    signed = staged(
        texts.select("row", "doc_id", "text", F.md5("text").alias("copy")).mapInArrow(
            lambda batches: _signed(batches, n_words), f"row bigint, doc_id {kind}, copy string, bands array<bigint>"
        ),
        "signatures",
    )
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "copy", "row")
    firsts = signed.groupBy("copy").agg(F.min("row").alias("first"), F.min_by("bands", "row").alias("bands"), F.min(place).alias("own_head"))
    firsts = staged(firsts, "distinct-texts")
    banded = staged(shared_only(firsts.select(F.col("first").alias("b"), F.explode("bands").alias("bucket"))), "bands")
    sets = staged(shingle_sets(texts, banded.select(F.col("b").alias("row")).distinct(), n_words), "shingle-sets")
    classes = linked_classes(banded, sets, similarity)

    heads = firsts.select(F.col("first").alias("node"), "own_head").join(classes, "node").groupBy("component").agg(F.min("own_head").alias("head"))
    linked = classes.join(heads, "component").select(F.col("node").alias("first"), "head")
    of_copy = firsts.select("copy", "first", "own_head").join(linked, "first", "left").select("copy", F.coalesce("head", "own_head").alias("head"))
    return signed.select("row", "doc_id", "copy").join(of_copy, "copy").select("row", "doc_id", "head")


def without_near_duplicates(documents: DataFrame, n_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The documents, with all their columns, that are the first of their
    class: by doc_id, those without one last. One row of each class stays."""
    rows = numbered(documents, "near-duplicates-input")
    extra = staged(_classed(rows, n_words, similarity).where("row <> head.row").select("row"), "extra-copies")
    return rows.join(extra, "row", "left_anti").select("document.*")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder with its class of near duplicates."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
