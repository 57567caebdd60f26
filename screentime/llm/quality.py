"""Text quality by a generalised additive model with pairwise interactions.

A text is described by shares and counts of its characters, words and lines
(``FEATURES``). The model has a lookup table of bins for each feature and for a
few pairs of features. They are learned by boosting: shallow trees on one table
at a time, in turn, each a small step towards the labels (Lou and others,
"Accurate Intelligible Models with Pairwise Interactions", 2013). A score is the
sum of one table entry for each feature and pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screentime.llm.words import gram_hashes, places_left, slices, text_bytes, word_hashes
from screentime.session import numbered, staged

FEATURES = (
    "words", "letters_per_word", "upper_share", "symbol_share", "punctuation_share", "digit_share", "mark_share",
    "repeated_pairs", "distinct_words", "words_per_line", "densest_symbols", "densest_upper", "densest_marks",
)

#: Labelled documents that training reads at most; which ones is decided by a hash of their id.
TRAINING_ROWS = 20_000
BINS = 32
#: Bytes of the stretches of text whose densest one is looked for.
STRETCH = 256

_KINDS = np.zeros((5, 256), np.float64)  # upper-case letters, symbols, punctuation, digits, exclamation marks and bars
_KINDS[0, 65:91] = 1
_KINDS[1, list(b"#*$%&<>{}[]@^~=+_\\/")] = 1
_KINDS[2, list(b".,;:?'\"()-")] = 1
_KINDS[3, 48:58] = 1
_KINDS[4, list(b"!|")] = 1


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text; zeros without any word."""
    data, first = text_bytes(texts)
    words, counts = word_hashes(texts)
    size, n = np.maximum(np.diff(first), 1), np.maximum(counts, 1)
    total = lambda values, ends: np.diff(np.concatenate(([0.0], np.cumsum(values)))[ends])
    shares, densest = [], []
    stretches = [np.append(np.arange(a, b, STRETCH), b) for a, b in zip(first[:-1], first[1:])]
    ends = np.concatenate([s[:-1] for s in stretches] + [first[-1:]]) if len(data) else np.zeros(1, np.int64)
    text = np.repeat(np.arange(len(counts)), [len(s) - 1 for s in stretches])
    for kind in _KINDS:
        hits = kind[data]
        shares.append(total(hits, first) / size)
        part = total(hits, ends) / np.maximum(np.diff(ends), 64)
        most = np.zeros(len(counts))
        np.maximum.at(most, text, part)
        densest.append(most)
    lines = total(data == 10, first) + 1
    row = np.repeat(np.arange(len(counts)), counts)
    pairs = gram_hashes(words, 2)[np.flatnonzero(places_left(counts) >= 2)]
    pair_row = row[places_left(counts) >= 2]
    distinct = lambda values, rows: np.bincount(rows[_firsts(values, rows)], minlength=len(counts))
    n_pairs = np.maximum(counts - 1, 1)
    columns = [
        np.log1p(counts), size / n, shares[0], shares[1], shares[2], shares[3], shares[4],
        1 - distinct(pairs, pair_row) / n_pairs, distinct(words, row) / n, np.log1p(counts / lines), densest[1], densest[0], densest[4],
    ]
    return np.stack(columns, axis=1) * (counts > 0)[:, None]


def _firsts(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Places of the different values of each row."""
    order = np.lexsort((values, rows))
    v, r = values[order], rows[order]
    return order[np.concatenate(([True], (v[1:] != v[:-1]) | (r[1:] != r[:-1])))] if len(order) else order


@dataclass
class QualityModel:
    """Lookup tables: ``cuts`` bound the bins of each feature, ``single`` and
    ``pair`` hold the entries, ``base`` is the score's start (log odds)."""

    cuts: list[np.ndarray]
    base: float = 0.0
    single: np.ndarray = field(default_factory=lambda: np.zeros((len(FEATURES), BINS)))
    pair: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x, "right") for c, x in zip(self.cuts, features.T)], axis=1)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Chance of good quality, from the table entries of each row."""
        bins = self.bins(features)
        odds = self.base + self.single[np.arange(bins.shape[1]), bins].sum(axis=1)
        for (a, b), table in self.pair.items():
            odds += table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-odds))

    @classmethod
    def fit(cls, features: np.ndarray, good: np.ndarray, rounds: int = 200, n_pairs: int = 6, rate: float = 0.1) -> QualityModel:
        """Cyclic boosting: first all single tables in turn, then those pairs
        that explain most of what is left."""
        if not len(good):
            return cls([np.empty(0)] * len(FEATURES))
        levels = np.arange(1, BINS) / BINS
        model = cls([np.unique(np.quantile(x, levels)) for x in features.T])
        bins, share = model.bins(features), np.clip(good.mean(), 0.01, 0.99)
        model.base = float(np.log(share / (1 - share)))
        odds = np.full(len(good), model.base)

        def left() -> tuple[np.ndarray, np.ndarray]:
            chance = 1 / (1 + np.exp(-odds))
            return good - chance, chance * (1 - chance)

        for _ in range(rounds):
            for k in range(bins.shape[1]):
                step = rate * _tree(bins[:, k], *left(), BINS)
                model.single[k] += step
                odds += step[bins[:, k]]
        gap, weight = left()
        cells = {(a, b): bins[:, a] * BINS + bins[:, b] for a in range(bins.shape[1]) for b in range(a)}
        gain = {p: (np.bincount(c, gap, BINS**2) ** 2 / (np.bincount(c, weight, BINS**2) + 1)).sum() for p, c in cells.items()}
        chosen = sorted(gain, key=lambda p: (-gain[p], p))[:n_pairs]
        model.pair = {p: np.zeros((BINS, BINS)) for p in chosen}
        for _ in range(rounds // 4):
            for (a, b), table in model.pair.items():
                gap, weight = left()
                cut = _best_cut(bins[:, a], gap, weight, BINS)  # a tree of depth 2: first by a, then by b on each side
                for rows, side in ((slice(cut), bins[:, a] < cut), (slice(cut, None), bins[:, a] >= cut)):
                    step = rate * _tree(bins[side, b], gap[side], weight[side], BINS)
                    table[rows] += step
                    odds[side] += step[bins[side, b]]
        return model


def _best_cut(bins: np.ndarray, gap: np.ndarray, weight: np.ndarray, n: int) -> int:
    """The first bin of the right side of the split that explains most."""
    g, w = np.cumsum(np.bincount(bins, gap, n)), np.cumsum(np.bincount(bins, weight, n))
    gain = g**2 / (w + 1) + (g[-1] - g) ** 2 / (w[-1] - w + 1)
    return int(np.argmax(gain[:-1])) + 1


def _tree(bins: np.ndarray, gap: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """A tree with up to four leaves over the bins of one feature, as a table of steps."""
    if not len(bins):
        return np.zeros(n)
    g, w = np.bincount(bins, gap, n), np.bincount(bins, weight, n)
    edges = [0, _best_cut(bins, gap, weight, n), n]
    for low, high in list(zip(edges, edges[1:])):
        if high - low > 1:
            at = np.arange(low, high)
            edges.append(low + _best_cut(at - low, g[low:high], w[low:high], high - low))
    edges = sorted(set(edges))
    return np.concatenate([np.full(b - a, g[a:b].sum() / (w[a:b].sum() + 1)) for a, b in zip(edges, edges[1:])])


def _described(documents: DataFrame) -> DataFrame:
    """The features of each text, beside all other columns."""
    others = [f for f in documents.schema if f.name != "text"]
    names = [f.name for f in others]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["text"]):
                part = batch.slice(low, high - low)
                rows = pa.array(list(text_features(part["text"])), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*(part[c] for c in names), rows], [*names, "features"])

    return documents.mapInArrow(describe, T.StructType([*others, T.StructField("features", T.ArrayType(T.DoubleType()))]))


def fit_quality_model(described: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> QualityModel:
    """A model fitted on labelled texts, at most ``most`` of them. ``labels`` has
    doc_id and quality (1 or 0); rows with a null are not used."""
    wanted = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    wanted = wanted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = sorted(described.join(wanted, "doc_id").select("doc_id", "quality", "features").collect())
    return QualityModel.fit(np.array([r.features for r in rows]), np.array([float(r.quality == 1) for r in rows]))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) for each row of ``documents``
    (doc_id, text), by a model fitted on the ``labels``. A null or wordless
    text has all features 0 and the score that belongs to them; other columns are
    not read. Without labels every text scores one half."""
    return _scored(documents.select("doc_id", "text"), labels)


def _scored(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The score of each text, beside all other columns."""
    described = staged(_described(documents), "text-features")
    shared = documents.sparkSession.sparkContext.broadcast(fit_quality_model(described, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch["features"].flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(shared.value.scores(features))], [*names, "score"])

    others = [f for f in described.schema if f.name != "features"]
    names = [f.name for f in others]
    return described.mapInArrow(score, T.StructType([*others, T.StructField("score", T.DoubleType())]))


def for_training(labels: DataFrame) -> DataFrame:
    """The labels that models learn from: all but a fixed quarter of the
    documents, by a checksum of their id."""
    return labels.where(~held_out())


def held_out():
    """Whether a document is held out from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def good_documents(documents: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """The documents, with all their columns, that score at least ``least``.
    Each row is judged by its own text, also if its doc_id is null or repeated."""
    rows = numbered(documents, "quality-input")
    scored = _scored(rows.select("row", "document.doc_id", "document.text"), labels)
    poor = staged(scored.where(F.col("score") < least).select("row"), "poor-quality")
    return rows.join(poor, "row", "left_anti").select("document.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of the folder."""
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality_scores(documents, for_training(labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
