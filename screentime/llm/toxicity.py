"""Toxic spans by a linear-chain conditional random field.

The field tags every word as toxic or not. It is trained on labelled words; where
only documents are labelled, ``labelled_chains`` marks the words of toxic
documents that clean documents hardly ever use. Documents are scored by the
forward-backward marginals, and words above one half form the offending spans.
The score is the highest chance of any word to be toxic; where documents are
labelled, it is the chance that a text with so many toxic words among so many
words is labelled toxic, so that a long text may hold a doubtful word.

A chain is a sentence. All chains of a batch are processed together with numpy, one
word position at a time, so sentences of more than MAX_CHAIN words are processed in
pieces. A piece also sees CONTEXT words on both sides, beyond which a word's
influence has faded, so that no word is judged without its neighbours. The field
is trained on pieces without such context.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentime.llm.quality import for_training, held_out
from screentime.llm.words import slices

WORD = re.compile(r"\w+|[.!?\n]")
ENDS = frozenset(".!?\n")
MAX_CHAIN, CONTEXT = 24, 12
#: Least share of a toxic word's surroundings that are in toxic texts.
MOSTLY = 0.7
#: Letters of the stems by which words are known.
STEMS = (4, 5, 6, 7)
#: Word features are hashed into so many weights.
BUCKETS = 1 << 18
#: Labelled documents that training reads at most (which ones is decided by a hash of
#: their id), and chains that it takes from them.
TRAINING_ROWS, TRAINING_CHAINS = 4000, 6000


def chain_lengths(is_end: np.ndarray) -> np.ndarray:
    """Lengths of the chains that the words between sentence ends form."""
    sentence = np.cumsum(is_end)[~is_end]
    first = np.flatnonzero(np.diff(sentence, prepend=-1))
    place = np.arange(len(sentence)) - np.repeat(first, np.diff(np.append(first, len(sentence))))
    return np.diff(np.append(np.flatnonzero(place % MAX_CHAIN == 0), len(sentence)))


def pieces_in_context(is_end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pieces of all sentences with the words around them: their words'
    places (sentence ends don't count), which of these are the piece's own, and the
    number of words of each."""
    sentence = np.cumsum(is_end)[~is_end]
    first = np.flatnonzero(np.diff(sentence, prepend=-1))
    lengths = chain_lengths(is_end)
    high = np.cumsum(lengths)
    low = high - lengths
    of = np.searchsorted(first, low, "right") - 1
    begin = np.maximum(low - CONTEXT, first[of])
    counts = np.minimum(high + CONTEXT, np.append(first, len(sentence))[of + 1]) - begin
    place = np.arange(counts.sum()) + np.repeat(begin - (np.cumsum(counts) - counts), counts)
    return place, (place >= np.repeat(low, counts)) & (place < np.repeat(high, counts)), counts


def chains(text: str) -> Iterator[list[str]]:
    """The chains of a text, as lists of its words."""
    tokens = WORD.findall(text)
    words = [t for t in tokens if t not in ENDS]
    low = 0
    for n in chain_lengths(np.array([t in ENDS for t in tokens], bool)).tolist():
        yield words[low : low + n]
        low += n


def features(word: str) -> tuple[str, ...]:
    """What the field knows of a word, in lower case: itself, and its stems of
    four to seven letters that an ending follows ("" for those it lacks)."""
    word = word.lower()
    return word, *(word[:k] + "-" if len(word) > k else "" for k in STEMS)


def _buckets(words: Iterable[str]) -> np.ndarray:
    """The buckets of each word's features; 0 is common to all words, 1 stands for no feature."""
    return np.array([[0, *(crc32(f.encode()) % (BUCKETS - 1) + 1 for f in features(w))] for w in words], np.int64).reshape(-1, len(STEMS) + 2)


def _padded(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chains as columns, shorter ones filled up, and which cells are words."""
    inside = np.arange(lengths.max())[:, None] < lengths[None, :]
    table = np.zeros(inside.shape + values.shape[1:], values.dtype)
    table.swapaxes(0, 1)[inside.T] = values
    return table, inside


def marginals(
    scores: np.ndarray, inside: np.ndarray, moves: np.ndarray, count_moves: bool = False
) -> tuple[np.ndarray, np.ndarray | None]:
    """Forward-backward: chance of each tag at each word, and expected moves if wanted.

    ``scores`` [position, chain, tag] and ``moves`` [tag, next tag] are log
    weights; ``inside`` marks the cells that hold words."""
    step = np.exp(moves)
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    forward, backward = np.empty_like(local), np.ones_like(local)
    now = forward[0] = local[0] / local[0].sum(axis=1, keepdims=True)
    for k in range(1, len(local)):
        now = (now @ step) * local[k]
        now /= now.sum(axis=1, keepdims=True)
        forward[k] = now
    for k in range(len(local) - 2, -1, -1):
        after = (backward[k + 1] * local[k + 1]) @ step.T
        after /= after.sum(axis=1, keepdims=True)
        backward[k] = np.where(inside[k + 1][:, None], after, 1.0)
    chance = forward * backward
    chance /= chance.sum(axis=2, keepdims=True)
    pair = forward[:-1, :, :, None] * step * (backward[1:] * local[1:])[:, :, None, :]
    pair /= np.maximum(pair.sum(axis=(2, 3), keepdims=True), 1e-300)
    return chance, (pair * inside[1:, :, None, None]).sum(axis=(0, 1))


@dataclass
class ToxicField:
    """Weights of the field: for a word's features towards toxic, for moves
    between tags, and for the chances of a text's words (None: the highest counts)."""

    word: np.ndarray
    moves: np.ndarray
    document: np.ndarray | None = None

    @classmethod
    def fit(cls, labelled: list[tuple[list[str], list[bool]]], rounds: int = 80, rate: float = 0.2) -> ToxicField:
        """Maximum likelihood by Adam over chains of words with their tags. The
        weights of single words are pulled to 0, so that unknown words are
        judged by what words are in general."""
        own = cls(np.zeros(BUCKETS), np.zeros((2, 2)))
        own.word[0] = -4.0
        if not labelled:
            return own
        labelled = sorted(labelled, key=lambda x: len(x[0]))
        buckets, lengths = _buckets(w for chain, _ in labelled for w in chain), np.array([len(chain) for chain, _ in labelled])
        tag = np.array([t for _, tags in labelled for t in tags], np.int64)
        goal, inside = _padded(tag, lengths)
        seen_moves = np.zeros((2, 2))
        np.add.at(seen_moves, (goal[:-1][inside[1:]], goal[1:][inside[1:]]), 1)
        weights = np.append(own.word, own.moves)
        pull = np.full_like(weights, 0.2)
        pull[[0, -4, -3, -2, -1]] = 0.01
        mean, square = np.zeros_like(weights), np.zeros_like(weights)
        for k in range(1, rounds + 1):
            own = cls(weights[:BUCKETS], weights[BUCKETS:].reshape(2, 2))
            table, _ = _padded(own.scores(own.word[buckets].sum(axis=1)), lengths)
            chance, moved = marginals(table, inside, own.moves, count_moves=True)
            gap = tag - chance[:, :, 1].T[inside.T]
            slope = np.append(np.bincount(buckets.reshape(-1), np.repeat(gap, buckets.shape[1]), BUCKETS), seen_moves - moved)
            slope -= pull * weights
            slope[1] = 0.0
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            weights = weights + rate * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-3)
        return cls(weights[:BUCKETS], weights[BUCKETS:].reshape(2, 2))

    @staticmethod
    def scores(toxic: np.ndarray) -> np.ndarray:
        return np.stack((np.zeros_like(toxic), toxic), axis=1)

    def with_documents(self, texts: list[str], toxic: list[bool]) -> ToxicField:
        """The field with weights for whole texts: a logistic regression on labelled ones."""
        if len(set(toxic)) < 2:
            return self
        seen = np.concatenate([_summary(*self._chances(texts[k : k + 100])[:2]) for k in range(0, len(texts), 100)])
        goal, weights = np.array(toxic, float), np.zeros(seen.shape[1])
        for _ in range(30):  # Newton's method
            chance = 1 / (1 + np.exp(-seen @ weights))
            slope = seen.T @ (goal - chance) - 0.1 * weights
            weights = weights + np.linalg.solve((seen.T * (chance * (1 - chance))) @ seen + 0.1 * np.eye(len(weights)), slope)
        return ToxicField(self.word, self.moves, weights)

    def _chances(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The chance of each word (0 for sentence ends) to be toxic, text after
        text with a sentence end after each, and their number for each text."""
        tokens, counts = [], []
        for text in texts:
            own = WORD.findall(text)
            tokens += own
            tokens.append(".")  # no chain goes on in the next text
            counts.append(len(own) + 1)
        different = list(set(tokens) - ENDS)
        score = dict.fromkeys(ENDS, np.nan) | dict(zip(different, self.word[_buckets(different)].sum(axis=1).tolist()))
        toxic = np.fromiter(map(score.__getitem__, tokens), np.float64, len(tokens))
        is_end = np.isnan(toxic)
        chance = np.zeros(len(tokens))
        if different:
            place, own, lengths = pieces_in_context(is_end)
            words = np.flatnonzero(~is_end)[place]
            table, inside = _padded(self.scores(toxic[words]), lengths)
            chance[words[own]] = marginals(table, inside, self.moves)[0][:, :, 1].T[inside.T][own]
        return chance, np.array(counts, np.int64)

    def tag(self, texts: list[str]) -> list[tuple[float, list[tuple[int, int]]]]:
        """Score and toxic spans (first and last character + 1) of each text."""
        if not texts:
            return []
        chance, counts = self._chances(texts)
        first = np.cumsum(counts) - counts
        best = score = np.maximum.reduceat(chance, first)
        if self.document is not None:
            score = np.where(best > 0, 1 / (1 + np.exp(-_summary(chance, counts) @ self.document)), 0.0)
        return [
            (s, _spans(text, chance[low : low + n] > 0.5) if b > 0.5 else [])
            for text, s, b, low, n in zip(texts, score.tolist(), best.tolist(), first.tolist(), counts.tolist())
        ]


def _summary(chance: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """What the score of a text is made of: 1, the number of words expected to be
    toxic, the highest chance of one, and the number of words (logarithms)."""
    first = np.cumsum(counts) - counts
    best = np.clip(np.maximum.reduceat(chance, first), 1e-4, 1 - 1e-4)
    likely = np.add.reduceat(np.where(chance > 0.1, chance, 0.0), first)
    return np.stack((np.ones(len(counts)), np.log(likely + 0.1), np.log(best / (1 - best)), np.log(counts)), axis=1)


def _spans(text: str, toxic: np.ndarray) -> list[tuple[int, int]]:
    """Where runs of toxic words begin and end in the text."""
    spans, open_ = [], False
    for match, hit in zip(WORD.finditer(text), toxic.tolist()):
        if hit and open_:
            spans[-1] = (spans[-1][0], match.end())
        elif hit:
            spans.append(match.span())
        open_ = hit
    return spans


def labelled_chains(toxic: list[str], clean: list[str], most: int = TRAINING_CHAINS) -> list[tuple[list[str], list[bool]]]:
    """Chains of words with their tags, from whole texts labelled toxic or clean:
    with toxic words, with words that share a stem with them, and others, at most
    a third of ``most`` each. Equal chains count once.

    Counted are the different surroundings (word before and after) in which a
    feature of a word is seen, so copies of a text count once. A word is toxic if
    one of its features has most (MOSTLY) of its surroundings in toxic texts, and
    none of the vocabulary would be expected to show that by chance. A
    language with very few toxic examples may so get none."""

    def surroundings(texts: list[str]) -> Counter[str]:
        seen = set()
        for text in texts:
            words = ["", *(w for chain in chains(text) for w in chain), ""]
            seen.update(zip(words, words[1:], words[2:]))
        return Counter(f for _, word, _ in seen for f in features(word))

    bad, good = surroundings(toxic), surroundings(clean)
    usual = max(bad.total(), 1) / max(bad.total() + good.total(), 1)
    least = np.log(len(bad) + 1)

    def is_toxic(feature: str) -> bool:
        n = bad[feature] + good[feature]
        share = bad[feature] / n
        if share < max(MOSTLY, usual):
            return False
        rest = (1 - share) * np.log((1 - share) / (1 - usual)) if share < 1 else 0.0
        return n * (share * np.log(share / usual) + rest) >= least

    found = {f for f in bad if is_toxic(f)}
    odd = {w for t in toxic for c in chains(t) for w in c if not found.isdisjoint(features(w))}
    alike = {f for w in odd for f in features(w) if len(f) > 4}
    kinds: tuple[list[tuple[list[str], list[bool]]], ...] = ([], [], [])  # with toxic words, with words like them, others
    for texts, marked in ((toxic, odd), (clean, set())):
        for chain in dict.fromkeys(tuple(chain) for text in texts for chain in chains(text)):
            known = any(not alike.isdisjoint(features(w)) for w in chain)
            kinds[0 if not marked.isdisjoint(chain) else 1 if known else 2].append((list(chain), [w in marked for w in chain]))
    return [chain for kind in kinds for chain in kind[:: max(1, -(-len(kind) // (most // 3)))]]


def fit_toxic_field(documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> ToxicField:
    """A field fitted on labelled documents, at most ``most`` of them.

    ``labels`` has doc_id and toxic (1 or 0); rows with a null are not used, and of
    texts that share a doc_id only the first in order."""
    wanted = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    wanted = wanted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = documents.select("doc_id", "text").where("text is not null").join(wanted, "doc_id")
    rows = sorted(texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic")).select("text", "toxic").collect())
    field = ToxicField.fit(labelled_chains([r.text for r in rows if r.toxic == 1], [r.text for r in rows if r.toxic != 1]))
    return field.with_documents([r.text for r in rows], [r.toxic == 1 for r in rows])


def toxicity(documents: DataFrame, field: ToxicField) -> DataFrame:
    """doc_id, score (0 to 1) and spans (start, end in characters) of the toxic
    words, for each row of ``documents`` (doc_id, text). A null or wordless text
    scores 0; other columns are not read."""
    shared = documents.sparkSession.sparkContext.broadcast(field)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["text"]):
                part = batch.slice(low, high - low)
                tagged = shared.value.tag([t or "" for t in part["text"].to_pylist()])
                spans = [[{"start": a, "end": b} for a, b in found] for _, found in tagged]
                kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                columns = [part["doc_id"], pa.array([s for s, _ in tagged], pa.float64()), pa.array(spans, kind)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, score double, spans array<struct<start: int, end: int>>")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of the folder. A fixed quarter of the
    documents, by a checksum of their id, is held out from training."""
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    field = fit_toxic_field(documents, for_training(labels))
    return toxicity(documents, field).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans"
    )
