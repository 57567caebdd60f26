"""Words and word n-grams of a batch of texts as 64-bit hashes.

Works with numpy on the UTF-8 bytes of an Arrow column, so a batch costs a few
passes over its bytes instead of Python work per word. A word is a run of
digits, letters and non-ASCII characters; A-Z count as a-z. Two words (or
n-grams) are taken as equal if their hashes are: with 64 bits, one wrong match
is expected in about 10^19 comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text looked at together; a longer text is taken alone.
SLICE_BYTES = 500_000

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
LETTERS = ((_LOWER >= 97) & (_LOWER <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57)) | (_BYTES >= 128)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing steps of MurmurHash3)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


#: Bytes of words that only white space ends.
NOT_SPACE = ~np.isin(_BYTES, [32, *range(9, 14)])

_LETTER = mixed((_LOWER + 1).astype(np.uint64))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, one text after the other, and where each
    text begins (with one more entry for the end). A null is an empty text."""
    texts = texts.fill_null("").cast(pa.large_string())
    buffers = texts.buffers()
    if not len(texts) or buffers[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    first = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(buffers[2], np.uint8)[first[0] : first[-1]], first - first[0]


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of a column that hold about SLICE_BYTES of text each."""
    _, first = text_bytes(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(first, first[low] + SLICE_BYTES, "right")) - 1)
        yield low, high
        low = high


def word_hashes(texts: pa.Array, letters: np.ndarray = LETTERS) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, in order, and the number of words of each text.
    ``letters`` tells which bytes are part of a word."""
    data, first = text_bytes(texts)
    inside = letters[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[first] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    starts = np.flatnonzero(inside & (edge[:-1] | ~before))
    counts = np.diff(np.searchsorted(starts, first))
    if not len(starts):
        return np.empty(0, np.uint64), counts
    values = _LETTER[data[inside]]
    begin = (np.cumsum(inside) - 1)[starts]
    lengths = np.diff(np.append(begin, len(values)))
    powers = np.cumprod(np.full(lengths.max(), _STEP, np.uint64))
    place = np.arange(len(values)) - np.repeat(begin, lengths)
    return mixed(np.add.reduceat(values * powers[place], begin)), counts


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for the n words from each word on, as if all words were of one
    text; the last n - 1 words have none."""
    total = max(0, len(words) - n + 1)
    grams = np.zeros(total, np.uint64)
    for k in range(n):
        grams = grams * _STEP + words[k : k + total]
    return mixed(grams)


def places_left(counts: np.ndarray) -> np.ndarray:
    """For each word, how many words its text has from there on, itself included."""
    ends = np.repeat(np.cumsum(counts), counts)
    return ends - np.arange(len(ends))


def shingles(texts: pa.Array, n_words: int, letters: np.ndarray = LETTERS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n_words`` words, and their number for each text;
    a text with fewer words has one run of them all."""
    words, counts = word_hashes(texts, letters)
    left = places_left(counts)
    runs = np.zeros(len(words), np.uint64)
    grams = gram_hashes(words, n_words)
    runs[: len(grams)] = grams
    begins = left >= n_words
    size = np.repeat(counts, counts)
    for n in range(1, n_words):
        whole = np.flatnonzero((size == n) & (left == n))
        if len(whole):
            runs[whole], begins[whole] = gram_hashes(words, n)[whole], True
    text = np.repeat(np.arange(len(counts)), counts)
    return runs[begins], np.bincount(text[begins], minlength=len(counts))


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """An Arrow list column of consecutive runs of the values."""
    ends = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


#: Bits of the table of wanted hashes (2 MB), whatever their number.
FILTER_BITS = 1 << 24


def bit_table(hashes: DataFrame) -> np.ndarray:
    """A table of fixed size that tells which hashes (one bigint column) are
    surely absent, to drop most of the other side's rows before a join."""
    filled = (
        hashes.toDF("hash")
        .select(F.col("hash").bitwiseAND(FILTER_BITS - 1).alias("slot"))
        .groupBy(F.expr("slot div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits"))
        .toPandas()
    )
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[filled["word"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes may be in the table."""
    slot = hashes & np.uint64(FILTER_BITS - 1)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0


def wanted_sets(
    batches: Iterator[pa.RecordBatch], table: np.ndarray, n_words: int, letters: np.ndarray = LETTERS
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """The different runs of words of the texts (row, text, hash) whose hash may be
    in the table: their rows, all runs one text after the other, and the number of each."""
    for batch in batches:
        batch = batch.filter(pa.array(in_table(table, batch["hash"].to_numpy().view(np.uint64))))
        for low, high in slices(batch["text"]):
            part = batch.slice(low, high - low)
            elements, counts = shingles(part["text"], n_words, letters)
            runs = [np.unique(x) for x in np.split(elements, np.cumsum(counts)[:-1])]
            yield part["row"], np.concatenate(runs), np.array([len(x) for x in runs])


def hashed_rows(texts: DataFrame) -> DataFrame:
    """The texts (row, text) with the hash by which ``wanted_sets`` picks them."""
    return texts.select("row", "text", F.xxhash64("row").alias("hash"))


def shingle_sets(texts: DataFrame, wanted: DataFrame, n_words: int, letters: np.ndarray = LETTERS) -> DataFrame:
    """row and runs, the different runs of words, of the texts (row, text) in the
    wanted rows and in few others."""
    table = bit_table(wanted.select(F.xxhash64("row")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, elements, counts in wanted_sets(batches, table, n_words, letters):
            yield pa.RecordBatch.from_arrays([rows, lists(elements.view(np.int64), counts)], ["row", "runs"])

    return hashed_rows(texts).mapInArrow(sets, "row bigint, runs array<bigint>")
