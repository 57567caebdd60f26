"""Benchmark decontamination: which words of the documents repeat a benchmark.

A benchmark item is contaminated text wherever ``window`` consecutive words of
it (all its words, if it has fewer) stand in a document. The search is by
winnowing (Schleimer and others, 2003): of every ``window`` words, the smallest
hash of the short n-grams in it is kept as a fingerprint. A window that stands
in both texts has the same smallest n-gram in both, so joining fingerprints
finds every shared window, although only about a quarter of the positions are
kept. A joined pair is then extended: all windows around the fingerprint are
compared.

Documents send only those fingerprints to the join that a bit table of the
benchmark's fingerprints lets through. Its size is fixed, whatever the size of
the benchmark; if it fills up, more fingerprints reach the join and the result
stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screentime.llm.words import bit_table, gram_hashes, in_table, lists, mixed, places_left, slices, word_hashes
from screentime.session import numbered, staged

_PRINTS = "prints array<struct<mark: bigint, at: int, length: int, windows: array<bigint>>>"


def _fingerprints(words: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of every ``length`` consecutive words of each text: their
    hash, the word they begin at, and a row of hashes of the windows around
    each (0: no window, it would leave the text)."""
    size = (length + 1) // 2
    reach = length - size + 1
    whole = np.flatnonzero(places_left(counts) >= length)
    if not len(whole):
        return np.empty(0, np.uint64), whole, np.empty((0, reach), np.uint64)
    grams = gram_hashes(words, size)
    smallest, at = grams[whole + reach - 1], whole + reach - 1
    for k in range(reach - 2, -1, -1):
        less = grams[whole + k] < smallest
        smallest, at = np.where(less, grams[whole + k], smallest), np.where(less, whole + k, at)
    at = np.unique(at)
    windows = np.zeros(len(words) + reach, np.uint64)  # moved by reach - 1: none begins before the first word
    windows[whole + reach - 1] = gram_hashes(words, length)[whole]
    around = windows[at[:, None] + np.arange(reach)]
    return mixed(grams[at] + np.uint64(length)), at, around


def _scan(id_columns: list[str], lengths: list[int] | None, window: int, bits: np.ndarray | None):
    """A function for mapInArrow: ids, number of words and fingerprints of each text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["text"]):
                part = batch.slice(low, high - low)
                words, counts = word_hashes(part["text"])
                first = np.concatenate(([0], np.cumsum(counts)))
                found = []
                for length in lengths or range(1, window + 1):
                    marks, at, around = _fingerprints(words, counts, length)
                    text = np.searchsorted(first, at, "right") - 1
                    if bits is not None:
                        wanted = in_table(bits, marks)
                    else:  # an item has windows of one length only
                        wanted = np.minimum(counts[text], window) == length
                    marks, at, around, text = marks[wanted], at[wanted], around[wanted], text[wanted]
                    found += zip(text.tolist(), marks.view(np.int64).tolist(), (at - first[text]).tolist(), [length] * len(at), around.view(np.int64).tolist())
                found.sort(key=lambda x: x[0])
                prints = pa.StructArray.from_arrays(
                    [
                        pa.array([x[1] for x in found], pa.int64()),
                        pa.array([x[2] for x in found], pa.int32()),
                        pa.array([x[3] for x in found], pa.int32()),
                        pa.array([x[4] for x in found], pa.list_(pa.int64())),
                    ],
                    ["mark", "at", "length", "windows"],
                )
                per_text = np.bincount(np.array([x[0] for x in found], np.int64), minlength=high - low)
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in id_columns), pa.array(counts.astype(np.int64)), lists(prints, per_text)],
                    [*id_columns, "n_words", "prints"],
                )

    return scan


def _covered(spans: Column) -> Column:
    """Number of words inside any of the spans (start, end), sorted by start."""
    nothing = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("upto"))
    return F.aggregate(
        spans,
        nothing,
        lambda done, span: F.struct(
            (done["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["upto"]))).alias("n"),
            F.greatest(done["upto"], span["end"]).alias("upto"),
        ),
        lambda done: done["n"],
    )


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Words of each document that lie inside a window of a benchmark item.

    ``documents`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are not read. One row per row of ``documents``: doc_id, n_words,
    n_hit, item_ids (of the items with occurring windows, as sorted strings).
    A null or wordless text has no words and an item without words no window.
    Each row counts its own text, also if its doc_id is null or repeated;
    items of one item_id count once, and an item without an id hits words but
    is not listed."""
    ids = {df: df.schema[name].dataType.simpleString() for df, name in ((documents, "doc_id"), (benchmark, "item_id"))}
    items = benchmark.select("item_id", "text").mapInArrow(
        _scan(["item_id"], None, window, None), f"item_id {ids[benchmark]}, n_words bigint, {_PRINTS}"
    )
    # Where in an item a fingerprint stands doesn't matter, so a repeated passage counts once.
    items = staged(items.select("item_id", F.inline("prints")).drop("at").distinct(), "benchmark-prints")
    lengths = sorted(r[0] for r in items.select("length").distinct().collect())  # window of them at most
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        _scan(["row", "doc_id"], lengths or [window], window, bit_table(items.select("mark"))),
        f"row bigint, doc_id {ids[documents]}, n_words bigint, {_PRINTS}",
    )
    texts = staged(texts, "document-prints")
    item = items.select("mark", "length", "item_id", F.col("windows").alias("theirs"))
    same = F.filter(
        F.transform("windows", lambda own, k: F.when((own == F.get("theirs", k)) & (own != 0), F.col("at") - F.size("theirs") + 1 + k)),
        lambda start: start.isNotNull(),
    )
    hits = (
        texts.select("row", F.inline("prints"))
        .join(item, ["mark", "length"])
        .select("row", "length", F.col("item_id").cast("string").alias("item_id"), same.alias("starts"))
        .where(F.size("starts") > 0)
        .select(
            "row",
            "item_id",
            F.struct(F.array_min("starts").alias("start"), (F.array_max("starts") + F.col("length")).alias("end")).alias("span"),
        )
        .groupBy("row")
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.array_sort(F.collect_set("span")).alias("spans"))
    )
    return texts.join(hits, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def decontaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that share no window with the benchmark, with all their columns."""
    rows = numbered(documents, "decontamination-input")
    found = contamination(rows.select(F.col("row").alias("doc_id"), "document.text"), benchmark, window)
    hit = staged(found.where("n_hit > 0").select(F.col("doc_id").alias("row")), "contaminated")
    return rows.join(hit, "row", "left_anti").select("document.*")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder against its benchmark: number of words, of
    words inside a benchmark window, of items found, and a digest of their ids."""
    found = contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
