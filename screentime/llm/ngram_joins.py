"""Texts that share most of their word n-grams, by a partition of the universe.

A text is the set of its different runs of ``n_words`` words. Two sets whose
Jaccard similarity reaches the limit differ in at most H elements, and H follows
from their sizes. Sets of similar size are therefore searched together in a size
band: every element is hashed into one of H + 1 + spare segments, so by the
pigeonhole principle a linked pair agrees in at least 1 + spare whole segments
(Deng and others, "An Efficient Partition Based Method for Exact Set Similarity
Joins", 2016).

What a set puts into the index is allocated by cost. The content of a segment
costs one entry, an empty segment would cost a comparison with every other set that
lacks it and is left out. Only a set with more empty segments than spare ones
could so miss a partner; two such sets that agree in empty segments alone
differ by a single element in one of the others, and are found by its
contents with one element deleted, which cost an entry for each element.

Most entries belong to one set alone. The entries are therefore counted first, and
only those that several sets share are kept, with the sets that have them. Spare
segments that are not empty count as well: a linked pair mostly shares three entries
or more. Entries of few sets are listed as pairs, and pairs that share too few of them
are dropped. What is left, and the sets of entries that many share, is compared
exactly (see ``set_links``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentime.llm.set_links import linked_classes
from screentime.llm.words import NOT_SPACE, bit_table, hashed_rows, in_table, mixed, shingle_sets, shingles, slices, wanted_sets
from screentime.session import remove_staged, staged, staged_folders

#: An entry that up to so many sets share is listed as pairs.
FEW = 8

_LITTLE = 1e-6


class SizeBands:
    """Size bands for a similarity limit, each with its most differing elements
    (H) and its number of segments. Band k holds the sizes from low[k] to high[k];
    a linked partner of a set in it is in the same band or the next."""

    def __init__(self, similarity: float, largest: int):
        low, high = [1], []
        while not high or high[-1] < largest:
            high.append(max(low[-1], int(low[-1] / similarity + _LITTLE)))
            low.append(high[-1] + 1)
        self.low, self.high = np.array(low[:-1]), np.array(high)
        partner = np.floor(self.high / similarity + _LITTLE)
        self.differing = np.floor((1 - similarity) / (1 + similarity) * (self.high + partner) + _LITTLE).astype(np.int64)
        self.spare = 2 + self.differing // 50
        self.segments = self.differing + 1 + self.spare

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.low, sizes, "right") - 1


def index_entries(elements: np.ndarray, counts: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The index entries of sets, and the set that each belongs to.

    ``elements`` holds the sets' hashes one set after the other, ``counts`` their
    sizes. Any two different sets that reach the similarity share an entry."""
    return weighed_entries(elements, counts, similarity)[:2]


def weighed_entries(elements: np.ndarray, counts: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The index entries, the set that each belongs to, and how many entries of
    its size band that set shares at least with any different set it is linked with."""
    bands = SizeBands(similarity, int(counts.max(initial=1)))
    entries, owners, needed = [], [], []
    for below in (0, 1):  # a set is searched in its own band and in the one of smaller partners
        band = bands.of(counts) - below
        used = (band >= 0) & (counts > 0) & (bands.differing[band] > 0)  # sets that differ in nothing are equal
        band = np.where(used, band, 0)
        segments = np.where(used, bands.segments[band], 0)
        first = np.cumsum(segments) - segments
        owner = np.repeat(np.arange(len(counts)), counts)
        mine, owner = elements[used[owner]], owner[used[owner]]
        place = first[owner] + (mine % segments[owner].astype(np.uint64)).astype(np.int64)
        value, content = mixed(mine + np.uint64(1)), np.zeros(segments.sum(), np.uint64)
        np.add.at(content, place, value)
        full = np.bincount(place, minlength=len(content)) > 0
        of = np.repeat(np.arange(len(counts)), segments)
        name = mixed((band[of].astype(np.uint64) << np.uint64(32)) + (np.arange(len(content)) - first[of]).astype(np.uint64))
        entries.append(mixed(content + name)[full])
        owners.append(of[full])

        n_full = np.bincount(of[full], minlength=len(counts))
        sparse = used & (segments - n_full > bands.spare[band])
        least = np.maximum(1, 1 + bands.spare[band] - (segments - n_full))  # the agreeing segments that can't be empty
        n_before = len(owners) - 1
        if sparse.any():
            own, deleted = sparse[owner], mixed(name + np.uint64(2))
            entries += [mixed(content + deleted)[full & sparse[of]], mixed((content + deleted)[place] - value)[own]]
            owners += [of[full & sparse[of]], owner[own]]
            bare = np.flatnonzero(sparse & (2 * n_full <= bands.differing[band]))  # too few segments for the argument
            entries.append(mixed(band[bare].astype(np.uint64) + np.uint64(3)))
            owners.append(bare)
        needed += [least[x] for x in owners[n_before:]]
    return np.concatenate(entries), np.concatenate(owners), np.concatenate(needed)


def _described(batches: Iterator[pa.RecordBatch], n_words: int) -> Iterator[pa.RecordBatch]:
    """The size and a 128-bit digest of each text's set."""
    for batch in batches:
        for low, high in slices(batch["text"]):
            part = batch.slice(low, high - low)
            elements, counts = shingles(part["text"], n_words, NOT_SPACE)
            text = np.repeat(np.arange(len(counts)), counts)
            order = np.lexsort((elements, text))
            text, elements = text[order], elements[order]
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (elements[1:] != elements[:-1])
            text, elements = text[new], elements[new]
            digests = []
            for salt in (1, 2):
                digest = np.zeros(len(counts), np.uint64)
                np.add.at(digest, text, mixed(elements + np.uint64(salt)))
                digests.append(pa.array(digest.view(np.int64)))
            columns = [part["row"], part["doc_id"], pa.array(np.bincount(text, minlength=len(counts))), *digests]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_shingles", "digest_1", "digest_2"])


def shared_entries(texts: DataFrame, wanted: DataFrame, n_words: int, similarity: float) -> DataFrame:
    """The index of the wanted rows of ``texts`` (row, text): bucket, b (a row that
    has this entry) and needed (see ``weighed_entries``), for all entries of several rows.

    The entries are made twice, which costs less than to keep them: once to count
    them, and once to pick those that several rows share."""
    table = bit_table(wanted.select(F.xxhash64("row")))

    def entries(picked: np.ndarray | None = None) -> DataFrame:
        def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, elements, counts in wanted_sets(batches, table, n_words, NOT_SPACE):
                buckets, owners, needed = weighed_entries(elements, counts, similarity)
                if picked is not None:
                    kept = in_table(picked, buckets)
                    buckets, owners, needed = buckets[kept], owners[kept], needed[kept]
                columns = [pa.array(buckets.view(np.int64)), rows.take(pa.array(owners)), pa.array(needed)]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "b", "needed"])

        return hashed_rows(texts).mapInArrow(indexed, "bucket bigint, b bigint, needed bigint")

    shared = staged(entries().groupBy("bucket").count().where("count > 1").select("bucket"), "shared-buckets")
    index = entries(bit_table(shared)).join(shared, "bucket")
    return staged(index.groupBy("bucket", "b").agg(F.min("needed").alias("needed")), "index")


def candidates(index: DataFrame, few: int = FEW) -> tuple[DataFrame, DataFrame]:
    """What may be linked by an index (bucket, b, needed): the rows (bucket, b) of
    buckets with more than ``few`` sets, and the pairs (a, b) of the other buckets
    that share as many of them as linked sets do.

    A pair that also shares a larger bucket may be missing among the pairs."""
    enough = index.groupBy("b").agg(F.count("bucket").alias("n"), F.min("needed").alias("least")).where("n >= least").select("b")
    index = index.join(enough, "b")
    sizes = index.groupBy("bucket").agg(F.count("b").alias("size")).where("size > 1")
    filled = staged(index.join(sizes, "bucket"), "entries")
    small = filled.where(F.col("size") <= few)
    one, other = small.select("bucket", F.col("b").alias("a"), F.col("needed").alias("needed_a")), small.select("bucket", "b", "needed")
    pairs = one.join(other, "bucket").where("a < b").groupBy("a", "b")
    pairs = pairs.agg(F.count("bucket").alias("n"), F.min(F.greatest("needed", "needed_a")).alias("least")).where("n >= least")
    return filled.where(F.col("size") > few).select("bucket", "b"), staged(pairs.select("a", "b"), "entry-pairs")


def ngram_components(documents: DataFrame, n_words: int = 4, similarity: float = 0.85) -> DataFrame:
    """For each row of ``documents`` (doc_id, text): doc_id, n_shingles (the size
    of its set) and component_id, the smallest doc_id that links lead to.

    Words are separated by white space; A-Z count as a-z. A text with fewer words
    than ``n_words`` has one run of them all. A null or wordless text has an empty
    set and is linked with nothing. Rows without a doc_id, or that repeat one, are
    linked by their own texts; a component without any doc_id has a null
    component_id. Other columns are not read."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    with staged_folders() as text_folder:
        texts = staged(texts, "texts")
    described = texts.mapInArrow(
        lambda batches: _described(batches, n_words),
        f"row bigint, doc_id {kind}, n_shingles bigint, digest_1 bigint, digest_2 bigint",
    )
    described = described.select("row", "doc_id", "n_shingles", F.struct("digest_1", "digest_2").alias("copy"))
    described = staged(described, "described")
    full = described.where("n_shingles > 0")
    firsts = staged(full.groupBy("copy").agg(F.min("row").alias("first"), F.min("doc_id").alias("own_id")), "different-sets")

    index = shared_entries(texts, firsts.select(F.col("first").alias("row")), n_words, similarity)
    members, pairs = candidates(index)
    wanted = members.select("b").union(pairs.select("a")).union(pairs.select("b")).distinct().toDF("row")
    sets = staged(shingle_sets(texts, wanted, n_words, NOT_SPACE), "shingle-sets")
    remove_staged(documents.sparkSession, text_folder)  # the sets replace the texts from here on
    classes = linked_classes(members, sets, similarity, pairs)

    linked = firsts.join(classes.withColumnRenamed("node", "first"), "first")
    heads = linked.groupBy("component").agg(F.min("own_id").alias("head"))
    ids = firsts.join(linked.join(heads, "component").select("copy", "head"), "copy", "left").select("copy", F.coalesce("head", "own_id").alias("component_id"))
    found = full.select("doc_id", "n_shingles", "copy").join(ids, "copy").select("doc_id", "n_shingles", "component_id")
    return found.unionByName(described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder with the component that shared word n-grams make of it."""
    return ngram_components(spark.read.parquet(f"{folder}/documents.parquet"))
