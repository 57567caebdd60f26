"""Conversations as a trie: which share their first turns, and what sharing saves.

Different turns get numbers, so a conversation is a list of numbers. Equal
conversations are counted together first. The others are sorted over all
partitions, and each partition builds ternary search trees (Bentley and Sedgewick,
1997) of up to ``TREE`` conversations: the middle one goes in first, then the
middle ones of both halves, which keeps the trees balanced. A node's parent is
always made before it, so one walk from the last node to the first adds up
members, leaves and savings.

Only the first and the last conversation of a tree can share turns with another
tree. Their nodes are merged afterwards: numbers are added up, and what
neighbouring trees both counted is taken off once for each border between them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from screentime.llm.mixing import n_words
from screentime.session import staged

#: Different conversations in a tree at most.
TREE = 20_000
#: Ids that are listed together: those that agree but for their last 16 bits.
PIECE_BITS = 16
#: Turns at the start of a conversation that its block's first conversation may replace, plus one.
HEADS = 4

ROOT = b"\x00" * 16
NOBODY = hashlib.sha256().hexdigest()

_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE = pa.struct(
    [("key", pa.binary()), ("parent_key", pa.binary())]
    + [(c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", *_COUNTS)]
    + [("ends_sha256", pa.string())]
)
_PATH = pa.list_(pa.struct([("id", pa.int64()), ("words", pa.int64())]))

Path = list[tuple[int, int]]  # a conversation: number and words of each turn


@dataclass
class Ending:
    """A conversation and those equal to it."""

    path: Path
    conv_id: int
    n_convs: int
    digest: str


def path_keys(path: Path) -> list[bytes]:
    """A key for each beginning of a conversation, from none of its turns to all."""
    keys = [ROOT]
    for turn, _ in path:
        keys.append(hashlib.blake2b(keys[-1] + turn.to_bytes(8, "little", signed=True), digest_size=16).digest())
    return keys


@dataclass
class Trie:
    """A ternary search tree. Node 0 is the root; the lists hold each node's turn,
    its smaller and larger siblings, its first child, and its parent."""

    turn: list[int] = field(default_factory=lambda: [-1])
    words: list[int] = field(default_factory=lambda: [0])
    less: list[int] = field(default_factory=lambda: [0])
    more: list[int] = field(default_factory=lambda: [0])
    child: list[int] = field(default_factory=lambda: [0])
    parent: list[int] = field(default_factory=lambda: [-1])
    depth: list[int] = field(default_factory=lambda: [0])
    ending: dict[int, Ending] = field(default_factory=dict)

    def _new(self, turn: int, words: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.words, words), (self.less, 0), (self.more, 0), (self.child, 0), (self.parent, parent)):
            column.append(value)
        self.depth.append(self.depth[parent] + 1)
        return len(self.turn) - 1

    def node(self, above: int, turn: int, words: int = 0) -> int:
        """The child of a node for a turn, made if it is missing."""
        at = self.child[above]
        if not at:
            self.child[above] = at = self._new(turn, words, above)
        while self.turn[at] != turn:
            side = self.less if turn < self.turn[at] else self.more
            if not side[at]:
                side[at] = self._new(turn, words, above)
            at = side[at]
        return at

    def add(self, ending: Ending) -> None:
        at = 0
        for turn, words in ending.path:
            at = self.node(at, turn, words)
        self.ending[at] = ending

    @classmethod
    def of(cls, endings: list[Ending]) -> Trie:
        """A balanced tree of sorted conversations."""
        trie, todo = cls(), [(0, len(endings))]
        while todo:
            low, high = todo.pop()
            if low < high:
                middle = (low + high) // 2
                trie.add(endings[middle])
                todo += [(middle + 1, high), (low, middle)]
        return trie

    def nodes(self, borders: list[Path]) -> Iterator[dict]:
        """All nodes with their totals in this tree; those on the border paths have a key."""
        n = len(self.turn)
        members, children, leaves, saved = [0] * n, [0] * n, [0] * n, [0] * n
        least: list[int | None] = [None] * n
        for at in range(n - 1, -1, -1):
            if own := self.ending.get(at):
                members[at] += own.n_convs
                least[at] = own.conv_id if least[at] is None else min(least[at], own.conv_id)
            leaves[at] += not children[at]
            saved[at] += (members[at] - 1) * self.words[at]
            if at:
                up = self.parent[at]
                members[up] += members[at]
                children[up] += 1
                leaves[up] += leaves[at]
                saved[up] += saved[at]
                least[up] = least[at] if least[up] is None else min(least[up], least[at])
        keys = {0: ROOT}
        for path in borders:
            at = 0
            for (turn, _), key in zip(path, path_keys(path)[1:]):
                at = self.node(at, turn)
                keys[at] = key
        for at in range(n):
            up = self.parent[at]
            yield {
                "key": keys.get(at),
                "parent_key": keys.get(up),
                "conv_id": least[at],
                "depth": self.depth[at],
                "parent_conv_id": None if up < 0 or up in keys else least[up],
                "n_convs": members[at],
                "n_children": children[at],
                "n_leaves": leaves[at],
                "saved_tokens": saved[at],
                "ends_sha256": self.ending[at].digest if at in self.ending else None,
            }


def counted_twice(last: Path, first: Path) -> list[dict]:
    """What the trees before and after a border both counted, to be added to the
    nodes that they share: the beginnings of the last conversation before it
    and the first one after it."""
    shared = next((k for k, (a, b) in enumerate(zip(last, first)) if a[0] != b[0]), min(len(last), len(first)))
    found, words = [], 0
    for depth, key in reversed(list(enumerate(path_keys(last[:shared])))):
        words += last[depth - 1][1] if depth else 0
        found.append(
            {"key": key, "depth": depth, "n_convs": 0, "n_children": -(depth < shared), "n_leaves": -(shared == len(last)), "saved_tokens": words}
        )
    return found


def _endings(batches: Iterator[pa.RecordBatch]) -> Iterator[Ending]:
    """Sorted rows of equal conversations, one piece of their ids after the other, as one ending each."""
    path, digest, least, n = None, None, 0, 0
    for batch in batches:
        for row in batch.to_pylist():
            turns = [(t["id"], t["words"]) for t in row["path"]]
            if turns != path:
                if path is not None:
                    yield Ending(path, least, n, digest.hexdigest())
                path, digest, least, n = turns, hashlib.sha256(), row["conv_id"], 0
            digest.update(("," * (n > 0) + row["ids"]).encode())
            n += row["n_convs"]
    if path is not None:
        yield Ending(path, least, n, digest.hexdigest())


def _tries(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The nodes of a partition's trees, and one row with its first and last conversation."""

    def batch(nodes: list[dict | None], part: int | None = None, first: Path | None = None, last: Path | None = None) -> pa.RecordBatch:
        ends = [None if p is None else [{"id": t, "words": w} for t, w in p] for p in (first, last)]
        columns = [pa.array(nodes, _NODE), pa.array([part] * len(nodes), pa.int32()), *(pa.array([e] * len(nodes), _PATH) for e in ends)]
        return pa.RecordBatch.from_arrays(columns, ["node", "part", "first", "last"])

    endings, first, last = _endings(batches), None, None
    while group := [e for _, e in zip(range(size), endings)]:
        if last is None:
            first = group[0].path
        else:
            yield batch(counted_twice(last, group[0].path))
        last = group[-1].path
        nodes = Trie.of(group).nodes([group[0].path, last])
        while some := [x for _, x in zip(range(10_000), nodes)]:
            yield batch(some)
    if last is not None:
        yield batch([None], TaskContext.get().partitionId(), first, last)


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            last, first = ([(t["id"], t["words"]) for t in row[c]] for c in ("last", "next"))
            nodes = pa.array(counted_twice(last, first), _NODE)
            yield pa.RecordBatch.from_arrays([nodes], ["node"])


def encoded(turns: DataFrame) -> DataFrame:
    """conv_id and path: a conversation's turns in order, as numbers of different
    turns with their words.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by turn, null
    first, then by role and text; a null role or text is empty. Rows without a
    conv_id are left out. Of texts, the first 32 characters and a checksum decide
    the order. A conversation is one list, as long as it has turns."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), "turn", role.alias("role"), F.substring(text, 1, 32).alias("begin"), digest.alias("digest"), n_words(text).alias("words")
    )
    rows = staged(rows, "turns")
    numbers = rows.groupBy("digest").agg(F.first("words").alias("words")).select("digest", F.monotonically_increasing_id().alias("id"))
    rows = rows.join(staged(numbers, "turn-numbers"), "digest")
    order = F.struct("turn", "role", "begin", "digest", "id", "words")
    paths = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(order)).alias("path"))
    return paths.select("conv_id", F.transform("path", lambda t: F.struct(t["id"].alias("id"), t["words"].alias("words"))).alias("path"))


def with_shared_openings(paths: DataFrame, block: int = 20) -> DataFrame:
    """Conversations whose opening is replaced by that of their block's first one.

    ``paths`` has conv_id and path. Of each ``block`` consecutive ids, the first
    gives the others 0 to 3 of its own first turns (by a checksum of their id),
    in place of as many of theirs; nothing, if it doesn't exist."""
    paths = staged(paths, "conversations")
    heads = paths.where(F.col("conv_id") % block == 0).select(F.col("conv_id").alias("head_id"), F.slice("path", 1, HEADS - 1).alias("head"))
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % HEADS).cast("int")
    joined = paths.withColumn("head_id", F.col("conv_id") - F.col("conv_id") % block).join(heads, "head_id", "left").withColumn("taken", taken)
    opening = F.slice(F.coalesce("head", F.array().cast(paths.schema["path"].dataType)), F.lit(1), F.col("taken"))
    rest = F.slice("path", F.col("taken") + 1, F.size("path"))
    return joined.select("conv_id", F.concat(opening, rest).alias("path"))


def prefix_trie(paths: DataFrame, tree_size: int = TREE) -> DataFrame:
    """The nodes of the conversations' trie: one for each different beginning,
    from the root, which has no turn, to whole conversations.

    ``paths`` has conv_id (no value twice, not null) and path. Columns: conv_id
    (the smallest of the node's members, the conversations that begin so),
    depth (turns), parent_conv_id (null at the root), n_convs (members), n_children,
    n_leaves (nodes without children in its subtree, itself included),
    saved_tokens (over its subtree, the words of each node's last turn times its
    members but one) and ends_sha256 (digest of the ids of the members that end
    here). A table without conversations has no nodes."""
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = paths.groupBy("path", F.shiftright("conv_id", PIECE_BITS).alias("piece")).agg(
        F.min("conv_id").alias("conv_id"), F.count("conv_id").alias("n_convs"), ids.alias("ids")
    )
    pieces = staged(pieces, "equal-conversations")
    parts = max(1, int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = pieces.repartitionByRange(parts, "path").sortWithinPartitions("path", "piece")
    node, path = from_arrow_type(_NODE), from_arrow_type(_PATH)
    row = T.StructType().add("node", node).add("part", T.IntegerType()).add("first", path).add("last", path)
    found = staged(ordered.mapInArrow(lambda batches: _tries(batches, tree_size), row), "trie-nodes")
    ends = found.where("part is not null").select("last", F.lead("first").over(Window.orderBy("part")).alias("next"))
    borders = ends.where("next is not null").mapInArrow(_borders, T.StructType().add("node", node))
    nodes = found.where("node is not null").select("node.*")
    merged = nodes.where("key is not null").unionByName(borders.select("node.*")).groupBy("key").agg(
        *(F.max(c).alias(c) for c in ("parent_key", "depth", "ends_sha256")), F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in _COUNTS)
    )
    merged = staged(merged, "border-nodes")
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    inner = nodes.where("key is null")
    under_border = merged.unionByName(inner.where("parent_key is not null").drop("parent_conv_id")).join(above, "parent_key", "left")
    columns = ["conv_id", "depth", "parent_conv_id", *_COUNTS, F.coalesce("ends_sha256", F.lit(NOBODY)).alias("ends_sha256")]
    return under_border.select(*columns).unionByName(inner.where("parent_key is null").select(*columns))


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of the folder's conversations, with the openings that blocks of them share."""
    turns = spark.read.parquet(f"{folder}/conversations.parquet")
    return prefix_trie(with_shared_openings(encoded(turns)))
