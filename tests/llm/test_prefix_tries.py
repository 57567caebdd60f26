"""The trie of conversations against a dictionary of all their beginnings."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from zlib import crc32

import pytest

from screentime.llm.prefix_tries import conversation_trie, encoded, prefix_trie, with_shared_openings
from tests.llm.texts import TOKEN

SCHEMA = "conv_id bigint, turn bigint, role string, text string, path string, words int"
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def expected(rows):
    own = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [x[2:] for x in sorted(t)] for c, t in own.items()}
    rebuilt = {}
    for c, t in turns.items():
        h = crc32(str(c).encode()) % 4
        rebuilt[c] = tuple(turns.get(c - c % 20, [])[:h] + t[h:])
    members = defaultdict(list)
    for c, t in sorted(rebuilt.items()):
        for d in range(len(t) + 1):
            members[t[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        words = len(TOKEN.findall(node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[k] for k in children[node])
    digest = lambda node: hashlib.sha256(",".join(str(c) for c in members[node] if rebuilt[c] == node).encode()).hexdigest()
    above = lambda node: members[node[:-1]][0] if node else None
    return sorted(
        (m[0], len(n), above(n) if n else -1, len(m), len(children[n]), leaves[n], saved[n], digest(n)) for n, m in members.items()
    )


def found(df):
    return sorted(tuple(-1 if r[c] is None else r[c] for c in COLUMNS) for r in df.collect())


@pytest.mark.parametrize("seed, tree_size", [(1, 1), (2, 3), (3, 40), (4, 20_000)])
def test_equals_all_beginnings(spark, seed, tree_size):
    rng = random.Random(seed)
    rows = []
    for c in rng.sample(range(70_000), 120) + list(range(60)) + [65_536 * 3]:  # invented turns
        if rng.random() < 0.4 and rows:  # a copy of another conversation, perhaps cut or gone on with
            other = rng.choice(rows)[0]
            turns = [r[2:4] for r in rows if r[0] == other][: rng.randrange(1, 9)]
        else:
            turns = []
        turns += [(rng.choice(["user", "assistant", None]), rng.choice(["a b", "a  b c", "", None, "hi", "x y z"])) for _ in range(rng.randrange(1, 4))]
        rows += [(c, k or None, *t, "x", 1) for k, t in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    assert found(prefix_trie(with_shared_openings(encoded(table)), tree_size)) == expected(rows)


def test_conversations_of_a_folder(spark, data_root):
    for name in ("sf0.001", "sf0.01"):
        rows = spark.read.parquet(f"{data_root}/{name}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()
        assert found(conversation_trie(spark, f"{data_root}/{name}")) == expected(rows)


def test_odd_rows_long_and_empty_tables(spark):
    rows = [(5, k, "user", f"turn {k}", None, None) for k in range(3000)]  # one long conversation
    rows += [(None, 1, "user", "nobody's", None, None), (6, None, None, None, None, None), (6, None, None, None, None, None), (7, 2, "user", "a " * 100_000, None, None)]
    assert found(prefix_trie(with_shared_openings(encoded(spark.createDataFrame(rows, SCHEMA))))) == expected(rows)
    assert prefix_trie(encoded(spark.createDataFrame([], SCHEMA))).count() == 0
