"""The conversation trie against one built with Python dictionaries."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from stratus.llm.conversation_trie import COLUMNS, conversation_prefixes, prefix_nodes, share_beginnings, turn_paths

SCHEMA = "conv_id long, turn long, role string, text string"


def _expected(rows):
    """All nodes, from whole tuples of turns."""
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(own):
        shared = zlib.crc32(str(conv).encode()) % 9
        turns = tuple(own.get(conv - conv % 5, [])[:shared] + own[conv][shared:])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
        ends[turns].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own_text = len(node[-1][1].encode()) if node else 0
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * own_text
    return sorted(
        (m[0], len(n), members[n[:-1]][0] if n else -1, len(m), len(children[n]), leaves[n], saved[n],
         hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest())
        for n, m in members.items()
    )


def _found(frame):
    return sorted(tuple(-1 if v is None else v for v in r) for r in frame.select(*COLUMNS).collect())


def _rows():
    """Made-up chats: few distinct turns, long shared beginnings, copies, nulls and ties."""
    rng = random.Random(11)
    rows = []
    for conv in range(1, 140):
        length = rng.choice([1, 2, 3, 7, 12])
        turns = ["same"] * 5 if conv % 3 else []
        turns += [rng.choice(["a", "b", "é" * 50, ""]) for _ in range(length)]
        rows += [(conv, i, "user" if i % 2 else None, t) for i, t in enumerate(turns)]
    rows += [(7_000 + c, i, "user", "copy") for c in range(30) for i in range(10)]
    rows += [(11, None, "x", "no number"), (11, None, "x", None), (12, 0, "user", "tie"), (12, 0, "user", "tie")]
    rows += [(9_999, i, "user", f"turn {i}") for i in range(5_000)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("container_bytes", [1 << 22, 100])
def test_nodes_equal_those_of_a_plain_trie(spark, container_bytes):
    rows = _rows()
    paths = share_beginnings(turn_paths(spark.createDataFrame(rows, SCHEMA)))
    assert _found(prefix_nodes(paths, container_bytes)) == _expected(rows)


def test_whole_query_and_empty_table(spark, tmp_path):
    rows = [(6, 0, "user", "alone"), (5, 0, "user", "hi"), (5, 1, "bot", "there")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/conversations.parquet")
    assert _found(conversation_prefixes(spark, str(tmp_path))) == _expected(rows)
    assert prefix_nodes(turn_paths(spark.createDataFrame([], SCHEMA))).count() == 0
