"""The conversation trie against a plain one, and its rollup against sums from the leaves up."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from strato.llm import conversation_trie
from strato.llm.conversation_trie import prefix_trie, subtree_totals


def _expected(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(conv)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return {
        (m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children[n]), leaves[n], saved[n], sha256(",".join(map(str, ends[n])).encode()).hexdigest())
        for n, m in members.items()
    }


def _rows(found) -> list[tuple]:
    return [tuple(r) for r in found.collect()]


@pytest.mark.parametrize("shape", ["chain", "star", "random", "forest"])
def test_subtree_totals(shape):
    r, n = random.Random(6), 700
    parent = {
        "chain": [i - 1 for i in range(n)],
        "star": [-1] + [0] * (n - 1),
        "random": [-1] + [r.randrange(i) for i in range(1, n)],
        "forest": [-1 if r.random() < 0.2 or i == 0 else r.randrange(max(0, i - 9), i) for i in range(n)],
    }[shape]
    values = np.array([[r.randrange(9), 1] for _ in parent])
    sums = values.copy()
    for node in range(n - 1, 0, -1):
        if parent[node] >= 0:
            sums[parent[node]] += sums[node]
    assert (subtree_totals(parent, values) == sums).all()


@pytest.mark.parametrize("stretch, share, crowd", [(50_000, 100_000, 100_000), (3, 40, 2)])
def test_equals_a_plain_trie(spark, monkeypatch, stretch, share, crowd):
    # Small limits cut long conversations, the forest and crowded parents.
    monkeypatch.setattr(conversation_trie, "STRETCH", stretch)
    monkeypatch.setattr(conversation_trie, "SHARE", share)
    monkeypatch.setattr(conversation_trie, "CROWD", crowd)
    r = random.Random(stretch)
    # Conversations made up for the test: few different turns, so that many share a beginning.
    turn = lambda: (r.choice(["user", "", "bot"]), r.choice(["hi", "", "é", "hi there"]))
    conversations = {c: [turn() for _ in range(r.choice([1, 2, 3, 5, 11]))] for c in range(80)}
    conversations |= {c: [("user", "hi")] * 4 for c in range(100, 160)} | {7: [("user", "again")] * 60}
    rows = [(c, None if i == 0 else i, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    r.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(5)
    silent = spark.createDataFrame([(3,), (500,), (None,), (501,), (501,)], "conv_id long")
    found = _rows(prefix_trie(turns, silent))
    assert len(found) == len(set(found)) and set(found) == _expected(conversations | {500: [], 501: []})


def test_odd_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    nothing = sha256().hexdigest()
    assert _rows(prefix_trie(spark.createDataFrame([], schema))) == []
    assert _rows(prefix_trie(spark.createDataFrame([(None, 1, "a", "b")], schema))) == []
    # Repeated rows are turns of their own.
    twice = spark.createDataFrame([(4, 1, "a", "b")] * 2, schema)
    assert sorted(_rows(prefix_trie(twice)), key=lambda x: x[1]) == [
        (4, 0, None, 1, 1, 1, 0, nothing), (4, 1, 4, 1, 1, 1, 0, nothing), (4, 2, 4, 1, 0, 1, 0, sha256(b"4").hexdigest()),
    ]
