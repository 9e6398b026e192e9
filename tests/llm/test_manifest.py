"""The Merkle manifest against a plain recomputation of the whole tree for every row."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from strato.llm import manifest
from strato.operators.numbering import in_order

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row) -> str:
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def _root(nodes: list[str], at: int | None = None) -> tuple[str, list[str]]:
    """The top over some nodes and the siblings on the way there from node ``at``."""
    siblings = []
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        if at is not None:
            siblings += [n for i, n in enumerate(runs[at // 8]) if i != at % 8]
            at //= 8
        nodes = [_hash(*r) for r in runs]
    return nodes[0], siblings


def _expected(rows: list[tuple], received: dict) -> dict:
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: sorted((r for r in rows if r[2] == x), key=lambda r: r[0]) for x in langs}
    leaves = {x: [_leaf(r) for r in t] for x, t in trees.items()}
    subroots = [_root(leaves[x])[0] for x in langs]
    root = _root(subroots)[0]
    out = {}
    for k, x in enumerate(langs):
        for at, row in enumerate(trees[x]):
            subroot, low = _root(leaves[x], at)
            new = list(leaves[x])
            new[at] = _leaf((*row[:4], received.get(row[0], row[4])))
            tops = list(subroots)
            tops[k] = _root(new)[0]
            folded = _root(tops)[0]
            out[row[0]] = (leaves[x][at], subroot, root, _hash(*low, *_root(subroots, k)[1]), folded, folded == root)
    return out


def _rows(sizes: dict, seed: int = 1) -> list[tuple]:
    r, ids, rows = random.Random(seed), iter(random.Random(seed).sample(range(10_000), sum(sizes.values()))), []
    for lang, n in sizes.items():
        for _ in range(n):
            rows.append((next(ids), r.choice([None, "web", ""]), lang, r.choice([None, 3]), r.choice([None, "", "Ab é", "x y", "ab"])))
    return rows


@pytest.mark.parametrize("levels", [1, 4])
@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 9, "": 1, "de": 65, "zz": 200, "é": 8}, {f"l{i}": 2 for i in range(20)}])
def test_equals_the_recomputed_tree(spark, levels, sizes):
    # Small blocks give trees of several levels of blocks.
    rows = _rows(sizes)
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, place string")
    lower = F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))
    found = manifest.dataset_manifest(docs, COLUMNS, "doc_id", "lang", {"text": lower}, levels)
    received = {r[0]: r[4].lower() for r in rows if r[4] is not None and r[0] % 2 == 0}
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == _expected(rows, received)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(1, "a", "en", 1, "x")] * 3 + [(None, None, None, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    found = manifest.dataset_manifest(docs, COLUMNS, "doc_id", "lang").collect()
    assert len(found) == 5 and all(r.verified for r in found) and len({r.root for r in found}) == 1
    none, same = _leaf([None] * 5), _leaf(rows[0])
    assert {r.root for r in found} == {_hash(_hash(none, none), _hash(same, same, same))}
    assert manifest.dataset_manifest(docs.limit(0), COLUMNS, "doc_id", "lang").collect() == []


def test_places_follow_the_order(spark):
    r = random.Random(4)
    values = [(r.choice([None, *range(50)]), i) for i in range(3000)] + [(7, 0)] * 2000
    rows = in_order(spark.createDataFrame(values, "a long, b long").repartition(7), ["a", "b"]).collect()
    assert [(x.a, x.b) for x in sorted(rows, key=lambda x: x.place)] == sorted(values, key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
    assert sorted(x.place for x in rows) == list(range(5000))
