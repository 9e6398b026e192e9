"""Near-duplicate and repeated-passage operators against brute force, with odd rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strato.llm import embedding_duplicates as tiled
from strato.llm import simhash
from strato.llm.embedding_duplicates import embedding_duplicates
from strato.llm.repeated_passages import remove_repeated_passages

DOCS = "doc_id long, text string, bits string, _hash int"


def _docs(spark):
    r = random.Random(5)
    word = lambda: r.choice("ab cd ef gh ij kl mn op qr st uv wx yz".split()) + r.choice("0123456789")
    long = [word() for _ in range(400)]
    rows = [(i, " ".join(long[: 300 + i] + [word() for _ in range(i % 3)])) for i in range(40)]
    rows += [(100 + i, " ".join(word() for _ in range(r.randint(0, 40)))) for i in range(60)]
    rows += [(200, None), (201, ""), (202, " \t\n"), (203, "a"), (203, "a"), (204, "one two"), (None, rows[0][1]), (205, " ".join(long * 60)), (206, "x y z\x1cw")]
    rows += [(300 + i, rows[3][1]) for i in range(30)]
    return rows, spark.createDataFrame([(*x, "clash", 1) for x in rows], DOCS)


def test_simhash_components_equal_all_pairs(spark, reachable):
    rows, docs = _docs(spark)
    got = simhash.near_duplicates(docs).collect()
    prints = [simhash.fingerprint(t) for _, t in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    groups = reachable(len(rows), links)
    least: dict[int, int] = {}
    for g, (i, _) in zip(groups, rows, strict=True):
        if i is not None:
            least[g] = min(least.get(g, i), i)
    want = Counter((i, least.get(g)) for g, (i, _) in zip(groups, rows, strict=True))
    assert Counter((r.doc_id, r.component_id) for r in got) == want
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(least.values()))


@pytest.mark.parametrize("max_bits", [1, 3, 5])
def test_no_close_fingerprint_is_missed(spark, reachable, max_bits):
    r = random.Random(max_bits)
    base = [r.getrandbits(64) for _ in range(60)]
    prints = sorted({b ^ sum(1 << k for k in r.sample(range(64), r.randint(0, max_bits))) for b in base for _ in range(6)})
    links = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= max_bits]
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    found = simhash.near_fingerprints(spark.createDataFrame([(x,) for x in signed], "bits long"), max_bits).collect()
    at = {x: i for i, x in enumerate(signed)}
    assert reachable(len(prints), [(at[x.a], at[x.b]) for x in found]) == reachable(len(prints), links)


def test_large_groups_are_dealt_out_in_full(spark, reachable, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 20)
    prints = [0, *(1 << i for i in range(64)), *(3 << i for i in range(63))]
    rows = spark.createDataFrame([(x if x < 1 << 63 else x - (1 << 64),) for x in sorted(set(prints) - {3 << 62})], "bits long")
    found = simhash.near_fingerprints(rows).collect()
    nodes = {x for r in found for x in r}
    at = {x: i for i, x in enumerate(sorted(nodes))}
    assert len(nodes) == rows.count() and set(reachable(len(at), [(at[a], at[b]) for a, b in found])) == {0}


def test_embedding_links_equal_all_pairs(spark, reachable):
    r = np.random.default_rng(3)
    centres = r.normal(size=(12, 8))
    x = [*(centres[i % 12] + r.normal(size=8) * 0.13 for i in range(240)), *(centres[0] for _ in range(40)), centres[1] * 3, -centres[2]]
    odd = [None, [0.0] * 8, [1.0] * 3, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7]
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "clash") for i, v in enumerate([*x, *odd])]
    got = sorted(embedding_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string")).collect())
    v = np.array([np.array(y, np.float32) for y in x], float)
    v /= np.linalg.norm(v, axis=1)[:, None]
    close = v @ v.T >= 0.95
    np.fill_diagonal(close, False)
    groups = [*reachable(len(x), np.argwhere(close).tolist()), *range(len(x), len(rows))]
    counts = [*close.sum(1).tolist(), *[0] * len(odd)]
    assert close.sum() > 1000
    assert [tuple(g) for g in got] == [(i, counts[i], groups[i], groups[i] == i) for i in range(len(rows))]


def test_tiles_meet_in_blocks(spark, reachable, monkeypatch):
    tiles = spark.createDataFrame([([0, 0, 0], i) for i in range(200)], "cell array<long>, tile long")
    sent = tiled.block_pairs(tiles, 6).groupBy("low", "high").agg(F.collect_list("tile").alias("tiles")).collect()
    # Sent once for each block, however many tiles are near.
    assert sum(len(r.tiles) for r in sent) == 6 * 200
    assert {(a, b) for r in sent for a in r.tiles for b in r.tiles} == {(a, b) for a in range(200) for b in range(200)}

    monkeypatch.setattr(tiled, "TILE", 16)
    monkeypatch.setattr(tiled, "BLOCK_BYTES", 1_000)
    r = np.random.default_rng(5)
    x = (np.repeat(r.normal(size=(30, 8)), 10, 0) + r.normal(size=(300, 8)) * 0.15).astype(np.float32)
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<float>")
    v = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    close = v @ v.T >= 0.95
    np.fill_diagonal(close, False)
    groups = reachable(len(x), np.argwhere(close).tolist())
    found = sorted(tuple(g)[:3] for g in embedding_duplicates(rows).collect())
    assert found == list(zip(range(300), close.sum(1).tolist(), groups))


def test_vectors_are_compared_within_their_length(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [2.0, 0.0, 0.0]), (5, [0.0, 1.0]), (6, [3.0]), (7, [])]
    got = sorted(tuple(r)[:3] for r in embedding_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect())
    assert got == [(1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 1, 3), (5, 0, 5), (6, 0, 6), (7, 0, 7)]


def test_repeated_passages_equal_brute_force(spark):
    rows, docs = _docs(spark)
    words = [[w for w in (t or "").encode().split()] for _, t in rows]
    first: dict[tuple, int] = {}
    for (i, _), w in zip(rows, words, strict=True):
        for k in range(len(w) - 12 if i is not None else 0):
            first[tuple(w[k : k + 13])] = min(first.get(tuple(w[k : k + 13]), i), i)
    want = Counter()
    for (i, _), w in zip(rows, words, strict=True):
        gone = set()
        for k in range(len(w) - 12 if i is not None else 0):
            if first[tuple(w[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        want[i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()] += 1
    assert Counter(map(tuple, remove_repeated_passages(docs).collect())) == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert not simhash.near_duplicates(docs).collect() and not simhash.without_near_duplicates(docs).collect()
    assert not remove_repeated_passages(docs).collect()
    assert not embedding_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect()
