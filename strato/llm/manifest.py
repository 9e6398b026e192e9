"""A Merkle manifest of a table: one digest for every row, for every part of the table and for all of it.

Every run of eight digests has a parent: the SHA-256 of their hex texts.  A parent keeps a copy of its
hash state as it was before each child.  To see what a changed row does to the root, folding takes the
state before the row's slot, adds the new digest and the siblings to the right, and goes on with
the parent above; what lies to the left is never hashed again.

The rows of a part are numbered in order of their id and cut into blocks of whole subtrees.  Each block is
built in one task, the tops of the blocks are the rows of the next level, and the path from a top to the root
goes back to its block, which folds its rows.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from strato.operators.numbering import in_order
from strato.plans.workspace import shared_folder

ARITY = 8
#: Levels of parents in a block, which has up to 4,096 rows.
LEVELS = 4
TEXTS = pa.list_(pa.string())


def row_digest(*values: Column) -> Column:
    """The SHA-256, in lowercase hex, of a row's values, each with its length so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Parent:
    """A node over some children; it can say what it would be with another child in some slot."""

    def __init__(self, children: list[bytes]):
        self._children = children
        self._states = []
        state = sha256()
        for child in children:
            self._states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def siblings(self, slot: int) -> tuple[bytes, bytes]:
        """The digests to the left and to the right of a slot."""
        return b"".join(self._children[:slot]), b"".join(self._children[slot + 1 :])

    def fold(self, slot: int, child: bytes) -> bytes:
        """The node's digest with ``child`` in ``slot``."""
        state = self._states[slot].copy()
        state.update(child)
        state.update(b"".join(self._children[slot + 1 :]))
        return state.hexdigest().encode()


class Subtree:
    """The parents over the nodes of one block, level by level."""

    def __init__(self, nodes: list[bytes], size: int, levels: int):
        """``size`` is the number of nodes that the whole part has on the level of ``nodes``."""
        self.levels: list[list[Parent]] = []
        while size > 1 and len(self.levels) < levels:
            self.levels.append([Parent(nodes[i : i + ARITY]) for i in range(0, len(nodes), ARITY)])
            nodes = [p.digest for p in self.levels[-1]]
            size = -(-size // ARITY)
        self.top = nodes[0]

    def path(self, at: int) -> list[tuple[bytes, bytes]]:
        """The siblings of a node and of those above it."""
        found = []
        for parents in self.levels:
            found.append(parents[at // ARITY].siblings(at % ARITY))
            at //= ARITY
        return found

    def fold(self, at: int, node: bytes) -> bytes:
        """The top with ``node`` in place ``at``."""
        for parents in self.levels:
            node = parents[at // ARITY].fold(at % ARITY, node)
            at //= ARITY
        return node


def _nodes(rows: pa.Table, name: str = "digest") -> list[bytes]:
    return [d.encode() for d in rows[name].to_pylist()]


def _top(rows: pa.Table, levels: int) -> pa.Table:
    """The node over a block."""
    rows, block = rows.sort_by("place"), ARITY**levels
    size = rows["size"][0].as_py()
    return pa.table(
        {
            "part": rows["part"][:1],
            "place": [rows["place"][0].as_py() // block],
            "size": [-(-size // block)],
            "digest": [Subtree(_nodes(rows), size, levels).top.decode()],
        }
    )


NODE = "part string, place long, size long, digest string"
PATH = "part string, place long, top string, lefts array<string>, rights array<string>"


def _paths(rows: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """The way from each node of a block to the top of its part."""
    rows = rows.sort_by("place")
    tree, up = Subtree(_nodes(rows), rows["size"][0].as_py(), levels), above.to_pylist()[0]
    paths = [tree.path(i) for i in range(len(rows))]
    return pa.table(
        {
            "part": rows["part"],
            "place": rows["place"],
            "top": [up["top"]] * len(rows),
            "lefts": pa.array([[a.decode() for a, _ in p] + up["lefts"] for p in paths], TEXTS),
            "rights": pa.array([[b.decode() for _, b in p] + up["rights"] for p in paths], TEXTS),
        }
    )


def _blocks(nodes: DataFrame, levels: int) -> GroupedData:
    return nodes.groupBy("part", F.expr(f"place div {ARITY**levels}").alias("block"))


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    return _blocks(nodes, levels).applyInArrow(lambda rows: _top(rows, levels), NODE).checkpoint()


def _paths_to_tops(nodes: DataFrame, longest: int, levels: int) -> DataFrame:
    """For each of some stored nodes, the top of its part and its path there; ``longest`` is the largest ``size``."""
    if longest <= 1:
        none = F.array().cast("array<string>")
        return nodes.select("part", "place", F.col("digest").alias("top"), none.alias("lefts"), none.alias("rights"))
    above = _paths_to_tops(_tops(nodes, levels), -(-longest // ARITY**levels), levels)
    pairs = _blocks(nodes, levels).cogroup(above.groupBy("part", F.col("place").alias("block")))
    return pairs.applyInArrow(lambda rows, up: _paths(rows, up, levels), PATH)


def _fold_rows(rows: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """Proof and folded root of every row of a block."""
    rows, up = rows.sort_by("place"), above.to_pylist()[0]
    leaves = _nodes(rows)
    tree = Subtree(leaves, rows["size"][0].as_py(), levels)
    lefts, rights = [x.encode() for x in up["lefts"]], [x.encode() for x in up["rights"]]
    higher = b"".join(a + b for a, b in zip(lefts, rights, strict=True))
    # Above the block all its rows share one path: the state before each slot is made once.
    states = [sha256(a) for a in lefts]
    roots: dict[bytes, str] = {}

    def root(node: bytes) -> str:
        if node not in roots:
            top = node
            for before, right in zip(states, rights, strict=True):
                state = before.copy()
                state.update(top)
                state.update(right)
                top = state.hexdigest().encode()
            roots[node] = top.decode()
        return roots[node]

    proofs, folded = [], []
    for at, (leaf, received) in enumerate(zip(leaves, rows["received"].to_pylist(), strict=True)):
        proof = sha256(b"".join(a + b for a, b in tree.path(at)))
        proof.update(higher)
        proofs.append(proof.hexdigest())
        folded.append(root(tree.fold(at, received.encode() if received else leaf)))
    return pa.table(
        {
            "id": rows["id"],
            "leaf": rows["digest"],
            "subroot": [up["subroot"]] * len(rows),
            "root": [up["top"]] * len(rows),
            "proof_sha256": proofs,
            "folded_root": folded,
        }
    )


def dataset_manifest(
    rows: DataFrame,
    columns: list[str],
    id_column: str,
    part_column: str,
    received: dict[str, Column] | None = None,
    levels: int = LEVELS,
) -> DataFrame:
    """The manifest of ``rows``, and whether rows as they were received agree with it.

    A row's ``leaf`` is the digest of ``columns``.  The rows of each value of ``part_column`` (null is one too) are
    ordered by ``id_column``, an integer, nulls first, and make one tree, whose top is the ``subroot``; the
    subroots in order of that value, null first, make the tree of the ``root``.  ``proof_sha256`` is the digest of
    the siblings on a row's way to the root.

    ``received`` gives columns as they arrived elsewhere.  ``folded_root`` is the root with the leaf of the row as
    received in the place of its own, and ``verified`` tells whether that is the root.  Equal rows
    give equal leaves and follow each other in any order; an empty table has no manifest.  ``levels`` sets the size of
    the blocks and changes no result.
    """
    shared_folder(rows.sparkSession)
    leaf = row_digest(*[F.col(c) for c in columns])
    changed = row_digest(*[(received or {}).get(c, F.col(c)) for c in columns]) if received else F.lit(None).cast("string")
    # Null and texts stay apart and in order: "-" sorts before "=".
    part = F.coalesce(F.concat(F.lit("="), F.col(part_column).cast("string")), F.lit("-"))
    leaves = rows.select(part.alias("part"), F.col(id_column).cast("long").alias("id"), leaf.alias("digest"), changed.alias("received"))
    leaves = leaves.withColumn("received", F.nullif("received", F.col("digest"))).checkpoint()
    numbered = in_order(leaves, ["part", "id", "digest"], "at")
    parts = numbered.groupBy("part").agg(F.min("at").alias("start"), F.count("*").alias("size"))
    nodes = numbered.join(parts, "part").select("part", (F.col("at") - F.col("start")).alias("place"), "size", "digest", "id", "received").checkpoint()
    longest = nodes.agg(F.max("size")).first()[0] or 0
    within = _paths_to_tops(_tops(nodes, levels), -(-longest // ARITY**levels), levels).checkpoint()
    subroots = in_order(within.filter("place = 0").select("part", F.col("top").alias("digest")), ["part"]).checkpoint()
    count = subroots.count()
    ordered = subroots.select(F.lit("").alias("part"), "place", F.lit(count).cast("long").alias("size"), "digest")
    to_root = _paths_to_tops(ordered, count, levels).select("place", F.col("top").alias("root"), F.col("lefts").alias("l"), F.col("rights").alias("r"))
    parts_to_root = subroots.join(to_root, "place").select("part", "root", "l", "r")
    above = within.join(parts_to_root, "part").select(
        "part", F.col("place").alias("block"), F.col("top").alias("subroot"), F.col("root").alias("top"),
        F.concat("lefts", "l").alias("lefts"), F.concat("rights", "r").alias("rights"),
    )
    schema = "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    folded = _blocks(nodes, levels).cogroup(above.groupBy("part", "block")).applyInArrow(lambda rows, up: _fold_rows(rows, up, levels), schema)
    return folded.withColumnRenamed("id", id_column).withColumn("verified", F.col("folded_root") == F.col("root"))
