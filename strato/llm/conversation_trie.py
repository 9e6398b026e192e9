"""The prefix trie of conversations: what they share from their first turn on, with totals for every subtree.

A node is a distinct sequence of first turns.  It is named by its depth and the combined hashes of its
turns, so conversations meet in a node by a plain aggregation, however long they are.

Subtree totals are rolled up over the forest of parent edges by centroid decomposition: a component is split at
the node that leaves no part with more than half of it, the total of what hangs below is added along
the path from there to the component's top, and the parts are split in the same way.  As totals
add up, the forest is dealt out first: every share holds the paths of some conversations and the values of the nodes that
these are the smallest member of, and a node's total is the sum over the shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strato.operators.numbering import in_order
from strato.plans.workspace import shared_folder

#: Turns of one conversation that are handled together; longer ones are cut.
STRETCH = 50_000
#: Rows of a share of the forest.
SHARE = 100_000
#: Children from which on a parent is sent to them, instead of them to it.
CROWD = 100_000
KEY = ["depth", "k1", "k2"]


def subtree_totals(parent: list[int], values: np.ndarray) -> np.ndarray:
    """The sums of ``values`` (one row per node) over every node's subtree, by centroid decomposition.

    ``parent`` holds each node's parent, -1 for a top; parents come before their children.
    """
    totals = values.copy()
    size, group = [0] * len(parent), [0] * len(parent)
    trees: dict[int, list[int]] = {}
    for node, up in enumerate(parent):
        group[node] = node if up < 0 else group[up]
        trees.setdefault(group[node], []).append(node)
    work = list(trees.values())
    while work:
        nodes = work.pop()
        if len(nodes) == 1:
            continue
        top = nodes[0]
        for node in nodes:
            size[node] = 1
        centroid = top
        for node in reversed(nodes):
            # The first to hold half of the component: all its children hold less.
            if 2 * size[node] >= len(nodes):
                centroid = node
                break
            size[parent[node]] += size[node]
        rest, below = [], {centroid: []}
        for node in nodes:
            up = parent[node]
            if node == centroid:
                group[node] = centroid
            elif node != top and (up == centroid or group[up] in below):
                group[node] = node if up == centroid else group[up]
                below.setdefault(group[node], []).append(node)
            else:
                group[node] = -1
                rest.append(node)
        del below[centroid]
        under = [node for part in below.values() for node in part]
        hanging = values[under].sum(0)
        totals[centroid] += hanging
        if centroid != top:
            hanging = hanging + values[centroid]
            path, node = [], centroid
            while node != top:
                node = parent[node]
                path.append(node)
            totals[path] += hanging
            work.append(rest)
        work += below.values()
    return totals


def _share_totals(rows: pa.Table, stretch: int) -> pa.Table:
    """Totals over one share of the forest, for every node on its conversations' paths; none leads past a stretch."""
    rows = rows.sort_by([("conv", "ascending"), ("depth", "ascending"), ("k1", "ascending")])
    conv, depth, k1, k2 = (rows[c].to_numpy() for c in ("conv", "depth", "k1", "k2"))
    values = np.stack([rows[c].to_numpy() for c in ("n_leaves", "saved_tokens")], 1)
    valued = rows["valued"].to_numpy()
    # Only conversations with values of their own add anything.
    keep = np.isin(conv, conv[valued])
    conv, depth, k1, k2, values, valued = (x[keep] for x in (conv, depth, k1, k2, values, valued))
    step = ~valued
    at = np.flatnonzero(step)
    order = np.lexsort((conv[at], k2[at], k1[at], depth[at]))
    at = at[order]
    new = np.ones(len(at), bool)
    new[1:] = (depth[at][1:] != depth[at][:-1]) | (k1[at][1:] != k1[at][:-1]) | (k2[at][1:] != k2[at][:-1])
    node = np.full(len(conv), -1)
    node[at] = np.cumsum(new) - 1
    # Values stand right behind or before the step of the same conversation and depth.
    steps = np.flatnonzero(step)
    place = {(c, d): n for c, d, n in zip(conv[steps].tolist(), depth[steps].tolist(), node[steps].tolist(), strict=True)}
    own = np.zeros((int(new.sum()), 2), np.int64)
    mine = np.flatnonzero(valued)
    np.add.at(own, [place[c, d] for c, d in zip(conv[mine].tolist(), depth[mine].tolist(), strict=True)], values[mine])
    parent = np.full(len(own), -1)
    c, d = conv[steps], depth[steps]
    follows = np.flatnonzero((c[1:] == c[:-1]) & (d[1:] == d[:-1] + 1) & (d[1:] % stretch > 0)) + 1
    parent[node[steps[follows]]] = node[steps[follows - 1]]
    totals, first = subtree_totals(parent.tolist(), own), at[new]
    return pa.table({"depth": depth[first], "k1": k1[first], "k2": k2[first], "n_leaves": totals[:, 0], "saved_tokens": totals[:, 1]})


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple, list]]:
    """Each node of a sorted batch with the values of its last column."""
    keys, values = np.stack([batch.column(k).to_numpy() for k in KEY], 1), batch.column(batch.num_columns - 1).to_pylist()
    begins = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1))).tolist() if len(keys) else []
    for begin, end in zip(begins, [*begins[1:], len(keys)], strict=True):
        yield tuple(keys[begin].tolist()), values[begin:end]


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    kinds = [pa.int64()] * (len(names) - 1) + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _join_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of each node that follow each other in a batch, joined by commas, behind the first of them."""
    for batch in batches:
        yield _batch([(*key, ids[0], ",".join(map(str, ids))) for key, ids in _runs(batch)], [*KEY, "first", "ids"])


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's joined ids, from rows sorted by node and first id, of which none is kept."""
    now, state = None, None
    for batch in batches:
        done = []
        for key, texts in _runs(batch):
            text = ",".join(texts).encode()
            if key == now:
                state.update(b"," + text)
                continue
            if now is not None:
                done.append((*now, state.hexdigest()))
            now, state = key, sha256(text)
        yield _batch(done, [*KEY, "ends_sha256"])
    if now is not None:
        yield _batch([(*now, state.hexdigest())], [*KEY, "ends_sha256"])


def _ends(prefixes: DataFrame) -> DataFrame:
    """Per node, the digest of the conversations that end there.

    Ranges split the ids of a crowded node, so only their joined text, in order, has to pass through one task.
    """
    key = "depth long, k1 long, k2 long"
    ended = prefixes.filter("length = depth").select(*KEY, "conv")
    joined = ended.repartitionByRange(*KEY, "conv").sortWithinPartitions(*KEY, "conv").mapInArrow(_join_ends, f"{key}, first long, ids string")
    return joined.repartition(*KEY).sortWithinPartitions(*KEY, "first").mapInArrow(_digest_ends, f"{key}, ends_sha256 string")


def _joined_hashes(turns: DataFrame) -> DataFrame:
    """Every conversation's prefixes, the empty one left out: ``conv``, ``length``, key, parent's key and last text's bytes.

    A prefix is named by the exclusive or of its turns' hashes, each taken with its depth.
    """
    starts = turns.groupBy("conv").agg(F.min("place").alias("start"), F.count("*").alias("length"))
    depth = (F.col("place") - F.col("start") + 1).alias("depth")
    turns = turns.join(starts, "conv").select("conv", "length", "bytes", depth, "t1", "t2")
    own = [F.xxhash64("depth", "t1", "t2").alias("h1"), F.xxhash64("t2", "depth", "t1").alias("h2")]
    turns = turns.select("conv", "length", "bytes", "depth", *own, F.expr(f"depth div {STRETCH}").alias("stretch"))
    so_far = Window.partitionBy("conv", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumns({k: F.bit_xor(h).over(so_far) for k, h in (("k1", "h1"), ("k2", "h2"))})
    # What came in earlier stretches of a long conversation; most have only one.
    whole = turns.filter(f"length >= {STRETCH}").groupBy("conv", "stretch").agg(F.bit_xor("h1").alias("e1"), F.bit_xor("h2").alias("e2"))
    before = Window.partitionBy("conv").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = whole.select("conv", "stretch", F.bit_xor("e1").over(before).alias("e1"), F.bit_xor("e2").over(before).alias("e2"))
    turns = turns.join(earlier, ["conv", "stretch"], "left")
    for k, e in (("k1", "e1"), ("k2", "e2")):
        turns = turns.withColumn(k, F.col(k).bitwiseXOR(F.coalesce(e, F.lit(0))))
    up = [F.col(k).bitwiseXOR(F.col(h)).alias(f"up{k[1]}") for k, h in (("k1", "h1"), ("k2", "h2"))]
    return turns.select("conv", "length", *KEY, *up, "bytes")


def _rolled_up(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per node and share of the forest, the leaves and saved tokens of the subtree that lie in the share."""
    values = nodes.select("conv", *KEY, F.lit(True).alias("valued"), F.col("leaf").cast("long").alias("n_leaves"), "saved_tokens")
    # What lies in later stretches of a conversation counts for all of its earlier ones: it is added at their ends.
    later = values.filter(f"depth >= {STRETCH}").groupBy("conv", F.expr(f"depth div {STRETCH}").alias("stretch"))
    later = later.agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    ends = later.select("conv", F.explode(F.sequence(F.lit(0).cast("long"), F.col("stretch") - 1)).alias("s"), "n_leaves", "saved_tokens")
    ends = ends.groupBy("conv", ((F.col("s") + 1) * STRETCH - 1).alias("depth")).agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    )
    zero = F.lit(0).cast("long")
    ends = ends.select("conv", "depth", zero.alias("k1"), zero.alias("k2"), F.lit(True).alias("valued"), "n_leaves", "saved_tokens")
    steps = paths.select("conv", *KEY, F.lit(False).alias("valued"), zero.alias("n_leaves"), zero.alias("saved_tokens"))
    shares = paths.count() // SHARE + 8
    share = F.pmod(F.xxhash64("conv", F.expr(f"depth div {STRETCH}")), F.lit(shares)).alias("share")
    dealt = steps.unionByName(values).unionByName(ends).groupBy(share)
    stretch = STRETCH
    return dealt.applyInArrow(lambda rows: _share_totals(rows, stretch), "depth long, k1 long, k2 long, n_leaves long, saved_tokens long")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    Turns follow each other by ``turn``, of any sortable type, nulls first; where it repeats, by a hash of
    their content.  A null role or text reads as an empty one.  ``conversations`` (conv_id) may name more
    conversations, without any turn.  Rows with a null conv_id are left out; without conversations there are no nodes.

    ``conv_id`` is the smallest conversation that begins with the node's turns and ``depth`` their number;
    ``parent_conv_id`` is its parent's conv_id, ``n_convs`` counts the conversations, ``n_children`` the
    nodes right below, ``n_leaves`` the childless nodes of the subtree.  ``saved_tokens`` is what the subtree would save if
    every turn were stored once: the bytes of its text for each further conversation.  ``ends_sha256`` is
    the SHA-256 of the ascending ids, joined by commas, of conversations that end at the node.
    """
    shared_folder(turns.sparkSession)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    hashes = [F.xxhash64(role, text).alias("t1"), F.xxhash64(text, role, F.lit(1)).alias("t2")]
    read = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"), "turn", *hashes, F.octet_length(text).cast("long").alias("bytes")
    )
    read = read.checkpoint()
    zero = F.lit(0).cast("long")
    prefixes = _joined_hashes(in_order(read, ["conv", "turn", "t1", "t2"])).checkpoint()
    known = read.select("conv")
    if conversations is not None:
        known = known.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv")).filter("conv is not null"))
    lengths = known.distinct().join(prefixes.filter("depth = 1").select("conv", "length"), "conv", "left")
    empty = lengths.select("conv", F.coalesce("length", zero).alias("length"), *[zero.alias(k) for k in [*KEY, "up1", "up2", "bytes"]])
    prefixes = prefixes.unionByName(empty).checkpoint()
    nodes = prefixes.groupBy(*KEY).agg(
        F.min("conv").alias("conv"),
        F.count("*").alias("n_convs"),
        (F.max("length") == F.col("depth")).alias("leaf"),
        ((F.count("*") - 1) * F.max("bytes")).alias("saved_tokens"),
        F.max("up1").alias("up1"),
        F.max("up2").alias("up2"),
    ).checkpoint()
    parts = {
        "own": nodes.select(*KEY, "conv", "n_convs", "up1", "up2"),
        "children": nodes.filter("depth > 0").select((F.col("depth") - 1).alias("depth"), F.col("up1").alias("k1"), F.col("up2").alias("k2"), F.lit(1).cast("long").alias("n_children")),
        "totals": _rolled_up(prefixes, nodes),
        "ends": _ends(prefixes),
    }
    joined = parts["own"]
    for name in ("children", "totals", "ends"):
        joined = joined.unionByName(parts[name], allowMissingColumns=True)
    one = lambda c: F.max(c).alias(c)
    total = lambda c: F.coalesce(F.sum(c), zero).alias(c)
    found = joined.groupBy(*KEY).agg(
        *map(one, ("conv", "n_convs", "up1", "up2", "ends_sha256")), *map(total, ("n_children", "n_leaves", "saved_tokens"))
    )
    return _with_parents(found.checkpoint())


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add each node's parent's conv_id; parents with many children are few, and each child's task gets them all."""
    key = [(F.col("depth") + 1).alias("depth"), F.col("k1").alias("up1"), F.col("k2").alias("up2"), F.col("conv").alias("parent_conv_id")]
    up = ["depth", "up1", "up2"]
    crowded = F.broadcast(nodes.filter(F.col("n_children") >= CROWD).select(*key))
    top, below = nodes.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")), nodes.filter("depth > 0")
    near = below.join(crowded, up)
    far = below.join(crowded, up, "left_anti").join(nodes.filter(F.col("n_children").between(1, CROWD - 1)).select(*key), up)
    nothing = F.lit(sha256().hexdigest())
    return top.unionByName(near.select(*top.columns)).unionByName(far.select(*top.columns)).select(
        F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
    )
