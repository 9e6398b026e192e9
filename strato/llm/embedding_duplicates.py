"""Near-duplicate embeddings by exact cosine, compared tile by tile in PCA order.

Vectors are turned so that their leading dimensions hold most of the variance.  These sort them into
cells, and only tiles of neighbouring cells are compared.  Products in single precision find the pairs
that may reach the threshold; double precision decides.  Tiles travel in a few large blocks, and each
two blocks meet in one task, so a vector is sent about once for each block and not for each near tile.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strato.llm.forest import Forest
from strato.operators.components import connected_components
from strato.plans.workspace import shared_folder

THRESHOLD = 0.95
TILE = 2_048
STRIP = 256
CELL_DIMENSIONS = 3
#: Each two blocks of tiles make a task: at least so many blocks, and more where one would exceed these bytes.
BLOCKS = 6
BLOCK_BYTES = 32 << 20


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, only finite components, not all zero."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, odd) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Axes of the unit vectors in ``embedding``, by falling variance, from sums over all of them."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            x = _unit(_matrix(batch.column(0), width))
            total += np.vstack([x.T @ x, x.sum(0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "x"])

    rows = vectors.select("embedding").mapInArrow(sums, "at long, x double").groupBy("at").agg(F.sum("x").alias("x"))
    total = np.zeros((width + 1) * width)
    for at, x in rows.collect():
        total[at] = x
    total, n = total.reshape(width + 1, width), max(vectors.count(), 1)
    mean = total[-1] / n
    return np.linalg.eigh(total[:-1] / n - np.outer(mean, mean))[1][:, ::-1]


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows of ``a`` and ``b``, unit vectors in single precision, that may reach the threshold."""
    slack = (a.shape[1] + 8) * float(np.finfo(np.float32).eps)
    for top in range(0, len(a), STRIP):
        i, j = np.nonzero(a[top : top + STRIP] @ b.T >= np.float32(threshold - slack))
        for part in range(0, len(i), 100_000):
            yield i[part : part + 100_000] + top, j[part : part + 100_000]


def _compare(pair: pa.Table, width: int, threshold: float) -> pa.Table:
    """Links between two blocks of tiles (or within one): a count for each vector, and enough links to connect them."""
    tiles = sorted(pair.select(["block", "cell", "tile", "ids", "copies", "x"]).to_pylist(), key=lambda t: (t["block"], t["cell"], t["tile"]))
    ids, copies = (np.concatenate([np.frombuffer(t[c], np.int64) for t in tiles]) for c in ("ids", "copies"))
    x = np.concatenate([np.frombuffer(t["x"], np.float32) for t in tiles]).reshape(-1, width)
    ends = np.cumsum([len(t["ids"]) // 8 for t in tiles])
    starts = [0, *ends[:-1]]
    unit = np.concatenate([_unit(x[s:e].astype(np.float64)).astype(np.float32) for s, e in zip(starts, ends, strict=True)])
    blocks, cells = np.array([t["block"] for t in tiles]), np.array([t["cell"] for t in tiles])
    links, forest = np.zeros(len(ids), np.int64), Forest(len(ids))
    alone = pair["low"][0] == pair["high"][0]
    for n in range(len(tiles)):
        near = (np.abs(cells - cells[n]) <= 1).all(1)
        # Between two blocks, tiles of the same block are left to the task that has this block alone.
        near &= (np.arange(len(tiles)) >= n) if alone else (blocks > blocks[n])
        for m in np.flatnonzero(near):
            for i, j in close_pairs(unit[starts[n] : ends[n]], unit[starts[m] : ends[m]], threshold):
                i, j = i + starts[n], j + starts[m]
                exact = np.einsum("ij,ij->i", _unit(x[i].astype(np.float64)), _unit(x[j].astype(np.float64))) >= threshold
                exact &= i < j
                i, j = i[exact], j[exact]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                forest.add(i, j)
    some = np.flatnonzero(links)
    a, b = (ids[np.array(z, np.int64)] for z in (forest.a, forest.b))
    none = pa.nulls(len(some), pa.int64())
    return pa.table(
        {
            "id": np.concatenate([ids[some], a]),
            "links": np.concatenate([links[some], np.zeros(len(a), np.int64)]),
            "linked": pa.concat_arrays([none, pa.array(b)]),
        }
    )


def _tiles(vectors: DataFrame, axes: np.ndarray, threshold: float) -> DataFrame:
    """Tiles of at most about ``TILE`` vectors of one cell."""
    width = len(axes)
    dims = min(CELL_DIMENSIONS, width)
    # Unit vectors with this cosine are no further apart than a cell is wide.
    side = math.sqrt(2 - 2 * threshold) + 1e-6

    @F.arrow_udf("array<long>")
    def cell(x: pa.Array) -> pa.Array:
        at = np.floor(_unit(_matrix(x, width)) @ axes[:, :dims] / side).astype(np.int64)
        return pa.array(list(at), pa.list_(pa.int64()))

    placed = vectors.withColumn("cell", cell("embedding")).checkpoint()
    # Coordinates lie between -1 and 1, so the number of cells has a bound whatever the data.
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    placed = placed.join(F.broadcast(sizes), "cell").withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")))

    def pack(rows: pa.Table) -> pa.Table:
        first = rows.slice(0, 1)
        x = _matrix(rows["embedding"].combine_chunks(), width).astype(np.float32)
        blobs = {"ids": rows["id"].to_numpy(), "copies": rows["copies"].to_numpy(), "x": x}
        return pa.table({"cell": first["cell"], "tile": first["tile"]} | {k: [v.tobytes()] for k, v in blobs.items()})

    schema = "cell array<long>, tile long, ids binary, copies binary, x binary"
    return placed.select("cell", "tile", "id", "copies", "embedding").groupBy("cell", "tile").applyInArrow(pack, schema)


def block_pairs(tiles: DataFrame, blocks: int) -> DataFrame:
    """Every tile with its ``block``, once for each two blocks ``low`` and ``high`` (or one alone) that it is part of."""
    block = F.pmod(F.xxhash64("cell", "tile"), F.lit(blocks))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    sides = tiles.withColumn("block", block).select("*", other)
    return sides.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")


def _linked(good: DataFrame, width: int, threshold: float) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of usable vectors that all have ``width`` components."""
    vectors = good.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    axes = principal_axes(vectors, width)
    blocks = max(BLOCKS, math.ceil(vectors.count() * 4 * width / BLOCK_BYTES))
    found = (
        block_pairs(_tiles(vectors, axes, threshold), blocks)
        .groupBy("low", "high")
        .applyInArrow(lambda pair: _compare(pair, width, threshold), "id long, links long, linked long")
        .checkpoint()
    )
    groups = connected_components(found.filter("linked is not null").select("id", "linked"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (
        vectors.join(counts, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return good.join(named, "embedding").select("vec_id", "n_links", "component_id")


def embedding_duplicates(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``embeddings`` (vec_id, embedding).

    Two vectors are linked when their cosine in double precision is at least ``threshold``;
    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest vec_id reached by links.  Vectors that are null, zero, or hold a null or a
    non-finite component link with nothing.  Vectors of different lengths have no cosine: each length
    is compared by itself.  Exact copies are compared once and counted in full.
    """
    shared_folder(embeddings.sparkSession)
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
    fits = usable(F.col("embedding")) & F.col("vec_id").isNotNull()
    good = rows.filter(fits)
    found = rows.filter(~fits).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    for width in sorted(r.n for r in good.select(F.size("embedding").alias("n")).distinct().collect()):
        found = found.unionByName(_linked(good.filter(F.size("embedding") == width), width, threshold))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
