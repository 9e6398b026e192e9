"""SimHash near-duplicates found by the pigeonring principle.

A fingerprint has 64 bits in a ring of 16 segments.  If two fingerprints differ in
at most t bits, some segment starts a chain in which the first l segments differ in at most
l * t / 16 bits, for every l.  The start of such a chain has no difference
and what follows at most one, which gives exact keys to find candidates by; the
rest of the chain's budgets discards most of them before the full Hamming check.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strato.llm.forest import Forest
from strato.operators.components import connected_components
from strato.plans.workspace import shared_folder

SHINGLE = 3
MAX_BITS = 3
SEED = 42
SEGMENTS, WIDTH = 16, 4
#: Fingerprints compared with each other in one group; a larger group is dealt out in pairs of tiles.
TILE = 20_000
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Bits set in over half of the shingles' hashes; zero for null and wordless texts."""
    own = (text or "").encode().translate(LOWER).split()
    if not own:
        return 0
    shingles = map(b" ".join, zip(*(own[i:] for i in range(shingle)))) if len(own) > shingle else [b" ".join(own)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], ">u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65_536):
        block = hashes[part : part + 65_536]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def simhash(text: Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint's 64 bits as a BIGINT column."""

    @F.arrow_udf("long")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.array([fingerprint(t.as_py(), shingle) for t in batch], np.uint64).view(np.int64))

    return prints(text)


def _keys(bits: Column, max_bits: int) -> Column:
    """Keys of which two fingerprints within ``max_bits`` share at least one."""
    exact = WIDTH * max(n for n in range(SEGMENTS + 1) if n * max_bits < SEGMENTS)
    single = WIDTH * max(n for n in range(SEGMENTS + 1) if n * max_bits < 2 * SEGMENTS)
    half = (single - exact) // 2
    keys = []
    for start in range(0, 64, WIDTH):
        ring = F.shiftleft(bits, start).bitwiseOR(F.shiftrightunsigned(bits, 64 - start)) if start else bits
        head = F.shiftrightunsigned(ring, 64 - exact)
        first = F.shiftrightunsigned(F.shiftleft(ring, exact), 64 - half) if half else F.lit(0)
        second = F.shiftrightunsigned(F.shiftleft(ring, exact + half), 64 - (single - exact - half)) if single > exact else F.lit(0)
        keys += [F.xxhash64(F.lit(2 * start), head, first), F.xxhash64(F.lit(2 * start + 1), head, second)]
    return F.array(*keys)


def _within(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs differ in at most ``max_bits``: first by some chain's budgets, then in full."""
    differ = a ^ b
    counts = [np.bitwise_count((differ >> np.uint64(64 - WIDTH * (s + 1))) & np.uint64(15)) for s in range(SEGMENTS)]
    viable = np.zeros(len(a), bool)
    for start in range(SEGMENTS):
        chain, total = ~viable, np.zeros(len(a), np.uint8)
        for length in range(1, SEGMENTS // 2 + 1):
            total = total + counts[(start + length - 1) % SEGMENTS]
            chain &= total * SEGMENTS <= length * max_bits
        viable |= chain
    at = np.flatnonzero(viable)
    return at[np.bitwise_count(differ[at]) <= max_bits]


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal keys; runs may go on from batch to batch."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def within_runs(key: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        forest, own = Forest(len(bits)), bits.view(np.uint64)
        at, step = np.arange(len(key)), 1
        while True:
            at = at[at + step < len(key)]
            at = at[key[at] == key[at + step]]
            if not len(at):
                break
            linked = at[_within(own[at], own[at + step], max_bits)]
            forest.add(linked, linked + step)
            step += 1
        return pa.RecordBatch.from_arrays([pa.array(bits[np.array(x, np.int64)]) for x in (forest.a, forest.b)], schema=schema)

    keys, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy(zero_copy_only=False)])
        prints = np.concatenate([prints, batch.column(1).to_numpy(zero_copy_only=False)])
        done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if done > 100_000:
            yield within_runs(keys[:done], prints[:done])
            keys, prints = keys[done:], prints[done:]
    yield within_runs(keys, prints)


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of the BIGINT column ``bits`` within ``max_bits``.

    Of the links inside a group of near copies, only as many are returned as connect it.
    """
    if not 0 < max_bits <= 7:
        raise ValueError("max_bits must be from 1 to 7")
    keyed = prints.select("bits", F.explode(_keys(F.col("bits"), max_bits)).alias("key"))
    large = keyed.groupBy("key").agg(F.ceil(F.count("*") / TILE).alias("tiles")).filter("tiles > 1")
    own = F.pmod(F.xxhash64("bits"), F.col("tiles"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.xxhash64("key", F.least(t, own), F.greatest(t, own)))
    dealt = keyed.join(large, "key", "left").select(
        F.explode(F.when(F.col("tiles").isNull(), F.array("key")).otherwise(pairs)).alias("key"), "bits"
    )
    runs = dealt.repartition("key").sortWithinPartitions("key")
    return runs.mapInArrow(lambda batches: _links(batches, max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``bits``, ``text_hash`` and ``component_id`` of every row of ``docs``.

    Rows whose fingerprints differ in at most ``max_bits`` are linked, through others too;
    ``component_id`` is the smallest doc_id of those reached.  Null and wordless texts
    share the fingerprint zero.  Repeated rows each get a row; where no row of a component has a
    doc_id, its component_id is null.
    """
    shared_folder(docs.sparkSession)
    prints = docs.select("doc_id", simhash(F.col("text"), shingle).alias("bits"), F.xxhash64("text").alias("text_hash")).checkpoint()
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first")).checkpoint()
    groups = connected_components(near_fingerprints(distinct, max_bits)).select(F.col("node").alias("bits"), "component")
    joined = distinct.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    named = joined.join(smallest, "component").select("bits", "component_id")
    return prints.join(named, "bits").select("doc_id", "bits", "text_hash", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest doc_id; columns are unchanged.

    Of rows that repeat its doc_id and text one stays.  Rows without a doc_id stay as they are.
    """
    found = near_duplicates(docs.filter(F.col("doc_id").isNotNull()), shingle, max_bits)
    first = found.filter(F.col("doc_id") == F.col("component_id")).groupBy("component_id").agg(F.min("text_hash").alias("_hash"))
    keyed = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"), F.struct(*docs.columns).alias("_row"))
    chosen = keyed.join(first.withColumnRenamed("component_id", "_id"), ["_id", "_hash"], "left_semi")
    kept = chosen.dropDuplicates(["_id", "_hash"]).select("_row.*")
    return kept.unionByName(docs.filter(F.col("doc_id").isNull()))
