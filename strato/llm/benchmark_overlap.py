"""Benchmark decontamination with suffix arrays over the training texts.

Each task sorts the suffixes of its documents (a shard) by their first words
and finds every suffix of the benchmark items by binary search.  Hits next to
each other on one diagonal form the longest verbatim matches, with their
places in the document and in the item.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strato.llm.words import words
from strato.plans.joins import sized_join
from strato.plans.workspace import shared_folder

WINDOW = 10
#: Bytes of benchmark text searched at once; a larger benchmark is searched block by block.
BLOCK_BYTES = 16 << 20
SHARD_WORDS = 500_000
#: Pairs of equal windows, one in a document and one in an item, that are compared at once.
PAIRS = 1_000_000
MATCHES = "array<struct<doc_word: int, length: int, item_word: int, item_id: string>>"


def _ranges(start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers from each ``start``, ``n`` of them, after the index of the range that each belongs to."""
    owner = np.repeat(np.arange(len(n)), n)
    return owner, start[owner] + np.arange(len(owner)) - (np.cumsum(n) - n)[owner]


def _joined(item: np.ndarray, diagonal: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of one item and diagonal that follow each other without a gap, made one."""
    order = np.lexsort((first, diagonal, item))
    item, diagonal, first, end = (x[order] for x in (item, diagonal, first, end))
    new = np.ones(len(item), bool)
    new[1:] = (np.diff(item) != 0) | (np.diff(diagonal) != 0) | (first[1:] != end[:-1])
    begin = np.flatnonzero(new)
    return item[begin], diagonal[begin], first[begin], end[np.append(begin[1:], len(item))[: len(begin)] - 1]


class SuffixSearch:
    """Finds the windows of some benchmark items in shards of documents."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW):
        self.window = window
        self.ids = [i for i, _ in items]
        texts = [words(t) for _, t in items]
        self.word_ids = {w: n + 1 for n, w in enumerate(sorted({w for t in texts for w in t}))}
        flat, item, at, size = [], [], [], []
        for n, t in enumerate(texts):
            ids = [self.word_ids[w] for w in t]
            length = min(window, len(ids))
            for i in range(len(ids) - length + 1 if ids else 0):
                flat.append(ids[i : i + length] + [0] * (window - length))
                item.append(n)
                at.append(i)
                size.append(length)
        self.item, self.at = np.array(item, np.int64), np.array(at, np.int64)
        self.sizes = np.array([min(window, len(t)) for t in texts], np.int64)
        self.least = min(size, default=window)
        # Each different window is searched once; ``members`` lists its places in the items.
        tests = np.array(flat, ">u4").reshape(-1, window)
        _, first, which = np.unique(self._key(tests), return_index=True, return_inverse=True)
        self.tests, self.length = tests[first], np.array(size, np.int64)[first]
        self.members = np.argsort(which, kind="stable")
        self.n_members = np.bincount(which, minlength=len(first))

    def _key(self, rows: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(rows, ">u4").view(f"S{4 * self.window}").ravel()

    def shard(self, docs: list[list[bytes]]) -> list[list[tuple[int, int, int, str]]]:
        """For each document, its longest matches: (word, length, word of the item, item id)."""
        found: list[list[tuple[int, int, int, str]]] = [[] for _ in docs]
        get = self.word_ids.get
        # No item has the word 0: it ends each document and stands for words that no item has.
        text = np.array([i for d in docs for i in (*[get(w, 0) for w in d], 0)], np.uint32)
        starts = np.cumsum([0] + [len(d) + 1 for d in docs])
        if not len(self.tests) or not len(text):
            return found
        # Only suffixes that start with enough words known to the items can match any of them.
        zeros = np.flatnonzero(text == 0)
        ahead = zeros[np.searchsorted(zeros, np.arange(len(text)))] - np.arange(len(text))
        suffixes = np.flatnonzero(ahead >= self.least)
        padded = np.concatenate([text, np.zeros(self.window, np.uint32)])
        keys = self._key(np.lib.stride_tricks.sliding_window_view(padded, self.window)[suffixes])
        order = np.argsort(keys, kind="stable")
        keys, suffixes = keys[order], suffixes[order]
        last = np.where(np.arange(self.window) < self.length[:, None], self.tests, 0xFFFFFFFF)
        low = np.searchsorted(keys, self._key(self.tests), "left")
        high = np.searchsorted(keys, self._key(last), "right")
        test, hit = _ranges(low, np.maximum(high - low, 0))
        item, at, place, end = self._longest(test, suffixes[hit])
        doc = np.searchsorted(starts, place, "right") - 1
        for d, p, m, a, i in zip(*(x.tolist() for x in (doc, place - starts[doc], end - place, at, item)), strict=True):
            found[d].append((p, m, a, self.ids[i]))
        return found

    def _longest(self, test: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
        """Longest matches from the windows found at ``place``: item, word of the item, first place and end."""
        order = np.argsort(place, kind="stable")
        test, place = test[order], place[order]
        first_member = np.cumsum(self.n_members) - self.n_members
        pairs = np.cumsum(self.n_members[test])
        runs = [(np.zeros(0, np.int64),) * 4]
        begin = 0
        while begin < len(test):
            limit = PAIRS + (pairs[begin - 1] if begin else 0)
            end = max(int(np.searchsorted(pairs, limit, "right")), begin + 1)
            some = test[begin:end]
            hit, member = _ranges(first_member[some], self.n_members[some])
            where, member = place[begin:end][hit], self.members[member]
            runs.append(_joined(self.item[member], where - self.at[member], where, where + 1))
            begin = end
        item, diagonal, first, end = _joined(*(np.concatenate(x) for x in zip(*runs, strict=True)))
        return item, first - diagonal, first, end - 1 + self.sizes[item]

    def matches(self, texts: Iterator[str | None]) -> Iterator[tuple[int, list[tuple[int, int, int, str]]]]:
        """Word count and longest matches of each text, searched shard by shard."""
        docs, size = [], 0
        for t in texts:
            docs.append(words(t))
            size += len(docs[-1])
            if size >= SHARD_WORDS:
                yield from zip(map(len, docs), self.shard(docs), strict=True)
                docs, size = [], 0
        yield from zip(map(len, docs), self.shard(docs), strict=True)


def _search(text: Column, items: list[tuple[str, str | None]], window: int) -> Column:
    @F.arrow_udf(f"struct<n_words: long, matches: {MATCHES}>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = SuffixSearch(items, window)
        for batch in batches:
            rows = [
                {"n_words": n, "matches": [dict(zip(("doc_word", "length", "item_word", "item_id"), m, strict=True)) for m in found]}
                for n, found in own.matches(t.as_py() for t in batch)
            ]
            kind = pa.struct([("doc_word", pa.int32()), ("length", pa.int32()), ("item_word", pa.int32()), ("item_id", pa.string())])
            yield pa.array(rows, pa.struct([("n_words", pa.int64()), ("matches", pa.list_(kind))]))

    return search(text)


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, name: str = "overlap", window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``docs`` with one more column: a STRUCT of what each text shares with the benchmark.

    ``n_words`` and ``n_hit`` count the text's words and those inside an
    occurrence of ``window`` consecutive words of an item (of the whole item if it is
    shorter); ``items`` lists the ids found, sorted as text; ``matches`` holds
    the longest verbatim matches with their places.  Null and empty texts have no
    words, a wordless item or one without an id matches nothing, and repeated rows are each
    judged alike.  A column already called ``name`` is replaced.

    The benchmark is read in blocks of about ``block_bytes``, one after the other, so what a task and
    Spark's driver hold has a bound whatever the benchmark's size.  The matches of all blocks but the last are
    stored, by a digest of the text, in the session's shared folder.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("i"), F.col("text").alias("t")).dropna()
    size = items.agg(F.coalesce(F.sum(F.octet_length("t")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    columns = [c for c in docs.columns if c != name]

    def searched(b: int) -> Column:
        block = items.filter(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == b)
        return _search(F.col("text"), [tuple(r) for r in block.collect()], window)

    digest = F.sha2(F.col("text").cast("binary"), 256)
    rows = docs.select(F.struct(*docs.columns).alias("_row"), "text")
    stored = None
    for b in range(blocks - 1):
        shared_folder(docs.sparkSession)
        found = docs.select(digest.alias("_text"), searched(b)["matches"].alias("_stored")).filter(F.size("_stored") > 0)
        found = found.dropDuplicates(["_text"]).checkpoint()
        stored = found if stored is None else stored.unionByName(found)
    rows = rows.withColumn("_found", searched(blocks - 1))
    matches = F.col("_found")["matches"]
    if stored is not None:
        each = stored.groupBy("_text").agg(F.flatten(F.collect_list("_stored")).alias("_stored"))
        rows = sized_join(rows.withColumn("_text", digest), each, ["_text"], "left")
        matches = F.concat(matches, F.coalesce("_stored", F.array().cast(MATCHES)))
    docs = rows.withColumn("_found", F.struct(F.col("_found")["n_words"].alias("n_words"), F.array_sort(matches).alias("matches")))

    def cover(seen: Column, m: Column) -> Column:
        """Words covered so far and where they end; matches come by their first word."""
        end = m["doc_word"] + m["length"]
        more = F.greatest(end - F.greatest(seen["end"], m["doc_word"]), F.lit(0))
        return F.struct((seen["n"] + more).alias("n"), F.greatest(seen["end"], end).alias("end"))

    found = F.col("_found")["matches"]
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    overlap = F.struct(
        F.col("_found")["n_words"].alias("n_words"),
        F.aggregate(found, nothing, cover, lambda s: s["n"]).alias("n_hit"),
        F.array_sort(F.array_distinct(F.transform(found, lambda m: m["item_id"]))).alias("items"),
        found.alias("matches"),
    )
    return docs.select(*[F.col("_row")[c].alias(c) for c in columns], overlap.alias(name))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that share no window with any benchmark item; their columns are unchanged."""
    return benchmark_overlap(docs, benchmark, "_shared", window).filter(F.col("_shared")["n_hit"] == 0).drop("_shared")
