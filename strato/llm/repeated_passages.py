"""Removing passages that an earlier document has already: repeated-phrase automata.

Recurring phrases are confirmed in three steps over blocks of documents.  First each
block names the anchors of its phrases (of every phrase the least hash of a few words), and
anchors found in one document only rule their phrases out.  Then the
remaining phrases are compared by hash, which gives the first document of each.
Last, every block joins neighbouring phrases that an earlier document has into passages, compiles these
into Aho-Corasick automata of bounded size and streams its documents through them, which finds
each occurrence by its words.
"""

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PHRASE = 13
ANCHOR = 6
BLOCK_BYTES = 2 << 20
#: Words of passages in one automaton, and in one passage; a block with more of them gets several.
SHARD_WORDS = 500_000
MIX, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive words."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    size = len(words) - n + 1
    total = np.zeros(size, np.uint64)
    for i in range(n):
        total = total * MIX + words[i : i + size]
    total ^= total >> np.uint64(32)
    total *= SPREAD
    return total ^ total >> np.uint64(32)


class Block:
    """Words of some documents in a row, with the phrases that lie within one document.

    Documents without an id have no phrases.
    """

    def __init__(self, table: pa.Table, phrase: int):
        self.ids = table["doc_id"].to_pylist()
        self.words = [(t.as_py() or "").encode().split() for t in table["text"]]
        self.phrase = phrase
        self.vocabulary: dict[bytes, int] = {}
        number = self.vocabulary.setdefault
        self.numbers = np.array([number(w, len(self.vocabulary)) for d in self.words for w in d], np.int64)
        sizes = np.array([len(d) for d in self.words], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        hashed = np.array([xxhash.xxh64_intdigest(w) for w in self.vocabulary], np.uint64)
        own = hashed[self.numbers] if len(self.numbers) else np.zeros(0, np.uint64)
        hashes = _hashes(own, phrase)
        doc = np.repeat(np.arange(len(sizes)), sizes)[: len(hashes)]
        named = np.array([i is not None for i in self.ids], bool)
        self.at = np.flatnonzero((np.arange(len(hashes)) + phrase <= self.starts[doc + 1]) & named[doc])
        self.hashes = hashes[self.at]
        self.doc_ids = np.array([i or 0 for i in self.ids], np.int64)[doc[self.at]]
        short = _hashes(own, min(ANCHOR, phrase))
        least = short[: len(hashes)].copy()
        for i in range(1, phrase - min(ANCHOR, phrase) + 1):
            np.minimum(least, short[i : i + len(hashes)], out=least)
        self.anchors = least[self.at]


def _first_and_last(hashes: np.ndarray, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct hash with its smallest and largest doc_id."""
    order = np.lexsort((doc_ids, hashes))
    hashes, doc_ids = hashes[order], doc_ids[order]
    begin = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, np.int64)
    end = np.append(begin, len(hashes))[1:] - 1
    return hashes[begin], doc_ids[begin], doc_ids[end]


def _deal(block: int, buckets: int, hashes: np.ndarray, first: np.ndarray) -> pa.Table:
    """One row per bucket of hashes, so that equal hashes of all blocks meet."""
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bucket, hashes, first = bucket[order], hashes[order], first[order]
    used, begin = np.unique(bucket, return_index=True)
    ends = np.append(begin, len(bucket))[1:]
    cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(begin, ends, strict=True)], pa.binary())
    return pa.table({"block": np.full(len(used), block), "bucket": used, "hashes": cut(hashes), "first": cut(first)})


DEALT = "block long, bucket long, hashes binary, first binary"


def _unpack(rows: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows[column].to_pylist()), kind)


def _anchors(rows: pa.Table, phrase: int, buckets: int) -> pa.Table:
    """A block's anchors; ``first`` is 1 for those that several of its documents share."""
    own = Block(rows, phrase)
    hashes, first, last = _first_and_last(own.anchors, own.doc_ids)
    return _deal(rows["block"][0].as_py(), buckets, hashes, (first < last).astype(np.int8))


def _replies(rows: pa.Table, answer: str) -> pa.Table:
    """Tell each block which of its hashes recur (``anchors``), or have an earlier document elsewhere (``phrases``)."""
    kind = np.int8 if answer == "anchors" else np.int64
    hashes, first = _unpack(rows, "hashes", np.uint64), _unpack(rows, "first", kind)
    sizes = [len(h) // 8 for h in rows["hashes"].to_pylist()]
    known, group, count = np.unique(hashes, return_inverse=True, return_counts=True)
    if answer == "anchors":
        shared = count > 1
        np.logical_or.at(shared, group, first == 1)
        chosen, value = shared[group], first
    else:
        least = np.full(len(known), np.iinfo(np.int64).max)
        np.minimum.at(least, group, first)
        value = least[group]
        chosen = value < first
    out, at = [], 0
    for block, size in zip(rows["block"].to_pylist(), sizes, strict=True):
        own = slice(at, at + size)
        if chosen[own].any():
            out.append((block, hashes[own][chosen[own]].tobytes(), value[own][chosen[own]].tobytes()))
        at += size
    b, h, f = zip(*out) if out else ((), (), ())
    return pa.table({"block": pa.array(b, pa.int64()), "hashes": pa.array(h, pa.binary()), "first": pa.array(f, pa.binary())})


def _phrases(rows: pa.Table, recurring: pa.Table, phrase: int, buckets: int) -> pa.Table:
    """The phrases of a block whose anchors recur, each with its smallest doc_id there."""
    if not len(rows):
        return _deal(0, buckets, np.zeros(0, np.uint64), np.zeros(0, np.int64))
    own = Block(rows, phrase)
    likely = np.isin(own.anchors, _unpack(recurring, "hashes", np.uint64))
    hashes, first, _ = _first_and_last(own.hashes[likely], own.doc_ids[likely])
    return _deal(rows["block"][0].as_py(), buckets, hashes, first)


def _passages(own: Block, elsewhere: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and value of each passage: phrases in a row that an earlier document has.

    The value is the largest of their first doc_ids, so every document after it has all phrases from before.
    """
    hashes, first, _ = _first_and_last(own.hashes, own.doc_ids)
    earlier = _unpack(elsewhere, "hashes", np.uint64)
    if len(earlier):
        order = np.argsort(earlier)
        earlier, theirs = earlier[order], _unpack(elsewhere, "first", np.int64)[order]
        at = np.minimum(np.searchsorted(earlier, hashes), len(earlier) - 1)
        first = np.where(earlier[at] == hashes, np.minimum(theirs[at], first), first)
    first = first[np.searchsorted(hashes, own.hashes)]
    repeats = first < own.doc_ids
    at, first = own.at[repeats], first[repeats]
    if not len(at):
        return at, at, first
    doc = np.searchsorted(own.starts, at, "right")
    begins = np.append(True, (np.diff(at) != 1) | (np.diff(doc) != 0))
    # Long passages are cut between two phrases, which leaves each phrase whole.
    run = np.flatnonzero(begins)
    begins |= (np.arange(len(at)) - run[np.cumsum(begins) - 1]) % SHARD_WORDS == 0
    begin = np.flatnonzero(begins)
    return at[begin], at[np.append(begin[1:], len(at)) - 1] + own.phrase, np.maximum.reduceat(first, begin)


def _shards(own: Block, elsewhere: pa.Table) -> Iterator[tuple[ahocorasick.Automaton, np.ndarray, np.ndarray]]:
    """The passages of a block, compiled in shards, with the letter of every word and the documents to stream.

    Each document has all its passages in the shards that it is streamed through.
    """
    begin, end, value = _passages(own, elsewhere)
    docs = np.searchsorted(own.starts, begin, "right") - 1
    shard = np.cumsum(end - begin) // SHARD_WORDS
    for n in np.unique(shard):
        members = np.flatnonzero(shard == n)
        used = np.unique(np.concatenate([own.numbers[begin[m] : end[m]] for m in members]))
        # Words of no passage share a letter; code points from 55296 to 57343 are no letters.
        letters = np.ones(len(own.vocabulary), "<u4")
        letters[used] = np.where(np.arange(len(used)) < 0xD7FE, 2, 0x802) + np.arange(len(used))
        automaton = ahocorasick.Automaton()
        for a, b, v in zip(begin[members].tolist(), end[members].tolist(), value[members].tolist(), strict=True):
            automaton.add_word(_spell(letters[own.numbers[a:b]]), (b - a, v))
        automaton.make_automaton()
        yield automaton, letters, np.unique(docs[members])


def _spell(letters: np.ndarray) -> str:
    return letters.tobytes().decode("utf-32-le")


def _remove(rows: pa.Table, elsewhere: pa.Table, phrase: int) -> pa.Table:
    """Each document of a block without the words that lie in a phrase of an earlier document."""
    own = Block(rows, phrase) if len(rows) else None
    if own is None:
        return pa.table({k: pa.array([], t) for k, t in (("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string()))})
    covered = np.zeros(len(own.numbers) + 1, np.int64)
    for automaton, letters, docs in _shards(own, elsewhere):
        for d in docs.tolist():
            start, doc_id = int(own.starts[d]), own.ids[d]
            text = _spell(letters[own.numbers[start : own.starts[d + 1]]])
            found = [(end, size) for end, (size, first) in automaton.iter(text) if first < doc_id]
            if found:
                ends, sizes = np.array(found).T
                np.add.at(covered, ends + start + 1 - sizes, 1)
                np.subtract.at(covered, ends + start + 1, 1)
    gone = np.cumsum(covered)[:-1] > 0
    kept, removed = [], []
    for words, start in zip(own.words, own.starts.tolist()):
        away = gone[start : start + len(words)]
        removed.append(int(away.sum()))
        kept.append(b" ".join(w for w, x in zip(words, away.tolist()) if not x) if removed[-1] else b" ".join(words))
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_words": pa.array([len(w) for w in own.words], pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
            "text": pa.array([k.decode() for k in kept], pa.string()),
        }
    )


def remove_repeated_passages(docs: DataFrame, phrase: int = PHRASE) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text`` (words joined by one space) of each row.

    A word goes when any ``phrase`` consecutive words around it also stand in a document with a smaller
    doc_id.  All documents are judged as they came in.  Null and empty texts have no words; rows without
    a doc_id are neither earlier nor later than others and stay whole; rows
    that repeat a doc_id do not count against each other.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 32
    buckets = blocks // 4 + 32
    dealt = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"), F.col("doc_id").cast("long"), "text")
    reply = "block long, hashes binary, first binary"
    by_block = dealt.groupBy("block")
    anchors = by_block.applyInArrow(lambda rows: _anchors(rows, phrase, buckets), DEALT)
    recurring = anchors.groupBy("bucket").applyInArrow(lambda rows: _replies(rows, "anchors"), reply)
    phrases = by_block.cogroup(recurring.groupBy("block")).applyInArrow(
        lambda rows, found: _phrases(rows, found, phrase, buckets), DEALT
    )
    earlier = phrases.groupBy("bucket").applyInArrow(lambda rows: _replies(rows, "phrases"), reply)
    return by_block.cogroup(earlier.groupBy("block")).applyInArrow(
        lambda rows, found: _remove(rows, found, phrase), "doc_id long, n_words long, n_removed long, text string"
    )
