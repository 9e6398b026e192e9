"""Byte-level BPE by prefix dynamic programming.

Two tokens are compatible when BPE, given their joined bytes, returns exactly
these two.  A token sequence is the BPE encoding of its bytes exactly when all
neighbours are compatible, and so every prefix of a piece has one last token.
Storing that token per prefix gives the encoding by walking back from the end,
lets text be appended without redoing what came before, and after an edit only
prefixes near it are computed again.
"""

import base64
import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How texts are cut into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_PIECES = 700_000
KNOWN_PAIRS = 1_000_000
PIECES_AT_ONCE = 300_000


class PrefixEncoder:
    """Encodes and decodes with one vocabulary of ranked byte strings (``tiktoken`` rank file)."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        rows = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._longest = max(map(len, self.ranks))
        self._pattern = regex.compile(pattern)
        self._pairs: dict[tuple[int, int], bool] = {}
        self._known: dict[str, bytes] = {}
        # A token that BPE itself never builds from its bytes cannot stand inside an encoding.
        self._reachable = {t: r for t, r in self.ranks.items() if len(t) == 1 or self._merge(t) == [r]}

    def _merge(self, piece: bytes) -> list[int]:
        """Plain BPE of a short byte string: join the lowest-ranked neighbours, leftmost first."""
        rank, none = self.ranks.get, 1 << 32
        parts = [piece[i : i + 1] for i in range(len(piece))]
        joined = [rank(piece[i : i + 2], none) for i in range(len(piece) - 1)]
        while joined and (best := min(joined)) != none:
            i = joined.index(best)
            parts[i] += parts.pop(i + 1)
            joined.pop(i)
            if i:
                joined[i - 1] = rank(parts[i - 1] + parts[i], none)
            if i < len(joined):
                joined[i] = rank(parts[i] + parts[i + 1], none)
        return [self.ranks[p] for p in parts]

    def _compatible(self, left: int, right: int) -> bool:
        known = self._pairs.get((left, right))
        if known is None:
            if len(self._pairs) >= KNOWN_PAIRS:
                self._pairs.clear()
            known = self._merge(self.tokens[left] + self.tokens[right]) == [left, right]
            self._pairs[left, right] = known
        return known

    def extend(self, piece: bytes, last: list[int]) -> list[int]:
        """Complete ``last``, the last token of each prefix of ``piece``, in place and return it.

        ``last[i]`` belongs to the prefix of ``i + 1`` bytes; entries that are
        there already are kept, so appending costs only the new bytes.
        """
        token_of, pair_of = self._reachable.get, self._pairs.get
        for end in range(len(last) + 1, len(piece) + 1):
            for start in range(max(0, end - self._longest), end):
                token = token_of(piece[start:end])
                if token is None:
                    continue
                fits = not start or pair_of((last[start - 1], token))
                if fits or fits is None and self._compatible(last[start - 1], token):
                    last.append(token)
                    break
            else:
                raise ValueError(f"no token ends the prefix {piece[:end][-20:]!r}")
        return last

    def edit(self, piece: bytes, last: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace ``piece[start:end]`` by ``new``; prefixes before ``start`` are not computed again.

        Behind the edit, the old entries hold again once as many prefixes as the
        longest token has bytes have kept their last tokens.
        """
        edited = piece[:start] + new + piece[end:]
        table, same, shift = last[:start], 0, len(new) - (end - start)
        while len(table) < len(edited):
            at = len(table)
            self.extend(edited[: at + 1], table)
            old = at - shift
            same = same + 1 if old >= end and table[at] == last[old] else 0
            if same >= self._longest:
                table += last[old + 1 :]
        return edited, table

    def walk_back(self, last: list[int]) -> list[int]:
        """The encoding held by a table of last tokens."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece of the split pattern; a piece that is a token stays whole."""
        whole = self.ranks.get(piece)
        return [whole] if whole is not None else self.walk_back(self.extend(piece, []))

    def _learn(self, unknown: list[str]) -> None:
        """Encode new pieces in order, so that each starts from the prefixes it shares with the one before."""
        before, last = b"", []
        for p in sorted(unknown):
            piece = p.encode()
            shared = 0
            for a, b in zip(before, piece):
                if a != b:
                    break
                shared += 1
            before, last = piece, self.extend(piece, last[:shared])
            whole = self.ranks.get(piece)
            self._known[p] = np.array(self.walk_back(last) if whole is None else [whole], "<u4").tobytes()

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of whole texts, as little-endian unsigned 32-bit integers; none for a null or empty text."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(self._pattern.findall(text or ""))
            size += len(waiting[-1])
            if size > PIECES_AT_ONCE:
                yield from self._encoded(waiting)
                waiting, size = [], 0
        yield from self._encoded(waiting)

    def _encoded(self, texts: list[list[str]]) -> Iterator[bytes]:
        known = self._known
        if len(known) > KNOWN_PIECES:
            known.clear()
        self._learn(list({p for pieces in texts for p in pieces if p not in known}))
        for pieces in texts:
            yield b"".join(map(known.__getitem__, pieces))

    def encode(self, text: str | None) -> bytes:
        """Ids of one whole text."""
        return next(self.encode_all([text]))

    def decode(self, ids: bytes) -> bytes:
        """Bytes of a text from its ids."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(rank_file: bytes) -> PrefixEncoder:
    """One encoder per Python process, so that tasks share what it has learned."""
    return PrefixEncoder(rank_file)


def encode_text(text: Column, rank_file: bytes) -> Column:
    """``text``'s ids as BINARY, four bytes each, lowest first; empty for null and empty texts."""

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(rank_file)
        for batch in batches:
            yield pa.array(list(own.encode_all(t.as_py() for t in batch)), pa.binary())

    return ids(text)


def decode_ids(ids: Column, rank_file: bytes) -> Column:
    """The text's bytes as BINARY from ids made by :func:`encode_text`; null gives no bytes."""

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(rank_file)
        for batch in batches:
            yield pa.array([own.decode(x.as_py() or b"") for x in batch], pa.binary())

    return decoded(ids)


def roundtrip_digests(text: Column, rank_file: bytes) -> Column:
    """STRUCT of n_tokens, ids_sha256 and decoded_sha256, for texts encoded and decoded in one pass."""

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(rank_file)
        for batch in batches:
            rows = []
            for ids in own.encode_all(t.as_py() for t in batch):
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(own.decode(ids)).hexdigest()))
            n, a, b = zip(*rows) if rows else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), pa.array(a, pa.string()), pa.array(b, pa.string())],
                ["n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return digests(text)
