"""SentencePiece encoding that keeps the place of every piece in the original text, and decoding.

A text is normalised from left to right: at each place the longest entry of the model's compiled
character map is replaced, and the source byte of every byte written is kept.  The model's pieces are
then found in the normalised text, and their ends are projected back to bytes of the original.
Pieces never run past the end of a word, so each task has a distinct word cut only once.
"""

from __future__ import annotations

import codecs
import hashlib
import re
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
KNOWN_WORDS = 500_000
#: Characters that are cut into words at a time.
STRETCH = 1 << 20


class CharacterMap:
    """The compiled character map of a model: a double-array trie over UTF-8 bytes, then the replacements."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self._units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self._replacements = compiled[4 + size :]

    def __bool__(self) -> bool:
        return bool(self._units)

    @staticmethod
    def _step(unit: int) -> int:
        return unit >> 10 << (8 if unit & 512 else 0)

    def longest(self, text: bytes, at: int) -> tuple[int, bytes]:
        """The number of bytes of the longest entry that ``text`` has at ``at``, and its replacement; 0 if none."""
        units, length, value = self._units, 0, 0
        node = self._step(units[0])
        for i in range(at, len(text)):
            node ^= text[i]
            # Bit 31 marks a unit that holds a value and no byte.
            if units[node] & 0x800000FF != text[i]:
                break
            unit = units[node]
            node ^= self._step(unit)
            if unit & 256:
                length, value = i + 1 - at, units[node] & 0x7FFFFFFF
        if not length:
            return 0, b""
        return length, self._replacements[value : self._replacements.index(b"\0", value)]


class PieceEncoder:
    """Encodes and decodes whole texts by one SentencePiece model, given as the content of its file."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2 as protocol

        parsed = protocol.ModelProto.FromString(model)
        self._rules = protocol.NormalizerSpec.FromString(parsed.normalizer_spec.SerializeToString())
        self._map = CharacterMap(self._rules.precompiled_charsmap)
        kinds = protocol.ModelProto.SentencePiece
        names = [p.piece for p in parsed.pieces]
        if parsed.trainer_spec.treat_whitespace_as_suffix or any(SPACE in n.lstrip(SPACE) for n in names):
            raise ValueError("the model has pieces that go on after the end of a word")
        self._fixed = sorted((p.piece.encode() for p in parsed.pieces if p.type == kinds.USER_DEFINED), key=len, reverse=True)
        # Words are normalised before they reach the library, so its own normalisation is switched off.
        parsed.normalizer_spec.CopyFrom(
            protocol.NormalizerSpec(name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False, escape_whitespaces=False)
        )
        self._model = sentencepiece.SentencePieceProcessor(model_proto=parsed.SerializeToString())
        self._unknown = self._model.unk_id()
        self._byte = np.array([p.type == kinds.BYTE for p in parsed.pieces])
        self._control = np.array([p.type == kinds.CONTROL for p in parsed.pieces])
        self._bytes = [bytes([int(n[3:5], 16)]) if b else n.encode() for n, b in zip(names, self._byte)]
        self._length = np.array([len(b) for b in self._bytes], np.int32)
        shown = [b if own else b.replace(SPACE.encode(), b" ") for b, own in zip(self._bytes, self._byte)]
        shown[self._unknown] = parsed.trainer_spec.unk_surface.encode()
        self._shown = [b"" if c else s for s, c in zip(shown, self._control)]
        lines = "" if any("\n" in n for n in names) else "\n"
        self._word = re.compile(f"{SPACE}*[^{SPACE}{lines}]+|{SPACE}+" + ("|\n" if lines else ""))
        self._known: dict[str, bytes] = {}

    def normalize(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised text as UTF-8, and for each of its bytes, and its end, the byte of ``text`` it comes from."""
        raw = text.encode()
        if not raw:
            return b"", np.zeros(1, np.int32)
        rules, space = self._rules, SPACE.encode() if self._rules.escape_whitespaces else b" "
        if not self._map and not rules.remove_extra_whitespaces and not self._fixed:
            wide = np.where(np.frombuffer(raw, np.uint8) == 32, len(space), 1)
            source = np.repeat(np.arange(len(raw), dtype=np.int32), wide)
            lead = len(space) if rules.add_dummy_prefix else 0
            out = space * bool(lead) + raw.replace(b" ", space)
            return out, np.concatenate([np.zeros(lead, np.int32), source, np.array([len(raw)], np.int32)])
        parts, places, at = [], [], 0
        spaced = rules.remove_extra_whitespaces
        if spaced:
            while at < len(raw):
                size, new = self._next(raw, at)
                if new != b" ":
                    break
                at += size
            if at == len(raw):
                return b"", np.zeros(1, np.int32)
        if rules.add_dummy_prefix:
            parts.append(space)
            places += [at] * len(space)
        while at < len(raw):
            size, new = self._next(raw, at)
            if spaced:
                new = new.lstrip(b" ")
            if new:
                spaced = rules.remove_extra_whitespaces and new.endswith(b" ")
                parts.append(new.replace(b" ", space))
                places += [at] * len(parts[-1])
            elif not rules.remove_extra_whitespaces:
                spaced = False
            at += size
        out = b"".join(parts)
        if rules.remove_extra_whitespaces:
            while out.endswith(space):
                out = out[: -len(space)]
                at = places[len(out)]
                del places[len(out) :]
        return out, np.array([*places, at], np.int32)

    def _next(self, raw: bytes, at: int) -> tuple[int, bytes]:
        """What is taken from ``raw`` in one step, and what it becomes."""
        for symbol in self._fixed:
            if raw.startswith(symbol, at):
                return len(symbol), symbol
        size, new = self._map.longest(raw, at) if self._map else (0, b"")
        if size:
            return size, new
        lead = raw[at]
        size = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
        return size, raw[at : at + size]

    def _learn(self, words: list[str]) -> None:
        """Have new words cut into pieces."""
        if len(self._known) + len(words) > KNOWN_WORDS:
            self._known.clear()
        for word, ids in zip(words, self._model.encode(words, num_threads=1), strict=True):
            self._known[word] = array("i", ids).tobytes()

    def _lengths(self, ids: np.ndarray, normal: bytes) -> np.ndarray:
        """The bytes of the normalised text that each piece takes."""
        if not (ids == self._unknown).any():
            return self._length[ids]
        # What an unknown piece stands for is known to the library only.
        return np.array([p.end - p.begin for p in self._model.encode(normal, return_type="proto").pieces], np.int32)

    def _stretches(self, text: str) -> Iterator[list[str]]:
        """The words of a text, a bounded stretch of it at a time; no stretch ends within a word."""
        at = 0
        while at < len(text):
            end = text.find(SPACE, at + STRETCH)
            while end > 0 and text[end - 1] == SPACE:
                end = text.find(SPACE, end + 1)
            end = end if end > 0 else len(text)
            yield self._word.findall(text, at, end)
            at = end

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of a text with the byte of ``text`` at which each piece begins and the one before which it ends.

        Of the byte pieces that spell one character, the last has the character's span and the others are
        empty.  A null text has no pieces.
        """
        normal, source = self.normalize(text or "")
        ids = []
        for words in self._stretches(normal.decode()):
            new = list(set(words).difference(self._known))
            if len(self._known) + len(new) > KNOWN_WORDS:
                new = list(set(words))
            if new:
                self._learn(new)
            ids.append(b"".join(map(self._known.__getitem__, words)))
        found = np.frombuffer(b"".join(ids), np.int32)
        ends = np.cumsum(self._lengths(found, normal))
        begins = np.concatenate([[0], ends[:-1]]).astype(np.int64) if len(ends) else ends
        spelled = self._byte[found] if len(found) else np.zeros(0, bool)
        if spelled.any():
            value = np.frombuffer(normal, np.uint8)[begins]
            inner = spelled & (value & 0xC0 == 0x80)
            begins = begins[np.maximum.accumulate(np.where(inner, 0, np.arange(len(found))))]
            ends = np.where(np.append(inner[1:], False), begins, ends)
        return found, source[begins], source[ends]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; byte pieces that spell no character become U+FFFD, one each."""
        shown = list(map(self._shown.__getitem__, ids.tolist()))
        if self._rules.add_dummy_prefix or self._rules.remove_extra_whitespaces:
            for at, i in enumerate(ids.tolist()):
                if self._control[i]:
                    continue
                led = not self._byte[i] and i != self._unknown and shown[at][:1] == b" "
                if led:
                    shown[at] = shown[at][1:]
                if shown[at] or not led or not self._rules.remove_extra_whitespaces:
                    break
        raw = b"".join(shown)
        try:
            return raw.decode()
        except UnicodeDecodeError:
            return raw.decode(errors="replace-each-byte")


codecs.register_error("replace-each-byte", lambda e: ("\N{REPLACEMENT CHARACTER}" * (e.end - e.start), e.end))

ENCODED = "ids array<int>, begins array<int>, ends array<int>"


def encode_text(text: Column, model: bytes) -> Column:
    """``text``'s pieces as a struct of arrays: ``ids``, and the byte of the text where each begins and ends.

    Null and empty texts have no pieces.
    """

    @F.arrow_udf(ENCODED)
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model)
        for batch in batches:
            rows = [encoder.encode(t.as_py()) for t in batch]
            starts = pa.array(np.concatenate([[0], np.cumsum([len(r[0]) for r in rows])]).astype(np.int32))
            columns = [np.concatenate([r[i] for r in rows]) if rows else [] for i in range(3)]
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(starts, pa.array(c, pa.int32())) for c in columns], ["ids", "begins", "ends"]
            )

    return encoded(text)


def decode_ids(ids: Column, model: bytes) -> Column:
    """The text of an array of ids; null for null."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model)
        for batch in batches:
            yield pa.array([None if i is None else encoder.decode(np.array(i, np.int32)) for i in batch.to_pylist()], pa.string())

    return decoded(ids)


def roundtrip_digests(text: Column, model: bytes) -> Column:
    """A struct of ``n_tokens``, ``ids_sha256`` (of the decimal ids, joined by commas), ``decoded_sha256`` and ``covered``.

    ``covered`` is the number of bytes of the text that lie within the span of a piece.  The ids stay in
    the task that makes them, which saves moving them for a digest.
    """

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string, covered long")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model)
        for batch in batches:
            rows = []
            for text in batch:
                ids, begins, ends = encoder.encode(text.as_py())
                named = hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()
                rows.append((len(ids), named, hashlib.sha256(encoder.decode(ids).encode()).hexdigest(), int((ends - begins).sum())))
            columns = zip(*rows, strict=True) if rows else ((), (), (), ())
            kinds = (pa.int64(), pa.string(), pa.string(), pa.int64())
            names = ["n_tokens", "ids_sha256", "decoded_sha256", "covered"]
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return digests(text)
