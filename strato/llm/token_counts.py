"""Token counts of whole texts without building their id lists.

SentencePiece never merges across the start of a word or across a character
that no piece contains, so a text's token count is the sum over its pre-tokens.
Each task counts the pieces of a distinct pre-token once, keeps them in a bounded
table, and joins that table to each document's pre-token frequencies.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
KNOWN_PRETOKENS = 700_000


class PieceCounter:
    """Counts the tokens of whole texts for one SentencePiece model."""

    def __init__(self, model: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        if any(SPACE in p.lstrip(SPACE) for p in pieces) or any("\n" in p for p in pieces):
            raise ValueError("the model joins words or lines into one piece, so pre-tokens cannot be counted alone")
        self._pieces: dict[str, int] = {}

    def _learn(self, unknown: list[str]) -> None:
        """Count the pieces of each new pre-token; those inside a line start with a space."""
        if len(self._pieces) + len(unknown) > KNOWN_PRETOKENS:
            self._pieces.clear()
        # The library puts a space before every text: it stands for the pre-token's own
        # space, or comes before a line break and is counted off with it.
        texts = [p[1:] if p[:1] == " " else "\n" + p for p in unknown]
        for p, ids in zip(unknown, self._model.encode(texts, num_threads=1), strict=True):
            if p == " ":
                self._pieces[p] = 1
            else:
                self._pieces[p] = len(ids) - (0 if p[:1] == " " else 2)

    def count(self, text: str | None) -> int:
        """Tokens of ``text``, without begin or end tokens; none for a null or empty text."""
        if not text:
            return 0
        lines = text.replace(SPACE, " ").split("\n")
        lines[0] = " " + lines[0]
        pretokens: list[str] = []
        for line in lines:
            words = line.split(" ")
            first = words[0]
            if "" in words[1:]:
                # A run of spaces belongs to the word after it, or stands alone at the end.
                pretokens += _with_space_runs(words)
            else:
                if first:
                    pretokens.append(first)
                pretokens += [" " + w for w in words[1:]]
        frequencies = Counter(pretokens)
        known = self._pieces
        unknown = [p for p in frequencies if p not in known]
        if unknown:
            if len(known) + len(unknown) > KNOWN_PRETOKENS:
                unknown = list(frequencies)
            self._learn(unknown)
        return len(lines) - 1 + sum(known[p] * n for p, n in frequencies.items())


def _with_space_runs(words: list[str]) -> list[str]:
    out, run = [words[0]] if words[0] else [], ""
    for w in words[1:]:
        run += " "
        if w:
            out.append(run + w)
            run = ""
    return out + [run] * bool(run)


def token_count(text: Column, model: bytes) -> Column:
    """``text``'s number of tokens as a BIGINT column; 0 for null and empty texts.

    ``model`` is the content of a SentencePiece model file.
    """

    @F.arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(model)
        for batch in batches:
            yield pa.array([counter.count(t.as_py()) for t in batch], pa.int64())

    return counts(text)
