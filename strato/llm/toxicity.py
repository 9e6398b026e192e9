"""Toxicity from two Kneser-Ney word models, one of toxic and one of ordinary text.

A word's Kneser-Ney count is the number of different contexts it stands in; here
a context is a labelled document.  Each class discounts these counts and backs off
to shared counts: in how many documents of the whole corpus the word stands.  Rare expressions
thus have the same odds in both classes.  A text's evidence is the difference
of its log-likelihoods per word, each taken relative to the shared counts: words that both
classes know only from there, whatever their language or subject, weigh nothing.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strato.llm.labelled import document_labels, labelled_sample
from strato.llm.words import words
from strato.plans.joins import sized_join
from strato.plans.workspace import shared_folder

PER_CLASS = 3_000
#: Discounts to choose from, in standard deviations above what the shared counts explain.
DISCOUNTS = (3.0, 4.0, 5.0, 6.0, 8.0)
#: Different words that a task counts before it passes them on.
WORDS_HELD = 300_000


@dataclass
class ToxicityModel:
    """``odds`` holds the log-likelihood difference of words that differ between the classes."""

    odds: dict[bytes, float]
    slope: float = 1.0
    offset: float = 0.0

    def evidence(self, text: str | None) -> float:
        get = self.odds.get
        return _evidence([get(w, 0.0) for w in words(text)])

    def score(self, text: str | None) -> float:
        """From 0 to 1, higher for toxic texts; 0.5 divides them."""
        x = self.slope * self.evidence(text) + self.offset
        return 1 / (1 + math.exp(-min(max(x, -500), 500)))


@dataclass
class WordCounts:
    """In how many documents words stand: ``shared`` of all, ``classes`` of the ordinary (0) and the toxic (1) ones.

    The totals are sums over every word of the corpus, also those not listed in ``words``.
    """

    words: list[bytes]
    shared: np.ndarray
    classes: np.ndarray
    shared_total: int
    class_totals: np.ndarray


def _evidence(odds: list[float]) -> float:
    """Mean over a text's words; the root brings dense and sparse insults closer."""
    x = math.fsum(odds) / max(len(odds), 1)
    return math.copysign(math.sqrt(abs(x)), x)


def _log_odds(counts: WordCounts, discount: float) -> tuple[np.ndarray, np.ndarray]:
    """Each word's difference of discounted, backed-off log chances relative to the shared counts.

    The second result has a row for each class: the same for a document of that class that was not counted.
    """
    shared, totals = counts.shared / counts.shared_total, counts.class_totals[:, None]
    expected = totals * shared

    def kept(n: np.ndarray) -> np.ndarray:
        return np.maximum(n - expected - discount * np.sqrt(expected + 1), 0) / totals

    spare = 1 - kept(counts.classes).sum(1, keepdims=True)
    ordinary, toxic = np.log1p(kept(counts.classes) / (spare * shared))
    ordinary_less, toxic_less = np.log1p(kept(counts.classes - 1) / (spare * shared))
    return toxic - ordinary, np.stack([toxic - ordinary_less, toxic_less - ordinary])


def fit_toxicity(texts: list[str], toxic: list[bool], counts: WordCounts, rate: float) -> ToxicityModel:
    """Choose the discount and fit the line that turns evidence into a score, on texts that are among the counted ones.

    ``rate`` is the share of toxic documents.  Each text's evidence comes from counts without that text.
    """
    y = np.array(toxic, bool)
    if y.all() or not y.any():
        return ToxicityModel({}, 0.0, -5.0)
    index = {w: i for i, w in enumerate(counts.words)}
    ids = [[index.get(w, -1) for w in words(t)] for t in texts]
    best: tuple[float, float, tuple[float, float]] | None = None
    for discount in DISCOUNTS:
        # The last place is for words that are not listed.
        unseen = [[*row, 0.0] for row in _log_odds(counts, discount)[1].tolist()]
        evidence = np.array([_evidence([unseen[k][i] for i in t]) for t, k in zip(ids, y.astype(int).tolist(), strict=True)])
        line, loss = _line(evidence, y, rate)
        if best is None or loss < best[0]:
            best = loss, discount, line
    _, discount, line = best
    odds = _log_odds(counts, discount)[0].tolist()
    return ToxicityModel({w: x for w, x in zip(counts.words, odds, strict=True) if x}, *line)


def _line(x: np.ndarray, y: np.ndarray, rate: float) -> tuple[tuple[float, float], float]:
    """Logistic regression of one variable on ``toxic`` share ``rate``: (slope, offset) and the mean loss."""
    scale = x.std() + 1e-9
    z, w = np.stack([x / scale, np.ones(len(x))], 1), np.where(y, rate / y.sum(), (1 - rate) / (~y).sum())
    b = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ b, -30, 30)))
        slope = z.T @ (w * (p - y)) + 1e-3 * b
        b = b - np.linalg.solve((z * (w * p * (1 - p))[:, None]).T @ z + 1e-3 * np.eye(2), slope)
    loss = float((w * np.logaddexp(0, np.where(y, -1, 1) * (z @ b))).sum())
    return (max(float(b[0] / scale), 0.0), float(b[1])), loss


def count_words(docs: DataFrame, labels: DataFrame) -> WordCounts:
    """Count every word of all whole texts, and by class those of all labelled documents.

    Only words that some class has more often than the shared counts explain come back.
    """
    shared_folder(docs.sparkSession)
    known = document_labels(labels, "toxic").withColumnRenamed("_id", "doc_id")
    texts = sized_join(docs.select("doc_id", "text"), known, ["doc_id"], "left").select("text", "label")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter[bytes], ...] = (Counter(), Counter(), Counter())

        def counted() -> pa.RecordBatch:
            columns = [pa.array([c[w] for w in seen[2]], pa.int64()) for c in seen]
            return pa.RecordBatch.from_arrays([pa.array(seen[2], pa.binary()), *columns], ["word", "ordinary", "toxic", "n"])

        for batch in batches:
            for text, label in zip(*batch.columns, strict=True):
                own = set(words(text.as_py()))
                seen[2].update(own)
                if label.is_valid:
                    seen[label.as_py()].update(own)
                if len(seen[2]) >= WORDS_HELD:
                    yield counted()
                    for c in seen:
                        c.clear()
        yield counted()

    names = ("ordinary", "toxic", "n")
    rows = texts.mapInArrow(count, "word binary, ordinary long, toxic long, n long")
    each = rows.groupBy("word").agg(*[F.sum(c).alias(c) for c in names]).checkpoint()
    totals = [x or 0 for x in each.agg(*[F.sum(c) for c in names]).first()]

    def stands_out(c: str, total: int) -> Column:
        expected = F.col("n") * (total / max(totals[2], 1))
        return F.col(c) > expected + min(DISCOUNTS) * F.sqrt(expected + 1)

    found = each.filter(stands_out("ordinary", totals[0]) | stands_out("toxic", totals[1])).orderBy("word").collect()
    return WordCounts(
        [bytes(r["word"]) for r in found],
        np.array([r["n"] for r in found], float),
        np.array([[r[c] for r in found] for c in names[:2]], float),
        totals[2],
        np.array(totals[:2], float),
    )


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic): words from all labelled documents, the shared counts from every document.

    At most ``per_class`` documents of each class serve to choose the discount and to fit the score's line.
    Without both classes all scores are low.
    """
    rows = labelled_sample(docs, labels, "toxic", per_class).collect()
    rate = labels.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
    return fit_toxicity([r["text"] for r in rows], [r["label"] == 1 for r in rows], count_words(docs, labels), rate)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """A DOUBLE from 0 to 1, higher for toxic texts; null and empty texts carry no evidence."""

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([model.score(t.as_py()) for t in batch], pa.float64())

    return scores(text)
