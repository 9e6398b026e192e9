"""Document quality from preference pairs.

A Bradley-Terry model gives each document a score linear in its text
features; the chance that one document is preferred to another is the logistic
function of their score difference.  The weights come from all pairs of labelled
documents, one good and one poor.  The threshold is a quantile of all labelled scores.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strato.llm.labelled import document_labels
from strato.operators.numbering import in_order
from strato.plans.joins import sized_join
from strato.plans.workspace import shared_folder

#: Documents whose scores lie in one step of this width count as equal when pairs are weighed.
STEP = 1 / 16
#: The score from which a document counts as good.
GOOD = 0.7

LETTERS = bytes(range(65, 91)) + bytes(range(97, 123))
CAPITALS = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
MARKS = b" \t\n\r\x0b\x0c.,;:'\"()-?!"
SYMBOLS = bytes(c for c in range(33, 127) if c not in LETTERS + DIGITS + MARKS)


def features(text: str | None) -> list[float]:
    """What a text looks like, whatever its language; all of the text counts."""
    raw = (text or "").encode()
    words = raw.split()
    n, size = max(len(words), 1), max(len(raw), 1)
    rest = len(raw.translate(None, CAPITALS))
    capitals = (len(raw) - rest) / size
    symbols = (len(raw) - len(raw.translate(None, SYMBOLS))) / size
    exclaimed = raw.count(b"!") / n
    repeated = sum(a == b for a, b in zip(words, words[1:])) / n
    counts = Counter(words)
    top = max(counts.values(), default=0) / n
    # Of long texts a smaller share of words is new; the exponent takes that out.
    variety = len(counts) / n**0.9
    long = sum(len(w) > 40 for w in counts) / n
    shares = (capitals, symbols, exclaimed, repeated, top, long)
    return [
        *(math.sqrt(x) for x in shares),
        *(float(x > least) for x, least in ((capitals, 0.1), (symbols, 0.01), (exclaimed, 0.05), (repeated, 0.05))),
        variety,
        math.log1p(len(words)) / 10,
        1 / (1 + len(words)),
    ]


@dataclass
class PairwiseRanking:
    """Weights over standardised features, and the threshold score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0

    def rank(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.scale @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; the threshold lies at ``GOOD``."""
        shifted = np.clip(self.rank(x) - self.threshold, -30, 30) + math.log(GOOD / (1 - GOOD))
        return 1 / (1 + np.exp(-shifted))


def _sums(rows: DataFrame, model: PairwiseRanking) -> list[tuple[np.ndarray, np.ndarray]]:
    """For poor and for good documents, the steps of the scores that occur and the sums over the documents of each.

    With z for a document's standardised features and a leading 1, the sums are those of z zᵀ.
    """
    k = len(model.weights) + 1
    upper = np.triu_indices(k)
    names = [f"s{i}" for i in range(len(upper[0]))]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, k - 1)
            z = np.hstack([np.ones((len(x), 1)), (x - model.mean) / model.scale])
            at = np.stack([batch.column("label").to_numpy(), np.floor(np.clip(model.rank(x), -60, 60) / STEP)], 1).astype(int)
            for key in np.unique(at, axis=0):
                own = z[(at == key).all(1)]
                found[tuple(key.tolist())] = found.get(tuple(key.tolist()), 0) + (own.T @ own)[upper]
        table = np.array([[*key, *values] for key, values in found.items()]).reshape(-1, len(names) + 2)
        yield pa.RecordBatch.from_arrays([*(pa.array(c.astype(int)) for c in table.T[:2]), *map(pa.array, table.T[2:])], ["label", "step", *names])

    schema = ", ".join(["label long", "step long", *(f"{n} double" for n in names)])
    table = np.array(rows.mapInArrow(sums, schema).groupBy("label", "step").agg(*[F.sum(n) for n in names]).collect(), float)
    table = table.reshape(-1, len(names) + 2)
    full = np.zeros((len(table), k, k))
    full[:, upper[0], upper[1]] = full[:, upper[1], upper[0]] = table[:, 2:]
    return [(table[table[:, 0] == label, 1] * STEP, full[table[:, 0] == label]) for label in (0, 1)]


def fit_ranking(rows: DataFrame, ridge: float = 1e-3) -> PairwiseRanking:
    """Logistic loss on the feature differences of all pairs of a good and a poor document, minimised by Newton steps.

    ``rows`` has the features ``x`` and the ``label`` of each document, and is read once for each step.  The threshold
    rejects as many documents as are poor.
    """
    k = len(features(""))
    model = PairwiseRanking(np.zeros(k), np.ones(k), np.zeros(k))
    (_, poor), (_, good) = _sums(rows, model)
    total = poor.sum(0) + good.sum(0)
    n_poor, n_good = (int(c[:, 0, 0].sum()) for c in (poor, good))
    if not n_poor or not n_good:
        model.threshold = 1.0 if n_poor else 0.0
        return model
    model.mean = total[0, 1:] / total[0, 0]
    spread = np.diag(total)[1:] / total[0, 0] - model.mean**2
    model.scale = np.sqrt(np.where(spread > 1e-12, spread, 1.0))
    for _ in range(30):
        (low, poor), (high, good) = _sums(rows, model)
        # Every step of good scores against every step of poor ones, weighed by their documents.
        p = 1 / (1 + np.exp(-np.clip(high[:, None] - low, -30, 30)))
        (n, x), (m, y) = ((c[:, 0, 0], c[:, 0, 1:]) for c in (good, poor))
        pairs, q = n_good * n_poor, p * (1 - p)
        slope = (m @ (1 - p).T @ -x + n @ (1 - p) @ y) / pairs + ridge * model.weights
        across = x.T @ q @ y
        within = np.tensordot(q @ m, good[:, 1:, 1:], 1) + np.tensordot(n @ q, poor[:, 1:, 1:], 1)
        step = np.linalg.solve((within - across - across.T) / pairs + ridge * np.eye(k), slope)
        model.weights = model.weights - step
        if np.abs(step).max() < 1e-3:
            break
    around = in_order(rows.select(_ranks(F.col("x"), model).alias("rank")), ["rank"]).filter(F.col("place").isin(n_poor - 1, n_poor))
    model.threshold = float(around.agg(F.avg("rank")).first()[0])
    return model


def _ranks(x: Column, model: PairwiseRanking) -> Column:
    @F.arrow_udf("double")
    def ranks(x: pa.Array) -> pa.Array:
        return pa.array(model.rank(x.flatten().to_numpy().reshape(len(x), -1)) if len(x) else [], pa.float64())

    return ranks(x)


def train_quality(docs: DataFrame, labels: DataFrame) -> PairwiseRanking:
    """Learn from ``labels`` (doc_id, quality), of every labelled document with a text.

    As many documents are rejected as are poor.  Where all labels
    are of one class, every document counts to it; without labels all get the threshold score.
    """
    shared_folder(docs.sparkSession)
    texts = docs.select(F.col("doc_id").alias("_id"), "text").dropna()
    known = sized_join(texts, document_labels(labels, "quality"), ["_id"]).select("_id", "label", text_features(F.col("text")).alias("x"))
    return fit_ranking(known.groupBy("_id", "label").agg(F.min("x").alias("x")).select("x", "label").checkpoint())


def text_features(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([features(t.as_py()) for t in batch], pa.list_(pa.float64()))

    return rows(text)


def quality_score(text: Column, model: PairwiseRanking) -> Column:
    """A DOUBLE from 0 to 1, higher for better texts; null and empty texts are scored like any other."""

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = np.array([features(t.as_py()) for t in batch]).reshape(len(batch), -1)
            yield pa.array(model.score(x) if len(x) else [], pa.float64())

    return scores(text)
