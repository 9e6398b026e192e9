"""Bounded samples of labelled documents for fitting classifiers on the driver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: crc32 of its id as text, modulo ``folds``; the same on every run."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def document_labels(labels: DataFrame, label: str) -> DataFrame:
    """``_id`` and ``label`` (0 or 1) of each labelled document; one labelled both ways takes the more frequent label, 1 on a tie."""
    return (
        labels.select(F.col("doc_id").alias("_id"), F.col(label).alias("_y"))
        .dropna()
        .groupBy("_id")
        .agg((F.avg("_y") >= 0.5).cast("int").alias("label"))
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` documents of each class: ``text`` and ``label`` (0 or 1), one row per document.

    Rows without an id, a label or a text are left out, and a document labelled both ways
    takes the more frequent label, 1 on a tie.  The choice follows a hash of the id,
    so it is the same on every run and does not depend on how rows are stored.
    """
    known = document_labels(labels, label)
    picked = [
        known.filter(F.col("label") == y).orderBy(F.xxhash64("_id"), "_id").limit(per_class) for y in (0, 1)
    ]
    # At most 2 * per_class ids: small enough to send to every task.
    chosen = F.broadcast(picked[0].unionByName(picked[1]))
    texts = docs.select(F.col("doc_id").alias("_id"), "text").dropna()
    return texts.join(chosen, "_id").dropDuplicates(["_id"]).select("text", "label")
