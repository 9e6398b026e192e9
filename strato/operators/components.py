"""Connected components of links too many for one machine.

Alternating stars: a large-star step links each node's larger neighbours to its smallest
one, a small-star step links the smaller ones.  Each step keeps the components
and shortens paths, so the number of rounds grows with the logarithm of the
longest chain, and rounds go on until nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strato.plans.workspace import shared_folder


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.filter(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").filter(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: ``node`` and ``component``, its smallest node.

    ``links`` has two columns of one sortable type, in any direction; repeated links,
    links of a node to itself and rows with a null are allowed and add nothing.
    """
    shared_folder(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter(a.isNotNull() & b.isNotNull() & (a != b))
    links = links.distinct().checkpoint()
    before = None
    while True:
        seen = tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(xxhash64(b, a) % 1000003)")).first())
        if seen == before or not seen[0]:
            break
        before = seen
        links = _small_star(_large_star(links).distinct()).distinct().checkpoint()
    # Every node now links to the smallest of its component.
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
