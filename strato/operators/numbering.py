"""Consecutive numbers for the rows of a table in a sorted order, without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strato.plans.workspace import shared_folder

PART_BITS = 33


def in_order(rows: DataFrame, order: list[str], place: str = "place") -> DataFrame:
    """``rows`` with their ``place`` (0, 1, 2, ...) in ascending order of the ``order`` columns, nulls first.

    Rows that are equal in them follow each other in any order.  The sorted rows are stored in the
    checkpoint folder, so a lost executor cannot give them other numbers.  ``rows`` is read twice: once to
    choose the ranges, so it should be stored or cheap.
    """
    shared_folder(rows.sparkSession)
    # Equal rows are told apart by where they come from, which lets a large group of them be split too.
    told = rows.withColumn("_row", F.monotonically_increasing_id())
    ranges = told.repartitionByRange(*order, "_row").sortWithinPartitions(*order, "_row").drop("_row")
    # The number holds the partition in its upper bits and the row's place within it in the lower ones.
    stored = ranges.withColumn("_n", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_n", PART_BITS)
    sizes = stored.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    # One row per partition.
    before = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_before"))
    placed = stored.withColumn("_part", part).join(F.broadcast(before), "_part")
    return placed.select(*rows.columns, (F.col("_before") + F.col("_n").bitwiseAND((1 << PART_BITS) - 1)).alias(place))
