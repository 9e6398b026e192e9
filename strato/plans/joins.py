"""Joins whose small side is broadcast only after its size is checked.

A broadcast ships the whole small side to every executor, so it is safe only
for a side with a proven bound.  :func:`sized_join` measures the candidate side
(a cheap aggregate over an already reduced table) and broadcasts it when it
holds at most ``max_broadcast_rows`` rows and ``max_broadcast_bytes`` bytes; beyond that it leaves the plan to a
shuffle join, where adaptive execution splits skewed partitions.  Long texts or
arrays reach the limit in bytes before the one in rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_MAX_BROADCAST_BYTES = 256 << 20


def _row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row holds: 8 for a plain value, else the length of its text."""

    def size(f: T.StructField) -> Column:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            return F.coalesce(F.octet_length(f.name), F.lit(0)) + 8
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            return F.coalesce(F.octet_length(F.to_json(F.struct(f.name))), F.lit(0))
        return F.lit(8)

    return sum((size(f).cast("long") for f in df.schema.fields), F.lit(0).cast("long"))


def sized_join(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """``big.join(small, on, how)``, broadcasting ``small`` when its rows and bytes are within the limits."""
    rows, size = small.agg(F.count("*"), F.coalesce(F.sum(_row_bytes(small)), F.lit(0))).first()
    fits = rows <= max_broadcast_rows and size <= max_broadcast_bytes
    right = F.broadcast(small) if fits else small
    return big.join(right, list(on), how)
