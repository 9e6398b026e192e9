"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round((v - EPOCH).total_seconds() * 1_000_000))
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def spark_rows(df):
    """Rows of a Spark result with timestamps as UTC epoch microseconds, independent of the session zone."""
    from pyspark.sql import functions as F

    sel = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    ts = {c for c, t in df.dtypes if t == "timestamp"}
    out = []
    for r in df.select(*sel).collect():
        out.append(tuple(("ts", v) if c in ts and v is not None else _value(v) for c, v in zip(df.columns, r)))
    return out


def duck_rows(relation):
    return [tuple(_value(v) for v in r) for r in relation.fetchall()]


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, expected):
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(sorted(got, key=repr), sorted(expected, key=repr)):
        assert _close(g, e), (g, e)


def duck_with_tables(folder: str, names=("places", "raw_feed", "observation_history", "provider_responses", "events", "nation")):
    import os

    import duckdb

    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for n in names:
        path = os.path.join(folder, f"{n}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{path}')")
    return con
