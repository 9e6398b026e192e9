"""Merge and conflict rules on small built rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from strato.functions.fields import CLEAN_SCHEMA
from strato.operators import history

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 1, 12, 0, tzinfo=UTC)


def _row(city, t, temp, humidity=None, ingested=T0, precip=0.0):
    return (city, 1.0, 2.0, temp, None, None, None, humidity, None, None, None, None, precip, precip, None, None, t, ingested)


def _feed(spark, rows):
    extra = [T.StructField("msg_partition", T.IntegerType()), T.StructField("msg_offset", T.LongType()), T.StructField("msg_time", T.TimestampType())]
    schema = T.StructType(CLEAN_SCHEMA.fields + extra)
    return spark.createDataFrame(rows, schema)


def test_conflicts_name_each_differing_field(spark):
    hist = spark.createDataFrame([_row("A", T0, 5.0, 80), _row("A", T0, 5.0, 80), _row("B", T0, 1.0)], CLEAN_SCHEMA)
    feed = _feed(spark, [
        _row("A", T0, 6.0, None) + (0, 1, T0),
        _row("A", T0, 5.0, 80) + (0, 2, T0),
        _row("B", T0, float("nan")) + (0, 3, T0),
        _row("C", T0, 1.0) + (0, 4, T0),
    ])
    out = sorted(tuple(r) for r in history.history_conflicts(hist, feed).select("city", "field", "history_value", "feed_value").collect())
    assert out == [
        ("A", "humidity_pct", "80", None),
        ("A", "temperature_c", "5.0", "6.0"),
        ("B", "temperature_c", "1.0", "NaN"),
    ]


def test_merge_order_and_latest_ties(spark):
    t1 = T0 + dt.timedelta(hours=1)
    hist = spark.createDataFrame([
        _row("A", T0, 1.0, ingested=T0),
        _row("A", T0, 2.0, ingested=T0 + dt.timedelta(minutes=5)),
        _row("A", t1, 3.0, ingested=T0),
    ], CLEAN_SCHEMA)
    feed = _feed(spark, [
        _row("A", T0, 9.0) + (1, 5, T0 - dt.timedelta(days=1)),
        _row("A", T0, 8.0) + (0, 9, T0 - dt.timedelta(days=1)),
        _row("A", t1 - dt.timedelta(hours=5), 7.0) + (0, 10, T0 + dt.timedelta(days=2)),
    ])
    merged = {r.event_time: r.temperature_c for r in history.merge_feed_into_history(hist, feed).collect()}
    assert merged[T0.replace(tzinfo=None)] == 9.0 or merged[T0] == 9.0
    latest = history.latest_per_city(history.merge_candidates(hist, feed)).collect()
    assert len(latest) == 1 and latest[0].temperature_c == 3.0


def test_dedupe_treats_nan_and_null_as_equal(spark):
    rows = [_row("A", T0, float("nan")) + (0, 1, T0), _row("A", T0, float("nan")) + (0, 2, T0), _row("A", T0, 1.0) + (0, 3, T0)]
    feed = _feed(spark, rows).drop("msg_partition", "msg_offset", "msg_time")
    assert history.dedupe_observations(feed).count() == 2
    assert history.dedupe_observations(feed.withColumn("ingestion_time", F.current_timestamp())).count() == 2
