"""The normalizer: edge cases on built messages, a brute-force comparison on whole tables, the plan."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from brute_force_normalizer import normalize
from strato.functions.fields import CLEAN_COLUMNS
from strato.operators.normalize import normalize_feed

UTC = dt.timezone.utc
BASE = b'{"location": {"name": "Test_Town", "lat": 10.5, "lon": -20.25}, "data": {"observationTime": 1704067200, "temperature": 4, "humidity": 80, "windGust": null}}'


def _rows(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_offset long, value binary")
    return {r.msg_offset: r for r in normalize_feed_keep(df).collect()}


def normalize_feed_keep(df):
    from strato.operators.normalize import normalize_messages

    return normalize_messages(df, ("msg_offset",))


def _data(**fields):
    import json

    d = {"observationTime": 1704067200, "temperature": 4.5, "humidity": 80}
    d.update(fields)
    return json.dumps({"location": {"name": "Test_Town", "lat": 10.5, "lon": -20.25}, "data": d}).encode()


def test_base_message(spark):
    out = _rows(spark, [BASE])
    r = out[0]
    assert r.city == "Test_Town" and r.latitude == 10.5 and r.longitude == -20.25
    assert r.temperature_c == 4.0 and r.humidity_pct == 80 and r.wind_gust_ms is None
    assert r.precip_mm == 0.0 and r.rain_acc_mm == 0.0
    assert r.event_time.astimezone(UTC) == dt.datetime(2024, 1, 1, tzinfo=UTC)


@pytest.mark.parametrize(
    "value",
    [None, b"", b"not json", b"{}", BASE[:-10], b"[" + BASE + b"]", b"null",
     _data(temperature=None), _data(temperature="4.5"), b'{"location": {"name": "T"}, "data": {"observationTime": 1, "Temperature": 3}}',
     _data(observationTime=1704067200.5), _data(observationTime=1704067200000), _data(observationTime=9223372036854775807),
     _data(observationTime=None), b'{"location": {"name": null}, "data": {"observationTime": 1, "temperature": 2}}'],
)
def test_dropped(spark, value):
    assert _rows(spark, [value]) == {}


def test_nan_temperature_dropped(spark):
    msg = b'{"location": {"name": "T"}, "data": {"observationTime": 1, "temperature": NaN}}'
    assert _rows(spark, [msg]) == {}


@pytest.mark.parametrize("temp", ["0", "-300", "Infinity"])
def test_kept_temperatures(spark, temp):
    msg = b'{"location": {"name": ""}, "data": {"observationTime": 0, "temperature": ' + temp.encode() + b"}}"
    r = _rows(spark, [msg])[0]
    assert r.city == "" and r.latitude is None
    assert r.temperature_c == float(temp)


@pytest.mark.parametrize("humidity", ["80.0", '"80"', "3000000000"])
def test_mistyped_int_nulls_only_that_field(spark, humidity):
    msg = BASE.replace(b'"humidity": 80', b'"humidity": ' + humidity.encode())
    r = _rows(spark, [msg])[0]
    assert r.humidity_pct is None and r.temperature_c == 4.0


def test_rain_fields_and_unknown_key(spark):
    msg = _data(precipitationIntensity=1.0, rainAccumulation=2.0, stationNote="x" * 1000)
    r = _rows(spark, [msg])[0]
    assert (r.precip_mm, r.rain_acc_mm) == (1.0, 2.0)


def test_negative_epoch_and_repeats(spark):
    out = _rows(spark, [_data(observationTime=-1), _data(observationTime=-1), BASE + b" trailing text"])
    assert len(out) == 3
    assert out[0].event_time.astimezone(UTC) == dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)


def test_event_time_independent_of_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        r = _rows(spark, [_data(observationTime=1730615400)])[0]
        epoch = spark.createDataFrame([(r.event_time,)], "t timestamp").select(F.unix_seconds("t")).first()[0]
        assert epoch == 1730615400
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_invalid_utf8_replaced(spark):
    msg = b'{"location": {"name": "A\xff\xfeB"}, "data": {"observationTime": 1, "temperature": 2}}'
    assert _rows(spark, [msg])[0].city == "A��B"


def test_repeated_data_key_last_wins(spark):
    msg = b'{"location": {"name": "T"}, "data": {"observationTime": 1, "temperature": 2}, "data": {"observationTime": 5, "temperature": 3}}'
    r = _rows(spark, [msg])[0]
    assert r.temperature_c == 3.0


def _key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_brute_force_on_whole_table(spark, data_dir, folder):
    import pyarrow.parquet as pq

    path = os.path.join(data_dir, folder, "raw_feed.parquet")
    cols = [F.col(c) for c in CLEAN_COLUMNS[:16]] + [F.unix_seconds("event_time").alias("event_time")]
    got = [_key(r) for r in normalize_feed(spark.read.parquet(path)).select(*cols).collect()]
    expected = []
    for v in pq.read_table(path, columns=["value"]).column("value").to_pylist():
        row = normalize(v)
        if row is not None:
            expected.append(_key(row[:-1] + (int(row[-1].timestamp()),)))
    assert len(got) == len(expected)
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_plan_parses_once_without_exchange_or_python(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "raw_feed.parquet"))
    plan = normalize_feed(raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 2
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_the_payload(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "raw_feed.parquet"))
    plan = normalize_feed(raw)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:binary>" in plan


def test_broker_range_is_pushed_to_the_scan(spark, sf001):
    import datetime as dt

    raw = spark.read.parquet(os.path.join(sf001, "raw_feed.parquet"))
    start = dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc)
    df = normalize_feed(raw.filter(F.col("msg_time") >= F.lit(start)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(msg_time" in plan
