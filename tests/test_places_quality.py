"""Places, feed-quality reports, sweeps, codecs and approximate answers against brute force."""

from __future__ import annotations

import collections
import hashlib
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brute_force_normalizer import  decode_object, normalize, typed
from strato.functions.codecs import decode_clean, encode_clean
from strato.functions.fields import CLEAN_COLUMNS, CLEAN_SCHEMA
from strato.operators import approx, places
from strato.plans import jobs

FOLDERS = ["sf0.01", "odd"]


def _table(data_dir, folder, name, cols=None):
    return pq.read_table(os.path.join(data_dir, folder, f"{name}.parquet"), columns=cols).to_pylist()


@pytest.mark.parametrize("folder", FOLDERS)
def test_location_validation(spark, data_dir, folder):
    rows = _table(data_dir, folder, "places")
    counts = collections.Counter((r["name"], r["lat"], r["lon"]) for r in rows if None not in (r["name"], r["lat"], r["lon"]))
    expected = set()
    for r in rows:
        n, lat, lon = r["name"], r["lat"], r["lon"]
        rules = []
        if n is None:
            rules.append("null_name")
        else:
            if re.fullmatch(r"[ \t\n\x0b\f\r]*", n):
                rules.append("blank_name")
            if re.search(r"^[ \t\n\x0b\f\r]|[ \t\n\x0b\f\r]$", n):
                rules.append("padded_name")
        if lat is None or lon is None:
            rules.append("null_coordinate")
        if lat is not None and abs(lat) > 90:
            rules.append("latitude_range")
        if lon is not None and abs(lon) > 180:
            rules.append("longitude_range")
        if None not in (n, lat, lon) and counts[(n, lat, lon)] >= 2:
            rules.append("repeated_location")
        expected |= {(r["place_id"], rule) for rule in rules}
    df = spark.read.parquet(os.path.join(data_dir, folder, "places.parquet"))
    got = {(r.place_id, rule) for r in places.location_table_validation(df).collect() for rule in r.rules}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_identity_resolution(spark, data_dir, folder):
    rows = _table(data_dir, folder, "places")
    parent = {r["place_id"]: r["place_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for r in rows:
        keys = []
        if r["name"] is not None:
            keys.append("n:" + re.sub(r"[ _]+", "_", re.sub(r"^\s+|\s+$", "", r["name"]).lower()))
        lat, lon = r["lat"], r["lon"]
        if lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180:
            from decimal import ROUND_HALF_UP, Decimal

            q = Decimal("0.001")
            keys.append(f"c:{Decimal(repr(lat)).quantize(q, ROUND_HALF_UP)},{Decimal(repr(lon)).quantize(q, ROUND_HALF_UP)}")
        for k in keys:
            if k in first:
                union(first[k], r["place_id"])
            else:
                first[k] = r["place_id"]
    groups = collections.Counter(find(p) for p in parent)
    expected = {(p, find(p), groups[find(p)]) for p in parent}
    df = spark.read.parquet(os.path.join(data_dir, folder, "places.parquet"))
    got = {tuple(r) for r in places.place_identity_resolution(df).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_enrich_and_unknown_cities(spark, data_dir, folder):
    place_rows = _table(data_dir, folder, "places")
    feed = [normalize(v) for v in (r["value"] for r in _table(data_dir, folder, "raw_feed", ["value"]))]
    feed = [f for f in feed if f is not None]
    index = collections.defaultdict(list)
    for p in place_rows:
        if None not in (p["name"], p["lat"], p["lon"]):
            index[(p["name"], p["lat"], p["lon"])].append(p["place_id"])
    expected = sorted(((f[0], f[1], f[2], min(index[(f[0], f[1], f[2])]) if index.get((f[0], f[1], f[2])) else None,
                        len(index.get((f[0], f[1], f[2]), []))) for f in feed), key=repr)
    pdf = spark.read.parquet(os.path.join(data_dir, folder, "places.parquet"))
    clean = jobs.clean_feed(spark, os.path.join(data_dir, folder))
    got = sorted((tuple(r) for r in places.enrich_with_place_id(clean, pdf).select("city", "latitude", "longitude", "place_id", "matches").collect()), key=repr)
    assert got == expected
    names = {p["name"] for p in place_rows if p["name"] is not None}
    folded = {n.strip().lower() for n in names}
    counts = collections.Counter(f[0] for f in feed)
    expected_unknown = {(c, n, c.strip().lower() in folded) for c, n in counts.items() if c not in names}
    got_unknown = {tuple(r) for r in places.unknown_city_report(clean, pdf).collect()}
    assert got_unknown == expected_unknown


def test_codec_round_trip_on_history(spark, sf01):
    hist = spark.read.parquet(os.path.join(sf01, "observation_history.parquet"))
    back = decode_clean(encode_clean(hist))

    def rows(df, truncate):
        sel = []
        for c, t in df.select(*CLEAN_COLUMNS).dtypes:
            sel.append((F.floor(F.unix_micros(c) / 1000) if truncate else F.unix_micros(c)).alias(c) if t == "timestamp" else F.col(c))
        return sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.select(*sel).collect()), key=repr)

    assert rows(back, False) == [tuple(v if not isinstance(v, int) or i < 16 else v * 1000 for i, v in enumerate(r)) for r in rows(hist, True)]


def test_encoded_messages_omit_nulls(spark, sf01):
    hist = spark.read.parquet(os.path.join(sf01, "observation_history.parquet"))
    for r in encode_clean(hist).limit(200).collect():
        doc = json.loads(r.value)
        assert all(v is not None for v in doc.values())
        assert list(doc) == [c for c in CLEAN_COLUMNS if c in doc]
        assert doc["event_time"].endswith("Z")


doubles = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64))
ints = st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=20)), doubles, ints), min_size=1, max_size=20))
def test_clean_encoding_inverts(spark, values):
    import datetime as dt

    t = dt.datetime(2025, 3, 1, 12, 0, 0, 123000, tzinfo=dt.timezone.utc)
    rows = [(c, d, d, d, d, d, d, i, i, d, i, d, d, d, i, i, t, t) for c, d, i in values]
    df = spark.createDataFrame(rows, CLEAN_SCHEMA)
    back = decode_clean(encode_clean(df))

    def norm(df):
        return sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()), key=repr)

    assert norm(back) == norm(df)


def test_approx_within_bounds(spark, sf01):
    clean = jobs.clean_feed(spark, sf01).checkpoint()
    exact = {r[0]: r[1] for r in clean.groupBy(F.to_date(F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 86400) * 86400)).alias("d")).agg(F.countDistinct("city")).collect()}
    for r in approx.approx_distinct_cities_per_day(clean).collect():
        assert abs(r.cities - exact[r.day]) <= 0.08 * exact[r.day]
    finite = clean.filter(~F.isnan("temperature_c") & (F.abs("temperature_c") != float("inf")))
    by_city = collections.defaultdict(list)
    for c, t in finite.select("city", "temperature_c").collect():
        by_city[c].append(t)
    for r in approx.approx_temperature_quantiles(clean).collect():
        xs = sorted(by_city[r.city])
        n = len(xs)
        assert r.observations == n
        for q, v in ((0.1, r.p10_c), (0.5, r.p50_c), (0.9, r.p90_c)):
            ranks = [i for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(i - q * n) for i in ranks) <= max(1, 0.01 * n) + 1


names = st.one_of(st.none(), st.text(max_size=30))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(names, doubles, st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)), ints), min_size=1, max_size=20))
def test_raw_envelope_parse_inverts_encoding(spark, values):
    from strato.functions.codecs import encode_raw, envelope_struct
    from strato.functions.fields import ENVELOPE_FIELDS, ENVELOPE_SCHEMA, FLAT_ENVELOPE_COLUMNS
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(f.flat, f.dtype) for f in ENVELOPE_FIELDS])
    rows = []
    for name, d, epoch, i in values:
        row = []
        for f in ENVELOPE_FIELDS:
            kind = f.dtype.simpleString()
            row.append(name if kind == "string" else epoch if kind == "bigint" else i if kind == "int" else d)
        rows.append(tuple(row))
    df = spark.createDataFrame(rows, schema)
    parsed = df.select(F.from_json(encode_raw(envelope_struct()).cast("string"), ENVELOPE_SCHEMA).alias("e"))
    back = parsed.select(*[F.col("e")[f.section][f.key].alias(f.flat) for f in ENVELOPE_FIELDS])

    def norm(frame):
        return sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in frame.select(*FLAT_ENVELOPE_COLUMNS).collect()), key=repr)

    assert norm(back) == norm(df)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("k", [3, 20])
def test_top_cities_bounds(spark, data_dir, folder, k):
    counts = collections.Counter()
    for r in _table(data_dir, folder, "raw_feed", ["value"]):
        obj = decode_object(r["value"])
        loc = obj.get("location") if obj else None
        name = typed(loc.get("name"), "str") if isinstance(loc, dict) else None
        if name is not None:
            counts[name] += 1
    n = sum(counts.values())
    got = {r.city: r.messages_est for r in approx.approx_top_cities(spark.read.parquet(os.path.join(data_dir, folder, "raw_feed.parquet")), k).collect()}
    assert len(got) <= k
    for city, c in counts.items():
        if c * k > n:
            assert city in got
    for city, est in got.items():
        assert counts[city] <= est <= counts[city] + 0.001 * n
        assert counts[city] * 2 * k > n
