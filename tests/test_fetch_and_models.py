"""Fetching with a stand-in transport (no network), and sanity of the models."""

from __future__ import annotations

import json
import math
import os
import time

from pyspark import cloudpickle
from pyspark.sql import functions as F

from strato.operators import models
from strato.plans import jobs
from strato.plans.sweep import fetch_and_publish_sweep
from strato.sources.fetch import FetchSettings, fetch_observations, location_table
from strato.operators.places import build_requests

SECRET = os.environ.get("STRATO_TEST_PROVIDER_KEY", "made-up-key-0123")  # made up for the tests; never stored


def _places(spark):
    rows = [(1, "Alpha", 10.0, 20.0), (2, "Beta", -5.5, 100.25), (3, None, 1.0, 2.0), (4, "Gamma", None, 3.0), (5, "Delta", 95.0, 0.0)]
    return spark.createDataFrame(rows, "place_id long, name string, lat double, lon double")


def _answer(url, params, timeout):
    # Made-up provider: answers from the coordinates; throttles one place, fails another.
    lat = float(params["lat"])
    if lat == -5.5:
        return 429, '{"cod": 429}'
    if lat == 1.0:
        raise ConnectionError(f"could not reach {url}?appid={params.get('appid')}")
    keyed = params.get("appid") == SECRET
    return 200, json.dumps({"dt": 1740787200, "main": {"temp": lat, "humidity": 50}, "wind": {"speed": 1.0, "deg": 90}, "keyed": keyed})


cloudpickle.register_pickle_by_value(__import__(__name__))


def test_requests_hold_no_key(spark):
    req = build_requests(_places(spark)).collect()
    assert req[0].params == {"lat": "10.0", "lon": "20.0", "units": "metric"}
    assert req[3].params["lat"] is None
    assert all("appid" not in r.params for r in req)


def test_fetch_records_errors_by_class_only(spark):
    settings = FetchSettings(url="https://provider.invalid/weather", rate_per_second=1000.0, key_variable=None)
    out = fetch_observations(build_requests(_places(spark)).repartition(2), settings, _answer).collect()
    by_id = {r.place_id: r for r in out}
    assert by_id[1].status == 200 and json.loads(by_id[1].body)["main"]["temp"] == 10.0
    assert by_id[2].status == 429
    assert by_id[3].status is None and by_id[3].error == "ConnectionError"


def test_missing_key_is_reported_not_called(spark):
    settings = FetchSettings(url="https://provider.invalid/weather", rate_per_second=1000.0, key_variable="STRATO_TEST_UNSET_KEY")
    out = fetch_observations(build_requests(_places(spark)).limit(1), settings, _answer).collect()
    assert out[0].error == "MissingAccessKey" and out[0].status is None


def test_pacing_holds_the_overall_rate(spark):
    rows = [(i, f"P{i}", float(i), float(i)) for i in range(12)]
    df = spark.createDataFrame(rows, "place_id long, name string, lat double, lon double")
    settings = FetchSettings(url="https://provider.invalid/weather", rate_per_second=20.0, key_variable=None)
    start = time.time()
    fetch_observations(build_requests(df).repartition(2), settings, _answer).collect()
    # 12 calls in 2 tasks at 20 calls/s overall: each task spaces its 6 calls 0.1 s apart.
    assert time.time() - start >= 0.5


def test_sweep_publishes_checked_envelopes(spark, scratch):
    settings = FetchSettings(url="https://provider.invalid/weather", rate_per_second=1000.0, key_variable="STRATO_TEST_PROVIDER_KEY")
    out = fetch_and_publish_sweep(spark, location_table(_places(spark)), settings, scratch, transport=_answer, partitions=2)
    stored = spark.read.parquet(os.path.join(scratch, "responses"))
    assert all(json.loads(r.body)["keyed"] for r in stored.filter("status = 200").collect())
    assert {r.place_id for r in out.collect()} == {1}
    rejected = spark.read.parquet(os.path.join(scratch, "rejected"))
    assert {r.place_id: r.reject_reason for r in rejected.collect()} == {2: "http_error", 3: "no_response"}
    for folder in ("responses", "rejected", "raw"):
        for root, _dirs, files in os.walk(os.path.join(scratch, folder)):
            for f in files:
                with open(os.path.join(root, f), "rb") as fh:
                    assert SECRET.encode() not in fh.read()


def test_region_clusters(spark, sf01):
    out = jobs.place_region_clusters(spark, sf01, k=5).collect()
    assert out and {r.region for r in out} <= set(range(5))
    assert all(-90 <= r.region_lat <= 90 and -180 <= r.region_lon <= 180 for r in out)


def test_forecast_is_plausible(spark, sf01):
    record = jobs.merged_record(spark, sf01, materialize=True)
    stats = {r.city: (r.lo, r.hi) for r in record.filter(~F.isnan("temperature_c") & (F.abs("temperature_c") != float("inf")))
             .groupBy("city").agg(F.min("temperature_c").alias("lo"), F.max("temperature_c").alias("hi")).collect()}
    out = models.next_hour_temperature_forecast(record).collect()
    assert len(out) == len(stats)
    for r in out:
        lo, hi = stats[r.city]
        assert math.isfinite(r.temperature_forecast_c)
        assert lo - 30 <= r.temperature_forecast_c <= hi + 30


def test_nowcast_probabilities(spark, sf01):
    out = jobs.rain_nowcast_classifier(spark, sf01).collect()
    assert out and all(0.0 <= r.rain_probability <= 1.0 for r in out)
    assert len({r.city for r in out}) == len(out)


def test_decimal_text(spark):
    from strato.operators.places import decimal_text

    vals = [40.7128, -74.006, 1e-05, 100.0, -0.5, None, 1e25]
    out = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "v double").select(decimal_text(F.col("v"))).collect()]
    assert out[:6] == ["40.7128", "-74.006", "0.00001", "100.0", "-0.5", None]
    assert float(out[6]) == 1e25


def test_forecast_matches_least_squares_with_rows_for_the_shrinkage(spark, sf01):
    import collections

    import numpy as np

    record = jobs.merged_record(spark, sf01, materialize=True)
    rows = record.select("city", F.unix_seconds("event_time").alias("s"), "temperature_c").collect()
    by_city = collections.defaultdict(list)
    for r in rows:
        if not (math.isnan(r.temperature_c) or math.isinf(r.temperature_c)):
            by_city[r.city].append((r.s, r.temperature_c))
    got = {r.city: r.temperature_forecast_c for r in models.next_hour_temperature_forecast(record).collect()}
    checked = 0
    for city, obs in by_city.items():
        last = max(s for s, _ in obs)

        def feats(s):
            h = (s % 86400) / 3600
            return [1.0, (s - last) / 3600, math.sin(2 * math.pi * h / 24), math.cos(2 * math.pi * h / 24)]

        x = np.array([feats(s) for s, _ in obs])
        y = np.array([t for _, t in obs])
        # One more row for each term, a month for the trend, in which the term has no effect on the mean.
        more = np.diag([1.0, 30 * 24.0, 1.0, 1.0])
        beta = np.linalg.lstsq(np.vstack([x, more]), np.append(y - y.mean(), np.zeros(4)))[0]
        expected = float(y.mean() + np.array(feats(last + 3600)) @ beta)
        assert abs(got[city] - expected) <= 1e-6 * max(1.0, abs(expected)), city
        checked += 1
    assert checked > 0


def test_each_place_is_nearest_its_region_centre(spark, sf01):
    out = jobs.place_region_clusters(spark, sf01, k=6).collect()

    def xyz(lat, lon):
        a, b = math.radians(lat), math.radians(lon)
        return (math.cos(a) * math.cos(b), math.cos(a) * math.sin(b), math.sin(a))

    centres = {r.region: xyz(r.region_lat, r.region_lon) for r in out}
    for r in out:
        p = xyz(r.lat, r.lon)
        dots = {k: sum(u * v for u, v in zip(p, c)) for k, c in centres.items()}
        assert dots[r.region] >= max(dots.values()) - 1e-9


def test_nowcast_held_out_log_loss(spark, sf01):
    """Trained on the first 80% of time, the nowcast is no worse than the base rate on the rest."""
    record = jobs.merged_record(spark, sf01, materialize=True)
    cut = record.select(F.unix_seconds("event_time").alias("s")).approxQuantile("s", [0.8], 0.0)[0]
    cols = ["city", "event_time", "temperature_c", "humidity_pct", "pressure_hpa", "wind_speed_ms", "cloud_cover_pct", "precip_mm"]
    train = record.filter(F.unix_seconds("event_time") <= cut)
    later = record.filter(F.unix_seconds("event_time") > cut).select(*cols)
    scored = models.rain_nowcast_classifier(train, later).select("city", F.unix_seconds("event_time").alias("s"), "rain_probability")
    rows = sorted(record.select("city", F.unix_seconds("event_time").alias("s"), "precip_mm").collect(), key=lambda r: (r.city, r.s))
    labels = {}
    for a, b in zip(rows, rows[1:]):
        if a.city == b.city:
            labels[(a.city, a.s)] = 1.0 if (b.precip_mm > 0 and not math.isnan(b.precip_mm)) else 0.0
    pairs = [(r.rain_probability, labels[(r.city, r.s)]) for r in scored.collect() if (r.city, r.s) in labels]
    assert len(pairs) > 50
    base = sum(y for _, y in pairs) / len(pairs)

    def log_loss(ps):
        eps = 1e-12
        return -sum(y * math.log(max(p, eps)) + (1 - y) * math.log(max(1 - p, eps)) for p, y in ps) / len(ps)

    assert log_loss(pairs) <= log_loss([(base, y) for _, y in pairs]) + 0.05
