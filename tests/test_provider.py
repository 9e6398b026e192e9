"""Provider checks and reshape: edge cases on built responses and a brute-force check on whole tables."""

from __future__ import annotations

import json
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brute_force_normalizer import typed
from strato.functions.fields import ENVELOPE_SCHEMA, FLAT_ENVELOPE_COLUMNS
from strato.operators.provider import check_responses, envelope_messages, reshape_responses

# A made-up provider answer for a made-up place.
BASE = {
    "dt": 1704067200, "name": "Elsewhere",
    "main": {"temp": 4.5, "feels_like": 2.0, "temp_min": 3.0, "temp_max": 6.0, "humidity": 80, "pressure": 1012},
    "wind": {"speed": 3.5, "deg": 270}, "rain": {"1h": 0.5}, "clouds": {"all": 75}, "visibility": 9000,
}


def _run(spark, status, body):
    df = spark.createDataFrame([(1, "Test_Town", 10.5, -20.25, status, body)], "response_id long, name string, lat double, lon double, status int, body string")
    checked = check_responses(df)
    reason = checked.select("reject_reason").first()[0]
    env = reshape_responses(checked, keep=("response_id",)).collect()
    return reason, (env[0] if env else None)


def _body(**changes):
    b = json.loads(json.dumps(BASE))
    for k, v in changes.items():
        if v is ...:
            b.pop(k, None)
        else:
            b[k] = v
    return json.dumps(b)


def test_base_case(spark):
    reason, env = _run(spark, 200, _body())
    assert reason is None
    assert env.name == "Test_Town" and env.lat == 10.5 and env.wind_gust is None
    assert env.precipitation_intensity == 0.5 and env.rain_accumulation == 0.5


@pytest.mark.parametrize("status", [401, 429, 500])
def test_http_errors_rejected(spark, status):
    assert _run(spark, status, _body())[0] == "http_error"


def test_no_answer(spark):
    assert _run(spark, None, None)[0] == "no_response"


@pytest.mark.parametrize("body", ["not json", "", None, "<html>oops</html>", _body()[: _body().index('"all":') + 6], "[1, 2]"])
def test_not_json(spark, body):
    assert _run(spark, 200, body)[0] == "not_json"


@pytest.mark.parametrize("section", ["main", "wind"])
@pytest.mark.parametrize("value", [..., None, 5, "x"])
def test_missing_sections(spark, section, value):
    assert _run(spark, 200, _body(**{section: value}))[0] == "missing_section"


def test_empty_wind_accepted(spark):
    reason, env = _run(spark, 200, _body(wind={}))
    assert reason is None and env.wind_speed is None


def test_empty_main_and_no_dt_published(spark):
    reason, env = _run(spark, 200, _body(main={}, dt=...))
    assert reason is None and env.temperature is None and env.observation_time is None


@pytest.mark.parametrize(
    "rain,expected",
    [({"1h": 0, "3h": 6}, 6.0), ({"1h": 0}, None), ({"3h": 0}, 0.0), (None, None), (..., None), ({"1h": -1, "3h": 3}, -1.0)],
)
def test_rain_fallback(spark, rain, expected):
    reason, env = _run(spark, 200, _body(rain=rain))
    assert reason is None and env.precipitation_intensity == expected and env.rain_accumulation == expected


def test_clouds_null_and_snow(spark):
    body = _body(clouds=None, rain=...)
    body = body[:-1] + ', "snow": {"1h": 2}}'
    reason, env = _run(spark, 200, body)
    assert reason is None and env.cloud_cover is None and env.precipitation_intensity is None


def test_fractional_pressure_nulls_it(spark):
    reason, env = _run(spark, 200, _body(main={**BASE["main"], "pressure": 1012.5}))
    assert reason is None and env.pressure_surface_level is None and env.temperature == 4.5


def test_envelope_message_keeps_nulls(spark):
    df = spark.createDataFrame([(1, "Test_Town", 10.5, -20.25, 200, _body())], "response_id long, name string, lat double, lon double, status int, body string")
    msg = envelope_messages(reshape_responses(check_responses(df))).first().value
    decoded = json.loads(bytes(msg).decode("utf-8"))
    assert decoded["data"]["windGust"] is None and "windGust" in decoded["data"]
    assert decoded["location"] == {"name": "Test_Town", "lat": 10.5, "lon": -20.25}


def _brute(row):
    status, body = row["status"], row["body"]
    if status is None:
        return "no_response", None
    if 400 <= status <= 599:
        return "http_error", None
    obj = None
    if body is not None:
        try:
            obj, _ = json.JSONDecoder().raw_decode(body.lstrip())
        except json.JSONDecodeError:
            obj = None
    if not isinstance(obj, dict):
        return "not_json", None
    main, wind = obj.get("main"), obj.get("wind")
    if not isinstance(main, dict) or not isinstance(wind, dict):
        return "missing_section", None
    rain = obj.get("rain") if isinstance(obj.get("rain"), dict) else {}
    clouds = obj.get("clouds") if isinstance(obj.get("clouds"), dict) else {}
    h1, h3 = typed(rain.get("1h"), "double"), typed(rain.get("3h"), "double")
    r = h1 if (h1 is not None and h1 != 0) else h3
    return None, (
        row["name"], row["lat"], row["lon"], typed(obj.get("dt"), "long"),
        typed(main.get("temp"), "double"), typed(main.get("feels_like"), "double"), typed(main.get("temp_min"), "double"),
        typed(main.get("temp_max"), "double"), typed(main.get("humidity"), "int"), typed(main.get("pressure"), "int"),
        typed(wind.get("speed"), "double"), typed(wind.get("deg"), "int"), typed(wind.get("gust"), "double"),
        r, r, typed(clouds.get("all"), "int"), typed(obj.get("visibility"), "int"),
    )


def _norm(t):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in t)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table_against_brute_force(spark, data_dir, folder):
    path = os.path.join(data_dir, folder, "provider_responses.parquet")
    rows = pq.read_table(path, columns=["response_id", "name", "lat", "lon", "status", "body"]).to_pylist()
    checked = check_responses(spark.read.parquet(path))
    reasons = dict(checked.select("response_id", "reject_reason").collect())
    envs = {r[0]: _norm(r[1:]) for r in reshape_responses(checked, keep=("response_id",)).collect()}
    for row in rows:
        reason, env = _brute(row)
        assert reasons[row["response_id"]] == reason, row
        if env is not None:
            assert envs[row["response_id"]] == _norm(env), row


def test_envelope_round_trip(spark, sf01):
    from strato.plans.jobs import envelope_roundtrip_check

    assert envelope_roundtrip_check(spark, sf01).count() == 0
    df = spark.createDataFrame([(1, "Test_Town", 10.5, -20.25, 200, _body())], "response_id long, name string, lat double, lon double, status int, body string")
    env = reshape_responses(check_responses(df))
    back = envelope_messages(env, keep=FLAT_ENVELOPE_COLUMNS).select(F.from_json(F.col("value").cast("string"), ENVELOPE_SCHEMA).alias("e"))
    assert back.first().e.data.temperature == 4.5


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_field_coverage_against_brute_force(spark, data_dir, folder):
    from strato.operators.provider import PROVIDER_PATHS, provider_field_coverage

    path = os.path.join(data_dir, folder, "provider_responses.parquet")
    rows = pq.read_table(path, columns=["status", "body"]).to_pylist()
    kinds = {"dt": "long", "humidity": "int", "pressure": "int", "deg": "int", "all": "int", "visibility": "int"}
    present, mistyped, n = {}, {}, 0
    for row in rows:
        reason, _env = _brute({**row, "name": None, "lat": None, "lon": None})
        if reason is not None:
            continue
        n += 1
        obj, _ = json.JSONDecoder().raw_decode(row["body"].lstrip())
        for p in PROVIDER_PATHS:
            holder = obj if len(p) == 1 else obj.get(p[0])
            v = holder.get(p[-1]) if isinstance(holder, dict) else None
            key = ".".join(p)
            if v is not None:
                present[key] = present.get(key, 0) + 1
                if typed(v, kinds.get(p[-1], "double")) is None:
                    mistyped[key] = mistyped.get(key, 0) + 1
    got = {r.field: r for r in provider_field_coverage(check_responses(spark.read.parquet(path))).collect()}
    for p in PROVIDER_PATHS:
        key = ".".join(p)
        assert got[key].responses == n
        assert (got[key].present, got[key].mistyped) == (present.get(key, 0), mistyped.get(key, 0)), key
