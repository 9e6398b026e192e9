"""A plain-Python normalizer used as the brute-force reference in tests.

It decodes each message with Python's json module and applies the typing
rules of the clean schema by hand, one message at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import math

INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)
MIN_EPOCH, MAX_EPOCH = -62135596800, 253402300799

LOCATION = [("name", "str"), ("lat", "double"), ("lon", "double")]
DATA = [
    ("observationTime", "long"), ("temperature", "double"), ("temperatureApparent", "double"),
    ("temperatureMin", "double"), ("temperatureMax", "double"), ("humidity", "int"),
    ("pressureSurfaceLevel", "int"), ("windSpeed", "double"), ("windDirection", "int"),
    ("windGust", "double"), ("precipitationIntensity", "double"), ("rainAccumulation", "double"),
    ("cloudCover", "int"), ("visibility", "int"),
]


def decode_object(value: bytes | None):
    """The JSON object of a message, or None when it is not one complete object."""
    if value is None:
        return None
    text = value.decode("utf-8", "replace")
    try:
        obj, _end = json.JSONDecoder().raw_decode(text.lstrip())
    except json.JSONDecodeError:
        return None
    return obj if isinstance(obj, dict) else None


def typed(v, kind):
    if v is None or isinstance(v, bool):
        return None
    if kind == "str":
        return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
    if kind == "double":
        return float(v) if isinstance(v, (int, float)) else None
    lo, hi = INT32 if kind == "int" else INT64
    return v if isinstance(v, int) and lo <= v <= hi else None


def section(obj, name, fields):
    s = obj.get(name)
    if not isinstance(s, dict):
        return {f: None for f, _ in fields}
    return {f: typed(s.get(f), k) for f, k in fields}


def normalize(value: bytes | None):
    """The clean row of one message (without ingestion_time), or None when it is dropped."""
    obj = decode_object(value)
    if obj is None:
        return None
    loc = section(obj, "location", LOCATION)
    d = section(obj, "data", DATA)
    t = d["temperature"]
    ot = d["observationTime"]
    if loc["name"] is None or t is None or math.isnan(t) or ot is None or not MIN_EPOCH <= ot <= MAX_EPOCH:
        return None
    return (
        loc["name"], loc["lat"], loc["lon"], t, d["temperatureApparent"], d["temperatureMin"], d["temperatureMax"],
        d["humidity"], d["pressureSurfaceLevel"], d["windSpeed"], d["windDirection"], d["windGust"],
        0.0 if d["precipitationIntensity"] is None else d["precipitationIntensity"],
        0.0 if d["rainAccumulation"] is None else d["rainAccumulation"],
        d["cloudCover"], d["visibility"],
        dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=ot),
    )


def drop_reason(value: bytes | None):
    obj = decode_object(value)
    if obj is None:
        return "not_object"
    loc = section(obj, "location", LOCATION)
    d = section(obj, "data", DATA)
    if loc["name"] is None:
        return "no_city"
    if d["temperature"] is None or math.isnan(d["temperature"]):
        return "no_temperature"
    if d["observationTime"] is None:
        return "no_time"
    if not MIN_EPOCH <= d["observationTime"] <= MAX_EPOCH:
        return "time_out_of_range"
    return None
