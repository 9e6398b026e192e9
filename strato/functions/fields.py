"""The one field table, and every schema derived from it.

An observation travels through three shapes:

* the provider body (current-conditions JSON from the weather service),
* the raw envelope ``{"location": {...}, "data": {...}}`` published to the raw topic,
* the flat clean row written by the normalizer.

``ENVELOPE_FIELDS`` lists each envelope leaf once, with the provider path it is
filled from, the flat column name used by the ingest output and the clean
column it becomes.  All schemas below are generated from it, so a field added
here appears consistently in the reshape, the parse and the flatten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class EnvelopeField:
    section: str  # "location" or "data"
    key: str  # JSON key inside the section
    flat: str  # column name in the flat envelope (ingest output)
    clean: str  # column name in the clean observation
    dtype: T.DataType
    provider: tuple[str, ...] | None  # path in the provider body; None when it comes from the request

    @property
    def path(self) -> str:
        return f"{self.section}.{self.key}"


_S, _D, _I, _L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()

# Envelope leaves in envelope order.  The two rain fields are filled by the
# rain fallback rule rather than a single provider path.
ENVELOPE_FIELDS: tuple[EnvelopeField, ...] = (
    EnvelopeField("location", "name", "name", "city", _S, None),
    EnvelopeField("location", "lat", "lat", "latitude", _D, None),
    EnvelopeField("location", "lon", "lon", "longitude", _D, None),
    EnvelopeField("data", "observationTime", "observation_time", "event_time", _L, ("dt",)),
    EnvelopeField("data", "temperature", "temperature", "temperature_c", _D, ("main", "temp")),
    EnvelopeField("data", "temperatureApparent", "temperature_apparent", "feels_like_c", _D, ("main", "feels_like")),
    EnvelopeField("data", "temperatureMin", "temperature_min", "temperature_min_c", _D, ("main", "temp_min")),
    EnvelopeField("data", "temperatureMax", "temperature_max", "temperature_max_c", _D, ("main", "temp_max")),
    EnvelopeField("data", "humidity", "humidity", "humidity_pct", _I, ("main", "humidity")),
    EnvelopeField("data", "pressureSurfaceLevel", "pressure_surface_level", "pressure_hpa", _I, ("main", "pressure")),
    EnvelopeField("data", "windSpeed", "wind_speed", "wind_speed_ms", _D, ("wind", "speed")),
    EnvelopeField("data", "windDirection", "wind_direction", "wind_direction_deg", _I, ("wind", "deg")),
    EnvelopeField("data", "windGust", "wind_gust", "wind_gust_ms", _D, ("wind", "gust")),
    EnvelopeField("data", "precipitationIntensity", "precipitation_intensity", "precip_mm", _D, None),
    EnvelopeField("data", "rainAccumulation", "rain_accumulation", "rain_acc_mm", _D, None),
    EnvelopeField("data", "cloudCover", "cloud_cover", "cloud_cover_pct", _I, ("clouds", "all")),
    EnvelopeField("data", "visibility", "visibility", "visibility_m", _I, ("visibility",)),
)

FIELD_BY_CLEAN = {f.clean: f for f in ENVELOPE_FIELDS}
FIELD_BY_FLAT = {f.flat: f for f in ENVELOPE_FIELDS}
RAIN_FLAT_COLUMNS = ("precipitation_intensity", "rain_accumulation")
RAIN_CLEAN_COLUMNS = ("precip_mm", "rain_acc_mm")


def _section_schema(section: str) -> T.StructType:
    return T.StructType([T.StructField(f.key, f.dtype, True) for f in ENVELOPE_FIELDS if f.section == section])


LOCATION_SCHEMA = _section_schema("location")
DATA_SCHEMA = _section_schema("data")
ENVELOPE_SCHEMA = T.StructType(
    [T.StructField("location", LOCATION_SCHEMA, True), T.StructField("data", DATA_SCHEMA, True)]
)

# Flat envelope columns, in envelope order (the ingest output shape).
FLAT_ENVELOPE_COLUMNS: tuple[str, ...] = tuple(f.flat for f in ENVELOPE_FIELDS)

# Clean observation columns, in output order.
CLEAN_COLUMNS: tuple[str, ...] = (
    "city",
    "latitude",
    "longitude",
    "temperature_c",
    "feels_like_c",
    "temperature_min_c",
    "temperature_max_c",
    "humidity_pct",
    "pressure_hpa",
    "wind_speed_ms",
    "wind_direction_deg",
    "wind_gust_ms",
    "precip_mm",
    "rain_acc_mm",
    "cloud_cover_pct",
    "visibility_m",
    "event_time",
    "ingestion_time",
)
# The 17 columns that describe an observation (everything but the processing time).
OBSERVATION_COLUMNS: tuple[str, ...] = CLEAN_COLUMNS[:-1]
# Measurement columns: everything but the key (city, event_time) and the processing time.
MEASUREMENT_COLUMNS: tuple[str, ...] = tuple(c for c in OBSERVATION_COLUMNS if c not in ("city", "event_time"))
REQUIRED_CLEAN_COLUMNS = ("city", "temperature_c", "event_time")


def _clean_type(name: str) -> T.DataType:
    if name in ("event_time", "ingestion_time"):
        return T.TimestampType()
    return FIELD_BY_CLEAN[name].dtype


CLEAN_SCHEMA = T.StructType([T.StructField(c, _clean_type(c), True) for c in CLEAN_COLUMNS])

# Provider body: only the fields the reshape reads, typed as the envelope holds them.
PROVIDER_SCHEMA = T.StructType(
    [
        T.StructField("dt", _L, True),
        T.StructField(
            "main",
            T.StructType(
                [
                    T.StructField("temp", _D, True),
                    T.StructField("feels_like", _D, True),
                    T.StructField("temp_min", _D, True),
                    T.StructField("temp_max", _D, True),
                    T.StructField("humidity", _I, True),
                    T.StructField("pressure", _I, True),
                ]
            ),
            True,
        ),
        T.StructField(
            "wind",
            T.StructType(
                [
                    T.StructField("speed", _D, True),
                    T.StructField("deg", _I, True),
                    T.StructField("gust", _D, True),
                ]
            ),
            True,
        ),
        T.StructField("rain", T.StructType([T.StructField("1h", _D, True), T.StructField("3h", _D, True)]), True),
        T.StructField("clouds", T.StructType([T.StructField("all", _I, True)]), True),
        T.StructField("visibility", _I, True),
    ]
)

# Raw topic message as landed: only ``value`` is read by the normalizer.
RAW_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", _L, True),
        T.StructField("msg_partition", _I, True),
        T.StructField("msg_time", T.TimestampType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

PROVIDER_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", _L, True),
        T.StructField("sweep_id", _L, True),
        T.StructField("place_id", _L, True),
        T.StructField("name", _S, True),
        T.StructField("lat", _D, True),
        T.StructField("lon", _D, True),
        T.StructField("status", _I, True),
        T.StructField("body", _S, True),
        T.StructField("error", _S, True),
        T.StructField("fetched_at", T.TimestampType(), True),
    ]
)

# Valid epoch seconds: 0001-01-01T00:00:00Z .. 9999-12-31T23:59:59Z.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799
