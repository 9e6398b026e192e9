"""JSON encodings of the two topics.

* The raw envelope is written with every field present, nulls included, so a
  consumer can tell "reported as null" from "unknown field".
* A clean observation is written compactly with null fields left out,
  timestamps in UTC ISO-8601 with milliseconds and a trailing ``Z``, and NaN
  as the string ``"NaN"``.

Both are JVM-side ``to_json`` / ``from_json`` expressions with pinned time
zone and format options, so the bytes do not depend on the session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strato.functions.fields import CLEAN_COLUMNS, CLEAN_SCHEMA, ENVELOPE_FIELDS

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
_CLEAN_JSON_OPTIONS = {"timeZone": "UTC", "timestampFormat": TIMESTAMP_FORMAT, "ignoreNullFields": "true"}
_RAW_JSON_OPTIONS = {"ignoreNullFields": "false"}


def envelope_struct(prefix: str = "") -> Column:
    """Nested ``{location, data}`` struct built from flat envelope columns."""
    sections = {}
    for f in ENVELOPE_FIELDS:
        sections.setdefault(f.section, []).append(F.col(prefix + f.flat).alias(f.key))
    return F.struct(F.struct(*sections["location"]).alias("location"), F.struct(*sections["data"]).alias("data"))


def encode_raw(envelope: Column) -> Column:
    """Envelope struct to UTF-8 JSON bytes, keeping null fields."""
    return F.to_json(envelope, _RAW_JSON_OPTIONS).cast("binary")


def encode_clean(df: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """Each clean row as one compact JSON object ``value`` (null fields omitted)."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in columns]), _CLEAN_JSON_OPTIONS).alias("value"))


def decode_clean(df: DataFrame, value: str = "value") -> DataFrame:
    """Parse clean-topic messages back to the 18 typed clean columns; absent keys are null."""
    parsed = F.from_json(F.col(value).cast("string"), CLEAN_SCHEMA, {"timeZone": "UTC", "timestampFormat": TIMESTAMP_FORMAT})
    return df.select(F.inline(F.array(parsed))).select(*CLEAN_COLUMNS)
